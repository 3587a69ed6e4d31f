"""Hand-made bronze fixture run through silver, gold, serving and the seven ranking queries,
asserting values and row order."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from qalake.plans import gold, ranking, serving, silver
from qalake.schemas import ANSWER_SNAPSHOTS, QUESTION_SNAPSHOTS

A = "questions_2024-01-10T00-00-00.json"
B = "questions_2024-01-11T00-00-00.json"
AA = "answers_2024-01-10T00-00-00.json"
AB = "answers_2024-01-11T00-00-00.json"


def t(text: str | None):
    if text is None:
        return None
    return int(datetime.strptime(f"2024-{text}", "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp())


def q(snap, qid, title, tags, created, active, views, answers, accepted):
    return (qid, title, None, None, None, views, answers, None, tags, t(created), t(active), None, None, None,
            accepted, None, snap)


def a(snap, aid, qid, created, active, accepted):
    return (aid, qid, t(created), t(active), None, accepted, None, snap)


# Made-up questions and answers for this test: two snapshot files, a and b, b the later.
QUESTIONS = [
    q(A, 1, "old", ["spark"], "01-01 10:00:00", "01-01 10:00:00", 10, 0, None),
    q(B, 1, "new", ["spark", "sql"], "01-01 10:00:00", "01-02 09:00:00", 100, 4, 11),
    q(A, 2, "dated", ["sql"], "01-01 23:59:59", "01-02 00:00:00", 100, 2, None),
    q(B, 2, "undated", ["sql"], "01-01 23:59:59", None, 1, 0, None),
    q(A, 3, "later", [], "01-02 00:00:00", None, 7, None, None),
    q(B, 3, "earlier", [], "01-01 08:00:00", None, 5, 0, None),
    q(A, 4, "Tiếng Việt", ["py", "py"], "01-02 12:00:00", "01-02 12:00:00", None, 1, 41),
    q(B, 5, "untagged", None, "01-04 12:00:00", "01-04 12:00:00", 50, 0, None),
    q(B, None, "no key", ["spark"], "01-01 12:00:00", "01-01 12:00:00", 999, 9, None),
]

ANSWERS = [
    a(AA, 11, 1, "01-01 11:00:00", "01-01 11:00:00", False),
    a(AB, 11, 1, "01-01 11:00:00", "01-02 09:00:00", True),
    a(AA, 12, 1, "01-01 12:00:00", "01-01 12:00:00", False),
    a(AA, 13, 1, "01-01 13:00:00", "01-01 13:00:00", None),
    a(AA, 14, 1, "01-02 08:00:00", "01-02 08:00:00", False),
    a(AA, 21, 2, "01-02 00:00:00", "01-02 00:00:00", False),
    a(AB, 22, 2, "01-03 09:00:00", "01-03 09:00:00", False),
    a(AB, 41, 4, "01-03 10:00:00", "01-03 10:00:00", True),
    a(AB, 91, 9, "01-03 11:00:00", "01-03 11:00:00", True),
    a(AB, None, 1, "01-03 12:00:00", "01-03 12:00:00", True),
]


@pytest.fixture(scope="module")
def layers(spark):
    bq = spark.createDataFrame(QUESTIONS, QUESTION_SNAPSHOTS)
    ba = spark.createDataFrame(ANSWERS, ANSWER_SNAPSHOTS)
    sq = silver.silver_questions(bq)
    sa = silver.silver_answers(ba)
    fq, fa = gold.fact_questions(sq), gold.fact_answers(sa)
    acc = gold.agg_question_acceptance(fa)
    daily = gold.agg_daily_activity(fq, fa)
    golds = {"fact_questions": fq, "fact_answers": fa, "agg_question_acceptance": acc, "agg_daily_activity": daily}
    return {"sq": sq, "sa": sa, "golds": golds, "serving": serving.serving_frames(golds)}


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_silver_questions_pick_latest(layers):
    got = sorted(rows(layers["sq"], "question_id", "title"))
    assert got == [(1, "new"), (2, "dated"), (3, "later"), (4, "Tiếng Việt"), (5, "untagged")]


def test_silver_answers_pick_latest(layers):
    got = sorted(rows(layers["sa"], "answer_id", "is_accepted"))
    assert got == [(11, True), (12, False), (13, None), (14, False), (21, False), (22, False), (41, True), (91, True)]


def test_question_acceptance_mart(layers):
    got = sorted(rows(layers["golds"]["agg_question_acceptance"], "question_id", "total_answers",
                      "accepted_answers", "accepted_answer_rate"))
    assert got == [(1, 4, 1, 0.25), (2, 2, 0, 0.0), (4, 1, 1, 1.0), (9, 1, 1, 1.0)]


def test_daily_activity_mart(layers):
    got = sorted(rows(layers["golds"]["agg_daily_activity"], "date", "total_questions", "total_answers",
                      "accepted_answers", "accepted_answer_rate_daily"))
    assert got == [
        (date(2024, 1, 1), 2, 3, 1, pytest.approx(1 / 3)),
        (date(2024, 1, 2), 2, 2, 0, 0.0),
        (date(2024, 1, 3), 0, 3, 2, pytest.approx(2 / 3)),
        (date(2024, 1, 4), 1, 0, 0, 0.0),
    ]


def test_ranking_queries_in_order(layers):
    s = layers["serving"]
    d = date
    assert rows(ranking.busiest_days(s["agg_daily_activity"]), "rank", "date", "total_questions") == [
        (1, d(2024, 1, 1), 2), (2, d(2024, 1, 2), 2), (3, d(2024, 1, 4), 1), (4, d(2024, 1, 3), 0)]
    assert rows(ranking.best_acceptance_days(s["agg_daily_activity"]), "date", "total_answers",
                "accepted_answers", "accepted_answer_rate_daily") == [
        (d(2024, 1, 3), 3, 2, Decimal("0.6667")), (d(2024, 1, 1), 3, 1, Decimal("0.3333")),
        (d(2024, 1, 2), 2, 0, Decimal("0.0000"))]
    assert rows(ranking.low_acceptance_questions(s["fact_questions"], s["agg_question_acceptance"]),
                "question_id") == [(1,), (2,)]
    assert rows(ranking.top_tags(s["fact_questions"]), "tag", "total_questions_in_tag") == [
        ("py", 2), ("sql", 2), ("spark", 1)]
    assert rows(ranking.top_tags_by_acceptance(layers["golds"]["fact_questions"],
                                               layers["golds"]["agg_question_acceptance"]),
                "tag", "total_answers", "accepted_answers", "accepted_answer_rate") == [
        ("py", 2, 2, Decimal("1.0000")), ("spark", 4, 1, Decimal("0.2500")), ("sql", 6, 1, Decimal("0.1667"))]
    assert rows(ranking.most_viewed_questions(s["fact_questions"]), "question_id") == [(2,), (1,), (5,)]
    assert rows(ranking.unresolved_questions(s["fact_questions"]), "question_id") == [(3,), (2,), (5,)]


def test_pre_aggregated_tag_pool_equals_direct_join(layers):
    from pyspark.sql import functions as F

    fq, fa = layers["golds"]["fact_questions"], layers["golds"]["fact_answers"]
    direct = (
        fq.select("question_id", F.explode("tags").alias("tag")).join(fa, "question_id")
        .groupBy("tag").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_accepted")).alias("acc"))
    )
    pooled = ranking.tag_answer_pool(fq, layers["golds"]["agg_question_acceptance"])
    assert sorted(rows(direct, "tag", "n", "acc")) == sorted(rows(pooled, "tag", "total_answers", "accepted_answers"))
