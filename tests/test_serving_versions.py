"""Serving tables as versions: stops on the way, failed constraints, and the way back."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

from qalake.operators.quality import DataQualityError
from qalake.plans import gold, refresh, serving, silver
from qalake.schemas import ANSWER_SNAPSHOTS, QUESTION_SNAPSHOTS, SERVING_DDL

DAY = 86_400


class Stop(Exception):
    """Stands for a killed process."""


@pytest.fixture(scope="module")
def snapshots(spark):
    """Two made-up questions, the second captured later; an answer that is accepted later."""
    def question(i, name):
        return (i, f"t{i}", None, None, True, 1, 1, 1, ["a"], i * DAY, i * DAY, None, None, None, None, None, f"questions_{name}.json")

    def answer(i, ok, name):
        return (i, 1, i * DAY, i * DAY, 1, ok, None, f"answers_{name}.json")

    questions = spark.createDataFrame([question(1, "2024-01-01T00-00-00"), question(2, "2024-08-01T00-00-00")], QUESTION_SNAPSHOTS)
    answers = spark.createDataFrame([answer(1, False, "2024-01-01T00-00-00"), answer(1, True, "2024-08-01T00-00-00"),
                                     answer(2, False, "2024-08-01T00-00-00")], ANSWER_SNAPSHOTS)
    return questions, answers


def _counts(spark, database):
    return {name: spark.table(f"{database}.{name}").count() for name in SERVING_DDL}


FIRST = {"fact_questions": 1, "fact_answers": 1, "agg_question_acceptance": 1, "agg_daily_activity": 1}
SECOND = {"fact_questions": 2, "fact_answers": 2, "agg_question_acceptance": 1, "agg_daily_activity": 2}


def test_a_stopped_rollback_leaves_whole_versions_and_goes_on(spark, snapshots, monkeypatch):
    database, location = f"rollback_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="qalake-serving-")

    def run():
        return refresh.serving_rollback(spark, *snapshots, "2024-07-01T00-00-00", database, location)

    plain, seen = SparkSession.sql, []
    for number in range(1, 9):  # stop before the nth table is loaded, over all runs together
        with monkeypatch.context() as patch:
            left = [1 + number % 4]

            def sql(self, text, *args, **options):
                if text.startswith("INSERT"):
                    left[0] -= 1
                    if left[0] < 0:
                        raise Stop
                return plain(self, text, *args, **options)

            patch.setattr(SparkSession, "sql", sql)
            try:
                found = run()
            except Stop:
                counts = _counts(spark, database)
                assert counts in (dict.fromkeys(FIRST, 0), FIRST, SECOND)
                seen.append(counts)
                continue
        break
    found = {(r.version, r.table_name): (r.row_count, r.is_current) for r in run().collect()}
    assert found == {(1, n): (c, True) for n, c in FIRST.items()} | {(2, n): (c, False) for n, c in SECOND.items()}
    assert _counts(spark, database) == FIRST and dict.fromkeys(FIRST, 0) in seen
    assert spark.table(f"{database}.fact_answers").first()["is_accepted"] is False
    serving.return_to_version(spark, database, 2)
    assert _counts(spark, database) == SECOND
    with pytest.raises(ValueError, match="never published"):
        serving.return_to_version(spark, database, 3)


def test_a_version_that_breaks_a_constraint_is_never_seen(spark, snapshots):
    database, location = f"constraint_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="qalake-serving-")
    questions, answers = silver.silver_questions(snapshots[0]), silver.silver_answers(snapshots[1])

    def golds(facts):
        return {"fact_questions": facts, "fact_answers": gold.fact_answers(answers),
                "agg_question_acceptance": gold.agg_question_acceptance(answers),
                "agg_daily_activity": gold.agg_daily_activity(questions, answers)}

    facts = gold.fact_questions(questions)
    published = serving.publish_serving_tables(spark, golds(facts), database, location)
    assert {r.table_name: r.row_count for r in published.collect()} == SECOND
    with pytest.raises(DataQualityError):
        serving.publish_serving_tables(spark, golds(facts.union(facts)), database, location)
    assert _counts(spark, database) == SECOND
    # Another run with another location keeps the tables where they are.
    serving.publish_serving_tables(spark, golds(facts), database, location + "-other")
    assert _counts(spark, database) == SECOND and serving.publications(spark, database)[-1] == (2, 2)
