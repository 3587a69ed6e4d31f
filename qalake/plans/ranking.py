"""Ranking queries over the serving tables and silver data.

Every query ends in `top_k`, with a total order (a final unique key) so results and ranks are
deterministic. Rates are compared in their rounded serving form (decimal(10,4)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.functions.time import as_of_timestamp
from qalake.operators.ranking import top_k
from qalake.plans import silver


def busiest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """Days with the most questions created (serving agg_daily_activity)."""
    return top_k(
        daily.select("date", "total_questions"),
        [F.col("total_questions").desc(), F.col("date").asc()], k,
    )


def best_acceptance_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """Days with answers, by rounded daily acceptance rate."""
    return top_k(
        daily.where(F.col("total_answers") > 0).select(
            "date", "total_answers", "accepted_answers", "accepted_answer_rate_daily"
        ),
        [F.col("accepted_answer_rate_daily").desc(), F.col("total_answers").desc(), F.col("date").asc()],
        k,
    )


def low_acceptance_questions(questions: DataFrame, acceptance: DataFrame, threshold: float = 0.30,
                             k: int = 10) -> DataFrame:
    """Most-answered fetched questions whose rounded acceptance rate is below `threshold`.

    The filter runs on the per-question mart before the join, so only low-rate questions are
    shuffled.
    """
    low = acceptance.where(F.col("accepted_answer_rate") < F.lit(threshold).cast("decimal(10,4)"))
    joined = questions.select("question_id", "title", "tags", "view_count").join(low, "question_id")
    return top_k(
        joined.select("question_id", "title", "tags", "view_count", "total_answers",
                      "accepted_answers", "accepted_answer_rate"),
        [F.col("total_answers").desc(), F.col("accepted_answer_rate").asc(), F.col("question_id").asc()],
        k,
    )


def top_tags(questions: DataFrame, k: int = 20) -> DataFrame:
    """Tags with the most entries; repeats within an array count, null and empty add nothing."""
    counts = (
        questions.select(F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("total_questions_in_tag"))
    )
    return top_k(counts, [F.col("total_questions_in_tag").desc(), F.col("tag").asc()], k)


def tag_answer_pool(questions: DataFrame, acceptance: DataFrame) -> DataFrame:
    """Per tag: answer pairs and accepted pairs of its questions, plus contributing questions.

    Answers are first reduced to one row per question (the acceptance mart), then joined to the
    questions and exploded: the totals equal the tag-by-answer join without its fan-out, and the
    hot question is one row instead of a tenth of all answers.
    """
    per_question = questions.select("question_id", "tags").join(
        acceptance.select("question_id", "total_answers", "accepted_answers"), "question_id"
    )
    exploded = per_question.select(
        "question_id", F.explode("tags").alias("tag"), "total_answers", "accepted_answers"
    )
    return exploded.groupBy("tag").agg(
        F.countDistinct("question_id").alias("questions"),
        F.sum("total_answers").cast("long").alias("total_answers"),
        F.sum("accepted_answers").cast("long").alias("accepted_answers"),
    )


def top_tags_by_acceptance(questions: DataFrame, acceptance: DataFrame, k: int = 5) -> DataFrame:
    """Tags whose questions' ingested answers have the highest rounded acceptance rate."""
    from qalake.functions.rates import rate_half_up

    pooled = tag_answer_pool(questions, acceptance).select(
        "tag", "total_answers", "accepted_answers",
        rate_half_up("accepted_answers", "total_answers").alias("accepted_answer_rate"),
    )
    return top_k(
        pooled,
        [F.col("accepted_answer_rate").desc(), F.col("total_answers").desc(), F.col("tag").asc()],
        k,
    )


def most_viewed_questions(questions: DataFrame, k: int = 10) -> DataFrame:
    """Most-viewed questions with known view and answer counts; fewer answers break ties."""
    known = questions.where(F.col("view_count").isNotNull() & F.col("answer_count").isNotNull())
    return top_k(
        known.select("question_id", "title", "tags", "view_count", "answer_count", "score", "is_answered"),
        [F.col("view_count").desc(), F.col("answer_count").asc(), F.col("question_id").asc()],
        k,
    )


def unresolved_questions(questions: DataFrame, k: int = 10) -> DataFrame:
    """Questions without an accepted answer with the most site-reported answers, then views.

    Unknown counts sort first, as a relational database orders NULLs in a descending sort.
    """
    open_q = questions.where(F.col("accepted_answer_id").isNull())
    return top_k(
        open_q.select("question_id", "title", "tags", "view_count", "answer_count", "score"),
        [F.col("answer_count").desc_nulls_first(), F.col("view_count").desc_nulls_first(),
         F.col("question_id").asc()],
        k,
    )


def newest_questions_page(silver_questions: DataFrame, n: int = 100) -> DataFrame:
    """The n most recently created questions, newest first (the extractor's page)."""
    return top_k(
        silver_questions.select("question_id", "creation_date", "title", "tags"),
        [F.col("creation_date").desc(), F.col("question_id").desc()], n,
    )


def hot_questions_last_week(bronze_questions: DataFrame, silver_answers: DataFrame,
                            as_of: str = "2025-01-01T00:00:00Z", k: int = 20) -> DataFrame:
    """Questions with the most answers created in the seven days before `as_of`; orphans kept.

    Their titles are looked up once the `k` questions are known, so only their snapshot rows are sorted.
    """
    end = as_of_timestamp(as_of)
    start = end - F.expr("INTERVAL 7 DAYS")
    recent = silver_answers.where((F.col("creation_date") >= start) & (F.col("creation_date") < end))
    counts = recent.groupBy("question_id").agg(F.count(F.lit(1)).alias("answers_7d"))
    ranked = top_k(counts, [F.col("answers_7d").desc(), F.col("question_id").asc_nulls_last()], k)
    rows = ranked.collect()
    wanted = bronze_questions.where(F.col("question_id").isin([r["question_id"] for r in rows]))
    titles = silver.silver_questions(wanted, ["question_id", "title"])
    best = silver_answers.sparkSession.createDataFrame(rows, ranked.schema)
    return best.join(titles, "question_id", "left").select("rank", "question_id", "title", "answers_7d").orderBy("rank")


def top_answerers(silver_answers: DataFrame, k: int = 20) -> DataFrame:
    """Users with the most accepted answers; display name from their latest answer."""
    from qalake.plans.gold import accepted_count

    owned = silver_answers.where(F.col("owner_user_id").isNotNull())
    latest_name = F.max_by(
        "owner_display_name",
        F.struct(F.col("last_activity_date").isNotNull(), F.col("last_activity_date"), F.col("answer_id")),
    )
    per_user = owned.groupBy(F.col("owner_user_id").alias("user_id")).agg(
        latest_name.alias("display_name"),
        accepted_count().alias("accepted"),
        F.count(F.lit(1)).alias("answers"),
    )
    return top_k(
        per_user.select("user_id", "display_name", "accepted", "answers"),
        [F.col("accepted").desc(), F.col("answers").desc(), F.col("user_id").asc()], k,
    )
