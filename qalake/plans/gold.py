"""Gold layer: question and answer facts and the two marts.

The marts aggregate before they join: the daily mart joins two per-date aggregates (at most one
row per day each), never the facts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.functions.rates import ratio, ratio_or_zero
from qalake.schemas import (
    AGG_DAILY_ACTIVITY_COLUMNS,
    AGG_QUESTION_ACCEPTANCE_COLUMNS,
    FACT_ANSWER_COLUMNS,
    FACT_QUESTION_COLUMNS,
)


def fact_questions(silver_questions: DataFrame) -> DataFrame:
    """Ten silver question columns; every question kept, closed ones included."""
    return silver_questions.select(*FACT_QUESTION_COLUMNS)


def fact_answers(silver_answers: DataFrame) -> DataFrame:
    """All ten silver answer columns, reordered; orphan answers kept."""
    return silver_answers.select(*FACT_ANSWER_COLUMNS)


def accepted_count(flag: str = "is_accepted"):
    """Rows whose flag is true; false and null add 0."""
    return F.count_if(F.coalesce(F.col(flag), F.lit(False)))


def agg_question_acceptance(fact_answers: DataFrame) -> DataFrame:
    """Per question_id with ingested answers: answers, accepted answers and their ratio.

    A hash aggregate with map-side combine, so the hot question is reduced per task before the
    shuffle.
    """
    grouped = fact_answers.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("total_answers"),
        accepted_count().alias("accepted_answers"),
    )
    return grouped.withColumn(
        "accepted_answer_rate", ratio("accepted_answers", "total_answers")
    ).select(*AGG_QUESTION_ACCEPTANCE_COLUMNS)


def agg_daily_activity(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """Per UTC day with any question or answer: counts and the daily acceptance rate."""
    answers_daily = fact_answers.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_answers"),
        accepted_count().alias("accepted_answers"),
    )
    questions_daily = fact_questions.groupBy("date").agg(F.count(F.lit(1)).alias("total_questions"))
    joined = answers_daily.join(questions_daily, "date", "full_outer").fillna(
        0, subset=["total_answers", "accepted_answers", "total_questions"]
    )
    return joined.withColumn(
        "accepted_answer_rate_daily", ratio_or_zero("accepted_answers", "total_answers")
    ).select(*AGG_DAILY_ACTIVITY_COLUMNS)
