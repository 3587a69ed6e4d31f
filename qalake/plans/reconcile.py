"""Reconciliation of questions with their ingested answers.

Answers are aggregated to one row per question before any join with questions, so the hot
question (a tenth of all answers) is reduced by map-side combine instead of being joined row by
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.functions.time import as_of_timestamp, month_start
from qalake.plans.gold import accepted_count


def answers_per_question(silver_answers: DataFrame) -> DataFrame:
    """question_id, answers, accepted, first_answer_at (earliest non-null creation_date)."""
    return silver_answers.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answers"),
        accepted_count().alias("accepted"),
        F.min("creation_date").alias("first_answer_at"),
    )


def orphan_answers(silver_questions: DataFrame, silver_answers: DataFrame) -> DataFrame:
    """Questions referenced by answers but never fetched, with their answer counts."""
    per_q = answers_per_question(silver_answers.where(F.col("question_id").isNotNull()))
    return per_q.join(silver_questions.select("question_id"), "question_id", "left_anti").select(
        "question_id", "answers", "accepted", "first_answer_at"
    )


def unanswered_questions(silver_questions: DataFrame, silver_answers: DataFrame,
                         as_of: str = "2025-02-01T00:00:00Z") -> DataFrame:
    """Fetched questions with no ingested answer, their age in whole days and the site's count."""
    answered = silver_answers.select("question_id").distinct()
    open_q = silver_questions.join(answered, "question_id", "left_anti")
    age = F.floor(
        (F.unix_seconds(as_of_timestamp(as_of)) - F.unix_seconds(F.col("creation_date"))) / 86400
    ).cast("int")
    return open_q.select(
        "question_id", "date", "answer_count", "view_count", age.alias("age_days"),
        F.col("closed_date").isNotNull().alias("closed"),
    )


def accepted_flag_mismatch(silver_questions: DataFrame, silver_answers: DataFrame) -> DataFrame:
    """Disagreements between a question's accepted_answer_id and its answers' is_accepted flags."""
    accepted_ref = silver_questions.where(F.col("accepted_answer_id").isNotNull()).select(
        "question_id", "accepted_answer_id"
    )
    named = accepted_ref.join(
        silver_answers.select(
            F.col("answer_id").alias("accepted_answer_id"),
            F.col("question_id").alias("answer_question_id"),
            F.col("is_accepted"),
            F.lit(True).alias("found"),
        ),
        "accepted_answer_id",
        "left",
    )
    kind = (
        F.when(F.col("found").isNull(), F.lit("accepted_missing"))
        .when(
            (F.col("answer_question_id") == F.col("question_id"))
            & ~F.coalesce(F.col("is_accepted"), F.lit(False)),
            F.lit("accepted_not_flagged"),
        )
    )
    from_questions = named.select(
        "question_id", F.col("accepted_answer_id").alias("answer_id"), kind.alias("kind")
    ).where(F.col("kind").isNotNull())
    flagged = silver_answers.where(F.col("is_accepted")).select("question_id", "answer_id")
    from_answers = (
        flagged.join(silver_questions.select("question_id", "accepted_answer_id"), "question_id")
        .where(F.col("accepted_answer_id").isNull() | (F.col("accepted_answer_id") != F.col("answer_id")))
        .select("question_id", "answer_id", F.lit("flagged_not_accepted").alias("kind"))
    )
    return from_questions.unionByName(from_answers)


def multiple_accepted_answers(silver_answers: DataFrame) -> DataFrame:
    """Questions with two or more answers flagged accepted, with those answer ids ascending."""
    flagged = silver_answers.where(F.col("is_accepted"))
    grouped = flagged.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.array_sort(F.collect_list("answer_id")).alias("answer_ids"),
    )
    return grouped.where(F.col("accepted") >= 2)


def answer_count_gap(silver_questions: DataFrame, silver_answers: DataFrame) -> DataFrame:
    """Site answer_count against ingested answers per fetched question."""
    per_q = silver_answers.groupBy("question_id").agg(F.count(F.lit(1)).alias("ingested"))
    known = silver_questions.where(F.col("answer_count").isNotNull()).select("question_id", "answer_count")
    joined = known.join(per_q, "question_id", "left").fillna(0, subset=["ingested"])
    return joined.select(
        "question_id", "answer_count", "ingested", (F.col("answer_count") - F.col("ingested")).alias("gap")
    )


def time_to_first_answer(silver_questions: DataFrame, silver_answers: DataFrame) -> DataFrame:
    """Seconds from asking to the earliest ingested answer (ties to the smaller answer_id)."""
    first = (
        silver_answers.where(F.col("creation_date").isNotNull())
        .groupBy("question_id")
        .agg(F.min(F.struct("creation_date", "answer_id")).alias("first"))
    )
    joined = silver_questions.select("question_id", F.col("creation_date").alias("asked")).join(first, "question_id")
    return joined.select(
        "question_id",
        F.col("first.answer_id").alias("first_answer_id"),
        (F.unix_seconds(F.col("first.creation_date")) - F.unix_seconds(F.col("asked"))).alias("seconds"),
    )


def time_to_accepted_answer(silver_questions: DataFrame, silver_answers: DataFrame) -> DataFrame:
    """Seconds from asking to the accepted answer, and its rank by creation among the answers.

    Answers are counted per (question, creation time) first; a skew-safe running sum over those
    counts gives, for each creation time, how many answers of the question came strictly
    earlier. The accepted answer then joins one row, so the hot question's answers are never
    gathered in one task.
    """
    from qalake.operators.sequence import sequenced

    accepted = silver_questions.where(F.col("accepted_answer_id").isNotNull()).select(
        "question_id", "accepted_answer_id", F.col("creation_date").alias("asked")
    )
    matched = accepted.join(
        silver_answers.select(
            "question_id", F.col("answer_id").alias("accepted_answer_id"),
            F.col("creation_date").alias("accepted_at"),
        ),
        ["question_id", "accepted_answer_id"],
    )
    per_time = (
        silver_answers.where(F.col("creation_date").isNotNull())
        .groupBy("question_id", "creation_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    earlier = sequenced(
        per_time, ["question_id"], [F.col("creation_date").asc()], running={"earlier": ("sum", "n", False)}
    ).select("question_id", F.col("creation_date").alias("accepted_at"), "earlier")
    ranked = matched.join(earlier, ["question_id", "accepted_at"], "left")
    return ranked.select(
        "question_id", "accepted_answer_id",
        (F.unix_seconds(F.col("accepted_at")) - F.unix_seconds(F.col("asked"))).alias("seconds"),
        (F.coalesce(F.col("earlier"), F.lit(0)) + 1).cast("int").alias("answer_rank"),
    )


def question_funnel_by_month(silver_questions: DataFrame, silver_answers: DataFrame) -> DataFrame:
    """Per month of asking: asked, answered in ingested data, with accepted answer, closed."""
    answered = silver_answers.select("question_id").distinct().withColumn("has_answer", F.lit(True))
    q = silver_questions.select(
        "question_id", month_start("date").alias("month"), "accepted_answer_id", "closed_date"
    ).join(answered, "question_id", "left")
    return q.groupBy("month").agg(
        F.count(F.lit(1)).alias("asked"),
        F.count_if(F.col("has_answer").isNotNull()).alias("with_answer"),
        F.count_if(F.col("accepted_answer_id").isNotNull()).alias("with_accepted"),
        F.count_if(F.col("closed_date").isNotNull()).alias("closed"),
    )

