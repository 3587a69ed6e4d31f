"""Tag queries over silver questions: the question-by-tag bridge, counts, co-occurrence,
acceptance by tag, normalised tags, duplicate closure and view quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.functions.rates import rate_half_up
from qalake.functions.text import normalize_tag
from qalake.functions.time import epoch_to_date, month_start, snapshot_time
from qalake.plans.ranking import tag_answer_pool
from qalake.session import written


def question_tag_bridge(silver_questions: DataFrame) -> DataFrame:
    """One row per tags element: question_id, 0-based position, tag (unchanged), date."""
    return silver_questions.select(
        "question_id", F.posexplode("tags").alias("position", "tag"), "date"
    ).select("question_id", F.col("position").cast("int").alias("position"), "tag", "date")


def distinct_tags(silver_questions: DataFrame, *cols: str) -> DataFrame:
    """One row per question and distinct non-null tag, with the requested question columns."""
    tags = F.array_distinct(F.filter(F.col("tags"), lambda t: t.isNotNull()))
    return silver_questions.select("question_id", *cols, F.explode(tags).alias("tag"))


def tag_daily_counts(silver_questions: DataFrame) -> DataFrame:
    """Questions per (date, tag); a tag repeated in one array counts once."""
    return (
        distinct_tags(silver_questions, "date")
        .groupBy("date", "tag")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def tag_cooccurrence(silver_questions: DataFrame) -> DataFrame:
    """Questions per unordered pair of distinct tags (tag_a < tag_b)."""
    tags = F.array_sort(F.array_distinct(F.filter(F.col("tags"), lambda t: t.isNotNull())))
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    exploded = silver_questions.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    return exploded.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions"))


def tag_acceptance_rates(silver_questions: DataFrame, acceptance: DataFrame) -> DataFrame:
    """Answers, accepted answers, rounded rate and contributing questions for every tag."""
    pooled = tag_answer_pool(silver_questions, acceptance)
    return pooled.select(
        "tag", "questions", "total_answers", "accepted_answers",
        rate_half_up("accepted_answers", "total_answers").alias("accepted_answer_rate"),
    )


def normalized_tag_counts(silver_questions: DataFrame) -> DataFrame:
    """Questions and raw spellings per normalised tag (trimmed, lower case, NFC).

    Normalisation runs once per distinct raw spelling (the vocabulary), then joins back.
    """
    raw = silver_questions.select("question_id", F.explode("tags").alias("raw")).where(F.col("raw").isNotNull())
    raw, _ = written(raw, "raw_tags")
    vocabulary = raw.select("raw").distinct().withColumn("tag", normalize_tag(F.col("raw")))
    mapped = raw.join(vocabulary.where(F.col("tag").isNotNull()), "raw")
    return mapped.groupBy("tag").agg(
        F.countDistinct("question_id").alias("questions"),
        F.countDistinct("raw").alias("variants"),
    )


def duplicate_closure_by_tag(silver_questions: DataFrame) -> DataFrame:
    """Per tag: questions, those closed as 'Duplicate', and their share."""
    per_tag = distinct_tags(silver_questions, "closed_reason").groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("closed_reason") == "Duplicate").alias("duplicates"),
    )
    return per_tag.withColumn("share", F.col("duplicates") / F.col("questions"))


def view_count_quantiles_by_tag(silver_questions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of view_count per distinct tag.

    percentile_approx keeps a bounded summary per tag (rank error about n / accuracy) and merges
    summaries across tasks, so no tag's values are gathered in one place.
    """
    viewed = distinct_tags(silver_questions.where(F.col("view_count").isNotNull()), "view_count")
    q = viewed.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.percentile_approx("view_count", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "tag", "questions", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90")
    )


def heavy_hitter_tags_approx(silver_questions: DataFrame, share: float = 0.01,
                             capacity: int = 2000) -> DataFrame:
    """Tags above `share` of all tag entries, with Misra-Gries estimates, in one bounded pass."""
    from qalake.operators.sketches import heavy_hitters

    entries = silver_questions.select(F.explode("tags").alias("tag"))
    return heavy_hitters(entries, "tag", share, capacity)


def tag_graph_components(silver_questions: DataFrame) -> DataFrame:
    """Connected clusters of tags linked by co-occurring on a question; lone tags stand alone."""
    from qalake.operators.graph import connected_components

    pairs = tag_cooccurrence(silver_questions).select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    labels = connected_components(pairs)
    nodes = distinct_tags(silver_questions).select("tag").distinct()
    labelled = nodes.join(labels.withColumnRenamed("node", "tag"), "tag", "left").select(
        "tag", F.coalesce(F.col("component"), F.col("tag")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("tag", "component", "size")


def tag_weekly_trend(silver_questions: DataFrame) -> DataFrame:
    """Questions per tag per week (weeks start on Monday) and the change from the tag's previous
    week with questions. Counts are aggregated before the per-tag window, so a tag's window holds
    one row per week, not its questions."""
    from pyspark.sql import Window

    weekly = distinct_tags(silver_questions, "date").groupBy(
        "tag", F.date_trunc("week", F.col("date")).cast("date").alias("week")
    ).agg(F.count(F.lit(1)).alias("questions"))
    previous = F.lag("questions").over(Window.partitionBy("tag").orderBy("week"))
    return weekly.select(
        "tag", "week", "questions", previous.alias("previous_questions"),
        (F.col("questions") - F.coalesce(previous, F.lit(0))).alias("change"),
    )


def tag_view_trend(bronze_questions: DataFrame, silver_questions: DataFrame) -> DataFrame:
    """Views gained per tag and month of capture.

    Gains between captures add up to the rise of the greatest count seen, so each question is first
    reduced to its greatest count per month; a later month gains only what exceeds all months before.
    """
    monthly = (
        bronze_questions.where(F.col("question_id").isNotNull() & F.col("view_count").isNotNull())
        .groupBy("question_id", month_start(epoch_to_date(F.unix_seconds(snapshot_time("snapshot")))).alias("month"))
        .agg(F.max("view_count").alias("views"))
    )
    earlier = Window.partitionBy("question_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    gains = monthly.select(
        "question_id", "month",
        (F.col("views") - F.greatest(F.lit(0), F.max("views").over(earlier))).alias("gain"),
    ).where(F.col("gain") > 0)
    return gains.join(distinct_tags(silver_questions), "question_id").groupBy("month", "tag").agg(
        F.sum("gain").alias("views_gained"), F.count(F.lit(1)).alias("questions")
    )
