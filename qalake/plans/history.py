"""Snapshot history: version ranks, stale re-reads, slowly changing history, change capture,
capture lag, lateness per snapshot, snapshot inventory and bronze column profiles.

Per-question ordering uses the skew-safe sequencing operator: one question is re-fetched in
about a third of all snapshots, which a plain per-key window would give to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake.functions.time import epoch_to_timestamp, snapshot_time
from qalake.operators.dedup import version_order
from qalake.operators.sequence import sequenced
from qalake.plans.silver import QUESTION_TIE_BREAK
from qalake.schemas import ANSWER_OWNER_FIELDS, QUESTION_OWNER_FIELDS

TRACKED_FIELDS = ["title", "tags", "view_count", "answer_count", "score", "is_answered",
                  "accepted_answer_id", "closed_date"]
CHANGE_FIELDS = ["title", "view_count", "answer_count", "score", "is_answered", "accepted_answer_id",
                 "closed_date", "last_activity_date"]


def question_version_rank(bronze_questions: DataFrame) -> DataFrame:
    """Every keyed bronze row numbered in the silver version order; rank 1 is what silver keeps."""
    keyed = bronze_questions.where(F.col("question_id").isNotNull())
    order = version_order(tie_break=QUESTION_TIE_BREAK)
    ranked = sequenced(keyed, ["question_id"], order, seq_col="version_rank")
    return ranked.select(
        "question_id", "version_rank", "snapshot",
        epoch_to_timestamp("last_activity_date").alias("last_activity_date"),
        epoch_to_timestamp("creation_date").alias("creation_date"),
        "view_count",
        (F.col("version_rank") == 1).alias("is_latest"),
    )


def stale_versions(bronze_questions: DataFrame) -> DataFrame:
    """(question, snapshot) pairs carrying an older activity time than an earlier snapshot had."""
    per_snapshot = (
        bronze_questions.where(F.col("question_id").isNotNull() & F.col("last_activity_date").isNotNull())
        .groupBy("question_id", "snapshot")
        .agg(F.min("last_activity_date").alias("lowest"), F.max("last_activity_date").alias("highest"))
    )
    seen = sequenced(
        per_snapshot, ["question_id"], [F.col("snapshot").asc()],
        running={"newer": ("max", "highest", False)},
    )
    stale = seen.where(F.col("newer") > F.col("lowest"))
    return stale.select(
        "question_id", "snapshot",
        epoch_to_timestamp("lowest").alias("last_activity_date"),
        epoch_to_timestamp("newer").alias("newer_activity"),
    )


ROW_ORDER_FIELDS = ["snapshot", "last_activity_date", "creation_date", "view_count", "score", "answer_count",
                    "title", "is_answered", "accepted_answer_id", "closed_date", "tags"]


def _row_order(descending: bool = False) -> list[Column]:
    """Snapshot order, with a content tie-break for two different rows in one snapshot."""
    if descending:
        return [F.col(c).desc_nulls_last() for c in ROW_ORDER_FIELDS]
    return [F.col(c).asc_nulls_first() for c in ROW_ORDER_FIELDS]


def question_scd2_history(bronze_questions: DataFrame) -> DataFrame:
    """One row per distinct consecutive version of each question with its validity interval."""
    keyed = bronze_questions.where(F.col("question_id").isNotNull()).select(
        "question_id", "snapshot", "last_activity_date", "creation_date", *TRACKED_FIELDS,
        F.struct(*TRACKED_FIELDS).alias("tracked"),
    ).dropDuplicates()
    with_prev = sequenced(keyed, ["question_id"], _row_order(), prev=["tracked"])
    starts = with_prev.where(
        F.col("prev_tracked").isNull() | ~F.col("tracked").eqNullSafe(F.col("prev_tracked"))
    ).select("question_id", snapshot_time("snapshot").alias("valid_from"), "snapshot", "last_activity_date",
             "creation_date", *TRACKED_FIELDS)
    # Number versions newest first; the previous row in that order is the next version.
    newest_first = sequenced(
        starts, ["question_id"], _row_order(descending=True), seq_col="from_newest", prev=["valid_from"],
    )
    totals = starts.groupBy("question_id").agg(F.count(F.lit(1)).alias("versions"))
    out = newest_first.join(totals, "question_id")
    return out.select(
        "question_id",
        (F.col("versions") - F.col("from_newest") + 1).cast("int").alias("version"),
        "valid_from",
        F.col("prev_valid_from").alias("valid_to"),
        F.col("prev_valid_from").isNull().alias("is_current"),
        "title", "tags", "view_count", "answer_count", "score", "accepted_answer_id", "closed_date",
    )


def question_change_log(bronze_questions: DataFrame) -> DataFrame:
    """Field-level changes between consecutive snapshots of each question (text values)."""
    keyed = bronze_questions.where(F.col("question_id").isNotNull()).dropDuplicates()
    with_prev = sequenced(
        keyed.select("question_id", "snapshot", "creation_date", "tags", *CHANGE_FIELDS),
        ["question_id"], _row_order(), prev=CHANGE_FIELDS,
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"prev_{f}").cast("string").alias("old_value"),
                F.col(f).cast("string").alias("new_value"),
                (
                    F.when(F.col("seq") == 1, F.col(f).isNotNull())
                    .otherwise(~F.col(f).eqNullSafe(F.col(f"prev_{f}")))
                ).alias("changed"),
            )
            for f in CHANGE_FIELDS
        ]
    )
    exploded = with_prev.select("question_id", "snapshot", F.inline(entries))
    return exploded.where("changed").select("question_id", "snapshot", "field", "old_value", "new_value")


def first_capture_lag(bronze_questions: DataFrame, bronze_answers: DataFrame) -> DataFrame:
    """Seconds from creation (earliest seen) to the first snapshot holding each key."""
    def lag_of(df: DataFrame, key: str, entity: str) -> DataFrame:
        firsts = (
            df.where(F.col(key).isNotNull() & F.col("creation_date").isNotNull())
            .groupBy(key)
            .agg(F.min("snapshot").alias("first_snapshot"), F.min("creation_date").alias("created"))
        )
        return firsts.select(
            F.lit(entity).alias("entity"), F.col(key).alias("id"), "first_snapshot",
            (F.unix_seconds(snapshot_time("first_snapshot")) - F.col("created")).alias("lag_seconds"),
        )

    return lag_of(bronze_questions, "question_id", "question").unionByName(
        lag_of(bronze_answers, "answer_id", "answer")
    )


def _bronze_rows(bronze_questions: DataFrame, bronze_answers: DataFrame, *cols: str) -> DataFrame:
    return bronze_questions.select(F.lit("questions").alias("entity"), *cols).unionByName(
        bronze_answers.select(F.lit("answers").alias("entity"), *cols)
    )


def late_rows_by_snapshot(bronze_questions: DataFrame, bronze_answers: DataFrame,
                          snapshot_files: DataFrame, bound_days: int = 7) -> DataFrame:
    """Per landed file: rows, rows older than taken_at minus the bound, and the largest lateness."""
    rows = _bronze_rows(bronze_questions, bronze_answers, "snapshot", "creation_date").where(
        F.col("creation_date").isNotNull()
    )
    files = snapshot_files.select("snapshot", "entity", F.unix_seconds("taken_at").alias("taken"))
    joined = files.join(rows, ["snapshot", "entity"], "left")
    return joined.groupBy("snapshot", "entity").agg(
        F.count("creation_date").alias("rows"),
        F.count_if(F.col("creation_date") < F.col("taken") - bound_days * 86400).alias("late"),
        F.max(F.col("taken") - F.col("creation_date")).alias("max_lateness_seconds"),
    )


def snapshot_inventory(bronze_questions: DataFrame, bronze_answers: DataFrame,
                       snapshot_files: DataFrame) -> DataFrame:
    """Per landed file: rows, rows without key, distinct keys and exact repeated rows.

    Whole rows are compared by grouping on every column (nulls equal), a partial aggregate,
    and the per-file figures are summed from those groups.
    """
    def per_file(df: DataFrame, key: str, entity: str) -> DataFrame:
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        return groups.groupBy("snapshot").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.countDistinct(key).alias("distinct_keys"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).withColumn("entity", F.lit(entity))

    stats = per_file(bronze_questions, "question_id", "questions").unionByName(
        per_file(bronze_answers, "answer_id", "answers")
    )
    joined = snapshot_files.select("snapshot", "entity", "taken_at").join(stats, ["snapshot", "entity"], "left")
    return joined.select(
        "snapshot", "entity", "taken_at",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("repeated_rows"),
    )


def bronze_column_profile(bronze_questions: DataFrame, bronze_answers: DataFrame) -> DataFrame:
    """Null and distinct counts of every bronze column and owner field of both tables.

    Columns are unpivoted to (position, value) with values as canonical JSON text, then counted with two
    partial aggregates: exact, and never one task per column. A text of more than 16 bytes is counted by its
    digest, so tasks that hold very many different values don't hold long ones.
    """
    def profile(df: DataFrame, table: str, owner_fields: list[str]) -> DataFrame:
        names = [c for c in df.columns] + [f"owner.{f}" for f in owner_fields]

        def as_text(name: str) -> Column:
            c = F.col(name)
            dtype = df.select(c).schema.fields[0].dataType.simpleString()
            if dtype.startswith(("array", "struct")):
                return F.to_json(c)
            return c.cast("string")

        def short(text: Column) -> Column:
            digest = F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
            return F.when(F.octet_length(text) > 16, digest).otherwise(text.cast("binary"))

        cells = F.array(*[F.struct(F.lit(i).alias("position"), short(as_text(n)).alias("value")) for i, n in enumerate(names)])
        unpivoted = df.select(F.inline(cells))
        # One row per column that counts nothing, so that an empty table has its columns too.
        every = df.sparkSession.createDataFrame([(i, None, 0) for i in range(len(names))], "position int, value binary, n long")
        values = unpivoted.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")).unionByName(every)
        return values.groupBy("position").agg(
            F.sum("n").cast("long").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
            F.count("value").alias("distinct_count"),
        ).select(F.lit(table).alias("table_name"), F.get(F.array(*map(F.lit, names)), "position").alias("column_name"), "total_rows", "null_count", "distinct_count")

    return profile(bronze_questions, "question_snapshots", QUESTION_OWNER_FIELDS).unionByName(
        profile(bronze_answers, "answer_snapshots", ANSWER_OWNER_FIELDS)
    )
