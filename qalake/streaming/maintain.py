"""Streaming maintenance of silver tables and marts.

Stage one reads landed snapshot rows as a file stream. For every micro-batch, `foreachBatch`
finds the versions that win over the stored silver rows (late and stale rows are judged by the
silver version order and never dropped for lateness), records their effect on the marts as
signed delta rows (+1 for a new winning version, -1 for the version it replaces) under the
micro-batch id, and then switches the touched date partitions of the silver table in one step. A
replayed micro-batch keeps the deltas its first attempt recorded and only re-applies the merge,
which is idempotent.

Stage two is a streaming aggregation over the delta files. Its state, kept in the checkpoint,
holds each mart row's running totals; every micro-batch upserts the changed mart rows. Both
stages resume from their checkpoints after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.functions.rates import ratio, ratio_or_zero
from qalake.operators.dedup import latest_per_key, version_order
from qalake.operators.quality import DataQualityError
from qalake.plans import incremental, silver
from qalake.session import is_complete, latest_version
from qalake.sources.versions import VersionedTable

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("d_questions", T.LongType()),
        T.StructField("d_answers", T.LongType()),
        T.StructField("d_accepted", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)

KEYS = {"questions": "question_id", "answers": "answer_id"}
GATES = {"questions": silver.QUESTION_GATE, "answers": silver.ANSWER_GATE}
CARRY = {"questions": (), "answers": ("is_accepted", "question_id")}


def typed_latest(entity: str, bronze: DataFrame) -> DataFrame:
    """Latest version per key among bronze rows, typed as silver, with its snapshot name."""
    key = KEYS[entity]
    tie_break = silver.QUESTION_TIE_BREAK if entity == "questions" else silver.ANSWER_TIE_BREAK
    latest = latest_per_key(bronze.where(F.col(key).isNotNull()), [key], version_order(tie_break=tie_break))
    return (silver.type_question if entity == "questions" else silver.type_answer)(latest, "snapshot")


def silver_table(spark: SparkSession, path: str, entity: str, bronze_schema: T.StructType) -> VersionedTable:
    """The silver table at `path`, partitioned by date, which also keeps each row's snapshot name."""
    return VersionedTable(spark, path, typed_latest(entity, spark.createDataFrame([], bronze_schema)).schema)


def _deltas(entity: str, winners: DataFrame) -> DataFrame:
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    if entity == "questions":
        new = winners.select(F.lit(None).cast("long").alias("question_id"), "date", one.alias("d_questions"),
                             zero.alias("d_answers"), zero.alias("d_accepted"))
        old = winners.where("old_exists").select(
            F.lit(None).cast("long").alias("question_id"), F.col("old_date").alias("date"),
            (-one).alias("d_questions"), zero.alias("d_answers"), zero.alias("d_accepted"))
    else:
        accepted = F.coalesce(F.col("is_accepted"), F.lit(False)).cast("long")
        old_accepted = F.coalesce(F.col("old_is_accepted"), F.lit(False)).cast("long")
        new = winners.select("question_id", "date", zero.alias("d_questions"), one.alias("d_answers"),
                             accepted.alias("d_accepted"))
        old = winners.where("old_exists").select(
            F.col("old_question_id").alias("question_id"), F.col("old_date").alias("date"),
            zero.alias("d_questions"), (-one).alias("d_answers"), (-old_accepted).alias("d_accepted"))
    return new.unionByName(old)


def merge_batches(entity: str, table: VersionedTable, deltas_dir: str | None = None, failures: list | None = None):
    """The stage-one foreachBatch function for `entity` ('questions' or 'answers'). A failed
    gate stops the stream; the error is also appended to `failures` for the caller."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        winners = incremental.winning_versions(table, KEYS[entity], typed_latest(entity, batch), CARRY[entity], tie="snapshot")
        if deltas_dir is not None:
            target = f"{deltas_dir}/entity={entity}/batch={batch_id}"
            if not is_complete(batch.sparkSession, target):
                _deltas(entity, winners).write.mode("overwrite").parquet(target)
        try:
            incremental.apply_winners(table, KEYS[entity], winners, GATES[entity])
        except DataQualityError as err:
            if failures is not None:
                failures.append(err)
            raise

    return merge


def run_silver_stream(spark: SparkSession, entity: str, source_dir: str, bronze_schema: T.StructType,
                      table: VersionedTable, checkpoint: str, deltas_dir: str | None = None,
                      bytes_per_batch: int = 64 << 30) -> None:
    """Process every landed file under `source_dir` not yet in the checkpoint, then stop."""
    stream = (
        spark.readStream.schema(bronze_schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )
    failures: list = []
    query = (
        stream.writeStream.foreachBatch(merge_batches(entity, table, deltas_dir, failures))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception:
        if failures:
            raise failures[0] from None
        raise


def _upsert_daily(path: str, finish):
    """foreachBatch of stage two for the daily mart (one row per day): replace changed days.

    Every micro-batch writes the whole small mart as a version of its own, from the last version before
    it, so a crash leaves the earlier version in force and a replay starts from the same rows.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = changed = finish(batch)
        previous = latest_version(spark, path, before=batch_id)
        if previous is not None:
            kept = spark.read.parquet(previous).alias("p").join(
                changed.select("date").alias("c"), F.col("p.date").eqNullSafe(F.col("c.date")), "left_anti")
            merged = kept.unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{path}/version={batch_id}")

    return upsert


MART_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("total_answers", T.LongType()),
        T.StructField("accepted_answers", T.LongType()),
        T.StructField("accepted_answer_rate", T.DoubleType()),
        T.StructField("bucket", T.LongType()),
    ]
)


def question_mart(spark: SparkSession, path: str) -> VersionedTable:
    """The per-question mart at `path`, partitioned by a hash bucket of question_id.

    The number of buckets is a power of two, n, and they are numbered from n to 2 n - 1. So the numbers
    in use tell how many there are.
    """
    return VersionedTable(spark, path, MART_SCHEMA, "bucket")


def _bucket(number: int):
    return F.pmod(F.xxhash64("question_id"), F.lit(number)) + number


def _upsert_by_bucket(mart: VersionedTable, finish, bucket_bytes: int):
    """foreachBatch of stage two for the per-question mart: only the buckets with changed questions are
    rewritten, in one step. Once buckets hold more than `bucket_bytes` on average, their number doubles as often
    as needed, in the same write; so it grows with the mart, and a small batch rewrites a small part of it."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = finish(batch).checkpoint(eager=True)
        if changed.isEmpty():
            return
        held = [int(name.removeprefix("bucket=")) for name in mart.partitions()]
        before = number = 1 << (max(held).bit_length() - 1) if held else 1
        while mart.size() > number * bucket_bytes:
            number *= 2
        changed = changed.withColumn("bucket", _bucket(number))
        touched = None
        if number == before:
            touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        stored = (mart.read() if touched is None else mart.read_partitions(touched)).withColumn("bucket", _bucket(number))
        kept = stored.alias("s").join(changed.select("question_id").alias("c"),
                                      F.col("s.question_id").eqNullSafe(F.col("c.question_id")), "left_anti")
        mart.replace(kept.unionByName(changed), touched)

    return upsert


def run_mart_stream(spark: SparkSession, deltas_dir: str, mart: str, target: str, checkpoint: str,
                    bucket_bytes: int = 64 << 20) -> None:
    """Stage two: running totals from the delta files into the mart 'question' or 'daily' in the folder
    `target`."""
    deltas = spark.readStream.schema(DELTA_SCHEMA).parquet(deltas_dir)
    if mart == "question":
        grouped = deltas.where(F.col("entity") == "answers").groupBy("question_id").agg(
            F.sum("d_answers").alias("total_answers"), F.sum("d_accepted").alias("accepted_answers")
        )

        def finish(batch: DataFrame) -> DataFrame:
            return batch.select(
                "question_id", F.col("total_answers").cast("long"), F.col("accepted_answers").cast("long"),
                ratio("accepted_answers", "total_answers").alias("accepted_answer_rate"),
            )

        sink = _upsert_by_bucket(question_mart(spark, target), finish, bucket_bytes)
    else:
        grouped = deltas.groupBy("date").agg(
            F.sum("d_answers").alias("total_answers"), F.sum("d_accepted").alias("accepted_answers"),
            F.sum("d_questions").alias("total_questions"),
        )

        def finish(batch: DataFrame) -> DataFrame:
            return batch.select(
                "date", F.col("total_answers").cast("long"), F.col("accepted_answers").cast("long"),
                F.col("total_questions").cast("long"),
                ratio_or_zero("accepted_answers", "total_answers").alias("accepted_answer_rate_daily"),
            )

        sink = _upsert_daily(target, finish)
    query = (
        grouped.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_mart(spark: SparkSession, target: str, mart: str) -> DataFrame:
    """The maintained mart without rows whose totals fell to zero."""
    if mart == "question":
        return question_mart(spark, target).read().where(F.col("total_answers") > 0).drop("bucket")
    df = spark.read.parquet(latest_version(spark, target))
    return df.where((F.col("total_answers") > 0) | (F.col("total_questions") > 0))


def land_in_snapshot_order(bronze: DataFrame, source_dir: str) -> None:
    """Write bronze rows as Parquet files, each a contiguous range of snapshot names, the way an
    extractor lands them over time. The number of files follows the size of the rows."""
    bronze.repartitionByRange("snapshot").sortWithinPartitions("snapshot").write.mode("append").parquet(source_dir)
