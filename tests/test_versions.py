"""Tables that change in one step: writes stopped anywhere, streams that go on, and compaction."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from qalake.operators.quality import DataQualityError
from qalake.plans import incremental, silver
from qalake.schemas import ANSWER_SNAPSHOTS
from qalake.session import stored_bytes
from qalake.sources.versions import VersionedTable
from qalake.streaming import maintain

DAY = 86_400


class Stop(Exception):
    """Stands for a killed process."""


def _stop_at(monkeypatch, number: int) -> None:
    """Let the process stop right before its nth Parquet write from now on."""
    write, left = DataFrameWriter.parquet, [number]

    def parquet(self, *args, **options):
        left[0] -= 1
        if left[0] < 0:
            raise Stop
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


def _answers(spark, snapshot: str, rows: list[tuple]):
    """Answers as (id, question, day of creation, day of activity, accepted)."""
    return spark.createDataFrame([(a, q, c * DAY, t * DAY, 1, ok, None, f"answers_{snapshot}.json") for a, q, c, t, ok in rows],
                                 ANSWER_SNAPSHOTS)


EARLY = [(1, 10, 5, 5, False), (2, 10, 6, 6, False), (3, 11, 7, 7, True)]
#: Answer 1 moves to another day, answer 2 comes as an older version, answer 4 is new.
LATE = [(1, 10, 7, 8, True), (2, 99, 6, 1, True), (4, 12, 9, 9, False)]


def _sorted(frame):
    return sorted(frame.collect(), key=str)


def test_a_merge_stopped_before_any_write_leaves_the_former_table(spark, monkeypatch):
    early, late = _answers(spark, "2024-01-01T00-00-00", EARLY), _answers(spark, "2024-02-01T00-00-00", LATE)
    expected = _sorted(silver.silver_answers(early.union(late)))
    initial = silver.silver_answers(early)
    for number in range(10):
        table = VersionedTable(spark, tempfile.mkdtemp(prefix="qalake-stop-"), initial.schema)
        table.replace(initial)
        before = _sorted(table.read())
        with monkeypatch.context() as patch:
            _stop_at(patch, number)
            try:
                incremental.merge_silver_answers(table, late)
            except Stop:
                assert _sorted(table.read()) == before
            else:
                break
        for _ in range(2):
            incremental.merge_silver_answers(table, late)
            assert _sorted(table.read()) == expected
    assert number == 2  # the rows and the version


def test_streams_stopped_before_any_write_end_in_the_full_rebuild(spark, monkeypatch):
    arrivals = [_answers(spark, "2024-01-01T00-00-00", EARLY), _answers(spark, "2024-02-01T00-00-00", LATE)]
    latest = silver.silver_answers(arrivals[0].union(arrivals[1]))
    per_question = latest.groupBy("question_id").agg(F.count("*").alias("n"), F.count_if("is_accepted").alias("yes"))
    for number in range(12):
        root = tempfile.mkdtemp(prefix="qalake-stop-")
        table = maintain.silver_table(spark, f"{root}/silver", "answers", ANSWER_SNAPSHOTS)
        mart = maintain.question_mart(spark, f"{root}/mart")
        merge = maintain.merge_batches("answers", table, f"{root}/deltas")
        upsert = maintain._upsert_by_bucket(mart, lambda totals: totals, bucket_bytes=1_000)

        def totals(arrived: int):
            """What the running aggregate hands on after a batch: the new totals of changed questions."""
            deltas = spark.read.schema(maintain.DELTA_SCHEMA).parquet(f"{root}/deltas")
            changed = deltas.where(F.col("batch") == arrived).select("question_id").distinct()
            return deltas.where(F.col("batch") <= arrived).join(changed, "question_id").groupBy("question_id").agg(
                F.sum("d_answers").alias("total_answers"), F.sum("d_accepted").alias("accepted_answers"),
                F.lit(0.0).alias("accepted_answer_rate"))

        merge(arrivals[0], 0)
        upsert(totals(0), 0)
        stopped = False
        with monkeypatch.context() as patch:
            _stop_at(patch, number)
            try:
                merge(arrivals[1], 1)
                upsert(totals(1), 1)
            except Stop:
                stopped = True
        merge(arrivals[1], 1)
        upsert(totals(1), 1)
        assert _sorted(table.read().select(latest.columns)) == _sorted(latest)
        found = mart.read().where("total_answers > 0").select("question_id", "total_answers", "accepted_answers")
        assert _sorted(found) == _sorted(per_question)
        if not stopped:
            break
    assert number == 5  # deltas, silver rows and version, mart rows and version


def test_a_small_batch_rewrites_few_of_many_buckets(spark):
    mart = maintain.question_mart(spark, tempfile.mkdtemp(prefix="qalake-mart-"))
    upsert = maintain._upsert_by_bucket(mart, lambda totals: totals, bucket_bytes=4_000)

    def totals(first: int, last: int, answers: int):
        return spark.range(first, last).select(F.col("id").alias("question_id"), F.lit(answers).cast("long").alias("total_answers"),
                                               F.lit(1).cast("long").alias("accepted_answers"), F.lit(0.5).alias("accepted_answer_rate"))

    for batch in range(3):
        upsert(totals(batch * 10_000, batch * 10_000 + 10_000, 1), batch)
    many = len(mart.partitions())
    before = mart._current()
    upsert(totals(5, 7, 2), 3)
    after = mart._current()
    if len(after) == many:
        assert sum(before[name] != after[name] for name in before) <= 2
    assert many >= 16 and mart.read().count() == 30_000
    assert mart.read().agg(F.sum("total_answers")).first()[0] == 30_002


def test_rows_that_fail_their_check_or_belong_elsewhere_change_nothing(spark):
    schema = "id long, date date"
    days = [date(2024, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame(list(enumerate(days)), schema)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="qalake-check-"), rows.schema)
    assert table.read().count() == 0
    table.replace(rows)

    def refuse(_):
        raise DataQualityError("unique", "id", 1, "made up")

    with pytest.raises(DataQualityError):
        table.replace(rows.limit(1), check=refuse)
    with pytest.raises(ValueError, match="other partitions"):
        table.replace(rows, days[:1])
    assert _sorted(table.read()) == _sorted(rows)
    table.replace(rows.limit(0), days[:2])
    assert table.partitions() == ["date=2024-01-03"]


def test_compaction_cuts_a_hot_date_into_bounded_files_and_packs_small_ones(spark):
    rows = spark.range(0, 60_000, numPartitions=12).select(
        F.sha2(F.col("id").cast("string"), 256).alias("text"),
        F.expr("date_add(DATE'2024-01-01', CAST(IF(id % 3 > 0, 0, id % 20) AS INT))").alias("date"))
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="qalake-compact-"), rows.schema)
    # Twelve files for every date.
    table._commit(None, lambda folder: rows.write.partitionBy("date").parquet(folder), None)
    before, bound = _sorted(table.read()), 500_000
    table.compact(bound)
    files = {name: stored_bytes(spark, folder) for name, folder in zip(table.partitions(), table._folders(table._current()), strict=True)}
    hot = files.pop("date=2024-01-01")
    assert hot[0] >= 4 and hot[1] / hot[0] < 1.2 * bound
    assert {number for number, _ in files.values()} == {1}
    assert _sorted(table.read()) == before
    written = table._current()
    table.compact(bound)
    assert table._current() == written
