"""Restartable refresh and key-wise merges: restarts, replays and partition moves."""

from __future__ import annotations

import tempfile
from datetime import date

from pyspark.sql import functions as F

from qalake import jobs
from qalake.plans import incremental, silver
from qalake.schemas import ANSWER_SNAPSHOTS, SILVER_ANSWER_COLUMNS
from qalake.session import is_complete, latest_version
from qalake.sources.versions import VersionedTable
from qalake.streaming import maintain


def test_restart_takes_in_late_snapshots_and_ignores_uncommitted_state(spark, sf001):
    layers = jobs.Layers(spark, sf001)
    root = tempfile.mkdtemp(prefix="qalake-resume-")
    names = sorted(r["snapshot"] for r in layers.bronze_questions.select("snapshot").distinct().collect())
    late = names[len(names) // 2]
    first = layers.bronze_questions.where(F.col("snapshot") != late)
    manifest = layers.snapshot_files.where(F.col("snapshot") != late)

    def merge(rows, files, stop=None):
        return incremental.merge_pending_snapshots(
            spark, "questions", rows, files, root, per_batch=len(names) // 3, stop_after=stop)

    assert merge(first, manifest, stop=1) is None
    # A folder as a crash between writing a state and committing it would leave it.
    first.limit(5).write.parquet(f"{root}/state/questions-uncommitted")
    merge(first, manifest)
    state = merge(layers.bronze_questions, layers.snapshot_files)  # the late snapshot has landed
    assert merge(layers.bronze_questions, layers.snapshot_files) == state
    merged = silver.silver_questions(spark.read.schema(layers.bronze_questions.schema).parquet(state))
    assert sorted(merged.collect(), key=str) == sorted(
        silver.silver_questions(layers.bronze_questions).collect(), key=str)


def test_uncommitted_deltas_and_mart_versions_are_written_again(spark):
    root = tempfile.mkdtemp(prefix="qalake-stream-")
    day = date(2024, 1, 1)

    def batch(answers):
        return spark.createDataFrame([(day, answers)], "date date, total_answers long")

    upsert = maintain._upsert_daily(f"{root}/mart", lambda changed: changed)
    upsert(batch(1), 0)
    # What a crashed write leaves: a folder with a part of the rows and no success marker.
    batch(99).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/mart/version=1")
    assert not is_complete(spark, f"{root}/mart/version=1")
    assert spark.read.parquet(latest_version(spark, f"{root}/mart")).collect() == [(day, 1)]
    for _ in range(2):  # the replay, and one more
        upsert(batch(2), 1)
        assert spark.read.parquet(latest_version(spark, f"{root}/mart")).collect() == [(day, 2)]


def _answer(aid, qid, created, active, snap, accepted=False):
    return (aid, qid, created, active, 1, accepted, None, snap)


def test_merge_moves_rows_between_dates_and_ignores_stale_rows(spark):
    day = 86400
    early = [_answer(1, 10, 5 * day, 5 * day, "answers_2024-01-01T00-00-00.json"),
             _answer(2, 10, 6 * day, 6 * day, "answers_2024-01-01T00-00-00.json")]
    later = [
        # A newer version of answer 1 created on another day: its row must move.
        _answer(1, 10, 7 * day, 8 * day, "answers_2024-02-01T00-00-00.json", True),
        # A stale re-read of answer 2: must not replace the stored version.
        _answer(2, 99, 6 * day, 1 * day, "answers_2024-02-01T00-00-00.json"),
        _answer(3, 11, 5 * day, 5 * day, "answers_2024-02-01T00-00-00.json"),
    ]
    root = tempfile.mkdtemp(prefix="qalake-merge-")
    initial = silver.silver_answers(spark.createDataFrame(early, ANSWER_SNAPSHOTS))
    table = VersionedTable(spark, f"{root}/silver/answers", initial.schema)
    table.replace(initial)
    batch = spark.createDataFrame(later, ANSWER_SNAPSHOTS)
    for _ in range(2):  # merging the same snapshot twice changes nothing
        incremental.merge_silver_answers(table, batch)
        got = sorted((r["answer_id"], r["question_id"], str(r["date"]), r["is_accepted"])
                     for r in table.read().collect())
        assert got == [(1, 10, "1970-01-08", True), (2, 10, "1970-01-07", False), (3, 11, "1970-01-06", False)]
    everything = spark.createDataFrame(early + later, ANSWER_SNAPSHOTS)
    assert sorted(table.read().select(*SILVER_ANSWER_COLUMNS).collect()) == sorted(
        silver.silver_answers(everything).collect())
    assert table.read().where(F.col("date") == F.lit("1970-01-06").cast("date")).count() == 1
