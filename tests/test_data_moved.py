"""How often jobs compute, shuffle and write the same rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from qalake import jobs
from qalake.operators.dedup import latest_per_key
from qalake.plans import changes, history, incremental, refresh
from qalake.sources.sinks import read_parquet
from qalake.streaming import maintain


def _plan(frame) -> str:
    return frame._jdf.queryExecution().toString()


class Stop(Exception):
    pass


def test_a_batch_of_the_restartable_refresh_writes_only_its_own_snapshots(spark, sf001):
    layers = jobs.Layers(spark, sf001)
    rows, root = layers.bronze_questions, tempfile.mkdtemp(prefix="qalake-resume-")
    names = sorted(r["snapshot"] for r in rows.select("snapshot").distinct().collect())

    def merge(stop=None):
        return incremental.merge_pending_snapshots(
            spark, "questions", rows, layers.snapshot_files, root, per_batch=len(names) // 4, stop_after=stop)

    assert merge(2) is None
    for entry in incremental._commits(spark, root, "questions"):
        assert {r["snapshot"] for r in spark.read.parquet(entry["path"]).select("snapshot").collect()} <= set(entry["covers"])
    state = spark.read.schema(rows.schema).parquet(merge())
    keyed = rows.where("question_id IS NOT NULL")
    assert state.count() == latest_per_key(keyed, ["question_id"], [F.col("snapshot")]).count()


def test_facts_are_not_shuffled_once_silver_is_laid_out(spark, sf001):
    root = tempfile.mkdtemp(prefix="qalake-facts-")
    silver = refresh.build_silver_questions(jobs.Layers(spark, sf001).bronze_questions, f"{root}/silver")
    spark.sparkContext.setJobGroup("facts", "facts from silver")
    try:
        facts = refresh.build_fact_questions(silver, f"{root}/facts", laid_out=True)
        tracker = spark.sparkContext.statusTracker()
        found = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("facts")]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found and all(len(job.stageIds) == 1 for job in found)
    assert facts.count() == read_parquet(spark, f"{root}/silver").count()


def test_rows_of_two_refreshes_are_compared_by_short_digests(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, "a")], "question_id long, title string, link string")
    found = changes._digests({"fact_questions": table})
    assert dict(found.dtypes)["digest"] == "bigint"
    assert found.select("digest").distinct().count() == 2


@pytest.mark.parametrize("entity", ["questions", "answers"])
def test_streams_find_the_latest_versions_once(spark, sf001, entity):
    layers = jobs.Layers(spark, sf001)
    latest = maintain.typed_latest(entity, layers.bronze_questions if entity == "questions" else layers.bronze_answers)
    assert "Join" not in _plan(latest)
    assert latest.columns[-1] == "snapshot"


def test_column_profile_holds_digests_of_long_values(spark, sf001):
    layers = jobs.Layers(spark, sf001)
    profile = history.bronze_column_profile(layers.bronze_questions, layers.bronze_answers)
    assert "sha2(" in _plan(profile)
    titles = profile.where("table_name = 'question_snapshots' AND column_name = 'title'").first()
    assert titles["distinct_count"] == layers.bronze_questions.select("title").where("title IS NOT NULL").distinct().count()
