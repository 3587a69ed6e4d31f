"""Edge and failure cases: quality gates, rounding, time zones, JSON layouts and responses."""

from __future__ import annotations

import json
import os
import random
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from qalake.functions.rates import rate_half_up
from qalake.functions.time import epoch_to_date, epoch_to_timestamp
from qalake.operators.graph import connected_components
from qalake.operators.quality import DataQualityError, GateSpec, enforce_gate, gate_report
from qalake.plans import ranking, refresh, serving, silver
from qalake.schemas import ANSWER_RECORD, ANSWER_SNAPSHOTS, API_PAGES, QUESTION_SNAPSHOTS
from qalake.sources.bronze_json import read_bronze_json

AS_OF = int(datetime(2025, 2, 1, tzinfo=timezone.utc).timestamp())


def answer(aid, qid, created, snap="answers_2024-01-01T00-00-00.json", active=None, accepted=False):
    return (aid, qid, created, active, 1, accepted, None, snap)


def report(df, spec):
    return {(r["rule"], r["column_name"]): r["violations"] for r in gate_report(df, spec).collect()}


def test_surviving_null_question_id_fails_and_writes_nothing(spark):
    bronze = spark.createDataFrame([answer(1, None, 100), answer(2, 5, 100)], ANSWER_SNAPSHOTS)
    target = tempfile.mkdtemp(prefix="qalake-gate-") + "/silver_answers"
    with pytest.raises(DataQualityError) as err:
        refresh.build_silver_answers(bronze, target)
    assert err.value.column == "question_id" and err.value.violations == 1
    assert not os.path.exists(target)


def test_duplicate_keys_count_key_values(spark):
    df = spark.createDataFrame([(k, 0) for k in [1, 1, 1, None, None, 2]], "k long, c long").select(
        "k", epoch_to_timestamp(F.lit(100)).alias("creation_date"))
    got = report(df, GateSpec(key="k"))
    assert got[("unique", "k")] == 2
    assert got[("not_null", "k")] == 2


def test_empty_input_fails_min_rows(spark):
    empty = spark.createDataFrame([], ANSWER_SNAPSHOTS)
    assert report(silver.silver_answers(empty), silver.ANSWER_GATE)[("min_rows", "*")] == 1
    with pytest.raises(DataQualityError):
        enforce_gate(silver.silver_answers(empty), silver.ANSWER_GATE)


def test_null_and_future_timestamps(spark):
    df = spark.createDataFrame([(1, None), (2, AS_OF), (3, AS_OF + 1)], "k long, t long").select(
        "k", epoch_to_timestamp("t").alias("creation_date"))
    got = report(df, GateSpec(key="k"))
    assert got[("null_timestamp", "creation_date")] == 1
    assert got[("future_timestamp", "creation_date")] == 1


def test_later_snapshot_wins_under_any_partitioning(spark):
    rows = [answer(7, 1, 100, "answers_2024-01-01T00-00-00.json", 200, False),
            answer(7, 1, 100, "answers_2024-01-02T00-00-00.json", 200, True)]
    rows += [answer(k, 1, 100) for k in range(100, 400)]
    random.Random(3).shuffle(rows)
    bronze = spark.createDataFrame(rows, ANSWER_SNAPSHOTS)
    for parts in (1, 3, 16):
        got = silver.silver_answers(bronze.repartition(parts)).where("answer_id = 7").collect()
        assert [r["is_accepted"] for r in got] == [True]


def test_replaying_a_snapshot_changes_nothing(spark):
    rows = [answer(k, k % 5, 100 + k, active=200 + k) for k in range(50)]
    once = spark.createDataFrame(rows, ANSWER_SNAPSHOTS)
    twice = once.unionByName(once)
    assert sorted(silver.silver_answers(once).collect()) == sorted(silver.silver_answers(twice).collect())


def test_time_zone_does_not_move_instants_or_days(spark):
    epoch = 1730615400  # inside the repeated hour of a daylight-saving change in New York
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            F.unix_seconds(epoch_to_timestamp(F.lit(epoch))).alias("back"), epoch_to_date(F.lit(epoch)).alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["back"] == epoch
    assert str(row["d"]) == "2024-11-03"


def test_rates_round_half_up_exactly(spark):
    got = spark.createDataFrame([(57, 800), (602, 2007), (1, 3), (2, 3), (0, 5), (5, 0)], "a long, n long").select(
        rate_half_up("a", "n").alias("r")).collect()
    assert [str(r["r"]) if r["r"] is not None else None for r in got] == [
        "0.0713", "0.3000", "0.3333", "0.6667", "0.0000", None]


def test_rounded_rate_at_threshold_is_excluded(spark):
    questions = spark.createDataFrame([(1, "t", ["x"], 10)], "question_id long, title string, tags array<string>, "
                                                              "view_count int")
    acc = spark.createDataFrame([(1, 2007, 602)], "question_id long, total_answers long, accepted_answers long")
    served = serving.serving_question_acceptance(acc.withColumn("accepted_answer_rate", F.lit(0.29995)))
    assert ranking.low_acceptance_questions(questions, served).count() == 0


def test_view_count_beyond_int_fails_serving(spark):
    fq = spark.createDataFrame(
        [(1, 3_000_000_000)], "question_id long, view_count long"
    ).select("question_id", F.lit(None).cast("long").alias("score"), "view_count",
             F.lit(None).cast("long").alias("answer_count"))
    got = {(r["rule"], r["column_name"]): r["violations"]
           for r in serving.serving_violations("fact_questions", fq).collect()}
    assert got[("int_range", "view_count")] == 1


def pages(spark, bodies, endpoint="answers"):
    rows = [(i, endpoint, datetime(2024, 1, 1, 0, 0, i, tzinfo=timezone.utc), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, API_PAGES)


def test_bronze_json_array_layout_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="qalake-bronze-")
    records = {
        "answers_2024-01-01T00-00-00.json": [{"answer_id": 1, "question_id": 2, "owner": {"user_id": 9}}],
        "answers_2024-01-02T00-00-00.json": [{"answer_id": 1, "question_id": 2, "is_accepted": True},
                                             {"answer_id": 3, "extra": "ignored"}],
        "answers_2024-01-03T00-00-00.json": [],
    }
    for name, items in records.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump(items, fh, ensure_ascii=False, indent=2)
    df = read_bronze_json(spark, folder, ANSWER_RECORD, layout="array")
    got = sorted((r["snapshot"], r["answer_id"], r["is_accepted"]) for r in df.collect())
    assert got == [("answers_2024-01-01T00-00-00.json", 1, None), ("answers_2024-01-02T00-00-00.json", 1, True),
                   ("answers_2024-01-02T00-00-00.json", 3, None)]


def test_bronze_json_corrupt_file_fails(spark):
    folder = tempfile.mkdtemp(prefix="qalake-bronze-")
    with open(os.path.join(folder, "answers_2024-01-01T00-00-00.json"), "w") as fh:
        # Deliberately truncated, made up for this test.
        fh.write('[{"answer_id": 1, "question_id": ')
    with pytest.raises(Exception):
        read_bronze_json(spark, folder, ANSWER_RECORD, layout="array").collect()


def test_bronze_snapshots_schema_matches_tables(spark):
    assert [f.name for f in QUESTION_SNAPSHOTS.fields][-1] == "snapshot"


def test_bronze_json_wrong_type_fails_or_is_reported(spark):
    from qalake.sources.bronze_json import corrupt_files

    folder = tempfile.mkdtemp(prefix="qalake-bronze-")
    with open(os.path.join(folder, "answers_2024-01-01T00-00-00.json"), "w") as fh:
        json.dump([{"answer_id": 1, "score": 3}], fh)
    with open(os.path.join(folder, "answers_2024-01-02T00-00-00.json"), "w") as fh:
        # A number sent as text, made up for this test.
        json.dump([{"answer_id": 2, "score": "1,204"}], fh)
    with pytest.raises(Exception):
        read_bronze_json(spark, folder, ANSWER_RECORD).collect()
    lenient = read_bronze_json(spark, folder, ANSWER_RECORD, mode="PERMISSIVE").cache()
    assert [tuple(r) for r in corrupt_files(lenient).collect()] == [("answers_2024-01-02T00-00-00.json", 1)]


def test_rate_rounding_matches_exact_fractions(spark):
    from decimal import Decimal
    from fractions import Fraction

    pairs = spark.range(1, 301).select(F.col("id").alias("n")).select(
        "n", F.explode(F.sequence(F.lit(0), F.col("n"))).alias("a"))
    got = {(r["a"], r["n"]): r["r"] for r in pairs.select("a", "n", rate_half_up("a", "n").alias("r")).collect()}
    assert len(got) == sum(n + 1 for n in range(1, 301))
    for (a, n), r in got.items():
        scaled = Fraction(a * 10000, n)
        # Half-up: add one half, then drop the fraction.
        rounded = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
        assert r == Decimal(rounded) / 10000, (a, n, r)


def test_rates_of_large_counts_are_exact(spark):
    df = spark.createDataFrame([(950683481668, 993725642111), (1, 0)], "part long, whole long")
    assert [str(r[0]) for r in df.select(rate_half_up("part", "whole")).collect()] == ["0.9567", "None"]


def test_long_chain_is_one_component(spark):
    nodes = list(range(5000))
    random.Random(4).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (7000, 7001), (8000, 8000)], "src long, dst long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {found[n] for n in nodes} == {0}
    assert (found[7001], found[7000], found[8000]) == (7000, 7000, 8000)
