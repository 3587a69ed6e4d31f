"""Joins with one dominant key, against Spark's plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qalake.operators.joins import join_hot_keys


@pytest.fixture(scope="module")
def tables(spark):
    """Half of the rows have key 1, a tenth have none, and some keys match no row or several."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 1 WHEN id % 10 = 1 THEN NULL ELSE id % 97 END")
    left = spark.range(20_000).select(key.alias("key"), F.col("id").alias("value"))
    right = spark.createDataFrame([(k, f"{k}-{n}") for k in range(0, 60) for n in range(1 + k % 2)] + [(None, "none")],
                                  "key bigint, name string")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_equals_the_plain_join(tables, how):
    left, right = tables
    found, expected = join_hot_keys(left, right, "key", how), left.join(right, "key", how)
    assert found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_a_dominant_key_is_spread_over_several_tasks(spark, tables):
    left, right = tables
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    for k, v in held.items():
        spark.conf.set(k, v)
    try:
        def most(joined):
            return joined.where("key = 1").groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.count("*")).first()

        assert most(left.join(right, "key"))[1] == 1
        rows, tasks = most(join_hot_keys(left, right, "key", slices=8))
        assert tasks >= 3 and rows < 16_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_other_kinds_are_refused(tables):
    with pytest.raises(ValueError, match="full"):
        join_hot_keys(*tables, "key", "full")
