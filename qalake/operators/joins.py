"""Joins that stay even when a few keys hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot_keys(left: DataFrame, right: DataFrame, on: str, how: str = "inner", slices: int | None = None) -> DataFrame:
    """`left` joined with `right` on the column `on`, with the hot keys of `left` spread over several tasks.

    A key is hot if it has more rows than an even share of the table: the rows over the number of `slices`,
    by default that of shuffle partitions. So there are fewer hot keys than slices. The rows of a hot key
    are dealt by a hash into as many slices as they make even shares, and the rows of `right` with that key
    go to each of them; all other keys are joined as usual. `how` is inner, left, left_semi or left_anti.
    Null keys match nothing, but are spread as well. `left` is read twice, to count its keys and to join it,
    so it should be stored. Rows that are equal in every column stay in one slice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a hot key can't be spread in a join of kind {how}")
    spark = left.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = left.groupBy(F.col(on).alias("_hot_key")).agg(F.count("*").alias("_rows"))
    share = -(-(left.count() or 1) // slices)
    hot = counts.where(F.col("_rows") > share).collect()
    if not hot:
        return left.join(right, on, how)
    few = spark.createDataFrame(
        [(r["_hot_key"], -(-r["_rows"] // share)) for r in hot],
        counts.select("_hot_key", F.col("_rows").cast("bigint").alias("_slices")).schema)
    known = F.broadcast(few)
    dealt = left.join(known, F.col(on).eqNullSafe(F.col("_hot_key")), "left").withColumn(
        "_slice", F.coalesce(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.col("_slices")), F.lit(0)))
    copied = right.join(known, F.col(on) == F.col("_hot_key"), "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("_slices"), F.lit(1)) - 1)))
    helpers = ["_hot_key", "_slices"]
    return dealt.drop(*helpers).join(copied.drop(*helpers), [on, "_slice"], how).drop("_slice")
