"""Frequent items in one bounded-memory pass (Misra-Gries summaries, merged across tasks).

Each task keeps at most `capacity` counters over its rows (Arrow batches via mapInPandas).
When a batch would overflow the summary, all counters drop by the (capacity + 1)-th largest
count and non-positive ones are removed. A summary underestimates a count by at most
n / (capacity + 1), where n is the rows the task saw. Summaries are merged by adding counters
per item (a partial aggregate), so the merged estimate is low by at most N / (capacity + 1)
and never high.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOTAL_MARK = "__rows_seen__"


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(capacity: int, column: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column].dropna()
            seen += len(values)
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            counts = _prune(counts, capacity)
        items = pd.DataFrame({"item": counts.index.astype(str), "count": counts.values.astype("int64"),
                              "is_total": False})
        total = pd.DataFrame({"item": [_TOTAL_MARK], "count": [seen], "is_total": [True]})
        yield pd.concat([items, total], ignore_index=True)

    return summarise


def misra_gries(df: DataFrame, column: str, capacity: int = 2000) -> tuple[DataFrame, int]:
    """Merged Misra-Gries estimates (item, estimate) of a column's values, and the number of
    non-null values, from one pass over `df`. The merged summary (at most `capacity` rows per
    task) is persisted so the count and the estimates share that pass."""
    from pyspark import StorageLevel

    partial = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summaries(capacity, column), "item string, count long, is_total boolean"
    )
    merged = (
        partial.groupBy("item", "is_total")
        .agg(F.sum("count").cast("long").alias("estimate"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = merged.where("is_total").agg(F.coalesce(F.sum("estimate"), F.lit(0)).alias("n")).first()["n"]
    return merged.where(~F.col("is_total")).select("item", "estimate"), int(total)


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, capacity: int = 2000) -> DataFrame:
    """Items whose estimated count reaches `share` of all values, less the sketch's error bound.

    Every item at or above `share` of N is reported (its estimate is at most N / (capacity + 1)
    low); with capacity 2000 nothing below half of `share` can be.
    """
    estimates, total = misra_gries(df, column, capacity)
    threshold = total * share - total / (capacity + 1)
    return estimates.where(F.col("estimate") >= F.lit(threshold)).select(
        F.col("item").alias(column), "estimate"
    )
