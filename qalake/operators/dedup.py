"""Version ranking and latest-row-per-key selection.

`latest_per_key` is a row_number window filtered to 1. Spark plans it with a partial
WindowGroupLimit before the shuffle, so every map task sends at most one row per key and a
key re-fetched in a third of all snapshots costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(activity: str = "last_activity_date", creation: str = "creation_date",
                  snapshot: str = "snapshot", tie_break: Sequence[str] = ()) -> list[Column]:
    """Newest version first: activity desc, creation desc (nulls last), then later snapshot name,
    then `tie_break` columns descending with nulls last, so two different rows that tie on both
    times and the snapshot are still chosen the same way on every run."""
    return [
        F.col(activity).desc_nulls_last(),
        F.col(creation).desc_nulls_last(),
        F.col(snapshot).desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in tie_break],
    ]


def version_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 rank_col: str = "version_rank") -> DataFrame:
    """Number each key's rows 1, 2, ... in `order`."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the whole first-ranked row per key; fields are never mixed across versions."""
    rank_col = "__version_rank"
    return version_rank(df, keys, order, rank_col).where(F.col(rank_col) == 1).drop(rank_col)
