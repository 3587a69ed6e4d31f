"""Reproducible, bounded samples of rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_sample(keys: DataFrame, group: str, per_group: int) -> DataFrame:
    """About `per_group` rows of each value of `group`, or all if there are fewer; the same ones on every run.

    A row is chosen if a hash of its columns is low enough for the size of its group. So the rows are only
    counted, never sorted or brought together, and the choice doesn't depend on how they are partitioned.
    `group` must have few different values, such as labels or languages.
    """
    sizes = keys.groupBy(group).count().collect()
    draw = F.xxhash64(*keys.columns).bitwiseAND(F.lit(2**53 - 1)) / 2.0**53
    chosen = F.lit(False)
    for value, size in sizes:
        chosen = chosen | (F.col(group).eqNullSafe(F.lit(value)) & (draw < per_group / size))
    return keys.where(chosen)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of `folds` equal parts, by the CRC of its key written as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
