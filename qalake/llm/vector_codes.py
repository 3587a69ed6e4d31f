"""Compression of vectors to one small code per part, by codebooks learned from all of them.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in the codebook of
its position. The codebooks start as parts of a few vectors. Each round assigns every part to its nearest
entry, then moves the entries to the mean of their parts. Components are whole numbers, so sums, means and
ties don't depend on how the vectors are spread over tasks.

The nearest entry is found by the sum of components. Two vectors of n components whose sums differ by g are
at least g * g / n apart (squared). So entries are tried in the order of that difference, and the search ends
once the bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.session import written

#: More than any difference of sums; its square is still a 64-bit number.
FAR = 3_000_000_000


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of `entries` to each row of `values`, and its squared distance; the first one of equals."""
    width, number = values.shape[1], len(entries)
    by_sum = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums, sums = entries.sum(axis=1)[by_sum], values.sum(axis=1)
    found = np.full(len(values), number)
    best = np.full(len(values), np.iinfo(np.int64).max // max(width, 1))
    rows = np.arange(len(values))
    right = np.searchsorted(entry_sums, sums)
    left = right - 1
    while len(rows):
        below = np.where(left >= 0, sums - entry_sums[left], FAR)
        above = np.where(right < number, entry_sums[np.minimum(right, number - 1)] - sums, FAR)
        down, gap = below <= above, np.minimum(below, above)
        open_ = (gap < FAR) & (gap * gap <= width * best[rows])
        rows, sums, left, right, down = (x[open_] for x in (rows, sums, left, right, down))
        entry = by_sum[np.where(down, left, np.minimum(right, number - 1))]
        distance = ((values[rows] - entries[entry]) ** 2).sum(axis=1)
        nearer = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
        best[rows[nearer]], found[rows[nearer]] = distance[nearer], entry[nearer]
        left, right = left - down, right + ~down
    return found, best


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """The rows whose vector and components are all there and finite, with components times `scale`, rounded down."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN counts as more
    return vectors.where(F.col(column).isNotNull() & finite).withColumn(
        column, F.transform(F.col(column).cast("array<double>"), lambda x: F.floor(x * scale)))


def compress(vectors: DataFrame, parts: int = 8, number: int = 16, rounds: int = 6,
             scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """(vec_id, label, code, error) of all usable `vectors` (vec_id, embedding, label), and the codebooks.

    Vectors that are null, or have null or infinite components or NaN, are left out. `code` has two
    hexadecimal digits per part, and `error` is the squared distance between a vector, in units of 1 /
    `scale`, and the entries that stand for it. The codebooks start with the `number` smallest vec_ids, null
    last, and equal ones by their vectors; a table with fewer vectors has as many entries. Entries that no
    part is nearest to stay as they are. Repeated rows count as often as they occur.

    Vectors must have equal lengths that `parts` divides, and `number` is at most 256. Only sums leave the
    tasks: one row per entry and position, whatever the number of vectors.
    """
    kept, _ = written(whole_vectors(vectors.select("vec_id", "label", "embedding"), "embedding", scale), "vectors")
    shortest, longest, largest = kept.agg(
        F.min(F.size("embedding")), F.max(F.size("embedding")),
        F.max(F.greatest(F.array_max("embedding"), -F.array_min("embedding")))).first()
    width, extra = divmod(longest or 0, parts)
    if extra or shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} components; they need one length that {parts} divides")
    if (largest or 0) > isqrt(2**61 // (parts * max(width, 1) ** 2)):
        raise ValueError(f"the component {largest / scale} is too large for exact distances")

    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(number).collect()
    entries = np.array([r["embedding"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        entries = entries.copy()
        sums = (
            kept.select("embedding").mapInArrow(_summed(entries), "part int, entry int, n bigint, total array<bigint>")
            .select("part", "entry", "n", F.posexplode("total").alias("at", "total"))
            .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        )
        for row in sums.collect():
            entries[row["part"], row["entry"], row["at"]] = row["total"] // row["n"]
    fields = [*kept.select("vec_id", "label").schema.fields, T.StructField("code", T.StringType()),
              T.StructField("error", T.LongType())]
    return kept.select("vec_id", "label", "embedding").mapInArrow(_encoded(entries), T.StructType(fields)), Codebooks(entries)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Adds `label_error`, the sum of `error` over all rows with the same label; null is a label too.

    Sums are made before rows move. If they are small enough for Spark to send them to all tasks, which it
    decides by their stored size, the codes don't move at all.
    """
    codes, _ = written(codes, "codes")
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    totals, _ = written(totals.withColumnRenamed("label", "_label"), "label_errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def _matrix(column: pa.ListArray, entries: np.ndarray) -> np.ndarray:
    """Vectors by row, part and position."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(entries), -1)


def _summed(entries: np.ndarray) -> Callable:
    """For each part, the number and sum of the values nearest to each entry, once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(entries.shape[:2], np.int64), np.zeros_like(entries)
        for batch in batches:
            values = _matrix(batch.column(0), entries)
            for part, own in enumerate(entries):
                nearest, _ = nearest_entries(values[:, part], own)
                counts[part] += np.bincount(nearest, minlength=len(own))
                np.add.at(totals[part], nearest, values[:, part])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"])

    return run


def _encoded(entries: np.ndarray) -> Callable:
    digits = 2 * len(entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(2), entries)
            nearest, errors = zip(*(nearest_entries(values[:, p], own) for p, own in enumerate(entries)), strict=True)
            code = np.stack(nearest, axis=1).astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([code[at : at + digits] for at in range(0, len(code), digits)], pa.string()),
                 pa.array(np.sum(errors, axis=0), pa.int64())], names=["vec_id", "label", "code", "error"])

    return run
