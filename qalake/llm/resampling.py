"""Importance resampling: draws the documents that are most like a target, with some chance.

A document's weight is the mean, over its words and pairs of words, of how much more frequent each is in the
target than in all documents. Features are counted in buckets, so the counts of a corpus are an array of fixed
size. Adding Gumbel noise to the weights and taking the highest sums draws documents without replacement, with
chances that follow their weights.

The lowest score that is still drawn is found by weighted medians. In each round every task tells the median
of its remaining scores and their number. The weighted median of these medians has at least a quarter of the
remaining scores on either side, so each round does away with a quarter or more. Only then are the drawn
documents sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalake.llm.batches import map_columns, slices
from qalake.session import written

BUCKETS = 10_000
#: Letters, digits and all that isn't ASCII make words; A-Z become lower case.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: What sorts documents: the highest score, then the smallest doc_id, then the order in which they are stored.
KEY = ("loss", "id", "row")


def features(text: str) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the buckets of all its words and pairs of neighbouring words."""
    words = text.encode().translate(WORD_BYTES).split()
    single = list(map(crc32, words))
    pairs = [crc32(b" " + word, before) for word, before in zip(words[1:], single)]
    return len(words), np.array(single + pairs, np.int64) % BUCKETS


def count_features(texts: DataFrame) -> np.ndarray:
    """How many features of all `texts` (text) fall into each bucket; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch):
                for text in part.column(0).to_pylist():
                    counts += np.bincount(features(text or "")[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1,000 times the logarithm of its share in the target over that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row of `docs`; a text without words weighs nothing."""

    def convert(keys: list, texts: list) -> tuple:
        found = [features(t or "") for t in texts]
        return (keys, [n for n, _ in found], [len(f) for _, f in found],
                [int(gains[f].sum()) // max(len(f), 1) for _, f in found])

    return map_columns(docs, ["doc_id", "text"], convert, "doc_id bigint, n_words bigint, n_features bigint, weight bigint",
                       [pa.int64()] * 4, ["doc_id", "n_words", "n_features", "weight"])


def noise(key: str, seed: int) -> Column:
    """1,000 times a Gumbel number, rounded down, which follows from the seed and the key; null counts as empty."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of `docs` (doc_id, text).

    Of the documents with at least `least_words` words, `percent` percent are drawn, rounded down: those of
    the highest scores, and of the smallest doc_ids among equals, null first. They are ranked from 1 in that
    order, and `rank` is null for all others. `target` (text) is what the drawn documents should be like; if
    it is empty, rare features weigh more. Repeated rows are drawn one by one.
    """
    weighed = weigh(docs, bucket_gains(count_features(docs), count_features(target)))
    scored = weighed.withColumn("score", F.col("weight") + noise("doc_id", seed)).withColumn(
        "row", F.monotonically_increasing_id())
    scored, _ = written(scored, "scores")
    scored = scored.withColumn("loss", -F.col("score")).withColumn("id", F.coalesce("doc_id", F.lit(-(2**63))))
    able = F.col("n_words") >= least_words
    cutoff = _smallest(scored.where(able).select(*KEY), percent)
    drawn = able & (F.struct(*KEY) <= _key(cutoff)) if cutoff else F.lit(False)
    columns = ["doc_id", "n_features", "weight", "score"]
    return _ranked(scored.where(drawn), columns).unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def _key(values: tuple[int, ...]) -> Column:
    return F.struct(*(F.lit(v).cast("bigint").alias(c) for c, v in zip(KEY, values, strict=True)))


def _smallest(keys: DataFrame, percent: int) -> tuple[int, ...] | None:
    """The last of the smallest `percent` percent of all keys, rounded down, or None if that is no key.

    Every round is one pass: it counts the keys before and after the pivot, and finds each task's medians of
    both, of which one side gives the next pivot.
    """
    wanted = percent * keys.count() // 100
    if not wanted:
        return None
    low = high = None
    medians = _medians(keys, None)
    while True:
        pivot = _weighted_median([(tuple(r[c] for c in KEY), r["n"]) for r in medians])
        rest = keys
        if low:
            rest = rest.where((F.col("loss") >= low[0]) & (F.struct(*KEY) > _key(low)))
        if high:
            rest = rest.where((F.col("loss") <= high[0]) & (F.struct(*KEY) < _key(high)))
        both = _medians(rest, pivot)
        before = sum(r["n"] for r in both if not r["after"])
        if wanted == before + 1:
            return pivot
        if wanted <= before:
            high = pivot
        else:
            low, wanted = pivot, wanted - before - 1
        medians = [r for r in both if r["after"] == (low == pivot)]


def _medians(keys: DataFrame, pivot: tuple[int, ...] | None) -> list:
    """(after, n, median key) of every task's keys before and after the pivot; all are before none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in batch.columns] for batch in batches]
        values = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(len(KEY))]
        order = np.lexsort(values[::-1])
        rows = []
        place = len(order) if pivot is None else _place([v[order] for v in values], pivot)
        found = pivot is not None and place < len(order) and all(v[order[place]] == p for v, p in zip(values, pivot, strict=True))
        for after, side in ((False, order[:place]), (True, order[place + found :])):
            if len(side):
                rows.append((after, len(side), *(int(v[side[(len(side) - 1) // 2]]) for v in values)))
        columns = list(zip(*rows, strict=True)) or [()] * (2 + len(KEY))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.bool_()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                         names=["after", "n", *KEY])

    return keys.mapInArrow(run, "after boolean, n bigint, loss bigint, id bigint, row bigint").collect()


def _place(values: list[np.ndarray], pivot: tuple[int, ...]) -> int:
    """Where `pivot` belongs among sorted keys."""
    low, high = 0, len(values[0])
    for column, value in zip(values, pivot, strict=True):
        part = column[low:high]
        low, high = low + int(np.searchsorted(part, value, "left")), low + int(np.searchsorted(part, value, "right"))
    return low


def _weighted_median(medians: list[tuple[tuple[int, ...], int]]) -> tuple[int, ...]:
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        seen += n
        if seen >= half:
            break
    return key


def _ranked(frame: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` of all rows, with `rank` from 1 in the order of their keys, numbered range by range."""
    ranges, _ = written(frame.repartitionByRange(*KEY).withColumn("range", F.spark_partition_id()), "drawn")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))  # one row per range
    offsets = sizes.select("range", F.coalesce(before, F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*KEY))
    return ranges.join(F.broadcast(offsets), "range").select(*columns, (F.col("offset") + within).alias("rank"))
