"""Document fingerprints whose Hamming distance follows the edit distance of the texts.

A text is walked through at random: at each step the walk notes the current character, and shared
random bits for that step and character decide whether it moves on. Two texts that differ by an
insertion or deletion soon fall into step again, so their notes then agree at equal times. The
fingerprint samples bits of these notes at random times. Bands of such bits find similar texts, and the
Hamming distance of the whole fingerprints verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.llm.batches import slices

BITS = 1024
PERIOD = 4096  # the shared random steps repeat after so many
SEED = 20_240_501
COMPARED = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_text": pa.string(), "fingerprint": pa.string(),
            "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


@lru_cache(maxsize=1)
def _walk() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What all texts share: stays per character and time, sampling times, and the bits noted there."""
    random = np.random.default_rng(SEED)
    moves = random.integers(0, 2, (256, PERIOD), dtype=np.uint8).astype(bool)
    moves[:, -1] = True
    # For each character and time, how many steps the walk takes until it moves on from there.
    following = np.where(moves, np.arange(PERIOD), PERIOD)
    stays = np.minimum.accumulate(following[:, ::-1], axis=1)[:, ::-1] - np.arange(PERIOD) + 1
    # Each sampled bit has a series of times, of which the last before the end of a walk counts. The
    # next time is the current one over a uniform number: so any walk is sampled evenly over all
    # its steps, and walks of almost the same length mostly at the same times.
    times = [np.zeros(BITS)]
    while times[-1].min() < 2.0**40:
        times.append(np.floor((times[-1] + 1) / random.random(BITS)))
    noted = random.integers(0, 2, (BITS, 256), dtype=np.uint8)
    return stays.astype(np.int64).ravel(), np.array(times).T, noted


def _symbols(text: str) -> bytes:
    """One byte per code point; common letters of one script don't collide."""
    return (np.frombuffer(text.encode("utf-32-le"), np.uint32) % 251).astype(np.uint8).tobytes()


def _walk_all(texts: list[bytes], times: list[int]) -> tuple[list[np.ndarray], list[int]]:
    """When walks that set out at `times` reach each symbol of their text, and when they end.

    The walks go side by side, one symbol each at a time. The last few, of the longest texts, go alone.
    """
    stays, mask = _walk()[0], PERIOD - 1
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.int32) * PERIOD
    starts = np.zeros(len(symbols), np.int64)
    place, now = offsets[order], np.array(times, np.int64)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0) + 1), side="left")
    step = 0
    while step < len(active) and active[step] > 16:
        n = active[step]
        at, time = place[:n] + step, now[:n]
        starts[at] = time
        now[:n] = time + stays[symbols[at] + (time & mask)]
        step += 1
    for k in range(active[step] if step < len(active) else 0):
        lone, time = texts[order[k]][step:], int(now[k])
        noted = []
        for symbol in lone:
            noted.append(time)
            time += int(stays[symbol * PERIOD + (time & mask)])
        starts[place[k] + step : place[k] + step + len(lone)] = noted
        now[k] = time
    ends = np.empty(len(texts), np.int64)
    ends[order] = now
    return [starts[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], ends.tolist()


def _sample(symbols: bytes, starts: np.ndarray, end: int) -> np.ndarray:
    """The fingerprint as packed bits; an empty text has none set."""
    if not symbols:
        return np.zeros(BITS // 8, np.uint8)
    _, times, noted = _walk()
    last = (times < end).sum(axis=1) - 1
    at = times[np.arange(BITS), last]
    place = np.searchsorted(starts, at, side="right") - 1
    symbol = np.frombuffer(symbols, np.uint8)[place]
    # The bit also depends on the time, so that notes of different times agree half the time only.
    return np.packbits(noted[np.arange(BITS), (symbol + last * 37) % 256])


def fingerprint(text: str) -> np.ndarray:
    symbols = _symbols(text)
    (starts,), (end,) = _walk_all([symbols], [0])
    return _sample(symbols, starts, end)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the walks that agrees, from 0 to 1. Unrelated bits agree half the time, which is 0."""
    differing = int(np.bitwise_count(a ^ b).sum())
    return max(0.0, 1 - 2 * differing / BITS)


def with_replaced_ending(text: str, following: str) -> tuple[str, int]:
    """The text with its last quarter replaced by as much of the start of another; and what it keeps."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter], len(text) - quarter


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how alike they are.

    The edited copy has its last quarter replaced by the start of the next document in order of doc_id;
    the last document is followed by the first. Rows: doc_id, n_chars, edited_text, fingerprint,
    edited_fingerprint (hexadecimal), near_edited and near_next. A null text counts as empty, and two
    empty texts are alike. Null keys come first; rows with equal keys follow in the order of their
    texts. A table of one row follows itself.

    Every text is moved once: documents are dealt out by ranges of doc_id and each range also gets the
    first document of the next one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = _ranges(docs)
    first = (
        ranges.groupBy("range").agg(F.min(F.struct("doc_id")).alias("start"))
        .select("range", F.col("start.doc_id").alias("first_id"))
    )
    # At most one row for each range.
    everything = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(everything), F.last("range").over(everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    first = first.select("first_id", before.alias("before"))
    dealt = (
        ranges.join(F.broadcast(first), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
        .select("doc_id", "text", F.explode(F.array_compact(F.array(
            F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")),
            F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(True).alias("guest"))),
        ))).alias("to"))
        .select("doc_id", "text", "to.*")
    )
    in_order = dealt.repartition("range").sortWithinPartitions("range", "guest", "doc_id", "text")
    return in_order.mapInArrow(_compare, (
        "doc_id bigint, n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


def _ranges(docs: DataFrame) -> DataFrame:
    """Adds `range`, so that there are a few ranges of doc_id for each shuffle partition."""
    number = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / number for i in range(1, number)], 10 * number)).first()[0]
    splits = [-float("inf"), *sorted({float(c) for c in cuts or (0,)}), float("inf")]
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf")))
    return (
        Bucketizer(splits=splits, inputCol="_key", outputCol="range").transform(docs.withColumn("_key", key))
        .drop("_key")
    )


@dataclass
class _Walked:
    """A document and its walk."""

    key: int | None
    text: str
    range_: float
    guest: bool
    symbols: bytes
    starts: np.ndarray
    end: int
    bits: np.ndarray


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next one of its range; rows that came as guests are only compared with."""
    held: list[_Walked] = []
    for batch in batches:
        for part in slices(batch, 4 << 20):
            rows = list(zip(*(c.to_pylist() for c in part.columns), strict=True))
            symbols = [_symbols(r[1]) for r in rows]
            starts, ends = _walk_all(symbols, [0] * len(rows))
            held += [_Walked(*r, s, t, e, _sample(s, t, e)) for r, s, t, e in zip(rows, symbols, starts, ends, strict=True)]
            yield _compared([p for p in zip(held, held[1:]) if p[0].range_ == p[1].range_ and not p[0].guest])
            held = held[-1:]


def _compared(pairs: list[tuple[_Walked, _Walked]]) -> pa.RecordBatch:
    edits = [with_replaced_ending(a.text, b.text) for a, b in pairs]
    # The walk through an edited text is the same up to the edit.
    endings = [_symbols(edited[kept:]) for edited, kept in edits]
    more, ends = _walk_all(endings, [int(a.starts[kept]) if kept < len(a.starts) else a.end
                                     for (a, _), (_, kept) in zip(pairs, edits, strict=True)])
    rows = []
    for (a, b), (edited, kept), ending, starts, end in zip(pairs, edits, endings, more, ends, strict=True):
        bits = _sample(a.symbols[:kept] + ending, np.concatenate([a.starts[:kept], starts]), end)
        rows.append((a.key, len(a.text), edited, a.bits.tobytes().hex(), bits.tobytes().hex(),
                     likeness(a.bits, bits), likeness(a.bits, b.bits)))
    columns = list(zip(*rows, strict=True)) or [()] * len(COMPARED)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COMPARED.values(), strict=True)],
                                      names=list(COMPARED))


def similar_pairs(fingerprints: DataFrame, least: float = 0.8, band_bits: int = 32) -> DataFrame:
    """(doc_id, other_id, likeness) of documents with similar fingerprints, other_id being the smaller.

    `fingerprints` has doc_id and fingerprint. Documents that agree on all bits of a band are candidates.
    Within a band each is compared with the smallest id and with its neighbour, so a band of n documents
    gives fewer than 2 n pairs, which still connect whole groups of copies. Rows without a key or a
    fingerprint have no partner.
    """
    digits = band_bits // 4
    prints = fingerprints.where("doc_id IS NOT NULL AND fingerprint IS NOT NULL").select("doc_id", "fingerprint")
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BITS // band_bits - 1)), lambda i: F.struct(
        i.alias("band"), F.substring("fingerprint", i * digits + 1, F.lit(digits)).alias("bits"))))
    order = Window.partitionBy("where").orderBy("doc_id")
    partners = F.array(F.first("doc_id").over(order), F.lag("doc_id").over(order))
    pairs = (
        prints.select("doc_id", band.alias("where")).select("doc_id", F.explode(partners).alias("other_id"))
        .where("other_id < doc_id").distinct()
    )
    words = F.transform(F.sequence(F.lit(0), F.lit(BITS // 32 - 1)), lambda i: F.bit_count(
        F.conv(F.substring("a", i * 8 + 1, F.lit(8)), 16, 10).cast("bigint").bitwiseXOR(
            F.conv(F.substring("b", i * 8 + 1, F.lit(8)), 16, 10).cast("bigint"))))
    differing = F.aggregate(words, F.lit(0), lambda total, n: total + n)
    return (
        pairs.join(prints.select("doc_id", F.col("fingerprint").alias("a")), "doc_id")
        .join(prints.select(F.col("doc_id").alias("other_id"), F.col("fingerprint").alias("b")), "other_id")
        .select("doc_id", "other_id", F.greatest(F.lit(0.0), 1 - 2 * differing / BITS).alias("likeness"))
        .where(F.col("likeness") >= least)
    )
