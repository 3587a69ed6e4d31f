"""Near-duplicate documents by HyperMinHash, confirmed on their full sets of word shingles.

1. Every document becomes a set of hashed word shingles, and the set a row of short registers. Each
   register ranks all shingles by hash and keeps only how many leading zeros the best one has, and a few
   of the bits that follow.
2. Documents with equal sets form a class, represented by its smallest id.
3. Bands of registers that agree join representatives into families. A family is wider than a group of
   duplicates: it only says which documents need comparing.
4. Within a family, registers estimate the similarity of each pair, less the share that agrees by
   chance. Pairs that may be similar are confirmed on the full sets, unless the two are already linked.
   Large families are compared block by block, in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.batches import map_columns
from qalake.operators.graph import connected_components
from qalake.session import checkpoint_dir, written

BANDS = 40
ROWS = 8
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: How often registers agree although their shingles differ: the zeros do in about half of the cases,
#: and then all bits of the mantissa must.
CHANCE = 2.0 ** -(MANTISSA + 1)
SALTS = np.random.default_rng(7).integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a public hash function)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str, words_each: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text; A-Z count as lower case.

    Words are runs of anything but the six ASCII blanks. A text with fewer words than a shingle has all
    its words as its only shingle; one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    count = max(len(words) - words_each + 1, 1)
    total = np.full(count, min(len(words), words_each), np.uint64)
    for k in range(min(len(words), words_each)):
        total = _mix(total + hashes[k : k + count])
    return np.unique(total)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a non-empty set.

    Each shingle belongs to one register, by its first hash, and competes there. A register that no
    shingle belongs to lets all of them compete by a hash of its own. Either way the order is the same
    for every set, so two registers hold the same shingle as often as the sets are similar.
    """
    best = np.full(REGISTERS, np.iinfo(np.uint64).max)
    home = (hashes % np.uint64(REGISTERS)).astype(np.int64)
    np.minimum.at(best, home, _mix(hashes) >> np.uint64(1))
    empty = np.flatnonzero(np.bincount(home, minlength=REGISTERS) == 0)
    for start in range(0, len(empty), 64):
        some = empty[start : start + 64]
        best[some] = (_mix(hashes[None, :] * SALTS[some, None]) | np.uint64(1 << 63)).min(axis=1)
    # Shingles of another register come with the top bit set; it stays apart from the zeros.
    foreign = best >> np.uint64(63)
    value = best & np.uint64((1 << 63) - 1)
    bits = np.frexp(value.astype(np.float64))[1]  # 63 less the leading zeros
    shift = np.maximum(bits - 1 - MANTISSA, 0).astype(np.uint64)
    mantissa = (value >> shift) & np.uint64((1 << MANTISSA) - 1)
    return (((63 - bits).clip(0, 31).astype(np.uint64) << np.uint64(MANTISSA)) | mantissa
            | (foreign << np.uint64(15))).astype(np.uint16)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, which also names the band."""
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total.view(np.int64)


def sketch_documents(docs: DataFrame, words_each: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bands) for every row; documents without words have a null digest."""

    def sketch(keys: list, texts: list) -> tuple:
        sets = [shingles(t or "", words_each) for t in texts]
        return (keys, [len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                [band_keys(registers(s)) if len(s) else None for s in sets])

    return map_columns(docs, ["doc_id", "text"], sketch,
                       "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>",
                       [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())],
                       ["doc_id", "n_shingles", "digest", "bands"])


def group_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Two documents are linked if their sets share at least `percent` of their union. `component_id` is the
    smallest doc_id that links reach, and `kept` marks the document that has it. Texts that are null or
    have no word are linked with nothing. A row without a doc_id is kept, with a null component. Rows
    that repeat a doc_id are compared one by one.
    """
    checkpoint_dir(docs.sparkSession)
    sketches = sketch_documents(docs, words_each).checkpoint()
    classes = (
        sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    families = connected_components(_band_links(classes), "rep", "hub")
    tiles = _tiles(families.join(classes.select(F.col("rep").alias("node"), "n_shingles"), "node"))
    linked = connected_components(_confirmed_links(docs, tiles, words_each, percent), "a", "b")

    components = classes.join(linked, F.col("rep") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "rep").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest").join(components, "digest", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _band_links(classes: DataFrame) -> DataFrame:
    """(rep, hub): each representative with the smallest one that shares a band with it."""
    keys = classes.select("rep", F.explode("bands").alias("band"))
    # Counted before they are moved. Written down, the few shared bands are a plain input of the join,
    # in which Spark may then split a band that very many documents share.
    shared = keys.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("top")).where("hub < top")
    shared, _ = written(shared.select("band", "hub"), "bands")
    return keys.join(shared, "band").where("rep != hub").select("rep", "hub").distinct()


def _tiles(families: DataFrame, documents_each: int = 1_000, shingles_each: int = 4_000_000) -> DataFrame:
    """(node, tile): the tasks in which each document is compared, small enough for any worker.

    A small family is one tile. A larger one is dealt into blocks, and each pair of blocks meets in a tile.
    """
    size = F.greatest(F.count("*") / documents_each, F.sum("n_shingles") / shingles_each)
    sizes = families.groupBy("component").agg(F.ceil(size).cast("int").alias("blocks"))
    return (
        families.join(sizes, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 OR own != other")
        .select("node", F.struct("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
                .alias("tile"))
    )


def _confirmed_links(docs: DataFrame, tiles: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(a, b): enough confirmed links to connect all similar documents of every tile."""
    texts = docs.select(F.col("doc_id").alias("node"), "text").where("text IS NOT NULL").join(tiles, "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets = [], []
        for batch in batches:
            ids += batch.column("node").to_pylist()
            sets += [shingles(t, words_each) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict(dict(zip("ab", _spanning_links(ids, sets, percent), strict=True)),
                                         schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return texts.groupBy("tile").applyInArrow(compare, "a bigint, b bigint")


def _spanning_links(ids: list[int], sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever is similar; pairs connected already are not compared."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    group = np.arange(len(ids))
    sizes = np.array([len(s) for s in sets])
    signs = np.array([registers(s) for s in sets]).reshape(len(sets), REGISTERS)
    # Five standard deviations below the threshold, so that the estimate loses no pair.
    least = percent / 100
    least -= 5 * (least * (1 - least) / REGISTERS) ** 0.5
    links: tuple[list[int], list[int]] = [], []
    for i in range(1, len(ids)):
        others = np.flatnonzero((group[:i] != group[i]) & (100 * np.minimum(sizes[:i], sizes[i])
                                                           >= percent * np.maximum(sizes[:i], sizes[i])))
        agreeing = (signs[others] == signs[i]).mean(axis=1)
        estimate = (agreeing - CHANCE) / (1 - CHANCE)
        likely = np.flatnonzero(estimate >= least)
        for j in others[likely[np.argsort(-estimate[likely], kind="stable")]]:
            if group[j] != group[i] and _similar(sets[i], sets[j], percent):
                links[0].append(ids[i])
                links[1].append(ids[j])
                group[group == group[j]] = group[i]
    return links


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)
