"""Near-duplicate documents by SimHash, linked by a self-join of the binary trie of all fingerprints.

Each shingle votes with its hash for every bit of the fingerprint, so similar texts differ in few bits. The
distinct fingerprints form a binary trie. Two nodes of one depth are visited together with the number of bits
in which their paths differ; once that exceeds the allowed number, everything below both is left out. So a
pair costs nothing beyond the depth where it is ruled out.

The top of the trie is cut into nodes of bounded size, which are packed into one row each. A task gets two of
them and goes on from there, in steps over many pairs of nodes. It returns no pairs, but a link from each
fingerprint to the first one of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.batches import map_columns
from qalake.operators.graph import connected_components
from qalake.operators.joins import join_hot_keys
from qalake.session import written

BITS = 64
#: Pairs of nodes that are visited in one step.
STEP = 1 << 19
#: Shingles whose votes are counted at once.
VOTES = 1 << 16


def fingerprint(text: str, words_each: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; A-Z count as lower case.

    Words are runs of anything but the six ASCII blanks. Shingles are joined by single blanks and hashed by
    XXH64 with seed 42. A bit is set if more than half of the hashes have it. A text with fewer words than a
    shingle has all of them as its only shingle; one without words has no bit set.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    each = min(len(words), words_each)
    count = len(words) - each + 1
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, VOTES):
        some = words[start : min(start + VOTES, count) + each - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(some[k:] for k in range(each)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of `docs`, as a signed 64-bit number; a null text has no words."""

    def convert(keys: list, texts: list) -> tuple:
        return keys, np.array([fingerprint(t or "", words_each) for t in texts], np.uint64).view(np.int64)

    return map_columns(docs, ["doc_id", "text"], convert, "doc_id bigint, fingerprint bigint",
                       [pa.int64(), pa.int64()], ["doc_id", "fingerprint"])


def group_similar(docs: DataFrame, words_each: int = 3, most_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    Documents are linked if their fingerprints differ in at most `most_bits` bits, texts without words
    included. `component_id` is the smallest doc_id that links reach. Rows without a doc_id link others, but
    don't name a component; one that reaches none has a null component. Repeated rows stay, and those that
    share a doc_id but not a text are linked one by one.
    """
    prints, _ = written(fingerprint_documents(docs, words_each), "fingerprints")
    classes, _ = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    linked, _ = written(connected_components(links(classes, most_bits), "a", "b"), "linked_fingerprints")
    grouped = classes.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named, _ = written(join_hot_keys(grouped, firsts, "group", "left").select("fingerprint", "component_id"), "components")
    return join_hot_keys(prints, named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def links(prints: DataFrame, most_bits: int, largest_node: int = 1 << 18) -> DataFrame:
    """(a, b): enough links between distinct fingerprints to connect all that differ in at most `most_bits` bits.

    The trie is cut at a depth where nodes have at most `largest_node` fingerprints on average, and 64 nodes
    share the work if there are few. A node with more than its share is cut into pieces that all meet.
    """
    number = prints.count()
    size = min(max(number // 64, 1024), largest_node)
    depth = min(max((number - 1) // size, 0).bit_length(), BITS - 1)
    top = F.shiftrightunsigned("fingerprint", BITS - depth) if depth else F.lit(0).cast("bigint")
    prints = prints.select("fingerprint", top.alias("top"))
    sizes = prints.groupBy("top").agg(F.ceil(F.count("*") / size).alias("pieces"))
    packed = (
        prints.join(sizes, "top")
        .groupBy(F.struct("top", F.pmod(F.xxhash64("fingerprint"), "pieces").alias("piece")).alias("node"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("prints"))
    )
    packed, _ = written(packed, "trie_nodes")

    # Which nodes can hold fingerprints that differ in few enough bits.
    flips = [sum(1 << bit for bit in bits) for n in range(min(most_bits, depth) + 1) for bits in combinations(range(depth), n)]
    ends = packed.select("node", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    pairs = ends.select(F.col("node").alias("x"), F.col("node.top").bitwiseXOR(F.col("flip")).alias("top")).join(
        packed.select(F.col("node").alias("y"), F.col("node.top").alias("top")), "top").where("x <= y").select("x", "y")
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = (
        pairs.repartition(spread, "x", "y")
        .join(packed.select(F.col("node").alias("x"), F.col("prints").alias("a")), "x")
        .join(packed.select(F.col("node").alias("y"), F.col("prints").alias("b")), "y")
        .select("a", "b", F.lit(depth).alias("depth"), (F.col("x") == F.col("y")).alias("same"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, same in zip(batch.column("a"), batch.column("b"), batch.column("same").to_pylist(), strict=True):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
                groups = _groups(np.sort(a), np.sort(b), depth, most_bits, same)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in groups], names=["a", "b"])

    return both.mapInArrow(run, "a bigint, b bigint")


class Trie:
    """The binary trie of sorted distinct numbers that agree in their first bits. Nodes of a depth are numbered from left to right."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.differing = values[1:] ^ values[:-1]
        self.levels: dict[int, tuple[np.ndarray, ...]] = {}

    def _first(self, depth: int) -> np.ndarray:
        """The first value below each node."""
        if not depth:
            return np.zeros(1, np.int32)
        return np.append(0, np.flatnonzero(self.differing >> np.uint64(BITS - depth)) + 1).astype(np.int32)

    def level(self, depth: int) -> tuple[np.ndarray, ...]:
        """By node: its first value, whether that is its only one, and its two children, or -1."""
        if depth not in self.levels:
            first = self._first(depth)
            alone = np.diff(first, append=len(self.values)) == 1
            children = np.full((2, len(first)), -1, np.int32)
            if depth < BITS:
                below = self._first(depth + 1)
                side = (self.values[below] >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
                children[side.astype(int), np.searchsorted(first, below, side="right") - 1] = np.arange(len(below))
            self.levels[depth] = (first, alone, *children)
        return self.levels[depth]


def close_pairs(a: np.ndarray, b: np.ndarray, depth: int, most_bits: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of values of `a` and `b` that differ in at most `most_bits` bits, in batches of pairs.

    Both are sorted and distinct, and the values of each agree in their first `depth` bits. If both are the
    same, each pair of different values comes once.
    """
    one = Trie(a)
    other = one if same else Trie(b)
    spent = int(np.bitwise_count((a[0] ^ b[0]) >> np.uint64(BITS - depth))) if depth else 0
    todo = [(depth, np.zeros(1, np.int32), np.zeros(1, np.int32), np.array([spent], np.int8))]
    while todo:
        depth, x, y, spent = todo.pop()
        if len(x) > STEP:
            half = len(x) // 2
            todo += [(depth, x[:half], y[:half], spent[:half]), (depth, x[half:], y[half:], spent[half:])]
            continue
        (x_first, x_alone, *x_below), (y_first, y_alone, *y_below) = one.level(depth), other.level(depth)
        leaf = x_alone[x] & y_alone[y]
        i, j = x_first[x[leaf]], y_first[y[leaf]]
        close = (np.bitwise_count(a[i] ^ b[j]) <= most_bits) & ~(same & (i == j))
        yield i[close], j[close]
        x, y, spent = x[~leaf], y[~leaf], spent[~leaf]
        found = []
        for left, right in ((0, 0), (1, 1), (0, 1), (1, 0)):
            u, v, used = x_below[left][x], y_below[right][y], spent + np.int8(left != right)
            fits = (u >= 0) & (v >= 0) & (used <= most_bits)
            if same and left > right:
                fits &= x != y  # the same pairs as those before
            found.append((u[fits], v[fits], used[fits]))
        x, y, spent = map(np.concatenate, zip(*found, strict=True))
        if len(x):
            todo.append((depth + 1, x, y, spent))


def _groups(a: np.ndarray, b: np.ndarray, depth: int, most_bits: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Values linked to others, each with the first value of its group."""
    values = a if same else np.concatenate([a, b])
    group = np.arange(len(values))
    for i, j in close_pairs(a, b, depth, most_bits, same):
        unite(group, i, j if same else j + len(a))
    moved = np.flatnonzero(group != np.arange(len(values)))
    return values[moved], values[group[moved]]


def unite(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of linked positions; `group` holds the first position of each one's group."""
    while True:
        low, high = np.minimum(group[i], group[j]), np.maximum(group[i], group[j])
        apart = low != high
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group != group[group]).any():
            group[:] = group[group]
