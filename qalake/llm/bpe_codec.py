"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A long text is cut into chunks that overlap. Each chunk is pre-tokenised on its own, starting at an
arbitrary character. The split pattern looks only ahead, so once two neighbouring chunks have a
pre-token start in common, they agree from there on: that start is where they are stitched. The
pieces between two stitches are then encoded independently. Where an overlap has no common start
(one pre-token spans all of it), the neighbours are joined into one piece instead.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.llm.batches import map_columns

#: The usual split of English contractions, letters, numbers, other characters and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: A pre-token start this close to the end of a cut text may depend on the characters cut off.
LOOKAHEAD = 4


class Codec:
    """Encoder and byte table for one file of base64 tokens and ranks."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pattern = regex.compile(pattern)
        self.texts = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})
        self.pretokens = tiktoken.Encoding("pretokens", pat_str=r"(?s).+", mergeable_ranks=self.ranks,
                                           special_tokens={})
        self.bytes_of = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.bytes_of[rank] = token

    def starts(self, text: str, first: int, last: int) -> list[int]:
        """Pre-token starts in [first, last) of a scan that begins at the start of `text`."""
        return [s for m in self.pattern.finditer(text) if first <= (s := m.start()) < last]

    def encode_piece(self, text: str, start: int, end: int | None) -> list[int]:
        """Ids of the pre-tokens that start in [start, end); `text` also holds what follows them."""
        if end is None:
            return self.texts.encode_ordinary(text[start:])
        ids: list[int] = []
        for match in self.pattern.finditer(text, start):
            if match.start() >= end:
                break
            ids += self.pretokens.encode_ordinary(match.group())
        return ids


@lru_cache(maxsize=1)
def _codec(rank_file: bytes, pattern: str) -> Codec:
    """One codec per worker process, for all tasks of a job."""
    return Codec(rank_file, pattern)


def _share(docs: DataFrame, rank_file: str, pattern: str):
    with open(rank_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast((file.read(), pattern))


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, chunk_chars: int = 1 << 16,
                 overlap: int = 1 << 10) -> DataFrame:
    """(doc_id, token_ids) for every row of `docs`; a null text has no tokens.

    Texts of at most `chunk_chars` code points are encoded where they are read. Only longer ones are
    cut, spread over the cluster and put together again. Repeated rows and null keys are kept;
    other columns are ignored.
    """
    shared = _share(docs, rank_file, pattern)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def convert(keys: list, texts: list) -> tuple:
        codec = _codec(*shared.value)
        return keys, [codec.texts.encode_ordinary(t) for t in texts]

    whole = map_columns(docs.where(F.length("text") <= chunk_chars), ["doc_id", "text"], convert,
                        "doc_id bigint, token_ids array<int>", [pa.int64(), pa.list_(pa.int32())],
                        ["doc_id", "token_ids"])
    long = docs.where(F.length("text") > chunk_chars)
    return whole.unionByName(_encode_chunked(long, shared, chunk_chars, overlap))


def _encode_chunked(docs: DataFrame, shared, chunk_chars: int, overlap: int) -> DataFrame:
    chunks = _cut(docs.withColumn("row", F.monotonically_increasing_id()), chunk_chars, overlap)
    chunks = _with_starts(chunks.repartition("row", "chunk"), shared, chunk_chars, overlap)

    order = Window.partitionBy("row").orderBy("chunk")
    common = F.array_intersect(F.lag("tail_starts").over(order), "head_starts")
    cut = F.when(F.col("chunk") == 0, F.lit(0)).otherwise(F.array_min(common))
    pieces = (
        chunks.withColumn("cut", cut)
        .withColumn("next_cut", F.lead("cut").over(order))
        .withColumn("last", F.lead("chunk").over(order).isNull())
        .withColumn("piece", F.count("cut").over(order))
        .groupBy("row", "piece")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("parts"),
            F.min("cut").alias("start"),
            F.max_by("next_cut", "chunk").alias("end"),
            F.max("last").alias("last"),
        )
    )
    # All parts but the last one give up their overlap, which the next part repeats.
    joined = F.transform("parts", lambda p, i: F.when(
        i == F.size("parts") - 1, p["text"]).otherwise(p["text"].substr(F.lit(1), F.lit(chunk_chars))))
    pieces = pieces.select(
        "row", "piece", "doc_id", F.array_join(joined, "").alias("text"), "start",
        F.when(~F.col("last"), F.col("end") + F.size("parts") * chunk_chars).alias("end"),
    ).repartition("row", "piece")

    def encode(rows: list, numbers: list, keys: list, texts: list, starts: list, ends: list) -> tuple:
        codec = _codec(*shared.value)
        return rows, numbers, keys, [codec.encode_piece(*p) for p in zip(texts, starts, ends, strict=True)]

    encoded = map_columns(
        pieces, ["row", "piece", "doc_id", "text", "start", "end"], encode,
        "row bigint, piece bigint, doc_id bigint, ids array<int>",
        [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())], ["row", "piece", "doc_id", "ids"],
    )
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    return encoded.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("token_ids")
    ).select("doc_id", "token_ids")


def _cut(docs: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """One row per chunk of `chunk_chars` code points, each with `overlap` more of what follows."""
    names = ["row", "doc_id", "chunk", "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                starts = range(0, len(text), chunk_chars)
                for at in range(0, len(starts), 64):  # a bounded number of chunks in memory at once
                    some = starts[at : at + 64]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row] * len(some), pa.int64()), pa.array([key] * len(some), pa.int64()),
                        pa.array(range(at, at + len(some)), pa.int32()),
                        pa.array([text[s : s + chunk_chars + overlap] for s in some], pa.string()),
                    ], names=names)

    return docs.select("row", "doc_id", "text").mapInArrow(cut, "row bigint, doc_id bigint, chunk int, text string")


def _with_starts(chunks: DataFrame, shared, chunk_chars: int, overlap: int) -> DataFrame:
    """Adds the pre-token starts in the two zones that a chunk shares with its neighbours.

    Both lists count from the start of the zone, so equal numbers are the same character.
    """

    def scan(rows: list, keys: list, numbers: list, texts: list) -> tuple:
        codec = _codec(*shared.value)
        heads = [codec.starts(t[: overlap + LOOKAHEAD], 0, min(overlap, len(t)) - LOOKAHEAD) for t in texts]
        tails = [[s - chunk_chars for s in codec.starts(t, chunk_chars, len(t) - LOOKAHEAD)] for t in texts]
        return rows, keys, numbers, texts, heads, tails

    starts = pa.list_(pa.int32())
    return map_columns(
        chunks, ["row", "doc_id", "chunk", "text"], scan,
        "row bigint, doc_id bigint, chunk int, text string, head_starts array<int>, tail_starts array<int>",
        [pa.int64(), pa.int64(), pa.int32(), pa.string(), starts, starts],
        ["row", "doc_id", "chunk", "text", "head_starts", "tail_starts"],
    )


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds `decoded`, the concatenated bytes of the tokens in `token_ids`; null ids give no bytes.

    The result is binary: single tokens, or ids cut at a token budget, need not be valid UTF-8.
    """
    shared = _share(encoded, rank_file, SPLIT_PATTERN)

    def convert(keys: list, ids: list) -> tuple:
        bytes_of = _codec(*shared.value).bytes_of.__getitem__
        return keys, ids, [b"".join(map(bytes_of, i or ())) for i in ids]

    return map_columns(encoded, ["doc_id", "token_ids"], convert,
                       "doc_id bigint, token_ids array<int>, decoded binary",
                       [pa.int64(), pa.list_(pa.int32()), pa.binary()], ["doc_id", "token_ids", "decoded"])
