"""Best-fit packing of tokenised documents into training sequences of fixed capacity.

Documents are cut only if they are longer than a sequence. Then, from the longest to the shortest, each
goes where it leaves the least space: into the smallest gap that holds it, or a new sequence.

Pieces of equal length are interchangeable, as are gaps of equal size. So a round takes all pieces of one
length at once, finds the successor of that length among the sizes of open gaps, and settles by rank
which piece gets which gap; then the gaps shrink and the next round starts. The rounds need only the
number of pieces of each length, at most `capacity` numbers. Ranking the pieces and placing them is
done on the cluster, where a very common length is spread over all tasks that hold it.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from qalake.llm.batches import map_columns
from qalake.session import checkpoint_dir

#: Control characters that Python splits words at, but tokenizers does not.
UNUSUAL = regex.compile("[\x1c-\x1f]")
STOPS = ".,;:!?"
ALPHABET = " ".join(["the quick brown fox jumps over the lazy dog", *"abcdefghijklmnopqrstuvwxyz"])
WORDS = regex.compile(r"[^\t-\r \x85\p{Z}]++")


class WordEncoder:
    """Token ids of texts, for a vocabulary whose tokens cross neither white space nor the end of a word.

    Words are encoded once and kept as little-endian 32-bit ids.
    """

    def __init__(self, tokenizer_json: str, memo_entries: int = 250_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.ignores_case = self._ids("Case") == self._ids("cASE")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items() if suffix else ():
            self.ends_word[i] = token.endswith(suffix)
        # Lower-case ASCII words need no more than the model, unless the vocabulary treats letters in its own way.
        self.model_only = Tokenizer(self.tokenizer.model)
        self.model_only.pre_tokenizer = WhitespaceSplit()
        self.needs_model_only = self._ids(ALPHABET) == self._ids(ALPHABET, self.model_only)
        self.memo: dict[str, bytes] = {}
        self.memo_entries = memo_entries

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.memo) > self.memo_entries:
            self.memo.clear()
        if self.ignores_case:
            texts = [self._lower(text) if text.isascii() else text for text in texts]
        split = [WORDS.findall(text) if UNUSUAL.search(text) else text.split() for text in texts]
        # Letters and digits never share a token with the punctuation after them, but marks do. Lower-casing adds
        # a mark to some letters.
        new, parts = set().union(*split).difference(self.memo), {}
        for word in new:
            if word.isascii() and word.isalpha():
                continue
            core = word.rstrip(STOPS)
            if core.lower().isalnum() and core.isalnum():
                parts[word] = core.lower() if self.ignores_case and core.isascii() else core, word[len(core) :]
            else:
                parts[word] = word, ""
        self._learn(list(new.difference(parts).union(*parts.values()).difference(self.memo)))
        for word, (core, stops) in parts.items():
            self.memo[word] = self.memo[core] + self.memo[stops]
        return [b"".join(map(self.memo.__getitem__, words)) for words in split]

    def _lower(self, text: str) -> str:
        """An ASCII text in lower case, or as it is if that could make or break a special token."""
        lower = text.lower()
        return text if any(special.lower() in lower for special in self.specials) else lower

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text.

        The last token of a word of letters shows its end, if the vocabulary marks such tokens. Between other words
        stands a special token.
        """
        if self.ends_word.any():
            plain = {w for w in words if w.isascii() and w.isalpha() and w.islower()} if self.needs_model_only else set()
            letters = [w for w in words if w.isalpha() and w not in plain]
            known = self._learn_letters(list(plain), self.model_only) | self._learn_letters(letters, self.tokenizer)
            words = [w for w in words if w not in known]

        mark, mark_id = next(iter(self.specials.items()), (None, None))
        everything = "\n".join(words)
        if mark is None:
            together = []
        elif any(special in everything for special in self.specials):
            together = [w for w in words if not any(special in w for special in self.specials)]
        else:
            together = words
        if together:
            ids = np.array(self._ids(mark.join(together)), "<u4")
            ends = np.append(np.flatnonzero(ids == mark_id), len(ids)).tolist()
            self._keep(together, ids, [0, *(e + 1 for e in ends[:-1])], ends)
        if len(together) < len(words):
            for word in set(words) - set(together):
                self.memo[word] = np.array(self._ids(word), "<u4").tobytes()

    def _learn_letters(self, words: list[str], tokenizer: Tokenizer) -> set[str]:
        """Encode words of letters as one text; returns those learned, all or none."""
        everything = " ".join(words)
        if not words or any(special in everything for special in self.specials):
            return set()
        ids = np.array(self._ids(everything, tokenizer), "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # some letters are taken apart into several words
            return set()
        self._keep(words, ids, [0, *ends[:-1].tolist()], ends.tolist())
        return set(words)

    def _keep(self, words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        data = ids.tobytes()
        for word, start, end in zip(words, starts, ends, strict=True):
            self.memo[word] = data[4 * start : 4 * end]

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> list[int]:
        return (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of every row of `docs`, in pieces.

    Each document ends with `end_id`; a null text has that token only. All pieces but a document's last
    have `capacity` tokens. `start` counts the document's tokens before the piece, and `ids_crc32` is the
    CRC of the ids as little-endian 32-bit numbers. Repeated rows and null keys are kept.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def convert(keys: list, texts: list) -> tuple:
        rows = []
        for key, ids in zip(keys, _encoder(definition.value).encode([t or "" for t in texts]), strict=True):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        return tuple(map(list, zip(*rows, strict=True)))

    return map_columns(docs, ["doc_id", "text"], convert,
                       "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint",
                       [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()],
                       ["doc_id", "piece", "start", "length", "ids_crc32"])


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as runs of equal placements.

    `counts` has the number of pieces per length. Columns of the result: length, rank of the run's first
    piece, pieces per sequence, the run's first sequence, offset in it. Runs are ascending.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: ranges (first sequence, number) with such a gap
    sizes: list[int] = []
    runs, sequences = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-(total - rank) // (capacity // length))
                leave(capacity, sequences, number)
                sequences += number
                continue
            size = sizes[at]
            first, number = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            # The gap that a piece leaves is smaller still, so it takes the next piece if it can.
            each = size // length
            full = min(number, (total - rank) // each)
            runs.append((length, rank, each, first, capacity - size))
            leave(size - each * length, first, full)
            rank += full * each
            if full < number:
                rest = total - rank
                leave(size - rest * length, first + full, 1)
                leave(size, first + full + 1, number - full - 1)
                rank = total
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds `sequence_id` and `offset` to every piece; `length` is from 1 to `capacity`.

    Sequences are filled without gaps from offset 0. Which of several pieces of equal length goes where is
    arbitrary, but fixed once the pieces have been written.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.withColumn("part", F.spark_partition_id()).checkpoint()
    # Ranks within a length: those of the parts before, then those within the part.
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("within", within).join(bases, ["length", "part"]).withColumn(
        "rank", F.col("base") + F.col("within") - 1)

    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).toLocalIterator()}
    runs = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(*values: list) -> tuple:
        length, rank = np.array(values[3], np.int64), np.array(values[5], np.int64)
        keys = runs.value[:, 0] << 48 | runs.value[:, 1]
        run = runs.value[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
        turn = rank - run[:, 1]
        return *values[:5], pa.array(run[:, 3] + turn // run[:, 2]), pa.array(run[:, 4] + turn % run[:, 2] * length)

    return map_columns(ranked, [*columns, "rank"], place,
                       "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, "
                       "offset bigint",
                       [pa.int64(), pa.int32(), *[pa.int64()] * 5], [*columns, "sequence_id", "offset"])
