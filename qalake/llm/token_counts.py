"""Token counts at every prefix of a text, for a byte-level BPE vocabulary.

The BPE encoding of a prefix ends in exactly one token whose removal leaves the encoding of a
shorter prefix. So one pass over a piece of text finds, for each prefix, that last token and the
number of tokens: `count[end] = count[end - len(last token)] + 1`. A token may follow another only
if the two encode to themselves when joined, which the tokenizer library decides and a memo keeps.

The counts are stored as one signed byte per code point, the step from one prefix to the next. Any
later question on truncation or a token budget reads those steps and encodes nothing again.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import chain
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from qalake.llm.batches import map_columns

# The characters that the tokenizers' `\s` matches (Unicode property White_Space).
SPACES = r"\t-\r \x85\xa0  -     　"
#: White space followed by other characters. No pre-token crosses the end of such a unit.
UNITS = regex.compile(f"[{SPACES}]*+[^{SPACES}]++|[{SPACES}]++")
BLANK = regex.compile(f"[{SPACES}]*+")
#: Words of Latin letters with usual punctuation; a regular expression splits them as the library does.
PLAIN = regex.compile(r" ?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++|[0-9]++|[!-&(-/:-@\[-`{-~]++)+")
PLAIN_PARTS = regex.compile(r" ?(?:[A-Za-z\u00c0-\u024f]++|[0-9]++|[!-/:-@\[-`{-~]++)")


def _byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PrefixCounter:
    """Token counts for all prefixes of a text; results of repeated words are kept in a memo."""

    def __init__(self, tokenizer_json: str, memo_entries: int = 700_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.alphabet = _byte_alphabet()
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self.memo: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        #: Counts of pieces of up to three characters, mostly marks after a word.
        self.short: dict[str, list[int]] = {}
        #: The latest piece, with the last token and the number of tokens of each of its prefixes.
        self.latest: tuple[str, list[str], list[int]] = "", [""], [0]
        self.memo_entries = memo_entries

    def count(self, texts: list[str]) -> list[tuple[int, bytes]]:
        """For each text, its tokens and the steps of the count from prefix to prefix."""
        memo = self.memo
        if len(memo) + len(self.short) > self.memo_entries:
            memo.clear()
            self.short.clear()
        split = [UNITS.findall(text) for text in texts]
        # In alphabetical order, each new word can go on from the prefix that it shares with the last.
        new = sorted(set().union(*split).difference(memo))
        for unit in new:
            plain = unit[0] == " " and unit.isascii() and unit[1:].isalpha()
            counts = self._piece_counts(unit) if plain else self._special_counts(unit)
            # An array of signed bytes: it raises OverflowError rather than store a wrong step.
            memo[unit] = array("b", map(sub, counts, [0, *counts])).tobytes()
        steps = [b"".join(map(memo.__getitem__, units)) for units in split]
        for unit in new:
            if len(unit) > 64:  # rarely seen again
                del memo[unit]
        return [(int(np.frombuffer(s, np.int8).sum(dtype=np.int64)), s) for s in steps]

    def _special_counts(self, unit: str) -> list[int]:
        """Counts of every prefix where special strings, once complete, are one token each."""
        counts: list[int] = []
        base = at = 0
        for match in self.special.finditer(unit) if self.special else ():
            ordinary = self._unit_counts(unit[at : match.end() - 1])
            before = ordinary[match.start() - at - 1] if match.start() > at else 0
            counts += [base + c for c in ordinary]
            base += before + 1
            counts.append(base)
            at = match.end()
        if at < len(unit):
            counts += [base + c for c in self._unit_counts(unit[at:])]
        return counts

    def _unit_counts(self, unit: str) -> list[int]:
        if PLAIN.fullmatch(unit):
            counts = []
            for piece in PLAIN_PARTS.findall(unit):
                base = counts[-1] if counts else 0
                counts += [base + c for c in self._piece_counts(piece)]
            return counts
        blank = BLANK.match(unit).end()
        # A prefix that ends within white space has all of it as its last pre-token.
        counts = self._piece_counts(unit[:blank])[:] if blank else []
        base = 0
        for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(unit):
            piece = unit[start:end]
            if start >= blank and piece[0] == "'" and len(piece) == 3:  # 're 've 'll: cut short, ' and a letter stand alone
                piece_counts = [1, 2, self._piece_counts(piece)[-1]]
            else:
                piece_counts = self._piece_counts(piece)
            counts += [base + c for c in piece_counts[max(len(counts) - start, 0) :]]
            base += piece_counts[-1]
        return counts

    def _piece_counts(self, piece: str) -> list[int]:
        """The dynamic program over one pre-token's bytes, read at the ends of its characters."""
        if piece in self.short:
            return self.short[piece]
        encoded = piece.encode()
        symbols = "".join(map(self.alphabet.__getitem__, encoded))
        size, vocabulary, longest, pairs = len(symbols), self.vocabulary, self.longest, self.pairs
        before, last, count = self.latest
        same = 0
        for a, b in zip(before, symbols):
            if a != b:
                break
            same += 1
        last, count = last[: same + 1], count[: same + 1]
        for end in range(same + 1, size + 1):
            # Only one token fits. Mostly it is the last one, longer by a byte, or else a short one, so those are tried first.
            for start in chain((end - 1 - len(last[-1]),), range(max(0, end - 4), end), range(max(0, end - longest), end - 4)):
                token = symbols[start:end]
                if token not in vocabulary:
                    continue
                known = pairs.get((last[start], token))
                if known or known is None and self._follows(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        if size > 3:
            self.latest = symbols, last, count
        if len(encoded) == len(piece):
            counts = count[1:]
        else:
            counts = [count[i] for i in range(1, size + 1) if i == size or encoded[i] & 0xC0 != 0x80]
        if len(piece) <= 3:
            self.short[piece] = counts
        return counts

    def _follows(self, before: str, token: str) -> bool:
        """Whether two tokens in a row encode to themselves; kept in `pairs`."""
        if len(self.pairs) > 300_000:
            self.pairs.clear()
        joined = [t.value for t in self.model.tokenize(before + token)]
        self.pairs[before, token] = joined == [t for t in (before, token) if t]
        return self.pairs[before, token]


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token count of every prefix of a text, from its stored steps."""
    return np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)


def longest_prefix(steps: bytes, max_tokens: int) -> int:
    """Code points of the longest prefix that has at most `max_tokens` tokens."""
    fits = np.flatnonzero(prefix_counts(steps) <= max_tokens)
    return int(fits[-1]) + 1 if fits.size else 0


def count_tokens(docs: DataFrame, tokenizer_file: str, max_tokens: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per row of `docs`: key, n_bytes, n_tokens, budget_chars, prefix_steps.

    `budget_chars` is the longest prefix, in code points, of at most `max_tokens` tokens;
    `prefix_steps` holds the count of every prefix (see `prefix_counts`). A null text counts as
    empty: 0 bytes, 0 tokens, no steps. Repeated rows and null keys are kept as they are, and
    other columns of `docs` are ignored. The vocabulary is read once, here, and sent with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def convert(keys: list, texts: list) -> tuple:
        counter = _counter(definition.value)
        texts = ["" if t is None else t for t in texts]
        counted = counter.count(texts)
        return (keys, [len(t.encode()) for t in texts], [n for n, _ in counted],
                [len(t) if n <= max_tokens and not counter.special else longest_prefix(s, max_tokens)
                 for t, (n, s) in zip(texts, counted, strict=True)],
                [s for _, s in counted])

    key_type = docs.schema[key].dataType.simpleString()
    return map_columns(
        docs, [key, text], convert,
        f"`{key}` {key_type}, n_bytes bigint, n_tokens bigint, budget_chars bigint, prefix_steps binary",
        [pa.string() if key_type == "string" else pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()],
        [key, "n_bytes", "n_tokens", "budget_chars", "prefix_steps"],
    )


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> PrefixCounter:
    """One counter per worker process, so its memo serves all tasks of a job."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PrefixCounter(tokenizer_json)
