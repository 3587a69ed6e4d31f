"""Token counts, encoding, decoding and packing, against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from qalake.llm import bpe_codec, packing, token_counts

PARTS = ["'ll", "'re", "'s", " ", "  ", "\n", "\n\n", "\t", "　", "a", "Hello", "don't", "é", "漢字", "\U0001f600",
         "123", "!!", "<|endoftext|>", "<|endo", "\x1c", "\x85", "é"]


def _texts(n: int) -> list[str]:
    source = random.Random(1)
    return ["".join(source.choices(PARTS, k=source.randint(1, 9))) for _ in range(n)]


def test_every_prefix_has_the_count_of_the_library(vocabularies):
    file = os.path.join(vocabularies, "byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(file), token_counts.PrefixCounter(open(file, encoding="utf-8").read())
    texts = _texts(300)
    for text, (total, steps) in zip(texts, counter.count(texts), strict=True):
        expected = [len(tokenizer.encode(text[:i]).ids) for i in range(1, len(text) + 1)]
        assert token_counts.prefix_counts(steps).tolist() == expected, text
        assert total == expected[-1]


def test_new_words_need_few_looks_at_the_vocabulary(vocabularies):
    class Counted(dict):
        looks = 0

        def __contains__(self, token):
            Counted.looks += 1
            return super().__contains__(token)

    counter = token_counts.PrefixCounter(open(os.path.join(vocabularies, "byte_bpe_50k.json"), encoding="utf-8").read())
    counter.vocabulary = Counted(counter.vocabulary)
    source = random.Random(4)
    words = ["".join(source.choices("abcdefghijklmnopqrstuvwxyz", k=20)) for _ in range(500)]
    text = " ".join(f"{word}, {word}." for word in words)
    ((total, _),) = counter.count([text])
    assert total == len(counter.tokenizer.encode(text).ids)
    assert Counted.looks < 4 * sum(map(len, set(words)))


def test_token_counts_of_odd_rows(odd_docs, no_docs, vocabularies):
    file = os.path.join(vocabularies, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    counted = token_counts.count_tokens(odd_docs, file, max_tokens=100).collect()
    texts = [r.text or "" for r in odd_docs.collect()]
    assert [r.n_tokens for r in counted] == [len(tokenizer.encode(t).ids) for t in texts]
    assert [r.n_bytes for r in counted] == [len(t.encode()) for t in texts]
    for row, text in zip(counted, texts, strict=True):
        assert len(tokenizer.encode(text[: row.budget_chars]).ids) <= 100
    assert token_counts.count_tokens(no_docs, file, max_tokens=100).count() == 0


@pytest.mark.parametrize("chunk", [40, 1 << 16])
def test_encoding_is_exact_however_texts_are_cut(odd_docs, no_docs, make_docs, vocabularies, chunk):
    file = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    codec = bpe_codec.Codec(open(file, "rb").read(), bpe_codec.SPLIT_PATTERN)
    own = tiktoken.Encoding("own", pat_str=bpe_codec.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    source = random.Random(2)
    docs = make_docs({i: "".join(source.choices(PARTS, k=source.randint(0, 120))) for i in range(60)})
    if chunk > 40:
        docs = odd_docs
    encoded = bpe_codec.decode_tokens(bpe_codec.encode_texts(docs, file, chunk_chars=chunk, overlap=20), file)
    found = sorted((r.doc_id or 0, r.token_ids, bytes(r.decoded)) for r in encoded.collect())
    assert found == sorted((r.doc_id or 0, own.encode_ordinary(r.text or ""), (r.text or "").encode())
                           for r in docs.collect())
    assert bpe_codec.encode_texts(no_docs, file).count() == 0


def test_words_are_encoded_as_the_library_does(vocabularies):
    """Marks, letters that lower-casing turns into several characters, and punctuation, in any order."""
    definition = open(os.path.join(vocabularies, "word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer, encoder = Tokenizer.from_str(definition), packing.WordEncoder(definition)
    source = random.Random(4)
    parts = [*PARTS, "İ", "GELDİ.", "ı", "ß", "ẞ", "Å", "\u0301", "\u0307", "e\u0301", "ŉ", "ǰ", "ﬁ", "Σ", "ς", ".", ",", ";", ":", "!", "?", " ",
             "²", "½", "٣", "क्ष", "\u200d", "I", "i"]
    texts = ["İ, a", "GELDİ.", *("".join(source.choices(parts, k=source.randint(1, 8))) for _ in range(8_000))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_word_is_encoded_once_whatever_its_case(vocabularies):
    with open(os.path.join(vocabularies, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    one, *others = encoder.encode(["river", "River", "RIVER"])
    assert others == [one, one]
    assert list(encoder.memo) == ["river"]


def test_packing_places_every_token_once(odd_docs, no_docs, vocabularies):
    file = os.path.join(vocabularies, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack_pieces(packing.cut_documents(odd_docs, file, capacity=512, end_id=1), capacity=512).collect()
    expected = sorted((r.doc_id or 0, zlib.crc32(np.array(ids[at : at + 512], "<u4").tobytes()))
                      for r in odd_docs.collect()
                      for ids in [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]]
                      for at in range(0, len(ids), 512))
    assert sorted((p.doc_id or 0, p.ids_crc32) for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert packing.pack_pieces(packing.cut_documents(no_docs, file, 512, 1), 512).count() == 0


def test_best_fit_needs_as_many_sequences_as_one_piece_at_a_time():
    source = random.Random(3)
    for capacity in (7, 50):
        lengths = [source.randint(1, capacity) for _ in range(400)]
        gaps: list[int] = []
        for length in sorted(lengths, reverse=True):
            fitting = [i for i, g in enumerate(gaps) if g >= length]
            if fitting:
                gaps[min(fitting, key=lambda i: gaps[i])] -= length
            else:
                gaps.append(capacity - length)
        runs = packing.best_fit({n: lengths.count(n) for n in set(lengths)}, capacity)
        used = set()
        for at, (length, rank, each, first, _) in enumerate(runs):
            end = runs[at + 1][1] if at + 1 < len(runs) and runs[at + 1][0] == length else lengths.count(length)
            used |= {first + k // each for k in range(end - rank)}
        assert len(used) == len(gaps)
