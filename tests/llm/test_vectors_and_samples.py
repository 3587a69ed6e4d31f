"""Vector codes, SimHash groups and resampling against plain versions that look at everything. All inputs are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash

from qalake.llm import resampling, simhash, vector_codes

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, part int, n int"


def _vectors(number: int, size: int = 16) -> list[tuple]:
    source = random.Random(21)
    rows = [(i * 3, [source.choice([-0.5, -0.1, 0.0, 0.1, 0.25, source.gauss(0, 1)]) for _ in range(size)],
             source.choice([1, 2, None])) for i in range(number)]
    return rows + rows[:3]


def _plain_codes(rows: list[tuple], parts: int, number: int, rounds: int) -> tuple[dict, list]:
    whole = sorted([(i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows],
                   key=lambda r: (r[0], r[1]))
    width = len(whole[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in whole]
    books = [[c[p] for c in cut[:number]] for p in range(parts)]

    def nearest(value: list, book: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(value, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members: dict[int, list] = {}
            for c in cut:
                members.setdefault(nearest(c[p], books[p])[1], []).append(c[p])
            books[p] = [[sum(x) // len(x) for x in zip(*members[k], strict=True)] if k in members else entry
                        for k, entry in enumerate(books[p])]
    found = {}
    for (i, _, label), c in zip(whole, cut, strict=True):
        best = [nearest(c[p], books[p]) for p in range(parts)]
        found[i] = "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label
    return found, books


@pytest.mark.parametrize("number", [5, 200])
def test_vector_codes_match_a_full_search(spark, number):
    rows = _vectors(number)
    broken = [(1, None, 1), (2, [None] * 16, 1), (4, [float("nan")] + [0.0] * 15, 2), (5, [float("inf")] * 16, None)]
    frame = spark.createDataFrame([(*r, "x", 0, 0) for r in rows + broken], VECTORS).repartition(4)
    codes, books = vector_codes.compress(frame)
    expected, plain_books = _plain_codes(rows, 8, 16, 6)
    assert books.entries.tolist() == plain_books
    text = ",".join(str(x) for book in plain_books for entry in book for x in entry)
    assert books.digest() == hashlib.sha256(text.encode()).hexdigest()
    found = vector_codes.with_label_errors(codes).collect()
    assert sorted(r.vec_id for r in found) == sorted(r[0] for r in rows)
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += expected[i][1]
    for r in found:
        assert (r.code, r.error, r.label) == expected[r.vec_id] and r.label_error == by_label[r.label]


def test_vectors_that_are_missing_or_uneven(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([], VECTORS))
    assert vector_codes.with_label_errors(codes).count() == 0 and books.digest() == hashlib.sha256(b"").hexdigest()
    for uneven in ([[1.0] * 8, [1.0] * 16], [[1.0] * 9]):
        with pytest.raises(ValueError, match="components"):
            vector_codes.compress(spark.createDataFrame([(i, v, 1, "", 0, 0) for i, v in enumerate(uneven)], VECTORS))


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict, most_bits: int) -> dict:
    group = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if b < a and (prints[a] ^ prints[b]).bit_count() <= most_bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_simhash_groups_match_all_pairs(make_docs):
    source = random.Random(22)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "Ünder one\x85roof", 6: "Two words"}
    for _ in range(12):
        words = ["".join(source.choices("abcdefgh", k=4)) for _ in range(source.choice([30, 300]))]
        for _ in range(20):
            texts[len(texts)] = " ".join(words)
            words[source.randrange(len(words))] = f"new{len(texts)}"
    prints = {k: _plain_fingerprint(t) for k, t in texts.items()}
    found = simhash.group_similar(make_docs(texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    expected = _components(prints, 3)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert 20 < len(set(expected.values())) < len(texts) - 20


@pytest.mark.parametrize("depth", [0, 3])
def test_trie_join_finds_exactly_the_close_pairs(depth):
    source = random.Random(23)
    values = {source.getrandbits(64) >> depth for _ in range(150)}
    values |= {v ^ sum(1 << source.randrange(64 - depth) for _ in range(source.randrange(1, 6))) for v in list(values) for _ in range(3)}
    a, b = (np.array(sorted(top << (64 - depth) | v % 2 ** (64 - depth) for v in part), np.uint64)
            for top, part in ((0, values), (1 if depth else 0, list(values)[::2])))
    for x, y, same in ((a, a, True), (a, b, False)):
        pairs = [p for i, j in simhash.close_pairs(x, y, depth, 3, same) for p in zip(i.tolist(), j.tolist(), strict=True)]
        found = {tuple(sorted(p)) if same else p for p in pairs}
        assert len(found) == len(pairs)
        assert found == {(i, j) for i in range(len(x)) for j in range(len(y))
                         if (not same or i < j) and int(x[i] ^ y[j]).bit_count() <= 3}


def test_links_stay_few_in_a_large_group_cut_into_pieces(spark):
    """All numbers of at most three bits, and their neighbours, are one group."""
    values = [sum(1 << b for b in {i, j, k}) for i in range(20) for j in range(i, 20) for k in range(j, 20)]
    distinct = sorted(set(values))
    frame = spark.createDataFrame([(v,) for v in distinct], "fingerprint bigint")
    found = simhash.links(frame, 3, largest_node=200).collect()
    group = {v: v for v in distinct}
    for r in found:
        low, high = sorted((group[r.a], group[r.b]))
        if low != high:
            group = {k: low if g == high else g for k, g in group.items()}
    assert len(set(group.values())) == 1 and len(found) < 20 * len(distinct)


def _plain_sample(texts: dict, target: list, percent: int) -> dict:
    def split(text: str | None) -> tuple[int, list]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [crc32(r.encode()) % 10_000 for r in runs]

    split_texts = {k: split(t) for k, t in texts.items()}
    s, t = Counter(b for _, f in split_texts.values() for b in f), Counter(b for x in target for b in split(x)[1])
    scored = {}
    for key, (n, buckets) in split_texts.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        scored[key] = n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    order = sorted((k for k, v in scored.items() if v[0] >= 20), key=lambda k: (-scored[k][3], k))
    ranks = {k: i + 1 for i, k in enumerate(order[: percent * len(order) // 100])}
    return {k: (*v[1:], ranks.get(k)) for k, v in scored.items()}


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_resampling_matches_a_full_sort(spark, make_docs, percent):
    source = random.Random(24)
    pool = ["Apple", "pear", "d'or", "42nd", "naïve", "漢字", "x_y", "ZZ\x85z", "-", "plum"]
    texts: dict[int, str | None] = {k: " ".join(source.choices(pool, k=source.choice([0, 3, 19, 20, 25, 60]))) for k in range(-5, 400)}
    texts[7] = None
    target = ["apple pear apple pear", None, "Plum 42nd"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string")
    found = resampling.resample(make_docs(texts).repartition(7), frame, percent=percent).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == _plain_sample(texts, [t or "" for t in target], percent)


def test_odd_documents(odd_docs, no_docs, spark):
    for docs in (odd_docs, no_docs):
        assert simhash.group_similar(docs).count() == docs.count()
        drawn = resampling.resample(docs, docs, percent=50).collect()
        assert len(drawn) == docs.count()
        ranks = sorted(r["rank"] for r in drawn if r["rank"])
        assert ranks == list(range(1, len(ranks) + 1))
