"""Models of text: perplexity against a plain version, and what the learned models get right on texts held out.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log2

import pytest
from pyspark.sql import functions as F

from qalake.llm import language_id, quality_rules, toxicity

SYLLABLES = {"en": ["the", "ing", "er", "and", "wh", "ly"], "fr": ["eau", "oi", "ment", "é", "qu", "les"],
             "ru": ["ов", "ни", "ста", "про", "ть", "е"]}


def _text(source: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(source.choices(SYLLABLES[lang], k=source.randint(1, 3))) for _ in range(words))


def _plain_perplexity(texts: list[str], order: int = 5) -> list[float | None]:
    """Interpolated modified Kneser-Ney over strings; what a single text holds counts as never seen."""
    pieces = [[(" " * (order - 1) + t)[i : i + order] for i in range(len(t))] for t in texts]
    holders = defaultdict(set)
    for i, some in enumerate(pieces):
        for piece in some:
            holders[piece].add(i)
    total = Counter(piece for some in pieces for piece in some)
    counts = {order: {p: n if len(holders[p]) > 1 else 0 for p, n in total.items()}}
    for length in range(order - 1, 0, -1):
        counts[length] = dict.fromkeys((p[1:] for p in counts[length + 1]), 0)
        for piece, n in counts[length + 1].items():
            counts[length][piece[1:]] += n > 0

    likely = {"": 2.0**-12}
    for length in range(1, order + 1):
        of = Counter(counts[length].values())
        y = of[1] / (of[1] + 2 * of[2]) if of[1] else 0.5
        discount = [0.0] + [min(max(k - (k + 1) * y * of[k + 1] / max(of[k], 1), 0.1), 0.9 * k) for k in (1, 2, 3)]
        after = defaultdict(list)
        for piece, n in counts[length].items():
            after[piece[:-1]].append(n)
        for piece, n in counts[length].items():
            seen, shorter = after[piece[:-1]], likely[piece[1:]]
            spare = sum(discount[min(m, 3)] for m in seen)
            likely[piece] = (n - discount[min(n, 3)] + spare * shorter) / sum(seen) if sum(seen) else shorter
    return [-sum(log2(likely[p]) for p in some) / len(some) if some else None for some in pieces]


@pytest.mark.parametrize("frequent", [7, 100_000])
def test_perplexity_equals_a_plain_version(make_docs, frequent):
    """Also if most n-grams are looked up by the join instead of in the tasks."""
    source = random.Random(21)
    texts = [_text(source, "en", n) for n in (3, 40, 60, 80)] + ["", "zq", "漢字 and thé", "the the"]
    docs = make_docs(dict(enumerate(texts)))
    model = quality_rules.fit_model(quality_rules.count_ngrams(docs).persist())
    found = {r.doc_id: r.log2_perplexity for r in quality_rules.score_documents(docs, model, frequent).collect()}
    for i, expected in enumerate(_plain_perplexity(texts)):
        assert found[i] == (None if expected is None else pytest.approx(expected, rel=1e-4)), texts[i]


def test_noise_is_rejected_and_prose_is_kept(spark):
    source = random.Random(22)
    rows = [(i, _text(source, lang, 120), lang) for i, lang in enumerate(["en", "fr", "ru"] * 60)]
    noise = []
    for i, text, lang in rows[:30]:
        words = text.split()
        noise.append((1000 + i, " ".join("".join(source.sample(w, len(w))) for w in words), lang))
        noise.append((2000 + i, " ".join("".join(source.choices("абвгдежзийклмн", k=len(w))) for w in words), lang))
    docs = spark.createDataFrame(rows + noise, "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()}
    assert kept == {i for i, *_ in rows}


def test_toxic_documents_and_their_sentences_are_found(spark):
    source = random.Random(23)

    def document(toxic: bool) -> str:
        sentences = [_text(source, "en", 8) + "." for _ in range(6)]
        if toxic:
            sentences[source.randrange(6)] = f"you {source.choice(['dolt', 'nitwit', 'blockhead'])} {_text(source, 'en', 3)}."
        return " ".join(sentences)

    rows = [(i, document(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.score_texts(docs.where("doc_id >= 400"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in found)
    for r in found:
        blamed = [rows[r.doc_id][1][s.start : s.end].strip() for s in r.sentences]
        assert all(s.startswith("you ") for s in blamed) and len(blamed) == (r.doc_id % 3 == 0)


def test_languages_of_texts_held_out(spark):
    source = random.Random(24)
    rows = [(i, _text(source, lang, 30), lang) for i, lang in enumerate(["en", "fr", "ru"] * 80)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 34!", "en")], "doc_id bigint, text string, lang string")
    network = language_id.train(docs.where("doc_id < 180"))
    found = language_id.identify(docs.where("doc_id >= 180"), network)
    assert found.where("doc_id >= 900 AND lang_pred = 'und'").count() == 2
    right = found.where("doc_id < 900").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
    assert right.first()[0] >= 0.95
