"""Small tables for the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts: dict, **extra):
        rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and blank texts, one very long text and word, repeats, other scripts."""
    words = random.Random(5)
    long = " ".join(words.choice(["river", "stone", "Ünder", "漢字", "don't", "42"]) for _ in range(30_000))
    rows = [
        (1, None, None, None, None), (2, "", "en", "web", 0), (3, " \n\t\n ", "en", "web", 5), (4, long, "en", "web", 1),
        (5, "x" * 30_000, None, "web", 1), (6, "Same text here.\nSame text here.", "de", None, 1),
        (6, "Same text here.\nSame text here.", "de", None, 1), (7, "Same text here.\nSame text here.", "de", "web", 1),
        (None, "a row without a key", "en", "web", 1), (8, "漢字かな交じり文です。\n\U0001f600 é é", "ja", "web", 1),
    ]
    # Names that the operators use themselves.
    return spark.createDataFrame(
        [(*r, "a", 0, 0.5, 7) for r in rows], SCHEMA + ", row string, rank int, score double, component long")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
