"""Toxicity by multiple-instance learning: documents carry labels, sentences carry the reasons.

Each sentence has a probability of being offensive, from the stems of its words. A document is toxic
if any sentence is: the sentence probabilities are combined by noisy-or. Only that combination is
compared with the labels, so training itself finds out which sentences are to blame.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.batches import map_columns
from qalake.llm.sampling import hashed_sample

SENTENCE = re.compile(r"[^.!?\n]+")
EDGES = ".,;:!?'\"()[]{}<>#*$%&|-_/\\"


def stems(word: str) -> list[str]:
    """The word without case and outer punctuation, and its first four to six letters, marked `~`."""
    word = word.lower().strip(EDGES)
    return [word, *(f"{word[:n]}~" for n in (4, 5, 6) if len(word) >= n)] if word else []


@dataclass
class Model:
    weights: dict[str, float]
    bias: float


class WordScores(dict):
    """Score of each word form, computed when first asked for."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        score = sum(self.weights.get(s, 0.0) for s in stems(word))
        if len(self) > 300_000:
            self.clear()
        self[word] = score
        return score


def fit(texts: list[str], toxic: list[int], steps: int = 400, least_documents: int = 4) -> Model:
    """Train on whole documents with gradient descent on the noisy-or likelihood.

    Only stems that at least `least_documents` toxic documents hold, and that are clearly commoner
    there than elsewhere, get a weight. Weights are never negative: no word excuses another.
    """
    seen = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        seen[label].update({s for w in set(text.split()) for s in stems(w)})
    sizes = max(sum(toxic), 1), max(len(toxic) - sum(toxic), 1)
    chosen = [s for s, n in seen[1].items() if n >= least_documents and n / sizes[0] > 4 * (seen[0][s] + 0.5) / sizes[1]]
    column = {s: i for i, s in enumerate(sorted(chosen))}

    # Sentences without any such stem differ in nothing, so their number per document is enough.
    plain, row, owner, rows, cols = np.zeros(len(texts)), 0, [], [], []
    for i, text in enumerate(texts):
        for sentence in SENTENCE.findall(text):
            found = [column[s] for w in sentence.split() for s in stems(w) if s in column]
            if found:
                rows += [row] * len(found)
                cols += found
                owner.append(i)
                row += 1
            else:
                plain[i] += 1
    rows, cols, owner = (np.array(x, np.int64) for x in (rows, cols, owner))

    y = np.array(toxic, bool)
    theta = np.full(len(column) + 1, 0.5)
    theta[-1] = -6.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(rows, theta[cols], row)
        total = plain * np.logaddexp(0, theta[-1]) + np.bincount(owner, np.logaddexp(0, z), len(texts))
        slope = np.where(y, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0) / max(len(texts), 1)
        sigma = slope[owner] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(cols, sigma[rows], len(column)), sigma.sum()
                             + (slope * plain).sum() / (1 + math.exp(-theta[-1])))
        gradient[:-1] += 1e-5 * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)
    return Model({s: float(theta[i]) for s, i in column.items() if theta[i] > 0}, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 4_000) -> Model:
    """Fit on about `per_label` documents of each label (0 and 1).

    `labels` holds doc_id and toxic; rows with a null in either, or without a document, teach nothing.
    """
    chosen = hashed_sample(labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)"),
                           "toxic", per_label)
    rows = (
        docs.select("doc_id", "text").where("text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id").select("text", "toxic").orderBy(F.xxhash64("text"), "text").toArrow()
    )
    return fit(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, sentences) for every row of `docs`.

    `score` is the probability that the text is toxic; `sentences` lists those that are more likely
    offensive than not: where they start and end, in code points, and their own probability. Null and
    empty texts have no sentence and score 0. Repeated rows and null keys are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    blamed = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def convert(keys: list, texts: list) -> tuple:
        bias, words = shared.value.bias, WordScores(shared.value.weights)
        calm = math.log1p(math.exp(bias))
        scores, sentences = [], []
        for text in texts:
            total, found = 0.0, []
            for match in SENTENCE.finditer(text or ""):
                evidence = sum(map(words.__getitem__, match.group().split()))
                if evidence:
                    z = bias + evidence
                    total += math.log1p(math.exp(min(z, 30.0)))
                    if z >= 0:
                        found.append({"start": match.start(), "end": match.end(), "score": 1 / (1 + math.exp(-z))})
                else:
                    total += calm
            scores.append(-math.expm1(-total))
            sentences.append(found)
        return keys, scores, sentences

    return map_columns(docs, ["doc_id", "text"], convert,
                       "doc_id bigint, score double, sentences array<struct<start: int, end: int, score: double>>",
                       [pa.int64(), pa.float64(), blamed], ["doc_id", "score", "sentences"])
