"""Language identification with a small convolutional network over bytes, in numpy.

A text is read in windows of fixed length. Filters of several widths slide over the bytes of a window,
each keeps its strongest response, and a softmax turns those into language probabilities. A first
layer over single bytes is a table look-up, so training and use need nothing but array indexing. All
windows of a text count towards its language.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.batches import map_columns
from qalake.llm.sampling import hashed_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def windows(text: bytes) -> np.ndarray:
    """The text as rows of WINDOW bytes, the last one filled up with zeros."""
    rows = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class Network:
    languages: list[str]
    tables: list[np.ndarray]  #: per width: response of each filter to each byte at each position
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    pairs: list[np.ndarray] = field(default_factory=list)  #: the same tables for two bytes at once

    def responses(self, batch: np.ndarray) -> list[np.ndarray]:
        """Per width, the response of every filter at every place of every window."""
        out = []
        for width, table in zip(WIDTHS, self.tables, strict=True):
            places = WINDOW - width + 1
            total = table[0][batch[:, :places]]
            for k in range(1, width):
                total += table[k][batch[:, k : k + places]]
            out.append(total)
        return out

    def prepare(self) -> Network:
        self.pairs = [(t[0][:, None] + t[1][None]).reshape(65536, -1) for t in self.tables]
        self.pairs.append((self.tables[2][2][:, None] + self.tables[2][3][None]).reshape(65536, -1))
        return self

    def log_probabilities(self, batch: np.ndarray) -> np.ndarray:
        """log probability of every language for every window, with the tables for byte pairs."""
        two = batch[:, :-1].astype(np.int32) * 256 + batch[:, 1:]
        peaks = [
            np.take(self.pairs[0], two, axis=0).max(axis=1),
            (np.take(self.pairs[1], two[:, :-1], axis=0) + np.take(self.tables[1][2], batch[:, 2:], axis=0)).max(axis=1),
            (np.take(self.pairs[2], two[:, :-2], axis=0) + np.take(self.pairs[3], two[:, 2:], axis=0)).max(axis=1),
        ]
        hidden = np.maximum(np.concatenate(peaks, axis=1) + self.bias, 0)
        return _log_softmax(hidden @ self.dense + self.dense_bias)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit(texts: list[str], labels: list[str], steps: int = 500, batch_size: int = 128, seed: int = 0) -> Network:
    """Train by Adam on random windows of the texts. A maximum passes its gradient to one place only."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    size = FILTERS * len(WIDTHS)
    net = Network(languages, [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(size, np.float32), random.normal(0, 0.1, (size, len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32))
    pool = {name: [] for name in languages}
    for text, label in zip(texts, labels, strict=True):
        if LETTER.search(text):
            pool[label].append(text.encode())
    trainable = [i for i, name in enumerate(languages) if pool[name]]
    if not trainable:
        return net.prepare()

    weights = [*net.tables, net.bias, net.dense, net.dense_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        y = random.choice(trainable, batch_size)
        batch = np.zeros((batch_size, WINDOW), np.uint8)
        for row, label in enumerate(y):
            texts_of = pool[languages[label]]
            text = texts_of[random.integers(len(texts_of))]
            at = random.integers(max(len(text) - WINDOW // 2, 1))
            # Windows of all lengths, as short texts and the ends of long ones give them.
            cut = text[at : at + int(random.choice([WINDOW, WINDOW, 64, 24]))]
            batch[row, : len(cut)] = np.frombuffer(cut, np.uint8)
        gradients = _gradients(net, batch, y)
        for weight, gradient, (first, second) in zip(weights, gradients, moments, strict=True):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            weight -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return net.prepare()


def _gradients(net: Network, batch: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    rows = np.arange(len(batch))
    places, peaks = [], []
    for response in net.responses(batch):
        places.append(response.argmax(axis=1))
        peaks.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
    hidden = np.maximum(np.concatenate(peaks, axis=1) + net.bias, 0)
    error = np.exp(_log_softmax(hidden @ net.dense + net.dense_bias))
    error[rows, y] -= 1
    error /= len(batch)
    back = (error @ net.dense.T) * (hidden > 0)
    tables = []
    for i, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
        gradient = np.zeros_like(net.tables[i])
        for k in range(width):
            np.add.at(gradient[k], (batch[rows[:, None], place + k], np.arange(FILTERS)),
                      back[:, i * FILTERS : (i + 1) * FILTERS])
        tables.append(gradient)
    return [*tables, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def train(docs: DataFrame, per_language: int = 800) -> Network:
    """Fit on about `per_language` documents (doc_id, text, lang) of each language."""
    chosen = hashed_sample(docs.where("doc_id IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang"),
                           "lang", per_language)
    rows = (
        docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
        .select("text", "lang").orderBy(F.xxhash64("text"), "text", "lang").toArrow()
    )
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`.

    The windows of a text vote with their log probabilities, weighted by the bytes they hold; `score` is
    the share of the winner in the mean vote. A text that is null or has no letter is `und` with score 0,
    as is every text if the network has learned no language. Repeated rows and null keys are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def convert(keys: list, texts: list) -> tuple:
        net = shared.value
        known = [bool(t and net.languages and LETTER.search(t)) for t in texts]
        cut = [windows(t.encode()) for t, k in zip(texts, known, strict=True) if k]
        if not cut:
            return keys, [UNKNOWN] * len(keys), [0.0] * len(keys)
        rows = np.concatenate(cut)
        votes = np.concatenate([net.log_probabilities(rows[i : i + 256]) for i in range(0, len(rows), 256)])
        weight = (rows != 0).sum(axis=1, keepdims=True)
        starts = np.cumsum([0] + [len(c) for c in cut[:-1]])
        mean = np.add.reduceat(votes * weight, starts) / np.maximum(np.add.reduceat(weight, starts), 1)
        share = np.exp(_log_softmax(mean))
        found = zip(share.argmax(axis=1).tolist(), share.max(axis=1).tolist(), strict=True)
        best = [next(found) if k else None for k in known]
        return (keys, [UNKNOWN if b is None else net.languages[b[0]] for b in best],
                [0.0 if b is None else min(b[1], 1.0) for b in best])

    return map_columns(docs, ["doc_id", "text"], convert, "doc_id bigint, lang_pred string, score double",
                       [pa.int64(), pa.string(), pa.float64()], ["doc_id", "lang_pred", "score"])
