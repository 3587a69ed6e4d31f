"""Quality rules for web text: surface statistics and n-gram perplexity bands per language.

Perplexity comes from a character n-gram model with modified Kneser-Ney smoothing, one for each language.
Spark counts the n-grams of every text and derives the probabilities, so the model grows with the corpus. It is a
table of n-gram codes. Its most frequent rows go to every task as sorted arrays; their number is fixed, and they
cover nearly all text. The rare rest is looked up by a join.

An n-gram that only one document holds counts as never seen. Otherwise noise would look likely, as the model has
read it too.

A document is rejected if its perplexity lies outside the band of its language. Bands are set from
all documents: the median of the language, plus and minus a multiple of the usual spread. Texts
far above look like noise, texts far below like repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalake.llm.batches import map_columns, slices
from qalake.session import remove_written, written

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
ORDER = 5
#: Bits of a symbol in the code of an n-gram. Code points that are equal in them share a symbol, which
#: happens in the largest scripts only.
SYMBOL_BITS = 12
#: How many n-grams every task holds, about 12 bytes each.
FREQUENT = 1 << 19


def ngram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of the texts in a row, and how many each text has.

    Every text is preceded by blanks, so that each of its characters ends one n-gram. Control characters,
    line breaks among them, count as blanks.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    pad = " " * (ORDER - 1)
    points = np.frombuffer((pad + pad.join(texts)).encode("utf-32-le"), np.uint32)
    symbols = (np.maximum(points, 32) & ((1 << SYMBOL_BITS) - 1)).astype(np.int64)
    codes = symbols[: len(symbols) - ORDER + 1].copy()
    for k in range(1, ORDER):
        codes <<= SYMBOL_BITS
        codes |= symbols[k : len(symbols) - ORDER + 1 + k]
    # The n-grams that end in the blanks before a text belong to no text.
    ends = np.cumsum(sizes + ORDER - 1) - (ORDER - 1)
    inside = np.ones(len(codes), bool)
    for k in range(ORDER - 1):
        inside[ends[:-1] + k] = False
    return codes[inside], sizes


def _by_language(langs: list[str | None]) -> dict[str, list[int]]:
    """The places of each language; texts without one belong together, under the empty name."""
    places: dict[str, list[int]] = {}
    for i, lang in enumerate(langs):
        places.setdefault(lang or "", []).append(i)
    return places


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(language, code, n) of every n-gram of `docs`; n is 0 if a single row holds all its occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 8 << 20):
                texts = part.column(1).to_pylist()
                for lang, places in _by_language(part.column(0).to_pylist()).items():
                    codes, sizes = ngram_codes([texts[i] for i in places])
                    if not len(codes):
                        continue
                    order = np.argsort(codes)
                    codes, rows = codes[order], np.repeat(np.arange(len(sizes)), sizes)[order]
                    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
                    several = np.minimum.reduceat(rows, starts) != np.maximum.reduceat(rows, starts)
                    yield pa.RecordBatch.from_pydict({
                        "language": pa.array([lang] * len(starts), pa.string()), "code": codes[starts],
                        "n": np.diff(np.append(starts, len(codes))), "n_rows": 1 + several.astype(np.int64)})

    counted = docs.where("text != ''").select("lang", "text").mapInArrow(
        count, "language string, code bigint, n bigint, n_rows bigint")
    return counted.groupBy("language", "code").agg(
        F.when(F.sum("n_rows") > 1, F.sum("n")).otherwise(F.lit(0).cast("bigint")).alias("n"))


def fit_model(counts: DataFrame) -> DataFrame:
    """(language, code, n, log_p): log2 probability of the last symbol of each n-gram, given those before it.

    Interpolated modified Kneser-Ney: shorter n-grams count the different symbols seen before them instead of
    their occurrences, and each length hands the weight of its discounts on to the next shorter one. Discounts
    for counts of one, two and three or more follow from the counts of counts. `counts` is read several times,
    so it should be stored. No group or join key has more rows than there are symbols.
    """
    levels, paths = {ORDER: counts}, []
    for length in range(ORDER - 1, 0, -1):
        ending = F.col("code").bitwiseAND(F.lit((1 << SYMBOL_BITS * length) - 1))
        # Every level feeds the next, its own probabilities and the discounts, so it is written once.
        levels[length], path = written(levels[length + 1].groupBy("language", ending.alias("code")).agg(
            F.count_if(F.col("n") > 0).alias("n")), "ngrams")
        paths.append(path)

    same = None
    for length, level in levels.items():
        some = level.agg(F.lit(length).alias("length"), *[F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)])
        same = some if same is None else same.unionAll(some)
    discounts = {r["length"]: _discounts(*r[1:]) for r in same.collect()}  # one row per length

    fitted = None
    for length in range(1, ORDER + 1):
        context = Window.partitionBy("language", F.shiftright("code", SYMBOL_BITS))
        discount = F.element_at(F.array(*map(F.lit, discounts[length])), F.least("n", F.lit(3)).cast("int") + 1)
        level = levels[length].select(
            "language", "code", "n", (F.col("n") - discount).alias("rest"),
            F.sum("n").over(context).alias("total"), F.sum(discount).over(context).alias("weight"),
            F.col("code").bitwiseAND(F.lit((1 << SYMBOL_BITS * (length - 1)) - 1)).alias("ending"))
        if fitted is None:
            level = level.withColumn("shorter", F.lit(2.0**-SYMBOL_BITS))
        else:
            level = level.join(fitted.select("language", F.col("code").alias("ending"), F.col("p").alias("shorter")),
                               ["language", "ending"])
        # A context that was never seen leaves everything to the shorter n-gram.
        p = F.when(F.col("total") > 0, (F.col("rest") + F.col("weight") * F.col("shorter")) / F.col("total"))
        fitted = level.select("language", "code", "n", F.coalesce(p, "shorter").alias("p"))
    model, _ = written(fitted.select("language", "code", "n", F.log2("p").cast("float").alias("log_p")), "model")
    for path in paths:
        remove_written(counts.sparkSession, path)
    return model


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What counts of zero, one, two, and three or more lose."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [0.0, 1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1)]
    # Small or very regular corpora have odd counts of counts; a discount must leave something over.
    return [float(min(max(d, 0.1 * (k > 0)), 0.9 * k)) for k, d in enumerate(raw)]


def surface_statistics(text: str) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text.

    Words are runs of anything but the six ASCII blanks. `n_dup_lines` counts lines with a word that
    equal an earlier line; `n_repeat_words` counts words inside any window of three words that the
    text holds at least twice, its first occurrence included.
    """
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated(words))


def _repeated(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    inside = np.zeros(len(words), bool)
    for some in (order[1:][equal], order[:-1][equal]):
        for k in range(3):
            inside[some + k] = True
    return int(np.count_nonzero(inside))


def score_documents(docs: DataFrame, model: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, lang, surface statistics, log2_perplexity per character) for every row of `docs`.

    A null text counts as empty; an empty text has no perplexity (null). Tasks hold the model's
    `frequent` most frequent n-grams; this number changes the way, not the result. An n-gram that the model
    lacks is as likely as any symbol.
    """
    spark = docs.sparkSession
    top = model.orderBy(F.desc("n"), "language", "code").limit(frequent).toArrow().sort_by("code")
    names, codes, log_p = (top[c].to_numpy() for c in ("language", "code", "log_p"))
    shared = spark.sparkContext.broadcast({
        name: (codes[names == name], log_p[names == name]) for name in set(names.tolist())})

    def convert(keys: list, langs: list, texts: list) -> tuple:
        texts = ["" if t is None else t for t in texts]
        known, rare = [0.0] * len(texts), [[]] * len(texts)
        for lang, places in _by_language(langs).items():
            codes, sizes = ngram_codes([texts[i] for i in places])
            sorted_codes, log_p = shared.value.get(lang, (np.array([-1]), np.zeros(1, np.float32)))
            at = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
            found = sorted_codes[at] == codes
            upto = np.concatenate([[0.0], np.cumsum(np.where(found, log_p[at], 0), dtype=np.float64)])
            missing, others = np.concatenate([[0], np.cumsum(~found)]), codes[~found]
            ends = np.cumsum(sizes)
            for i, start, end in zip(places, (ends - sizes).tolist(), ends.tolist(), strict=True):
                known[i], rare[i] = upto[end] - upto[start], others[missing[start] : missing[end]]
        return keys, langs, *map(list, zip(*map(surface_statistics, texts), strict=True)), list(map(len, texts)), known, rare

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = map_columns(
        docs, ["doc_id", "lang", "text"], convert,
        f"doc_id bigint, lang string, {', '.join(f'{c} bigint' for c in counts)}, size bigint, known double, rare array<bigint>",
        [pa.int64(), pa.string(), *[pa.int64()] * 6, pa.float64(), pa.list_(pa.int64())],
        ["doc_id", "lang", *counts, "size", "known", "rare"],
    )
    scored, _ = written(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (
        scored.select("row", F.coalesce("lang", F.lit("")).alias("language"), F.explode("rare").alias("code"))
        .join(model.select("language", "code", "log_p"), ["language", "code"], "left")
        .groupBy("row").agg(F.sum(F.coalesce("log_p", F.lit(-float(SYMBOL_BITS)))).alias("unknown"))
    )
    total = F.col("known") + F.coalesce("unknown", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "lang", *counts, F.when(F.col("size") > 0, -total / F.col("size")).alias("log2_perplexity"))


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    spreads: float = 8.0, least_width: float = 0.15) -> DataFrame:
    """Statistics and verdict of every row of `docs` (doc_id, lang, text).

    `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of the words in
    repeated windows. `kept`: not failed, and log2 perplexity inside the band of the document's
    language: the median of its documents that pass the base rules, plus and minus `spreads` times
    half their interquartile range (`least_width` at least). Documents without a language share
    one band. Repeated rows and null keys are judged like any other row.
    """
    counts, counts_path = written(count_ngrams(docs), "ngrams")
    model = fit_model(counts)
    remove_written(docs.sparkSession, counts_path)
    # The bands need all scores before the first verdict, so the scores are written once.
    scored, _ = written(score_documents(docs, model).withColumn("base_failed", _fails(min_words, max_repeat_percent)), "judged")
    quartiles = F.percentile_approx("log2_perplexity", [0.25, 0.5, 0.75], 10_000)
    bands = scored.where(~F.col("base_failed")).groupBy(F.col("lang").alias("band")).agg(quartiles.alias("q"))
    width = F.greatest(F.lit(least_width), spreads * (F.col("q")[2] - F.col("q")[0]) / 2)
    inside = F.abs(F.col("log2_perplexity") - F.col("q")[1]) <= width
    return (
        scored.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop("band", "q")
    )


def _fails(min_words: int, max_repeat_percent: int) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
