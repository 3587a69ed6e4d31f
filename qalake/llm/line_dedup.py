"""Removal of repeated and nearly repeated lines across documents, in DataFrame operations only.

1. Equal lines form a class. Each class gets a MinHash signature of its character shingles, which is cut
   into bands. A short line has a shingle at every position. Signatures of long lines keep to the shingles that
   start a word or follow a mark, so their number follows the words and the signature stays cheap; a line with
   few blanks for its length is treated as a short one.
2. Classes that share a band are compared by the exact Jaccard similarity of their ten-character shingles from
   every position of the line: first each with a few classes of the band, its hubs. Classes similar to the same
   hub are thereby linked with each other; those outside the largest group of the band are then compared with all
   others of the band, block by block. A few bits per class rule out most pairs without a look at their shingles.
3. Similar classes are joined into components by a distributed union-find, and each component keeps
   the line that comes first; all its other lines are removed.

Tables that only one step needs are deleted after it, as are the shuffle files that no frame needs any more.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake.llm.joins import beside
from qalake.operators.graph import connected_components
from qalake.session import free_shuffles, remove_written, written

SHINGLE = 10
#: A band is compared in blocks of about so many classes.
BLOCK = 500
#: In a family of near copies, any two can be just too different. With more hubs, fewer copies stay without a link.
HUBS = 6
#: Words of 64 bits that rule out pairs.
WORDS = 16
BANDS = 8
ROWS = 3
#: The smallest hashes of a line stand for all of them in its signature.
SAMPLE = 24
#: Lines of up to so many characters have a shingle at every position in their signature.
SHORT = 100
#: So do those with fewer blanks than one in so many characters.
SPARSE = 12
#: All shingles of a line.
EVERYWHERE = rf"(?s)(?=(.{{{SHINGLE}}}))"
#: Those in the signature of a long line: after all but letters with case.
AFTER_BREAKS = rf"(?s)[\p{{Ll}}\p{{Lu}}]*+[^\p{{Ll}}\p{{Lu}}](?=(.{{{SHINGLE}}}))"


def _lines(docs: DataFrame) -> DataFrame:
    """(row, doc_id, line_no, line, line_id); equal rows of `docs` are one row."""
    row = F.xxhash64("doc_id", "text").alias("row")
    lines = docs.where("text IS NOT NULL").select(row, "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line_id", F.xxhash64("line"))


def _shingles(line: Column, pattern: str, digest: Callable[[Column], Column]) -> Column:
    """The distinct shingles that `pattern` finds, hashed."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.lower(line), F.lit(pattern), F.lit(1)), lambda s: digest(s)))


def _samples(line: Column) -> Column:
    """The smallest hashes of a line's shingles, of those at every position and of those after breaks, or null.

    Lines near the bounds have both, so that each meets all lines that can be similar to it.
    """
    size, words = F.length(line), F.size(F.split(line, " "))
    everywhere = (size >= SHINGLE) & ((size <= SHORT) | (size > SPARSE * words))
    by_word = (size > SHORT * 3 // 4) & (size < 2 * SPARSE * words)
    return F.array(*(F.when(some, F.slice(F.sort_array(_shingles(text, pattern, F.xxhash64)), 1, SAMPLE))
                     for some, text, pattern in ((everywhere, line, EVERYWHERE), (by_word, F.concat(F.lit(" "), line), AFTER_BREAKS))))


def _bands(sample: Column) -> Column:
    """One key per band, from the first or last shingle in each of a few orders.

    Two lines agree on a band about as often as the power of their similarity. Each order gives two bands one
    shingle, its first and its last, which are as independent as those of two orders.
    """
    source = random.Random(11)
    orders = F.array(*(F.transform(sample, _rank(source.getrandbits(40) | 1 << 40)) for _ in range(BANDS * ROWS // 2)))
    ends = F.flatten(F.transform(orders, lambda order: F.array(F.array_min(order), F.array_max(order))))
    # As the element of an array, the shingles found are computed once for all bands.
    return F.transform(F.array(ends), lambda e: F.array(
        *(F.xxhash64(F.lit(b), *(e[b + BANDS * r] for r in range(ROWS))) for b in range(BANDS))))[0]


def _rank(order: int) -> Callable[[Column], Column]:
    """Shingles come in the order of their remainders. Only one parameter: a second one would be the position."""
    return lambda h: h % F.lit(order)


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """All rows and columns of `docs`, with a line of `text` removed if it repeats an earlier one.

    Lines count as repeated if they are equal, or if their shingles share at least `percent` of their
    union. The earliest line stays: that of the smallest doc_id, null first, and there the first. Lines of
    fewer than ten characters only count if equal, and without a word they always stay. A document can become empty but is not
    dropped, a null text stays null, and equal rows of `docs` stay equal. Equality is by 64-bit hash.
    """
    spark = docs.sparkSession
    lines = _lines(docs).where((F.length("line") >= SHINGLE) | F.col("line").rlike(r"\S"))
    first = F.struct("doc_id", "row", "line_no")
    classes = (
        lines.withColumn("samples", _samples(F.col("line")))
        .select("line_id", first.alias("first"), F.flatten(F.transform(F.array_compact("samples"), _bands)).alias("bands"))
        .groupBy("line_id").agg(F.min("first").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    )
    classes, classes_path = written(classes, "lines")
    links, scratch = _similar(lines, classes, percent)
    components, components_path = written(connected_components(links, "a", "b"), "components")
    for path in scratch:
        remove_written(spark, path)

    # What stays of every class that has copies or relatives.
    known = classes.select("line_id", "first", "copies").join(
        components.select(F.col("node").alias("line_id"), "component"), "line_id", "left")
    known = known.where("copies > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "line_id"))
    stays = known.groupBy("component").agg(F.min("first").alias("stays"))
    known, known_path = written(known.join(stays, "component").select("line_id", "stays"), "repeated")

    judged = beside(_lines(docs).select("line_id", "row", "doc_id", "line_no"), known, known_path, "line_id", "left")
    removed = F.coalesce(~first.eqNullSafe(F.col("stays")), F.lit(False))
    marks = (
        judged.select("row", "line_no", (F.col("stays").isNotNull() & removed).alias("removed"))
        .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("line_no", "removed"))).alias("marks"))
        .where(F.exists("marks", lambda m: m["removed"]))
    )
    row, removed = (f"_{name}{'_' * max(map(len, docs.columns))}" for name in ("row", "removed"))  # longer than any other
    marks, marks_path = written(marks.select(F.col("row").alias(row), F.col("marks.removed").alias(removed)), "removed")
    for path in (classes_path, components_path, known_path):
        remove_written(spark, path)
    free_shuffles(spark)

    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.get(removed, i)), "\n")
    return (
        beside(docs.withColumn(row, F.xxhash64("doc_id", "text")), marks, marks_path, row, "left")
        .withColumn("text", F.when(F.col(removed).isNull(), F.col("text")).otherwise(rest))
        .select(docs.columns)
    )


def _similar(lines: DataFrame, classes: DataFrame, percent: int) -> tuple[DataFrame, list[str]]:
    """(a, b): enough similar classes to connect all that share a band and are similar; and the tables it reads."""
    spark, scratch = lines.sparkSession, []

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame, path = written(frame, name)
        scratch.append(path)
        return frame

    keys = classes.select("line_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = keep(shared.select("band", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")), "bands")
    free_shuffles(spark)
    members = keep(beside(keys, shared, scratch[-1], "band"), "members")
    free_shuffles(spark)
    wanted = keep(members.select("line_id").distinct(), "candidates")
    texts = beside(lines.select("line_id", "line"), wanted, scratch[-1], "line_id").groupBy("line_id").agg(F.first("line").alias("line"))
    sets = keep(texts.select("line_id", _shingles(F.col("line"), EVERYWHERE, F.hash).alias("set")), "shingles")
    free_shuffles(spark)

    members = keep(members.join(_bits(sets), "line_id"), "compared")
    free_shuffles(spark)
    # Shingles that only one of the two has: as many at least as bits that differ.
    differing = sum((F.bit_count(F.col(f"x.bits{w}").bitwiseXOR(F.col(f"y.bits{w}"))) for w in range(WORDS)), F.lit(0))
    likely = (100 + percent) * differing <= (100 - percent) * (F.col("x.n") + F.col("y.n"))
    same_band = F.col("x.band") == F.col("y.band")
    pair = F.least("x.line_id", "y.line_id").alias("a"), F.greatest("x.line_id", "y.line_id").alias("b")

    hubs = members.groupBy("band").agg(F.array_distinct(F.array(
        *(F.min_by("line_id", F.xxhash64("line_id", "band", F.lit(i))) for i in range(HUBS)))).alias("hubs"))
    hubs = members.join(hubs.select("band", F.explode("hubs").alias("line_id")), ["band", "line_id"], "left_semi")
    other = F.col("x.line_id") != F.col("y.line_id")
    to_hub = keep(members.alias("x").join(hubs.alias("y"), same_band & other & likely).select(*pair).distinct(), "to_hub")
    free_shuffles(spark)
    near = keep(_confirmed(to_hub, sets, percent), "near")
    free_shuffles(spark)
    groups = keep(connected_components(near, "a", "b"), "groups")
    owned = members.select("band", "line_id").join(groups.select(F.col("node").alias("line_id"), F.col("component").alias("own")),
                                                   "line_id", "left").withColumn("own", F.coalesce("own", "line_id"))
    # A band whose classes are all in one group is done.
    largest = owned.groupBy("band", "own").agg(F.count("*").alias("size")).groupBy("band").agg(
        F.max(F.struct("size", "own"))["own"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    owned = keep(owned.join(largest, "band").select("band", "line_id", "own", (F.col("own") == F.col("main")).alias("linked")), "open")
    members = members.join(owned, ["band", "line_id"])
    block = F.pmod(F.xxhash64("line_id"), F.col("blocks")).cast("int")
    x = members.where("NOT linked").withColumn("block", block).alias("x")
    y = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("y")
    # Of two classes outside the largest group, the smaller is x.
    once = (F.col("x.own") != F.col("y.own")) & (F.col("y.linked") | (F.col("x.line_id") < F.col("y.line_id")))
    rest = x.join(y, same_band & (F.col("x.block") == F.col("y.block")) & once & likely).select(*pair).distinct()
    rest = keep(rest.join(to_hub, ["a", "b"], "left_anti"), "pairs")
    return near.unionByName(_confirmed(rest, sets, percent)), scratch


def _bits(sets: DataFrame) -> DataFrame:
    """(line_id, n, bits0, ...): the size of each set, and for each bit whether an odd number of shingles falls on it."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("h", F.lit(64)).cast("int"))
    word = F.pmod(F.shiftright("h", 6), F.lit(WORDS))
    return sets.select("line_id", F.explode("set").alias("h")).groupBy("line_id").agg(
        F.count("*").alias("n"), *(F.bit_xor(F.when(word == w, bit).otherwise(0)).alias(f"bits{w}") for w in range(WORDS)))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least `percent` of their union."""
    x, y = (sets.select(F.col("line_id").alias(side), F.col("set").alias(name)) for side, name in (("a", "x"), ("b", "y")))
    # Only sets that are compared have to move.
    both = pairs.join(x, "a").join(y.join(pairs.select("b"), "b", "left_semi"), "b")
    union = F.size(F.array_distinct(F.concat("x", "y")))
    return both.where((100 + percent) * union <= 100 * (F.size("x") + F.size("y"))).select("a", "b")
