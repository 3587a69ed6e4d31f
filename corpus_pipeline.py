"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with all their columns; the
last returns where every piece of them goes. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.llm import line_dedup, near_duplicates, packing, quality_rules, toxicity
from qalake.llm.jobs import table, vocabulary
from qalake.llm.joins import without
from qalake.session import free_shuffles, written


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves, or don't read like their language."""
    return without(docs, quality_rules.judge_documents(docs).where("NOT kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    return without(docs, toxicity.score_texts(docs, model).where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that repeat, or nearly repeat, those of earlier documents, and texts left with none."""
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    rest = line_dedup.remove_repeated_lines(docs)
    return rest.where("text IS NULL OR text != '' OR n_chars = 0").withColumn("n_chars", size)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group that shares 80 percent of its five-word shingles."""
    return without(docs, near_duplicates.group_near_duplicates(docs).where("NOT kept"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places what is left in training sequences of 4,096 tokens."""
    pieces = packing.cut_documents(docs, vocabulary("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packing.pack_pieces(pieces, capacity=4096)


STAGES = [
    ("quality_rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs, _ = written(stage(spark, docs, tables_dir), name)
        free_shuffles(spark)
    return docs
