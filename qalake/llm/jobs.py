"""Runnable jobs over the document and page tables, each taking (spark, tables_dir).

`tables_dir` holds documents, labels and pages as Parquet. Vocabulary files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.llm import (
    bpe_codec,
    edit_fingerprints,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    quality_rules,
    resampling,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
    warc,
)
from qalake.llm.sampling import in_fold
from qalake.session import checkpoint_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of each of its prefixes, for a context of 1,024 tokens."""
    docs = table(spark, tables_dir, "documents")
    counted = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json"), max_tokens=1024)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"),
                          "budget_chars", "prefix_steps")


def document_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = bpe_codec.decode_tokens(bpe_codec.encode_texts(table(spark, tables_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface statistics, perplexity and verdict of every document."""
    judged = quality_rules.judge_documents(table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "log2_perplexity")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as WARC files in the shared folder, and lists the records read back."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    page, first = (F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint") for c in ("record_id", "refers_to"))
    return warc.read_archives(spark, path, "part-*").select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", first.alias("refers_to"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared with each other and the next one."""
    compared = edit_fingerprints.compare_with_edits(table(spark, tables_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 5, 0)
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.group_near_duplicates(table(spark, tables_dir, "documents"), words_each=3, percent=85)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places all documents in training sequences of at most 4,096 tokens."""
    docs = table(spark, tables_dir, "documents")
    pieces = packing.cut_documents(docs, vocabulary("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packing.pack_pieces(pieces, capacity=4096).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat, or nearly repeat, those of earlier ones."""
    return line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents"))


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable vectors as codes of eight parts, with their error and that of all vectors of their label."""
    codes, books = vector_codes.compress(table(spark, tables_dir, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def document_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three of 64 bits."""
    grouped = simhash.group_similar(table(spark, tables_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws the quarter of all documents that is most like the benchmark, with some chance."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
