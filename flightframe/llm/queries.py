"""Entry points: each applies one operator to the whole ``documents`` or ``pages`` table under
``path`` and returns a row per document, page or piece."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightframe.llm import (exact_dedup, filter_audit, fingerprints, hilbert_shards, html_text, language_id,
                             ngram_join, packing, quality_rules, sentence_pieces, source_divergence,
                             substring_dedup, token_files)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_sql(name: str) -> str:
    """What a query returns, as DuckDB SQL over the tables under their own names."""
    return (resources.files("flightframe.llm") / f"{name}.sql").read_text()


def _documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents.parquet")


def remove_repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Words left of every document without the passages of 50 words that an earlier one has."""
    found = substring_dedup.remove_repeated_passages(_documents(spark, path))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, path: str) -> DataFrame:
    """Text measures of every document and whether it passes the fixed and adaptive rules."""
    return quality_rules.judge(_documents(spark, path)).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept")


def shard_along_curve(spark: SparkSession, path: str) -> DataFrame:
    """Write documents to eight shards that follow a Hilbert curve through their metadata, with
    numbers of rows that differ by one at most, and read them back."""
    shards = hilbert_shards.write_shards(_documents(spark, path), 8, token_files.new_folder(spark, "shards"))
    text = F.coalesce("document.text", F.lit(""))
    return shards.select("document.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def link_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return ngram_join.near_duplicates(_documents(spark, path), shingle_words=4, percent=85).withColumnRenamed(
        "id", "doc_id")


def extract_main_text(spark: SparkSession, path: str) -> DataFrame:
    """The article text of every web page."""
    return (html_text.extract_text(spark.read.parquet(f"{path}/pages.parquet"))
            .select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")))


def pack_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packing.pack(_documents(spark, path), tokenizer_file(WORD_TOKENIZER)).withColumnRenamed("id", "doc_id")


def predict_language(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _documents(spark, path)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return (language_id.predict(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def store_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Write the token ids of all documents as addressable codes and read them back."""
    folder = token_files.new_folder(spark)
    token_files.write_tokens(_documents(spark, path), folder, tokenizer_file(WORD_TOKENIZER))
    return token_files.read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def fingerprint_edits(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_with_edits(_documents(spark, path)).withColumnRenamed("id", "doc_id")


def encode_sentence_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return sentence_pieces.encode_pieces(_documents(spark, path), tokenizer_file(PIECE_MODEL)).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_pieces"), "ids", "round_trip")


def measure_source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """How the words of every source differ from the other sources of its language."""
    return source_divergence.divergence(_documents(spark, path))


def find_exact_copies(spark: SparkSession, path: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    return exact_dedup.find_copies(_documents(spark, path), hash_all=True).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def audit_filters(spark: SparkSession, path: str) -> DataFrame:
    """What five filters remove from every source, in each order in which they can be applied."""
    labels = spark.read.parquet(f"{path}/labels.parquet")
    return filter_audit.audit(filter_audit.failed_filters(_documents(spark, path)), labels)
