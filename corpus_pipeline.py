"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents its predecessor kept and the folder of the source
tables.  ``run`` saves every stage under the checkpoint folder, so a lost executor repeats
tasks of one stage and not the stages before it.

A stage deletes what its predecessor kept for itself, unless its documents are still read from it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightframe.llm import language_id, ngram_join, packing, quality_rules, substring_dedup
from flightframe.llm.queries import WORD_TOKENIZER, tokenizer_file
from flightframe.llm.selection import discard, join_ids, listing_saved, saved
from flightframe.session import checkpoint_root


ROW = "corpus_row"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# What the last stage over each folder of source tables saved for its own use.
_kept: dict[str, list[str]] = {}


def _frees_space(stage: Stage, is_first: bool = False) -> Stage:
    """The stage, which begins by deleting what its predecessor saved; the first has none."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        earlier = [] if is_first else _kept.pop(sf_dir, [])
        files = docs.inputFiles() if earlier else []
        read = [folder for folder in earlier if any(folder in file for file in files)]
        discard(docs.sparkSession, [folder for folder in earlier if folder not in read])
        with listing_saved() as made:
            result = stage(spark, docs, sf_dir)
        _kept[sf_dir] = [*read, *made]
        return result

    return run_stage


def _numbered(docs: DataFrame, in_order: bool = False) -> DataFrame:
    """The documents saved with a number for each row, since ids may be missing or shared.  With
    ``in_order``, numbers rise with the ids, and rows without an id come last."""
    if in_order:
        order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    numbers = saved(rejected.select(F.col("id").alias(ROW)))
    return join_ids(rows, numbers, "left_anti").drop(ROW)


@partial(_frees_space, is_first=True)
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus names: those without letters and
    those that even the best language fits badly.  A corpus that names none stays whole."""
    model = language_id.train(docs)
    if model is None:
        return docs
    rows = _numbered(docs)
    found = saved(language_id.predict(rows, model, id_column=ROW))
    return _without(rows, language_id.in_no_language(found))


@_frees_space
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far outside what is usual in their
    language and source."""
    rows = _numbered(docs)
    return _without(rows, quality_rules.judge(rows, id_column=ROW).where("not kept"))


@_frees_space
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = _numbered(docs, in_order=True)
    return _without(rows, ngram_join.near_duplicates(rows, id_column=ROW).where("id <> component_id"))


@_frees_space
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has.  Other texts stay as
    they are."""
    others = [c for c in docs.columns if c != "text"]
    found = substring_dedup.remove_repeated_passages(_numbered(docs, in_order=True), id_column=ROW, carry=others)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


@_frees_space
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places in training sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file(WORD_TOKENIZER)).withColumnRenamed("id", "doc_id")


STAGES = [("language", identify_language), ("quality", apply_quality_rules),
          ("near_duplicates", drop_near_duplicates), ("repeated_passages", drop_repeated_passages),
          ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each is written as Parquet and read again.  Only the
    newest output stays."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        discard(spark, before + _kept.pop(sf_dir, []))
        before = [f"{folder}/{name}"]
    return docs
