"""Shards of documents along a Hilbert curve through their metadata.

Each metadata column becomes a coordinate; documents near each other on the curve resemble
each other in every column, so each run of the curve covers a small box and a reader that
filters on any of the columns skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.llm.positions import with_running_totals
from flightframe.llm.selection import discard, drop_finished_plans, listing_saved, saved

BITS = 8
_ROW_BITS = 33  # monotonically_increasing_id(): partition above, row within it below


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Distance along the Hilbert curve of points (one row each, coordinates below
    2^bits), by Skilling's transform of the coordinates."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | (x[i] >> bit) & 1
    return out


def _name_steps(docs: DataFrame, column: str) -> list[tuple[str, int]]:
    """Up to 255 names in order, each with the coordinate from it on to the next.  Coordinates
    follow the share of rows with a lower name, so frequent names lie far apart."""
    names = (docs.groupBy(F.col(column).cast("string").alias("name")).agg(F.count("*").alias("n"))
             .where("name is not null"))
    step = F.expr(f"before * {(1 << BITS) - 1} div {max(1, docs.count())} + 1")
    found = with_running_totals(names, ["name"], {"before": "n"}).groupBy(step.alias("step")).agg(F.min("name"))
    return sorted((name, place) for place, name in found.collect())


def _name_coordinates(names: pd.Series, steps: list[tuple[str, int]]) -> np.ndarray:
    """The coordinate of each name, 0 for null."""
    at, distinct = pd.factorize(names)
    starts = np.array([name for name, _ in steps], object)
    step = np.searchsorted(starts, np.array([*distinct], object), "right") - 1
    return np.append(np.array([place for _, place in steps], np.int64)[step], 0)[at]


def _along_curve(docs: DataFrame, id_column: str, text_column: str, lang_column: str,
                 source_column: str) -> DataFrame:
    """Whole documents, each as one struct, dealt to partitions and sorted along the curve."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = F.octet_length(text)
    quantiles = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    sizes = docs.agg(F.percentile_approx(size, quantiles, 2_000)).first()[0] or []
    langs, sources = (_name_steps(docs, c) for c in (lang_column, source_column))

    @F.pandas_udf("long")
    def on_curve(lang: pd.Series, source: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([
            _name_coordinates(lang, langs), _name_coordinates(source, sources), np.searchsorted(sizes, size)], axis=1)))

    order = ["curve", "id", "text_crc32"]
    return (docs.select(F.struct(*docs.columns).alias("document"), F.col(id_column).alias("id"),
                        F.crc32(text).alias("text_crc32"),
                        on_curve(F.col(lang_column).cast("string"), F.col(source_column).cast("string"), size)
                        .alias("curve"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("document", "curve", F.monotonically_increasing_id().alias("row")))


def write_shards(docs: DataFrame, shards: int, path: str, id_column: str = "doc_id",
                 text_column: str = "text", lang_column: str = "lang",
                 source_column: str = "source") -> DataFrame:
    """Cut the curve through language, source and text size into ``shards`` runs whose numbers of
    documents differ by one at most, write each to a folder of its own under ``path``, and return
    the written table.

    Its columns are ``document`` (all columns of the row, whatever their names), ``curve``, ``slot``,
    the place in the shard, and ``shard``.  Equal points are ordered by id, then by the checksum of
    the text; rows equal in all of these are interchangeable.  Every row is written once, also
    those without an id or with one that others have.  A null text counts as empty; an empty table
    gives an empty table.
    """
    spark = docs.sparkSession
    part = F.shiftright("row", _ROW_BITS)
    with listing_saved() as made:
        rows = saved(_along_curve(docs, id_column, text_column, lang_column, source_column))
        drop_finished_plans(spark)  # the shuffled texts, before they are written again
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        # One row for each shuffle partition.
        parts = saved(rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
                      .select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    total = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    placed = (rows.join(F.broadcast(parts), part == F.col("part"))
              .withColumn("place", F.col("first") + F.col("row").bitwiseAND((1 << _ROW_BITS) - 1))
              .withColumn("shard", F.expr(f"cast(place * {shards} div {max(1, total)} as int)"))
              .withColumn("slot", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}"))
              .select("document", "curve", "slot", "shard"))
    (placed.sortWithinPartitions("shard", "slot")
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))
    discard(spark, made)
    return spark.read.schema(placed.schema).parquet(path)
