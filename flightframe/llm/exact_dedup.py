"""Equal documents, found by progressive refinement: rows are grouped by length and by a hash
of their first characters, and only where such a group has several rows is the rest of the text
read and hashed.

Which groups have several rows is told to the second reading of the table by a bitmap of fixed
size, so texts are never shuffled.  A false alarm costs one more hash and changes no result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightframe.llm.groups import with_group_totals
from flightframe.llm.selection import saved

PREFIX_CHARS = 256
# The bitmap has 64 bits for each of these words: 2 MB in all.
BITMAP_WORDS = 1 << 18


def ascii_lower(text: Column) -> Column:
    """A to Z as a to z; all other characters, accented ones too, stay as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _slot() -> Column:
    """The bit that stands for a beginning."""
    return F.pmod("beginning", F.lit(64 * BITMAP_WORDS))


def _shared_beginnings(rows: DataFrame) -> DataFrame:
    """One row with an array of 64-bit words, in which a bit is set for each ``beginning`` that
    several rows have."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (_slot() % 64).cast("int"))
    words = (rows.groupBy("beginning").count().where("count > 1")
             .groupBy((_slot() / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")))
    every = rows.sparkSession.range(BITMAP_WORDS).select(F.col("id").cast("int").alias("word"),
                                                         F.lit(0).cast("long").alias("bits"))
    full = words.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return full.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("at")).select("at.bits")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                hash_all: bool = False) -> DataFrame:
    """Which rows have the same text, A to Z read as a to z, and which of them stays.

    Returns for each row ``id``, ``keep_id`` (the largest id with that text), ``group_size``,
    ``kept`` (true for one row of each group) and ``text_sha256`` of the lower-cased text.  The
    hash of a text that shares its length and beginning with no other is null, as nothing needs
    it; ``hash_all`` fills it in.

    A null text equals an empty one.  Rows without an id take part, and stay only where no row
    of their group has one.  Of rows that share text and id, one stays.
    """
    text = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    rows = rows.withColumn("beginning", F.xxhash64(F.octet_length("text"), F.substring("text", 1, PREFIX_CHARS)))
    shared = _shared_beginnings(rows.select("beginning")).scalar()
    maybe = F.getbit(shared[(_slot() / 64).cast("int")], (_slot() % 64).cast("int")) == 1
    hashed = saved(rows.select(
        "id", F.monotonically_increasing_id().alias("row"), maybe.alias("maybe"),
        F.when(F.lit(True) if hash_all else maybe, F.sha2("text", 256)).alias("text_sha256")))

    last = F.max(F.struct("id", "row"))
    grouped = with_group_totals(
        hashed.where("maybe"), ["text_sha256"], "row",
        {"n": F.count("*"), "last": last}, {"group_size": F.sum("n"), "last": F.max("last")})
    alone = hashed.where("not maybe").withColumns(
        {"group_size": F.lit(1).cast("long"), "last": F.struct("id", "row")})
    return grouped.unionByName(alone).select(
        "id", F.col("last.id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256")
