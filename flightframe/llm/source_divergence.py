"""How the vocabulary of each source differs from the other sources of its language.

Word counts are kept as bitmaps: a set of terms, one bit each, for every source and count.  For
two sources, the terms that one has c times and the other d times are the AND of two bitmaps, and
their number is its popcount.  As all these terms add the same value to the divergence, it is
multiplied by their number.  Terms that a source does not have are the complement of its bitmaps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightframe.llm.positions import with_running_totals
from flightframe.llm.selection import saved
from flightframe.llm.text import map_texts, mix, record, words

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
# Terms whose bitmaps one call compares; it holds at most so many counts of each source.
SLAB = 4096
# Bitmaps that are compared with all others at once.
ROWS = 512

# What each byte is read as: A to Z as a to z, and other ASCII characters as a blank.
_LETTERS = np.array([ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c > 127 else 32
                     for c in range(256)], np.uint8)


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The different terms of each group in a run of documents."""
    w = words(batch["text"], read_as=_LETTERS)
    hashes, text_of = w.hashes(), w.text_of
    lang, source = (batch[c].dictionary_encode() for c in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.uint64) * np.uint64(len(source.dictionary)) + source.indices.to_numpy()
    _, at, term, n = np.unique(mix(hashes + group[text_of].astype(np.uint64)), return_index=True, return_inverse=True,
                               return_counts=True)
    _, once = np.unique(mix(hashes + text_of.astype(np.uint64)), return_index=True)
    row = pa.array(text_of[at])
    return record(lang=batch["lang"].take(row), source=batch["source"].take(row), term=w.strings(at), n=n,
                  n_docs=np.bincount(term[once], minlength=len(at)))


def term_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                source_column: str = "source") -> DataFrame:
    """``n`` occurrences of each ``term`` per ``lang`` and ``source``, and ``n_docs`` documents with it.

    A term is a run of letters a to z and characters beyond ASCII; only A to Z are lower-cased.
    Nulls count as ''.
    """
    rows = docs.select(*_group(lang_column, source_column), F.col(text_column).alias("text"))
    found = map_texts(rows, "text", _count, "lang string, source string, term string, n long, n_docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _group(lang: str, source: str) -> list[Column]:
    return [F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
            for name, column in (("lang", lang), ("source", source))]


def _share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a term in billionths, exact for counts of any size."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    scaled = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(19,0)"))


def _compare(table: pa.Table) -> pa.Table:
    """For each two sources, the divergence that the terms of one slab add.

    Rows with a null ``word`` name every source of the language and its share for an absent term;
    the others have the bitmap of a source's terms with one count, in a word of 64 terms.
    """
    names, source = np.unique(table["source"].to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    share, bits = table["share"].to_numpy(), table["bits"].to_numpy().view(np.uint64)
    absent = table["word"].is_null().to_numpy()
    word = table["word"].fill_null(-1).to_numpy()
    n = len(names)
    absent_share = np.zeros(n, np.int64)
    absent_share[source[absent]] = share[absent]
    order = np.argsort(word, kind="stable")[np.count_nonzero(absent):]
    sums = np.zeros((n, n), np.int64)
    for rows in np.split(order, np.flatnonzero(np.diff(word[order])) + 1):
        present = np.zeros(n, np.uint64)
        np.bitwise_or.at(present, source[rows], bits[rows])
        sets = np.append(bits[rows], np.bitwise_or.reduce(present) & ~present)
        of, p = np.append(source[rows], np.arange(n)), np.append(share[rows], absent_share)
        for start in range(0, len(sets), ROWS):
            some = slice(start, start + ROWS)
            common = np.bitwise_count(sets[some, None] & sets[None, :])
            a, b = np.nonzero(common)
            value = (p[some][a] - p[b]) ** 2 // p[b] * common[a, b]
            np.add.at(sums, (of[some][a], of[b]), value)
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    lang = pa.array([table["lang"][0].as_py()] * len(one), pa.string())
    return pa.Table.from_batches([record(lang=lang, source=pa.array(names[one], pa.string()),
                                         other=pa.array(names[other], pa.string()), value=sums[one, other])])


def divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
               source_column: str = "source") -> DataFrame:
    """How far each source's shares of terms are from those of the other sources, and which terms it
    uses more than its language does.

    Terms in at least ``MIN_DOCUMENTS`` documents of their language count.  A share p is smoothed by
    one and given in billionths; the distance of p from q is ``floor((p - q)^2 / q)``.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value, then item), where part
    is ``pair`` for the sum over all terms against the source ``item``, and ``term`` for the
    ``TOP_TERMS`` terms that the source has and that lie furthest above their share in the language.

    Nulls count as ''.  A source without terms has pairs only, the only source of a language has
    terms only, and no documents give no rows.
    """
    counts = saved(term_counts(docs, text_column, lang_column, source_column))
    kept = (counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("lang_n"))
            .where(F.col("n_docs") >= MIN_DOCUMENTS))
    # Frequent terms come first, so that most words of 64 terms have few different counts.
    placed = saved(with_running_totals(
        kept.select("lang", (-F.col("lang_n")).alias("rare"), "term", "lang_n", F.lit(1).alias("one")),
        ["lang", "rare", "term"], {"place": "one"}).select("lang", "term", "lang_n", "place"))
    cells = saved(counts.join(placed, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "place"))

    langs = placed.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = saved(docs.select(*_group(lang_column, source_column)).distinct()
                   .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                   .withColumns({c: F.coalesce(c, none) for c in ("total", "terms", "lang_total")}))
    shared = cells.join(groups, ["lang", "source"]).withColumns({
        "share": _share("n", "total", "terms"), "lang_share": _share("lang_n", "lang_total", "terms")})

    slab, word = F.shiftright("place", SLAB.bit_length() - 1), F.shiftright("place", 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    levels = (shared.groupBy("lang", slab.alias("slab"), word.alias("word"), "source", "share")
              .agg(F.bit_or(bit).alias("bits")))
    absent = (placed.select("lang", slab.alias("slab")).distinct().join(groups.where("terms > 0"), "lang")
              .select("lang", "slab", F.lit(None).cast("long").alias("word"), "source",
                      _share(F.lit(0), "total", "terms").alias("share"), F.lit(0).cast("long").alias("bits")))
    sums = (levels.unionByName(absent).groupBy("lang", "slab")
            .applyInArrow(_compare, "lang string, source string, other string, value long")
            .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))
    other = groups.select("lang", F.col("source").alias("other"))
    pairs = (groups.select("lang", "source").join(other, "lang").where("source <> other")
             .join(sums, ["lang", "source", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                     F.coalesce("value", none).alias("value")))
    above = F.col("share") - F.col("lang_share")
    terms = shared.where(above > 0).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.call_function("div", above * above, F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(f"rank <= {TOP_TERMS}"))
