"""Quality rules whose limits follow the data: one quantile sketch per language, source and
measure gives the range that is usual there, and documents far outside it are rejected.

The sketches merge, so a source with few documents leans on the limits of its language, and
a language with few documents on those of the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightframe.llm.text import (SPACE, gram_hashes, map_texts, mix, range_hashes, record, sums,
                                  words)
from flightframe.llm.selection import saved

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# How far beyond the upper quartile a document may lie, in interquartile ranges.
RANGES = 3.0
# What a single oddity adds to each count: the letters of a long word, a symbol, a repeated line,
# a window of words and its copy, a doubled word.  The sketches take every count with one more
# oddity, so measures that are zero in most documents have a range too, which follows the sizes
# of the group's texts; documents are judged with one less, so that none is rejected for one.
ODDITY = {"word_length": 20, "symbol_share": 1, "dup_line_share": 1, "repeat_share": 2 * WINDOW,
          "doubled_share": 1}
# The limits of the wider group count as much as this many documents of the group itself.
LENT = 20
# Limits of up to this many groups are sent to every task; more are joined by shuffling.
BROADCAST_GROUPS = 50_000

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
           "n_doubled_words")
_MEASURES = "id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS)


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it stands elsewhere too, and whether it stood earlier."""
    _, first, of, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(keys), bool)
    earlier[first] = False
    return n[of] > 1, earlier


def _line_repeats(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word and those of them that equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(at[:-1][at[:-1] < at[1:]], breaks + 1)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - (data[end - 1] == 10)
    ink = np.append(0, np.cumsum(~SPACE[data]))
    full = ink[end] > ink[start]
    start, end = start[full], end[full]
    text = np.searchsorted(at, start, "right") - 1
    lines = range_hashes(mix(data.astype(np.uint64) + np.uint64(1)), start, end)
    _, earlier = _again(mix(lines + text.astype(np.uint64)))
    n = len(at) - 1
    return np.bincount(text, minlength=n), np.bincount(text[earlier], minlength=n)


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    w = words(batch["text"])
    ink = np.append(0, np.cumsum(~SPACE[w.data] & ((w.data & 0xC0) != 0x80)))
    lines, dup_lines = _line_repeats(w.data, w.at)
    text_of = w.text_of
    n = max(0, len(text_of) - WINDOW + 1)
    inside = np.flatnonzero(text_of[:n] == text_of[len(text_of) - n:])
    hashes = w.hashes()
    grams = gram_hashes(hashes, WINDOW)[inside]
    repeated, _ = _again(mix(grams + text_of[inside].astype(np.uint64)))
    change = np.zeros(len(text_of) + 1, np.int64)
    change[inside[repeated]] += 1
    change[inside[repeated] + WINDOW] -= 1
    covered = np.cumsum(change)[:-1] > 0
    doubled = np.zeros(len(text_of), bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    return record(id=batch["id"], lang=batch["lang"], source=batch["source"], n_words=w.counts,
                  word_chars=np.diff(ink[w.at]), n_symbols=sums(SYMBOLS[w.data], w.at),
                  n_lines=lines, n_dup_lines=dup_lines, n_repeat_words=sums(covered, w.first),
                  n_doubled_words=sums(doubled, w.first))


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Counts of every whole text, and ``base_failed``: fewer than ``MIN_WORDS`` words, or
    over ``MAX_REPEAT_PERCENT`` of them in eight-word windows that the text repeats.  A null
    text has no words; a null language or source is a group of its own."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(lang_column).cast("string").alias("lang"),
                       F.col(source_column).cast("string").alias("source"),
                       F.col(text_column).alias("text"))
    return map_texts(rows, "text", _measure, _MEASURES).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _shares(oddities: int) -> dict[str, Column]:
    """Each count by the words or lines of the text, with so many oddities more than it has."""
    n, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_lines"))
    counts = {"word_length": ("word_chars", n), "symbol_share": ("n_symbols", n),
              "dup_line_share": ("n_dup_lines", lines), "repeat_share": ("n_repeat_words", n),
              "doubled_share": ("n_doubled_words", n)}
    return {name: (F.col(count) + oddities * ODDITY[name]) / of for name, (count, of) in counts.items()}


def limits(measured: DataFrame) -> DataFrame:
    """The largest usual value of each measure per language and source, from sketches of the
    documents that pass the base rules."""
    names = list(ODDITY)
    sketches = saved(
        measured.where("not base_failed").withColumns(_shares(1)).groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in names)))

    def merged(*keys: str) -> DataFrame:
        level = sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *(F.kll_merge_agg_double(c).alias(c) for c in names))
        quartiles = level.where("n > 0").select(*keys, "n", *(
            F.kll_sketch_get_quantile_double(c, F.array(F.lit(0.25), F.lit(0.75))).alias(c)
            for c in names))
        return quartiles.select(*keys, F.struct("n", *(
            (F.col(c)[1] + RANGES * (F.col(c)[1] - F.col(c)[0])).alias(c)
            for c in names)).alias("_".join(["of", *keys])))

    lang = F.col("lang").eqNullSafe(F.col("of_lang_key"))
    by_lang = merged("lang").withColumnRenamed("lang", "of_lang_key")

    def leaning(level: str, name: str, wider: Column) -> Column:
        n = F.col(f"{level}.n")
        return F.coalesce((n * F.col(f"{level}.{name}") + LENT * wider) / (n + LENT), wider)

    return (merged("lang", "source").join(by_lang, lang, "left").join(merged(), F.lit(True), "left")
            .select("lang", "source", F.struct(*(
                leaning("of_lang_source", c, leaning("of_lang", c, F.col(f"of.{c}"))).alias(c)
                for c in names)).alias("limit")))


def judge(docs: DataFrame, **columns: str) -> DataFrame:
    """``measures`` of every document with ``kept``: false where the base rules fail or a
    measure exceeds the limit of the document's language and source."""
    measured = saved(measures(docs, **columns))
    most = saved(limits(measured))
    if most.count() <= BROADCAST_GROUPS:
        most = F.broadcast(most)
    most = most.withColumnsRenamed({"lang": "for_lang", "source": "for_source"})
    same = (F.col("lang").eqNullSafe(F.col("for_lang"))
            & F.col("source").eqNullSafe(F.col("for_source")))
    usual = F.lit(True)
    for name, share in _shares(-1).items():
        usual = usual & (share <= F.col(f"limit.{name}"))
    return (measured.join(most, same, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
            .drop("for_lang", "for_source", "limit"))
