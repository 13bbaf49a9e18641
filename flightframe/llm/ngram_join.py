"""Documents whose sets of word shingles are nearly equal, found by T-occurrence search.

Two sets that are similar enough share a known number of shingles (T).  The steps:

1. Documents with equal sets become one class, so copies are never compared.
2. Shingles are put in one order, the rarest first, by a counting sketch of fixed size.
   Similar sets then share a shingle among their first few, the prefix.
   Only prefixes are indexed, and common passages do not appear in them.
3. Every inverted list names ``HEADS`` of its classes.  Each class is compared with the head that it
   meets most often, and if they are not similar, with the next ones.  That joins large groups
   of near copies without looking at all their pairs.
4. Then classes of different components that meet in a list, and whose sizes are near enough, are
   compared.  Copies of a text share many shingles, whose lists are alike: lists with the same classes
   count as one, so a pair is not found again for each shingle.
5. A comparison looks up the shingles of one class among those of the other by binary search,
   those on short lists first; long lists are probed only for classes that can still reach T.

The result is exact: no step drops a pair that is similar enough.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightframe.llm.components import components
from flightframe.llm.selection import drop_finished_plans, join_ids, saved
from flightframe.llm.text import gram_hashes, map_texts, mix, pieces, record, words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
HEADS = 2
# Into how many bands the sizes are dealt that may link with one size and are larger.
SIZE_BANDS = 4
COUNTERS = 1 << 22
# Rows that are sent to a Python worker together: texts, and pairs of whole sets.
TEXTS_AT_ONCE = 1000
SETS_AT_ONCE = 100
_BLOCKS = 64


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``k`` words, A to Z read as a to z.  A
    shorter text is one shingle; a text without words has none."""
    w = words(texts)
    hashes = w.hashes(fold=True)
    grams = gram_hashes(hashes, k)
    out = []
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if b - a >= k:
            out.append(np.unique(grams[a:b - k + 1]))
        else:
            out.append(gram_hashes(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0])
    return out


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles + np.uint64(1)) % np.uint64(COUNTERS)).astype(np.int64)


# A list of sets with a common shingle, and what tells its sets apart when components meet there.
_LIST = ["shingle", "band_a", "band_b"]
_OF_A, _OF_B = [*_LIST, "one", "n_a", "place_a"], [*_LIST, "other", "n_b", "place_b"]

_CLASSES = "id long, set_a long, set_b long, n int, block int, counts binary"


def _classes(rows: DataFrame, k: int) -> tuple[DataFrame, np.ndarray]:
    """Two hashes and the size of each document's set, and a rank from 0 to 63 for each counter,
    higher where it counted more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece["text"], k)
                np.add.at(counts, _counter(np.concatenate(sets)), np.uint32(1))
                a, b = (np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets],
                                 np.uint64).view(np.int64) for salt in (1, 2))
                n = len(sets)
                yield record(id=piece["id"], set_a=a, set_b=b, n=np.array([*map(len, sets)], np.int32),
                             block=pa.nulls(n, pa.int32()), counts=pa.nulls(n, pa.binary()))
        if counts.any():
            none = pa.nulls(1, pa.int64())
            for block, c in enumerate(np.split(counts, _BLOCKS)):  # one by one, so no copy of all exists
                yield record(id=none, set_a=none, set_b=none, n=pa.nulls(1, pa.int32()),
                             block=np.array([block], np.int32), counts=[zlib.compress(c, 1)])

    done = saved(rows.mapInArrow(run, _CLASSES))
    usual = max(1, done.agg(F.sum("n")).first()[0] or 0) / COUNTERS

    def add(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(COUNTERS // _BLOCKS, np.int64), None
        for batch in table:
            for block, c in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
                total += np.frombuffer(zlib.decompress(c), np.uint32)
        rank = np.clip(16 + np.round(8 * np.log2(np.maximum(total, 1) / usual)), 0, 63)
        yield record(block=np.array([block], np.int32), rank=[rank.astype(np.uint8).tobytes()])

    rank = np.zeros((_BLOCKS, COUNTERS // _BLOCKS), np.uint8)
    for row in (done.where("block is not null").select("block", "counts").groupBy("block")
                .applyInArrow(add, "block int, rank binary").collect()):
        rank[row["block"]] = np.frombuffer(row["rank"], np.uint8)
    return done.where("block is null").select("id", "set_a", "set_b", "n"), rank.ravel()


def _prefixes(rows: DataFrame, k: int, percent: int, rank: np.ndarray) -> DataFrame:
    """The first shingles of every distinct set: at most ``n`` less the share it must have in
    common with a similar set, and one more."""
    held = rows.sparkSession.sparkContext.broadcast(rank)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {}
        for s in shingle_sets(batch["text"], k):
            if len(s):
                found.setdefault(int(mix(s ^ np.uint64(1)).sum(dtype=np.uint64)), s)
        first = [np.zeros(0, np.uint64)]
        for s in found.values():
            order = held.value[_counter(s)].astype(np.uint64) << np.uint64(58) | s >> np.uint64(6)
            size = min(len(s), len(s) - -(-percent * len(s) // 100) + 1)
            first.append(s[np.argsort(order, kind="stable")[:size]])
        keys = np.fromiter([0, *found], np.uint64, len(first)).view(np.int64)
        return record(shingle=np.concatenate(first).view(np.int64),
                      set_a=np.repeat(keys, [*map(len, first)]),
                      place=np.concatenate([np.arange(len(f), dtype=np.int32) for f in first]))

    return map_texts(rows.select("text"), "text", run, "shingle long, set_a long, place int")


def occurrence_search(query: np.ndarray, members: list[np.ndarray], need: np.ndarray) -> np.ndarray:
    """Which members share at least ``need`` shingles with the query.  All are sorted arrays.

    A member that reaches ``need`` stands on at least ``need`` less the number of long lists of
    the short ones.
    """
    size = np.array([*map(len, members)])
    owner, found = np.repeat(np.arange(len(members)), size), np.concatenate(members)
    place = np.minimum(np.searchsorted(query, found), len(query) - 1)
    on = query[place] == found
    owner, place = owner[on], place[on]
    lists = np.bincount(place, minlength=len(query))
    skip = int(need.min() / (1 + 0.1 * np.log2(1 + lists.max()))) if len(members) > 8 else 0
    long = np.sort(np.argpartition(lists, len(lists) - skip)[len(lists) - skip:]) if skip else []
    short = np.ones(len(query), bool)
    short[long] = False
    count = np.bincount(owner[short[place]], minlength=len(members))
    for m in np.flatnonzero(count >= need - skip) if skip else []:
        at = np.minimum(np.searchsorted(members[m], query[long]), size[m] - 1)
        count[m] += np.count_nonzero(members[m][at] == query[long])
    return count >= need


def _needed(n: str, m: str, percent: int) -> str:
    """SQL for the number of common shingles that makes sets of sizes n and m similar."""
    return f"(({percent} * ({n} + {m}) + {99 + percent}) div {100 + percent})"


def _room(percent: int) -> str:
    """SQL for whether sets with a common shingle can be similar.  The first of T common
    shingles has all others behind it in both sets."""
    needed = _needed("n_a", "n_b", percent)
    return (f"n_a <= n_b and 100 * n_a >= {percent} * n_b"
            f" and place_a <= n_a - {needed} and place_b <= n_b - {needed}")


@contextmanager
def _batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Rows that carry whole sets go to Python in small batches."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _similar(pairs: DataFrame, rows: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents that are similar enough."""
    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        return record(id=batch["id"], shingles=[s.tobytes() for s in shingle_sets(batch["text"], k)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a = batch["a"].to_numpy()
            bounds = np.flatnonzero(np.append(True, a[1:] != a[:-1])).tolist() + [len(a)]
            keep = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                query = np.frombuffer(batch["set_of_a"][start].as_py(), np.uint64)
                members = [np.frombuffer(x.as_py(), np.uint64) for x in batch["set_of_b"][start:end]]
                total = len(query) + np.array([*map(len, members)])
                keep.append(occurrence_search(query, members, -(-percent * total // (100 + percent))))
            yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(keep)))

    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    found = saved(map_texts(join_ids(rows, ids, "left_semi"), "text", sets,
                                   "id long, shingles binary"))
    with_sets = (pairs.join(found.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b")), "b")
                 .join(found.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a")), "a"))
    with _batches_of(rows.sparkSession, SETS_AT_ONCE):
        found = saved(with_sets.select("a", "b", "set_of_a", "set_of_b").mapInArrow(search, "a long, b long"))
    drop_finished_plans(rows.sparkSession)
    return found


def _different_lists(index: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The lists of ``index`` that name several components, as the smaller sets of possible pairs (with their
    component ``one``) and the larger ones (``other``).

    A shingle in its place leaves room for links with sets of certain sizes only.  So each set stands
    under its own band of sizes and every band that its place leaves room for.  Of lists with the same
    sets, only that of the first shingle stays, as it leaves the most room.
    """
    width = math.log(100 / percent) / SIZE_BANDS + 1e-3

    def bands(low: str, high: str) -> Column:
        return F.explode(F.sequence(*(F.floor(F.log(F.expr(size)) / width) for size in (low, high))))

    several = (index.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("shingle"))
    index = saved(index.join(several, "shingle", "left_semi"))
    placed = index.withColumn("room", F.expr(f"(n - place) * {100 + percent} div {percent} - n"))
    own = F.floor(F.log("n") / width)
    smaller = (placed.where("room >= n").withColumnRenamed("component", "one").withColumn("band_a", own)
               .withColumn("band_b", bands("n", f"least(room, 100 * n div {percent})")))
    larger = (placed.withColumnRenamed("component", "other").withColumn("band_b", own)
              .withColumn("band_a", bands(f"({percent} * n + 99) div 100", "least(room, n)")))

    def content(sets: DataFrame, name: str, component: str) -> DataFrame:
        return sets.groupBy(*_LIST).agg(
            F.sum(F.col("set_a").cast("decimal(38)")).alias(f"all_{name}"), F.min(component).alias(f"low_{name}"),
            F.max(component).alias(f"high_{name}"), F.min(F.struct("set_a", "place")).alias(f"first_{name}"))

    lists = saved(content(smaller, "a", "one").join(content(larger, "b", "other"), _LIST)
                  .where("least(low_a, low_b) < greatest(high_a, high_b)")
                  .groupBy("band_a", "band_b", "all_a", "all_b")
                  .agg(F.min_by("shingle", "first_a.place").alias("shingle")).select(*_LIST))
    return tuple(saved(sets.join(lists, _LIST, "left_semi")) for sets in (smaller, larger))


def _meeting(smaller: DataFrame, larger: DataFrame, percent: int) -> DataFrame:
    """Sizes and places of different components in a list that leave room for a link.

    Near copies have few different ones, so a large component counts here by those and not by its sets."""
    return (smaller.select(*_OF_A).distinct().join(larger.select(*_OF_B).distinct(), _LIST)
            .where(f"one <> other and {_room(percent)}"))


def _linked(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` of rows with ``id`` and ``text``.  Everything that needs Python is
    computed here; the result only joins saved tables."""
    sets, rank = _classes(rows, shingle_words)
    classes = saved(sets.where("n > 0").groupBy("set_a", "set_b", "n").agg(F.min("id").alias("node")))
    prefixes = _prefixes(rows, shingle_words, percent, rank)
    shared = (prefixes.groupBy("shingle").agg(F.min("set_a").alias("low"), F.max("set_a").alias("high"))
              .where("low < high").select("shingle"))
    index = saved(prefixes.join(shared, "shingle", "left_semi").distinct()
                         .join(classes.select("set_a", "node", "n"), "set_a").select("shingle", "set_a", "node", "n", "place"))
    early = f"(n_a, a) < (n_b, b) and {_room(percent)}"

    def side(df: DataFrame, name: str, *more: str) -> DataFrame:
        return df.select(*more, F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                         F.col("place").alias(f"place_{name}"))

    head = F.struct("node", "n", "place")
    heads = index.groupBy("shingle").agg(F.array_distinct(F.array(F.min(head), *(
        F.min_by(head, F.xxhash64("node", F.lit(k))) for k in range(1, HEADS)))).alias("heads"))
    heads = heads.select("shingle", F.explode("heads").alias("head")).select("shingle", "head.*")
    met = side(index, "one", "shingle").join(side(heads, "two", "shingle"), "shingle").where("one <> two")
    smaller = F.expr("(n_one, one) < (n_two, two)")
    met = met.select("one", *(F.when(smaller, F.col(f"{c}{x}")).otherwise(F.col(f"{c}{y}")).alias(f"{c}{z}")
                              for c in ("", "n_", "place_") for x, y, z in (("one", "two", "a"), ("two", "one", "b"))))
    first = Window.partitionBy("one").orderBy(F.desc("common"), "a", "b")
    tries = saved(met.where(early).groupBy("one", "a", "b").agg(F.count("*").alias("common"))
                  .withColumn("turn", F.row_number().over(first)).where(f"turn <= {HEADS}"))
    stars = tries.where("turn = 1").select("a", "b").distinct()
    links = _similar(stars, rows, shingle_words, percent)
    linked = links.select(F.explode(F.array("a", "b")).alias("one")).distinct()
    more = saved(tries.where("turn > 1").join(linked, "one", "left_anti").select("a", "b").distinct()
                 .join(stars, ["a", "b"], "left_anti"))
    links = links.unionByName(_similar(more, rows, shingle_words, percent))

    placed = saved(index.join(components(links).withColumnRenamed("id", "node"), "node", "left").select(
        index["*"], F.coalesce("component", "node").alias("component")))
    smaller, larger = _different_lists(placed, percent)
    smaller, larger = side(smaller, "a", *_LIST, "one"), side(larger, "b", *_LIST, "other")
    across = saved(_meeting(smaller, larger, percent).join(smaller, _OF_A).join(larger, _OF_B).where(early)
                   .select("a", "b").distinct().join(stars.unionByName(more), ["a", "b"], "left_anti"))
    links = links.unionByName(_similar(across, rows, shingle_words, percent))
    same_id = (sets.where("n > 0").join(classes, ["set_a", "set_b", "n"])
               .where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b")))
    found = components(links.unionByName(same_id))
    return (sets.groupBy("id").agg(F.max("n").cast("long").alias("n_shingles")).join(found, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Link documents whose common shingles are at least ``percent`` of those of both together.

    Returns ``id``, ``n_shingles`` and ``component_id``: the smallest id that the document is
    linked with, directly or over others, itself included.  A null text, or one without words,
    is linked with nothing.  Rows with a null id are left out; rows that share an id are one
    document, which has the texts of all of them.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).alias("text")).where("id is not null")
    with _batches_of(docs.sparkSession, TEXTS_AT_ONCE):
        return _linked(rows, shingle_words, percent)
