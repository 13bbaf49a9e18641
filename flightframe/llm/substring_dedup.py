"""Removal of long word passages that already stand in an earlier document.

The windows of ``span`` consecutive words are the edges of a De Bruijn graph (its nodes
are the runs one word shorter).  Two documents that share a passage walk the same edges.

1. Consecutive edges that share their smallest ``seed``-word hash form one path; where a
   path begins and ends depends on the words alone, so a repeated passage is cut into the
   same paths wherever it stands.  The corpus shrinks to one record per path, about one
   for every twenty words.
2. Only paths whose seed occurs in two documents go on.  Equal paths compact into one
   record with the coordinates of the first document that walks them.
3. A seed with a single path does not branch: every later document that walks it repeats
   all its edges.  Where a seed has several paths, the passages around it differ
   somewhere, and the first document of each path takes its edges one by one.
4. Coordinates of repeated edges merge into spans per document, and a join with the
   documents removes those words.

Equality is judged by two independent 64-bit hashes of the whole word sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from flightframe.llm.selection import saved
from flightframe.llm.text import PIECE_BYTES, gram_hashes, map_texts, range_hashes, record, sums, words

SPAN = 50
SEED = 10

_KEY = "id long, version long"
_PATHS = f"seed long, path_a long, path_b long, {_KEY}, start int, edges int"
_TEXTS = [StructField("text", StringType()), StructField("n_words", LongType()),
          StructField("n_removed", LongType()), StructField("kept", StringType())]
_EDGES = f"edge_a long, edge_b long, {_KEY}, start int"


def _leftmost_minima(h: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` consecutive values stands, the leftmost of ties."""
    bits = np.uint64(max(1, int(len(h)).bit_length()))
    best = (h >> bits << bits) | np.arange(len(h), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:len(best) - step], best[step:])
        done += step
    return (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _sequence_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    return [range_hashes(c, start, end, family).view(np.int64) for family, c in enumerate(codes)]


def _paths(batch: pa.RecordBatch, span: int, seed: int) -> pa.RecordBatch:
    """Every path of every text: its seed, two hashes of its words, the document, its first
    word and its number of edges."""
    w = words(batch["text"])
    n = max(0, len(w.start) - span + 1)
    codes = [w.hashes(0), w.hashes(1)]
    seeds = gram_hashes(codes[0], seed)
    at = _leftmost_minima(seeds, span - seed + 1) if n else np.zeros(0, np.int64)
    text_of = w.text_of
    inside = text_of[:n] == text_of[len(text_of) - n:]
    begins, ends = inside.copy(), inside.copy()
    same = (at[1:] == at[:-1]) & inside[1:] & inside[:-1]
    begins[1:] &= ~same
    ends[:-1] &= ~same
    start, last = np.flatnonzero(begins), np.flatnonzero(ends)
    a, b = _sequence_hashes(codes, start, last + span)
    text = pa.array(text_of[start])
    return record(seed=seeds[at[start]].view(np.int64), path_a=a, path_b=b,
                  id=batch["id"].take(text), version=batch["version"].take(text),
                  start=(start - w.first[text_of[start]]).astype(np.int32),
                  edges=(last - start + 1).astype(np.int32))


def _ranges(spans: pa.Array, length: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and length of each listed span; a null list has none."""
    flat = spans.flatten()
    return (pc.list_parent_indices(spans).to_numpy(), flat.field("start").to_numpy().astype(np.int64),
            flat.field(length).to_numpy().astype(np.int64))


def _edges(batch: pa.RecordBatch, span: int) -> pa.RecordBatch:
    """The single edges of the listed paths."""
    w = words(batch["text"])
    text, start, edges = _ranges(batch["paths"], "edges")
    text = np.repeat(text, edges)
    step = np.arange(len(text)) - np.repeat(np.cumsum(edges) - edges, edges)
    start = np.repeat(start, edges) + step
    at = w.first[text] + start
    a, b = _sequence_hashes([w.hashes(0), w.hashes(1)], at, at + span)
    text = pa.array(text)
    return record(edge_a=a, edge_b=b, id=batch["id"].take(text),
                  version=batch["version"].take(text), start=start.astype(np.int32))


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=6).compress
    return pa.array([None if t is None else pack(t.encode()) for t in texts.to_pylist()], pa.binary())


def _unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with its texts as they were before :func:`_packed`."""
    open_ = zstandard.ZstdDecompressor().decompress
    at = batch.schema.get_field_index("text")
    texts = [None if t is None else open_(t).decode() for t in batch["text"].to_pylist()]
    return batch.set_column(at, "text", pa.array(texts, pa.string()))


def _keyed(docs: DataFrame, id_column: str, text_column: str, carry: list[str]) -> DataFrame:
    """Documents with a checksum of the text, which tells apart rows that share an id."""
    return docs.select(F.col(id_column).cast("long").alias("id"),
                       F.coalesce(F.crc32(F.col(text_column)), F.lit(0)).alias("version"),
                       F.col(text_column).alias("text"), F.struct(F.lit(True).alias("_"), *carry).alias("row"))


def _spans(rows: DataFrame, texts: DataFrame, span: int, seed: int) -> DataFrame:
    paths = map_texts(rows.select("id", "version", "text").where("id is not null"), "text",
                      lambda batch: _paths(batch, span, seed), _PATHS)
    path, edge, doc = ["seed", "path_a", "path_b"], ["edge_a", "edge_b"], ["id", "version"]
    seeds = (paths.groupBy("seed").agg(F.min("id").alias("low"), F.max("id").alias("high"))
             .where("low < high").select("seed"))
    shared = saved(paths.join(seeds, "seed", "left_semi"))
    owners = shared.groupBy(*path).agg(F.min("id").alias("owner"))
    branching = (owners.groupBy("seed")
                 .agg(*(f(c).alias(f"{f.__name__}_{c}") for c in path[1:] for f in (F.min, F.max)))
                 .where("min_path_a < max_path_a or min_path_b < max_path_b").select("seed"))
    walks = shared.join(owners, path)
    later = walks.where("id > owner").select(
        *doc, "start", (F.col("edges") + F.lit(span - 1)).alias("words"))
    first = (walks.where("id = owner").join(branching, "seed", "left_semi")
             .groupBy(*doc).agg(F.collect_list(F.struct("start", "edges")).alias("paths")))
    edges = saved(map_texts(
        texts.select(*doc, "text").join(first, doc), "text",
        lambda batch: _edges(_unpacked(batch), span), _EDGES, PIECE_BYTES // 2))
    earliest = (edges.groupBy(*edge).agg(F.min("id").alias("owner"), F.max("id").alias("high"))
                .where("owner < high").drop("high"))
    return later.unionByName(edges.join(earliest, edge).where("id > owner")
                             .select(*doc, "start", F.lit(span).alias("words")))


def _without(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The texts without the words of their listed spans."""
    w = words(batch["text"])
    text, start, length = _ranges(batch["spans"], "words")
    change = np.zeros(len(w.start) + 1, np.int64)
    np.add.at(change, w.first[text] + start, 1)
    np.add.at(change, w.first[text] + start + length, -1)
    gone = np.cumsum(change)[:-1] > 0
    removed = sums(gone, w.first)
    texts = batch["text"].to_pylist()
    kept = []
    for t, n in enumerate(removed):
        if texts[t] is None:
            kept.append(None)
            continue
        found = texts[t].encode().split()
        if n:
            at = gone[w.first[t]:w.first[t + 1]]
            found = [x for x, drop in zip(found, at.tolist()) if not drop]
        kept.append(b" ".join(found).decode())
    return record(id=batch["id"], row=batch["row"], text=batch["text"], n_words=w.counts,
                  n_removed=removed, kept=pa.array(kept, pa.string()))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             span: int = SPAN, seed: int = SEED,
                             carry: list[str] | None = None) -> DataFrame:
    """Take out every word covered by a window of ``span`` words that also starts in a
    document with a smaller id.  Windows are judged on the texts as given.

    Returns ``id``, ``row`` (a struct with the ``carry`` columns, whatever their names),
    ``text`` as it was, ``n_words``, ``n_removed`` and ``kept``: the words that stay, joined
    by one blank.  A null text stays null and has no words.  A row with a null id keeps all
    words and takes none from others.  Rows that share an id are one document to each other:
    they take nothing from one another.
    """
    rows = _keyed(docs, id_column, text_column, carry or [])
    texts = rows.withColumn("text", _packed("text"))  # whole texts are shuffled compressed
    spans = (_spans(rows, texts, span, seed).groupBy("id", "version")
             .agg(F.collect_list(F.struct("start", "words")).alias("spans")))
    schema = StructType([rows.schema["id"], rows.schema["row"], *_TEXTS])
    return map_texts(texts.join(spans, ["id", "version"], "left"), "text",
                     lambda batch: _without(_unpacked(batch)), schema, PIECE_BYTES // 2)
