"""Context-triggered piecewise hashing: fingerprints that stay similar when part of a text
changes.

A hash rolls over the last ``WINDOW`` bytes; where it hits a value that depends on the block
size, a chunk ends.  Each chunk becomes one character, so an edit changes the characters of
the chunks it touches and no others.  A fingerprint ``size:chunks:chunks`` holds the chunks
for its block size and for twice that, and two fingerprints are compared by edit distance
where their block sizes meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.llm.text import mix, pieces, range_hashes, record, utf8
from flightframe.llm.selection import saved

WINDOW = 7
CHUNKS = 64
SMALLEST_BLOCK = 3
# A text that repeats itself may end a chunk every few bytes.  From here on, the last character of
# its signature stands for all the rest.
MOST_CHUNKS = 2 * CHUNKS
# Signatures without so many equal characters in a row count as unrelated.
COMMON_RUN = 4

ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the last ``WINDOW`` bytes up to each byte."""
    codes = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[data]
    out = codes.copy()
    for back in range(1, WINDOW):
        out[back:] += codes[:-back] * np.uint32(pow(0x01000193, back, 2**32))
    return out ^ (out >> np.uint32(15))


def _signatures(data: np.ndarray, codes: np.ndarray, roll: np.ndarray, at: np.ndarray,
                sizes: np.ndarray) -> list[str]:
    """One character per chunk of each text, at the text's own block size, and ``MOST_CHUNKS``
    at most."""
    length = np.diff(at)
    block = np.repeat(sizes, length).astype(np.uint32)
    ends = roll % block == block - 1
    for j in range(WINDOW - 1):
        early = at[:-1][length > j] + j
        ends[early] = False
    ends[at[1:][length > 0] - 1] = True
    end = np.flatnonzero(ends) + 1
    bounds = np.searchsorted(end, at, "right")
    bounds[0] = 0
    if np.diff(bounds).max(initial=0) > MOST_CHUNKS:
        place = np.arange(len(end)) - np.repeat(bounds[:-1], np.diff(bounds))
        stays = place < MOST_CHUNKS - 1
        stays[bounds[1:][np.diff(bounds) > 0] - 1] = True
        end, bounds = end[stays], np.append(0, np.cumsum(stays))[bounds]
    start = np.append(0, end[:-1])[:len(end)]
    chars = ALPHABET[(range_hashes(codes, start, end) >> np.uint64(58)).astype(np.int64)].tobytes()
    return [chars[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text.  An empty text has no chunks."""
    data, at = utf8(texts)
    codes, roll = data.astype(np.uint64) + np.uint64(1), _rolling(data)
    doublings = np.ceil(np.log2(np.maximum(np.diff(at), 1) / (CHUNKS * SMALLEST_BLOCK)))
    sizes = SMALLEST_BLOCK << np.maximum(doublings, 0).astype(np.int64)
    one, two = (_signatures(data, codes, roll, at, s) for s in (sizes, 2 * sizes))
    return [f"{s}:{a}:{b}" for s, a, b in zip(sizes.tolist(), one, two)]


def edit_distances(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Levenshtein distance of each pair, all pairs at once."""
    if not a:
        return np.zeros(0, np.int64)
    rows, columns = (np.array([*map(len, x)]) for x in (a, b))
    left, right = (np.zeros((len(x), max(1, n.max())), np.uint8) for x, n in ((a, rows), (b, columns)))
    for side, found in ((left, a), (right, b)):
        for k, x in enumerate(found):
            side[k, :len(x)] = np.frombuffer(x, np.uint8)
    step = np.arange(right.shape[1] + 1, dtype=np.int32)
    row = np.tile(step, (len(a), 1))
    out = columns.copy()
    for i in range(left.shape[1]):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (right != left[:, i:i + 1]), out=new[:, 1:])
        row = np.minimum.accumulate(new - step, axis=1) + step
        done = rows == i + 1
        out[done] = row[done, columns[done]]
    return out


def _related(a: str, b: str) -> bool:
    return a == b or any(a[i:i + COMMON_RUN] in b for i in range(len(a) - COMMON_RUN + 1))


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """From 0 (unrelated) to 1 (equal) for each pair of fingerprints: the share of characters
    that need no edit, at the best block size that both have."""
    best = np.array([float(x == y) for x, y in zip(a, b)])
    which, left, right = [], [], []
    for k, (x, y) in enumerate(zip(a, b)):
        if best[k]:
            continue
        (p, *one), (q, *two) = x.split(":"), y.split(":")
        for i, s in enumerate(one):
            for j, t in enumerate(two):
                if int(p) << i == int(q) << j and s and t and _related(s, t):
                    which.append(k)
                    left.append(s.encode())
                    right.append(t.encode())
    if which:
        longest = np.maximum([*map(len, left)], [*map(len, right)])
        np.maximum.at(best, which, 1 - edit_distances(left, right) / longest)
    return best


_PAIRS = ("id long, part int, edge int, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double, text string")


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(part: int, ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Rows for texts and the text after each."""
    changed = [*map(_edited, texts, following)]
    chain = [*texts, following[-1]]
    if following[:-1] == texts[1:]:
        own = fingerprints(pa.array(chain, pa.large_string()))
        own, after = own[:-1], own[1:]
    else:
        own, after = (fingerprints(pa.array(x, pa.large_string())) for x in (texts, following))
    new = fingerprints(pa.array(changed, pa.large_string()))
    n = len(ids)
    return record(id=pa.array(ids, pa.int64()), part=np.full(n, part, np.int32), edge=np.zeros(n, np.int32),
                  n_chars=np.array([*map(len, texts)], np.int64),
                  edited_sha256=[hashlib.sha256(x.encode()).hexdigest() for x in changed],
                  fingerprint=own, edited_fingerprint=new, near_edited=likeness(own, new),
                  near_next=likeness(own, after), text=pa.nulls(n, pa.string()))


def _edge(part: int, edge: int, id: int | None, text: str) -> pa.RecordBatch:
    """A partition's first (1) or last (2) text, to be compared across partitions."""
    empty = {"edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(),
             "near_edited": pa.float64(), "near_next": pa.float64()}
    return record(id=pa.array([id], pa.int64()), part=np.array([part], np.int32),
                  edge=np.array([edge], np.int32), n_chars=np.array([len(text)]),
                  **{k: pa.nulls(1, t) for k, t in empty.items()}, text=[text])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next of the partition."""
    part = last = None
    for batch in batches:
        for piece in pieces(batch, "text"):
            ids, texts = piece["id"].to_pylist(), [t or "" for t in piece["text"].to_pylist()]
            if last is None:
                part = piece["part"][0].as_py()
                yield _edge(part, 1, ids[0], texts[0])
            else:
                ids, texts = [last[0], *ids], [last[1], *texts]
            last = ids[-1], texts[-1]
            if len(ids) > 1:
                yield _compare(part, ids[:-1], texts[:-1], texts[1:])
    if last is not None:
        yield _edge(part, 2, *last)


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and the text with its second half replaced by the start of the
    next document's, in descending order of id; after the last comes the first.

    Returns ``id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited text and to the next
    document.  A null text is empty.  Rows that share an id follow each other by text.
    """
    order = F.col("id").desc(), F.col("text")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    done = saved(rows.repartitionByRange(F.col("id").desc()).sortWithinPartitions(*order)
                        .withColumn("part", F.spark_partition_id()).mapInArrow(_neighbours, _PAIRS))
    # Two rows per partition are left: each last text meets the first of the next partition.
    firsts = done.where("edge = 1").select("part", F.col("text").alias("following"))
    parts = Window.orderBy("part")
    follows = (firsts.select("part").withColumn("next", F.lead("part").over(parts))
               .withColumn("next", F.coalesce("next", F.first("part").over(parts))))
    ends = (done.where("edge = 2").join(follows, "part")
            .join(firsts.withColumnRenamed("part", "next"), "next").select("id", "text", "following"))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one = batch.slice(k, 1)
                yield _compare(0, *(one[c].to_pylist() for c in ("id", "text", "following")))

    return done.where("edge = 0").unionByName(ends.mapInArrow(across, _PAIRS)).drop("part", "edge", "text")
