"""Best-fit packing of documents into training sequences of a fixed number of tokens.

The plan is made on the histogram of piece lengths, which has no more rows than a sequence
has tokens, and not on the documents.  Sequences that are filled alike form one group; a
length takes places in the fullest group that still has room for it, many at once.  Pieces
then find their places by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.llm.positions import with_running_totals
from flightframe.llm.selection import saved
from flightframe.llm.text import map_texts, record
from flightframe.llm.tokens import encoder, with_end_token

SEQUENCE_TOKENS = 2048

_PLAN = "length long, low long, high long, first long, per_sequence long, filled long"


def plan_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best fit, longest pieces first, for ``histogram``: length to number of pieces.

    Each row (length, low, high, first, per_sequence, filled) gives the pieces of a length
    with ranks ``low`` to ``high`` - 1 their places: ``per_sequence`` of them each, from
    sequence ``first`` on, behind the ``filled`` tokens already there.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first, sequences)
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        low, left = 0, histogram[length]
        while left:
            free = next((r for r in range(length, capacity) if room[r]), capacity)
            per = free // length
            if free == capacity:
                first, there = sequences, -(-left // per)
                sequences += there
            else:
                first, there = room[free].pop()
            full = min(there, left // per)
            if full:
                plan.append((length, low, low + full * per, first, per, capacity - free))
                room[free - per * length].append((first, full))
                low, left = low + full * per, left - full * per
            elif left:
                plan.append((length, low, low + left, first, left, capacity - free))
                room[free - left * length].append((first, 1))
                full, left = 1, 0
            if there > full:
                if free == capacity:
                    sequences -= there - full
                else:
                    room[free].append((first + full, there - full))
    return plan


def _cut(batch: pa.RecordBatch, tokenizer: str, end_token: int, capacity: int) -> pa.RecordBatch:
    ids, at = with_end_token(*encoder(tokenizer).encode(batch["text"]), end_token)
    size = np.diff(at)
    count = -(-size // capacity)
    text = np.repeat(np.arange(len(size)), count)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = piece * capacity
    length = np.minimum(size[text] - start, capacity)
    begin, raw = at[text] + start, ids.astype("<u4")
    return record(id=batch["id"].take(pa.array(text)), piece=piece.astype(np.int32), start=start,
                  length=length, ids_crc32=np.array(
                      [zlib.crc32(raw[b:b + n]) for b, n in zip(begin.tolist(), length.tolist())],
                      np.int64))


def pack(docs: DataFrame, tokenizer: str, end_token: int = 0, capacity: int = SEQUENCE_TOKENS,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document, its tokens and ``end_token``, in sequences of at most
    ``capacity`` tokens; only longer documents are cut.

    Returns a row per piece: ``id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, its place in the sequence.  A
    null text is empty: its one piece is the end token.  Repeated rows are packed each for
    itself.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Saved, since drawing the range boundaries reads the pieces once more.
    cut = saved(map_texts(rows, "text", lambda batch: _cut(batch, tokenizer, end_token, capacity),
                          "id long, piece int, start long, length long, ids_crc32 long"))
    ranked = with_running_totals(cut.withColumn("one", F.lit(1)),
                                 ["length", "id", "piece", "ids_crc32"], {"place": "one"})
    histogram = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    before, shift = 0, {}
    for length in sorted(histogram):
        shift[length] = before
        before += histogram[length]
    plan = [(n, low + shift[n], high + shift[n], *rest)
            for n, low, high, *rest in plan_places(histogram, capacity)]
    places = docs.sparkSession.createDataFrame(plan, _PLAN).withColumnRenamed("length", "of_length")
    rank = F.col("place") - F.col("low")
    return (ranked.join(F.broadcast(places), (F.col("length") == F.col("of_length"))
                        & (F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
            .select("id", "piece", "start", "length", "ids_crc32",
                    (F.col("first") + F.floor(rank / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("filled") + rank % F.col("per_sequence") * F.col("length")).alias("offset")))
