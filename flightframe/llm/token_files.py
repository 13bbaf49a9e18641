"""Token ids on disk in directly addressable codes: any token can be read without decoding
the ones around it.

Ids are split into chunks of ``CHUNK`` bits, the lowest on the first level.  A level holds
its chunks side by side and one bit per chunk that says whether the id goes on, on the next
level.  The number of set bits before a place, kept for every ``BLOCK`` bits, is where it goes
on.  Each row of the stored table is one such code over whole documents, with their ids and
lengths; rows are in ascending order of document.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightframe.llm.positions import with_running_totals
from flightframe.llm.text import pieces, record
from flightframe.llm.tokens import encoder, with_end_token
from flightframe.session import checkpoint_root

CHUNK = 8
BLOCK = 512
_MAGIC = b"DAC1"
_HEAD = struct.Struct("<4sIQ")

SEGMENTS = "first long, last long, ids array<long>, lengths array<long>, codes binary"


def encode(ids: np.ndarray) -> bytes:
    """Ids below 2^32 as one code: a header with the number of levels and ids, then for each
    level its length, rank directory, continuation bits and chunks."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        chunks = rest.astype(np.uint8)
        rest = rest >> np.uint32(CHUNK)
        on = rest > 0
        bits = np.packbits(on)
        ranks = np.append(0, np.cumsum(on))[:len(on):BLOCK].astype("<u4")
        levels.append(struct.pack("<Q", len(chunks)) + ranks.tobytes() + bits.tobytes()
                      + chunks.tobytes())
        rest = rest[on]
    return _HEAD.pack(_MAGIC, len(levels), len(ids)) + b"".join(levels)


class Codes:
    """Reads ids from a code by their places."""

    def __init__(self, code: bytes):
        magic, levels, self.size = _HEAD.unpack_from(code)
        if magic != _MAGIC:
            raise ValueError("not a token code")
        self.levels, at = [], _HEAD.size
        for _ in range(levels):
            n, = struct.unpack_from("<Q", code, at)
            ranks = np.frombuffer(code, "<u4", -(-n // BLOCK), at + 8)
            bits = np.frombuffer(code, np.uint8, -(-n // 8), at + 8 + ranks.nbytes)
            chunks = np.frombuffer(code, np.uint8, n, at + 8 + ranks.nbytes + bits.nbytes)
            at += 8 + ranks.nbytes + bits.nbytes + n
            self.levels.append((ranks, bits, chunks))

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, place: int) -> int:
        """One id, from at most one chunk and one block of bits per level."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        out = 0
        for level, (ranks, bits, chunks) in enumerate(self.levels):
            out |= int(chunks[place]) << (CHUNK * level)
            if not bits[place // 8] >> (7 - place % 8) & 1:
                break
            block = place // BLOCK
            before = np.unpackbits(bits[block * BLOCK // 8:place // 8 + 1])[:place - block * BLOCK]
            place = int(ranks[block]) + int(before.sum())
        return out

    def all(self) -> np.ndarray:
        """Every id."""
        out, at = np.zeros(self.size, np.uint32), np.arange(self.size)
        for level, (_, bits, chunks) in enumerate(self.levels):
            out[at] |= chunks.astype(np.uint32) << np.uint32(CHUNK * level)
            at = at[np.unpackbits(bits, count=len(chunks)).astype(bool)]
        return out


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_token: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, add ``end_token`` and store all documents by ascending id.  A
    null text is empty; rows that share an id stand side by side."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids, at = with_end_token(*encoder(tokenizer).encode(piece["text"]), end_token)
                docs = piece["id"].to_pylist()
                yield record(first=docs[:1], last=docs[-1:], ids=pa.array([docs], pa.list_(pa.int64())),
                             lengths=pa.array([np.diff(at)], pa.list_(pa.int64())),
                             codes=pa.array([encode(ids)], pa.binary()))

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(segments, SEGMENTS)
     .write.option("compression", "none").option("parquet.block.size", 16 << 20).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian 32-bit numbers."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ids = Codes(batch["codes"][k].as_py()).all().astype("<u4")
                lengths = batch["lengths"][k].values.to_numpy()
                ends = np.cumsum(lengths)
                yield record(id=batch["ids"][k].values, n_tokens=lengths, ids_crc32=np.array(
                    [zlib.crc32(ids[e - n:e]) for e, n in zip(ends.tolist(), lengths.tolist())],
                    np.int64))

    stored = spark.read.schema(SEGMENTS).parquet(path).select("ids", "lengths", "codes")
    found = stored.mapInArrow(documents, "id long, n_tokens long, ids_crc32 long")
    return with_running_totals(found, ["id", "n_tokens", "ids_crc32"], {"start": "n_tokens"})


def token_at(spark: SparkSession, path: str, doc: int, place: int) -> int | None:
    """The id at a place of a stored document; of the row groups that may hold the document, only
    its own code is decoded.  None if there is no such document or place."""
    rows = (spark.read.schema(SEGMENTS).parquet(path).where((F.col("first") <= doc) & (F.col("last") >= doc))
            .where(F.array_contains("ids", doc)).collect())
    for row in rows:
        k = row["ids"].index(doc)
        if 0 <= place < row["lengths"][k]:
            return Codes(bytes(row["codes"]))[sum(row["lengths"][:k]) + place]
    return None


def new_folder(spark: SparkSession, kind: str = "tokens") -> str:
    """A folder of its own on the shared storage."""
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex}"
