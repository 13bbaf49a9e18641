"""Words of whole Arrow text columns as numpy arrays, and 64-bit hashes of words,
word sequences and byte ranges.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed and
carriage return.  Every function works on a batch of texts at once, so the cost is a
few vector operations per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 500_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**64, (2, 256), dtype=np.uint64)
_FACTORS = (0x9E3779B97F4A7C15 | 1, 0xD6E8FEB86659FD93 | 1)
_powers: dict[tuple[int, bool], np.ndarray] = {}


def powers(n: int, family: int = 0, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers, modulo 2^64, of the hash's factor or of its inverse."""
    have = _powers.get((family, inverse))
    if have is None or len(have) < n:
        base = _FACTORS[family]
        base = pow(base, -1, 2**64) if inverse else base
        have = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= PIECE_BYTES + 1:
            _powers[family, inverse] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray,
                 family: int = 0) -> np.ndarray:
    """A hash of ``codes[start:end]`` for each pair of bounds; equal contents have equal
    hashes wherever they stand."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes), family), out=total[1:])
    return mix((total[end] - total[start]) * powers(len(codes) + 1, family, True)[start])


def gram_hashes(h: np.ndarray, k: int, family: int = 0) -> np.ndarray:
    """A hash of each run of ``k`` consecutive items (``len(h) - k + 1`` of them)."""
    if len(h) < k:
        return np.zeros(0, np.uint64)
    factor, out, size, block, width = _FACTORS[family], None, 0, h, 1
    while k:
        if k & 1:
            if out is None:
                out, size = block, width
            else:
                n = len(h) - size - width + 1
                out = out[:n] * np.uint64(pow(factor, width, 2**64)) + block[size:size + n]
                size += width
        k >>= 1
        if k:
            shift = np.uint64(pow(factor, width, 2**64))
            block = block[:-width] * shift + block[width:]
            width *= 2
    return mix(out)


@dataclass
class Words:
    """Words of consecutive texts: ``data[start[i]:end[i]]`` is word i, and text t has
    the words ``first[t]`` to ``first[t + 1]`` and the bytes ``at[t]`` to ``at[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, family: int = 0, fold: bool = False) -> np.ndarray:
        """A hash per word; ``fold`` reads A to Z as a to z."""
        table = _BYTE_CODES[family]
        table = table[LOWER] if fold else table
        return range_hashes(table[self.data], self.start, self.end, family)

    def strings(self, chosen: np.ndarray) -> pa.Array:
        """The chosen words as an Arrow column."""
        size = self.end[chosen] - self.start[chosen]
        at = np.append(0, np.cumsum(size)).astype(np.int32)
        data = self.data[np.repeat(self.start[chosen] - at[:-1], size) + np.arange(at[-1])]
        return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(at), pa.py_buffer(data))

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text begins and ends.  A null
    counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]


def words(texts: pa.Array | pa.ChunkedArray,
          part: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
          read_as: np.ndarray | None = None) -> Words:
    """The words of all texts.  ``part`` may split words further: it tells, for each byte and
    the next, whether a word ends between them.  ``read_as`` gives another byte for each of the 256."""
    data, at = utf8(texts)
    if read_as is not None:
        data = read_as[data]
    ink = ~SPACE[data]
    begins, ends = ink.copy(), ink.copy()
    parted = ~(ink[:-1] & ink[1:])
    if part:
        parted |= part(data[:-1], data[1:])
    begins[1:] &= parted
    ends[:-1] &= parted
    full = at[:-1] < at[1:]
    begins[at[:-1][full]] = ink[at[:-1][full]]
    ends[at[1:][full] - 1] = ink[at[1:][full] - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at), at)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[t]:bounds[t + 1]]`` for each t."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def pieces(batch: pa.RecordBatch, column: str,
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes together, so that
    work arrays stay small; a text is never cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(df: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str | StructType, limit: int = PIECE_BYTES) -> DataFrame:
    """Apply ``function`` to runs of rows of about ``limit`` bytes of text, on the executors."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, column, limit):
                yield function(piece)

    return df.mapInArrow(run, schema)


def record(**columns) -> pa.RecordBatch:
    """A record batch of numpy arrays, Arrow arrays or lists."""
    return pa.record_batch({k: v if isinstance(v, pa.Array) else pa.array(v)
                            for k, v in columns.items()})
