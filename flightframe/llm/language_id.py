"""Language identification by prediction by partial matching.

For every language a tree of byte contexts (up to ``ORDER`` bytes long) counts which byte
follows.  A byte costs minus the logarithm of its share in the longest context that was seen
with it; each longer context that fails first costs its escape probability.  The counts stay
frozen while texts are scored, so the cost of a byte depends on the bytes before it only, and
all languages' costs of a context and its next byte stand in one row of a table.  The language
with the shortest code for the whole text wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.llm.selection import saved
from flightframe.llm.text import map_texts, mix, range_hashes, record, utf8

ORDER = 4
# Training reads at most this many bytes of each language, in chunks chosen by their hashes.
TRAINING_BYTES = 1_000_000
CHUNK_BYTES = 2_000
# Scoring holds the costs of so many pairs of a byte and a language at a time.
MOST_COSTS = 4_000_000
UNKNOWN = "und"
# A text is in no language if its bytes cost more than those of 95 % of the texts that the same
# language fits best, by over this many times the distance from their median to that quantile.
RANGES = 2.0

_EMPTY = np.uint64(2**64 - 1)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _grams(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes up to each byte as one number; blanks precede each text."""
    out = data.astype(np.uint64)
    for back in range(1, length):
        before = np.full(len(data), 32, np.uint64)
        before[back:] = data[:-back]
        for j in range(min(back, length)):
            starts = at[:-1] + j
            before[starts[starts < at[1:]]] = 32
        out |= before << np.uint64(8 * back)
    return out | np.uint64(length << 56)


def _count_grams(texts: pa.Table) -> pa.Table:
    """How often one language has each run of 1 to ``ORDER`` + 1 bytes in its texts, as one row
    of packed numbers: a row a run would cost many times the memory wherever it is collected."""
    data, at = utf8(texts["text"])
    grams, counts = zip(*(np.unique(_grams(data, at, length), return_counts=True)
                          for length in range(1, ORDER + 2)))
    return pa.table({"lang": texts["lang"].slice(0, 1),
                     "grams": pa.array([np.concatenate(grams).astype("<u8").tobytes()], pa.binary()),
                     "counts": pa.array([np.concatenate(counts).astype("<i4").tobytes()], pa.binary())})


class _Table:
    """Rows found by a 64-bit key, in an open-addressing table that numpy probes in bulk."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        self.bits = np.uint64(64 - max(4, int(len(keys) * 3).bit_length()))
        self.keys = np.full(1 << (64 - int(self.bits)), _EMPTY)
        self.at = np.zeros(len(self.keys), np.int32)
        self.rows = np.append(rows, np.zeros((1, rows.shape[1]), rows.dtype), axis=0)
        left, slot = np.arange(len(keys)), (mix(keys) >> self.bits).astype(np.int64)
        while len(left):
            free = self.keys[slot[left]] == _EMPTY
            _, first = np.unique(slot[left[free]], return_index=True)
            put = left[free][first]
            self.keys[slot[put]], self.at[slot[put]] = keys[put], put
            left = np.setdiff1d(left, put, assume_unique=True)
            slot[left] = (slot[left] + 1) % len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row number of each key, or -1 (a row of zeros) where there is none."""
        out = np.full(len(keys), -1, np.int32)
        slot = (mix(keys) >> self.bits).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            there = self.keys[slot]
            hit = there == keys[left]
            out[left[hit]] = self.at[slot[hit]]
            on = ~hit & (there != _EMPTY)
            left, slot = left[on], (slot[on] + 1) % len(self.keys)
        return out


@dataclass
class Model:
    """Frozen statistics: per length, the cost in bits of a run's last byte after the bytes
    before it and the cost of escaping from a context, one column per language."""

    languages: list[str]
    costs: dict[int, _Table]
    escapes: dict[int, _Table]

    def bits(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Code length of each text in each language.  Bytes are scored in slices, since their costs
        add up; a slice starts ``ORDER`` bytes early, for the contexts of its first bytes."""
        out = np.zeros((len(at) - 1, len(self.languages)))
        step = max(MOST_COSTS // len(self.languages), 1)
        for start in range(0, len(data), step):
            early, end = max(0, start - ORDER), min(start + step, len(data))
            total = np.zeros((end - early + 1, len(self.languages)))
            np.cumsum(self._costs(data[early:end], np.clip(at, early, end) - early), axis=0, out=total[1:])
            bounds = np.clip(at, start, end) - early
            out += total[bounds[1:]] - total[bounds[:-1]]
        return out

    def _costs(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits that each byte costs in each language."""
        left, cost = np.arange(len(data)), np.zeros((len(data), len(self.languages)), np.float32)
        grams = _grams(data, at, ORDER + 1)
        for length in range(ORDER + 1, 0, -1):
            keys = _shorter(grams[left], length)
            rows = self.costs[length].find(keys)
            cost[left] += self.costs[length].rows[rows]
            left, keys = left[rows < 0], keys[rows < 0]
            escapes = self.escapes[length - 1]
            cost[left] += escapes.rows[escapes.find(_context(keys, length))]
        cost[left] += 8
        return cost


def _shorter(grams: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of longer runs."""
    return grams & np.uint64((1 << (8 * length)) - 1) | np.uint64(length << 56)


def _context(grams: np.ndarray, length: int) -> np.ndarray:
    """The runs without their last byte."""
    bare = (grams & np.uint64((1 << 56) - 1)) >> np.uint64(8)
    return bare | np.uint64((length - 1) << 56)


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """Costs from each language's runs of bytes and their counts.  The escape probability of a
    context is the share of its distinct next bytes in these and all its occurrences together."""
    languages = sorted(counts)
    column = np.repeat(np.arange(len(languages)), [len(counts[x][0]) for x in languages])
    gram, n = (np.concatenate([counts[x][part] for x in languages]) for part in (0, 1))
    costs: dict[int, _Table] = {}
    escapes: dict[int, _Table] = {}
    for length in range(1, ORDER + 2):
        here = gram >> np.uint64(56) == length
        keys, of = np.unique(gram[here], return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        seen[of, column[here]] = n[here]
        contexts, of = np.unique(_context(keys, length), return_inverse=True)
        total = np.zeros((len(contexts), len(languages)))
        kinds = total.copy()
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            cost = np.log2((total + kinds)[of] / seen)
        if length == 1:
            lower = np.full(seen.shape, 8.0)
        else:
            shorter = costs[length - 1]
            lower = shorter.rows[shorter.find(_shorter(keys, length - 1))]
        escapes[length - 1] = _Table(contexts, escape.astype(np.float32))
        cost = np.where(seen > 0, cost, escape[of] + lower)
        costs[length] = _Table(keys, cost.astype(np.float32))
    return Model(languages, costs, escapes)


def _chunks(batch: pa.RecordBatch, last: dict[str, int] | None = None) -> pa.RecordBatch:
    """Language, hash and size of each chunk of the texts; with ``last``, the text instead of the
    size, of the chunks whose hashes go up to their language's value there."""
    data, at = utf8(batch["text"])
    n = -(-np.diff(at) // CHUNK_BYTES)
    text = np.repeat(np.arange(len(n)), n)
    start = at[text] + CHUNK_BYTES * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    for _ in range(3):  # back to the first byte of a character
        start = start - ((data[start] & 0xC0) == 0x80)
    end = np.append(start[1:], at[-1])[:len(start)]
    hashes = (range_hashes(_CODES[data], start, end) >> np.uint64(1)).view(np.int64)
    lang = batch["lang"].take(pa.array(text))
    if last is None:
        return record(lang=lang, hash=hashes, size=end - start)
    most = np.array([last[x] for x in batch["lang"].to_pylist()], np.int64)
    drawn = np.flatnonzero(hashes <= most[text])
    found = [data[a:b].tobytes().decode() for a, b in zip(start[drawn], end[drawn])]
    return record(lang=lang.take(pa.array(drawn)), hash=hashes[drawn], text=pa.array(found, pa.string()))


def training_chunks(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    training_bytes: int = TRAINING_BYTES) -> DataFrame | None:
    """``lang`` and ``text`` of the distinct chunks with the lowest hashes of each language: as
    many as ``training_bytes`` hold, and one at least.  None if no row has text and language."""
    rows = (labelled.select(F.col(text_column).alias("text"),
                            F.col(lang_column).cast("string").alias("lang"))
            .where("length(text) > 0 and lang is not null"))
    chunks = saved(map_texts(rows, "text", _chunks, "lang string, hash long, size long")
                   .groupBy("lang", "hash").agg(F.max("size").alias("size")))
    sizes = {r["lang"]: r["size"] for r in chunks.groupBy("lang").agg(F.sum("size").alias("size")).collect()}
    if not sizes:
        return None
    # Hashes are even, so this share of them holds several times the bytes that are wanted.
    wanted = 4 * training_bytes + 64 * CHUNK_BYTES
    share = F.create_map(*(F.lit(x) for lang, size in sizes.items()
                           for x in (lang, min(2**63 - 1, 2**63 * wanted // size))))
    low = chunks.where(F.col("hash") <= share[F.col("lang")]).toPandas().sort_values("hash")
    last = {lang: int(of["hash"].iloc[max(1, int((of["size"].cumsum() <= training_bytes).sum())) - 1])
            for lang, of in low.groupby("lang")}
    return (map_texts(rows, "text", lambda batch: _chunks(batch, last), "lang string, hash long, text string")
            .groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "text"))


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
          training_bytes: int = TRAINING_BYTES) -> Model | None:
    """Learn every language from up to ``training_bytes`` of its distinct text.  Rows without
    text or language teach nothing; None without any other row."""
    sample = training_chunks(labelled, text_column, lang_column, training_bytes)
    if sample is None:
        return None
    counts = sample.groupBy("lang").applyInArrow(_count_grams, "lang string, grams binary, counts binary")
    return build_model({r["lang"]: (np.frombuffer(r["grams"], "<u8"), np.frombuffer(r["counts"], "<i4"))
                        for r in counts.collect()})


def _predict(batch: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    data, at = utf8(batch["text"])
    bits = model.bits(data, at)
    chance = np.exp2(bits.min(axis=1, keepdims=True) - bits)
    best = bits.argmin(axis=1)
    letters = np.array([any(map(str.isalpha, t or "")) for t in batch["text"].to_pylist()], bool)
    lang = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
    return record(id=batch["id"], lang_pred=pa.array(lang, pa.string()),
                  score=np.where(letters, 1 / chance.sum(axis=1), 0.0),
                  bits_per_byte=bits.min(axis=1) / np.maximum(np.diff(at), 1))


def predict(docs: DataFrame, model: Model | None, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``score``, the language's share when every language is as
    likely as its code length says, and ``bits_per_byte``, the shortest code length by size.
    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    there is no model; its code length is null then.  Equal code lengths go to the first
    language in alphabetical order."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if model is None:
        return rows.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("bits_per_byte"))
    held = docs.sparkSession.sparkContext.broadcast(model)
    schema = rows.select("id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(0.0).alias("bits_per_byte")).schema
    return map_texts(rows, "text", lambda batch: _predict(batch, held.value), schema)


def in_no_language(found: DataFrame) -> DataFrame:
    """Those rows of a saved ``predict`` that no language fits: texts without letters, and texts
    whose bytes cost far more than is usual for the language that fits them best."""
    quantiles = F.percentile_approx("bits_per_byte", [0.5, 0.95], 10_000)
    usual = (found.where(F.col("lang_pred") != UNKNOWN).groupBy("lang_pred").agg(quantiles.alias("q"))
             .select("lang_pred", (F.col("q")[1] + RANGES * (F.col("q")[1] - F.col("q")[0])).alias("most")))
    return (found.join(F.broadcast(usual), "lang_pred", "left")
            .where((F.col("lang_pred") == UNKNOWN) | (F.col("bits_per_byte") > F.col("most")))
            .select(found.columns))
