"""SentencePiece encoding with one forward pass over the trie of distinct words.

Blanks become marks, and no piece crosses from a word into the mark of the next, so marked
words are encoded apart.  At each place of a word exactly one last piece survives: the one
that byte-pair merging would not join with the survivor before it.  Places on a common prefix
have common survivors; sorted words visit the trie depth first, and each word starts from the
survivors of the prefix it shares with the word before it.

The results equal those of the sentencepiece library for a byte-pair model with byte fallback,
a leading blank and no normalisation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.llm.text import Words, pieces, record, utf8
from flightframe.llm.tokens import WordTable

MARK = "▁"
_TEXT_BYTES = 8_000_000
_KEPT_PAIRS = 2_000_000

_coders: dict[str, PieceCoder] = {}


class PieceCoder:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        self.reach: dict[str, int] = {}  # the longest piece that ends in a character
        for piece in self.pieces:
            self.reach[piece[-1]] = max(len(piece), self.reach.get(piece[-1], 1))
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [b""] * size
        for piece, i in self.pieces.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        self.apart: dict[tuple[str, str], bool] = {}
        self.table = WordTable(self._walk)

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the characters of ``a`` and ``b`` ends with just these two."""
        parts = [*a, *b]
        while True:
            best = max(((self.scores[m], -k) for k in range(len(parts) - 1)
                        if (m := parts[k] + parts[k + 1]) in self.scores), default=None)
            if best is None:
                return parts == ([a, b] if a else [b])
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _walk(self, words: list[str]) -> list[list[int]]:
        """The ids of words, each a run of blanks and what follows, by a walk through their trie."""
        apart, known, reach = self.apart, self.scores, self.reach
        words = [w.replace(" ", MARK) for w in words]
        out: list[list[int]] = [[]] * len(words)
        last, path = [""], ""
        for k in sorted(range(len(words)), key=words.__getitem__):
            word = words[k]
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                low = end - reach.get(word[end - 1], 1)
                for start in range(end - 1, low - 1 if low > 0 else -1, -1):
                    piece = word[start:end]
                    if piece not in known and start < end - 1:
                        continue
                    pair = last[start], piece
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(*pair)
                    if fits:
                        last.append(piece)
                        break
            path, at, found = word, len(word), []
            while at:
                piece = last[at]
                at -= len(piece)
                found += [self.pieces[piece]] if piece in known else [
                    self.bytes[b] for b in reversed(piece.encode())]
            out[k] = found[::-1]
        if len(apart) > _KEPT_PAIRS:
            apart.clear()
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and ends in them."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARK, " ")
        blank, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        data, at = utf8(pc.if_else(pc.equal(texts, ""), texts,
                                   pc.binary_join_element_wise(blank, texts, nothing)))
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[at[:-1][at[:-1] < at[1:]]] = True
        start = np.flatnonzero(begins)
        w = Words(data, start, np.append(start[1:], len(data))[:len(start)],
                  np.searchsorted(start, at), at)
        return self.table.look_up(w, w.hashes())

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the leading blank that encoding adds."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


def coder(path: str) -> PieceCoder:
    """This process's coder for a model file."""
    if path not in _coders:
        _coders[path] = PieceCoder(path)
    return _coders[path]


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id``, ``ids`` (the piece ids of the whole text) and ``round_trip``: whether they
    decode to the text.  A null or empty text has no ids.  Only a text that itself holds the
    mark character cannot come back: the mark decodes to a blank."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", _TEXT_BYTES):
                use = coder(model)
                ids, at = use.encode(piece["text"])
                texts = piece["text"].to_pylist()
                yield record(id=piece["id"],
                             ids=pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32)),
                             round_trip=[use.decode(ids[a:b]) == (t or "")
                                         for t, a, b in zip(texts, at[:-1], at[1:])])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>, round_trip boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``id`` and ``text`` from the ``id`` and ``ids`` columns of ``encode_pieces``; null ids
    give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record(id=batch["id"], text=pa.array(
                [coder(model).decode(np.array(i or [], np.int32)) for i in batch["ids"].to_pylist()],
                pa.string()))

    return encoded.select(F.col("id").cast("long"), "ids").mapInArrow(run, "id long, text string")
