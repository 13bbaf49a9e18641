"""Token ids of whole texts, each distinct word encoded once per task process.

For a tokenizer that splits at white space and drops it, the ids of a text are those of its
words in a row; the words of a corpus repeat, so most ids come from a table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from flightframe.llm.text import Words, words

# Words and ids kept per process; beyond either the table starts anew.  Scripts without spaces
# have words of hundreds of ids.
TABLE_WORDS = 1_500_000
TABLE_IDS = 8_000_000

_PLAIN = re.compile("[a-zß-öø-ÿ]+")
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[65:91] = True
# ASCII punctuation that never joins the letters beside it.  Apostrophes start contractions
# and bars stand in the names of special tokens.
_APART = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"))

_encoders: dict[str, WordEncoder] = {}


class WordTable:
    """Ids of distinct words by the words' 64-bit hashes.  ``encode`` gives the ids of words
    that the table lacks."""

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, keys: np.ndarray, found: list[str]) -> None:
        new = self.encode(found)
        count = np.fromiter(map(len, new), np.int64, len(new))
        end = self.used + int(count.sum())
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:end] = np.fromiter(chain.from_iterable(new), np.uint32, end - self.used)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.count = np.insert(self.count, at, count)
        self.start = np.insert(self.start, at, self.used + np.cumsum(count) - count)
        self.used = end

    def look_up(self, w: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and ends in them."""
        keys, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > TABLE_WORDS or self.used > TABLE_IDS:
            self.clear()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(keys[new], [w.bytes_of(k).decode() for k in first[new].tolist()])
        rows = np.searchsorted(self.keys, keys)[of]
        count = self.count[rows]
        ends = np.append(0, np.cumsum(count))
        flat = np.repeat(self.start[rows] - ends[:-1], count) + np.arange(ends[-1])
        return self.ids[flat], ends[w.first]


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file that lower-cases, drops white space and parts
    letters from punctuation."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in map(chr, range(223, 256))
                                       if _PLAIN.fullmatch(c)})
        self.table = WordTable(lambda found: [*map(self._ids, found)])

    def _ids(self, word: str) -> list[int]:
        plain = word.lower() if word.isascii() else word
        if _PLAIN.fullmatch(plain):
            plain = plain if plain.isascii() else plain.translate(self.spelling)
            return [t.id for t in self.tokenizer.model.tokenize(plain)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and ends in them."""
        w = words(texts, lambda a, b: (_LETTER[a] & _APART[b]) | (_APART[a] & _LETTER[b]))
        hashes = w.hashes(fold=True)
        bars = np.append(0, np.cumsum(w.data == ord("|")))
        special = np.flatnonzero(bars[w.end] > bars[w.start])
        if len(special):
            hashes[special] = w.hashes()[special]
        return self.table.look_up(w, hashes)


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def with_end_token(ids: np.ndarray, at: np.ndarray, token: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``token`` after each."""
    return np.insert(ids, at[1:], token), at + np.arange(len(at))
