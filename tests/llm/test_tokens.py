"""Token ids, their files, packing and sentence pieces against the tokenizer libraries."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightframe.llm import packing, sentence_pieces, token_files, tokens
from flightframe.llm.tokens import encoder
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def words_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pieces_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def expected_ids(path, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_ids_equal_the_library(words_file):
    texts = [*ODD_TEXTS, "<|ENDOFTEXT|> end.Of,the;line it's 's ='̸ ≠", "ÉTÉ Été été Straße İ Σς"]
    ids, at = encoder(words_file).encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[at[k]:at[k + 1]].tolist() == expected_ids(words_file, text), text


def test_words_of_many_ids_do_not_pile_up(words_file, monkeypatch):
    """Long runs of letters without blanks, made up for this test."""
    monkeypatch.setattr(tokens, "TABLE_IDS", 5_000)
    use = tokens.WordEncoder(words_file)
    for k in range(12):
        text = "".join(chr(0x4E00 + (k * 997 + j * 31) % 5000) for j in range(1500))
        assert use.encode(pa.array([text]))[0].tolist() == expected_ids(words_file, text)
        assert use.table.used < 5_000 + 6_000


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("abTé.,'’|<>-=1 \ń̸ßΣ日"), max_size=12))
def test_any_text_has_the_library_ids(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encoder(path).encode(pa.array([text]))[0].tolist() == expected_ids(path, text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
def test_codes_give_every_id_back(ids):
    codes = token_files.Codes(token_files.encode(np.array(ids, np.uint32)))
    assert codes.all().tolist() == ids
    assert [codes[i] for i in range(0, len(ids), 37)] == ids[::37]


def test_token_files_round_trip(odd_docs, make_docs, spark, words_file):
    path = token_files.new_folder(spark)
    token_files.write_tokens(odd_docs, path, words_file)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["id"])
    before = 0
    for row, text in zip(found, ODD_TEXTS, strict=True):
        ids = [*expected_ids(words_file, text), 1]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (before, len(ids), checksum(ids))
        before += len(ids)
    ids = expected_ids(words_file, ODD_TEXTS[13])
    assert token_files.token_at(spark, path, 13, 7) == ids[7]
    assert token_files.token_at(spark, path, 13, 10**6) is None
    empty = token_files.new_folder(spark)
    token_files.write_tokens(make_docs([]), empty, words_file)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, words_file):
    rows = packing.pack(odd_docs, words_file, capacity=64).collect()
    sequences, docs = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        docs.setdefault(r["id"], []).append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for i, text in enumerate(ODD_TEXTS):
        ids, at = [*expected_ids(words_file, text), 0], 0
        for k, r in enumerate(sorted(docs[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (k, at)
            assert r["ids_crc32"] == checksum(ids[at:at + r["length"]])
            at += r["length"]
        assert at == len(ids) and len(docs[i]) == -(-len(ids) // 64)


@settings(max_examples=200, deadline=None)
@given(st.integers(4, 40).flatmap(lambda c: st.tuples(
    st.just(c), st.lists(st.integers(1, c), max_size=120))))
def test_plan_equals_best_fit_of_single_pieces(case):
    capacity, lengths = case
    bins = []
    for x in sorted(lengths, reverse=True):
        fits = [(capacity - sum(b), k) for k, b in enumerate(bins) if capacity - sum(b) >= x]
        if fits:
            bins[min(fits)[1]].append(x)
        else:
            bins.append([x])
    histogram = {x: lengths.count(x) for x in set(lengths)}
    used, placed = {}, dict.fromkeys(histogram, 0)
    for length, low, high, first, per, filled in packing.plan_places(histogram, capacity):
        for r in range(high - low):
            used.setdefault(first + r // per, []).append((filled + r % per * length, length))
        assert low == placed[length]
        placed[length] = high
    assert placed == histogram and len(used) == len(bins)
    for places in used.values():
        end = 0
        for at, length in sorted(places):
            assert at == end
            end += length
        assert end <= capacity


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "the", "ing", " ", "  ", "    ", "\n", "é", "ß", "日", "x",
                                 "<s>", "😀", "\t", ".", "tion", "er", "0"]), max_size=12).map("".join))
def test_pieces_equal_the_library(text):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder = sentence_pieces.coder(path)
    if not hasattr(coder, "library"):
        coder.library = SentencePieceProcessor(model_file=path)
    ids = coder.encode(pa.array([text]))[0]
    assert ids.tolist() == coder.library.encode(text)
    assert coder.decode(ids) == text


def test_pieces_of_odd_texts(odd_docs, make_docs, pieces_file):
    encoded = sentence_pieces.encode_pieces(odd_docs, pieces_file)
    found = {r["id"]: r for r in encoded.collect()}
    assert found[0]["ids"] == [] and found[1]["ids"] == []
    assert [i for i, r in found.items() if not r["round_trip"]] == [11]  # it holds the mark itself
    back = {r["id"]: r["text"] for r in sentence_pieces.decode_pieces(encoded, pieces_file).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in enumerate(ODD_TEXTS)}
    assert sentence_pieces.encode_pieces(make_docs([]), pieces_file).count() == 0
