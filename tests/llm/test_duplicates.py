"""Repeated passages and near copies against brute-force versions on made-up texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from flightframe.llm.components import components
from flightframe.llm.ngram_join import _different_lists, _meeting, near_duplicates, occurrence_search
from flightframe.llm.substring_dedup import remove_repeated_passages
from tests.llm.conftest import ODD_TEXTS


def words(text):
    return (text or "").encode().split()


def passages_removed(rows, span):
    """Kept words per document, by comparing every window with every earlier one."""
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        for j in range(len(w) - span + 1):
            first.setdefault(tuple(w[j:j + span]), i)
    kept = {}
    for i, text in rows:
        w = words(text)
        gone = [False] * len(w)
        for j in range(len(w) - span + 1):
            if first[tuple(w[j:j + span])] < i:
                gone[j:j + span] = [True] * span
        kept[i] = b" ".join(x for x, g in zip(w, gone) if not g).decode()
    return kept


def shared_passage_rows(seed):
    """Documents that share, repeat and overlap passages in every way."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(40)]
    passages = [rng.choices(vocabulary, k=rng.randint(8, 40)) for _ in range(6)]
    rows = []
    for i in range(80):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += rng.choices(vocabulary, k=rng.randint(0, 12))
            passage = rng.choice(passages)
            cut = rng.randint(0, 5)
            text += passage[cut:] if rng.random() < 0.5 else passage
        rows.append((i * 7 % 80, " ".join(text)))
    return rows + [(100, "a " * 60), (101, "a " * 61), (102, "b " + "a " * 50)]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_equal_brute_force(make_docs, seed):
    rows = shared_passage_rows(seed)
    found = remove_repeated_passages(make_docs(rows), span=12, seed=4).collect()
    expected = passages_removed(rows, 12)
    assert {r["id"]: r["kept"] for r in found} == expected
    for r in found:
        assert r["n_words"] - r["n_removed"] == len(expected[r["id"]].split())


def test_passages_of_odd_texts(odd_docs, make_docs):
    found = {r["id"]: r for r in remove_repeated_passages(odd_docs, carry=["id", "n"]).collect()}
    assert found[0]["kept"] is None and found[1]["kept"] == ""
    assert found[14]["n_removed"] == 90 and found[13]["n_removed"] == 0
    assert found[14]["row"]["id"] == "x"
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_rows_that_share_an_id_keep_their_own_words(make_docs):
    one, two = "a b c d e f " * 10, "g h i j k l " * 10
    found = remove_repeated_passages(make_docs([(1, one), (2, one), (2, two), (None, one)])).collect()
    assert sorted((r["id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (1, 0), (2, 0), (2, 60)]


def linked(rows, k, percent):
    """Smallest linked id per document, by comparing all pairs."""
    low = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = {}
    for i, text in rows:
        w = (text or "").encode().translate(low).split()
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, s in sets.items():
        for j, t in sets.items():
            if j < i and s and 100 * len(s & t) >= percent * len(s | t):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def near_copy_rows(seed):
    """Groups of texts with a few words changed, so many pairs lie near the limit."""
    rng = random.Random(seed)
    vocabulary = [f"W{k}" for k in range(300)]
    common = rng.choices(vocabulary, k=15)
    rows = []
    for base in range(12):
        text = rng.choices(vocabulary, k=rng.choice([3, 6, 20, 60, 120]))
        for _ in range(rng.choice([1, 4, 12])):
            copy = text[:]
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy + common if base % 3 == 0 else copy)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,k,percent", [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_near_copies_equal_brute_force(make_docs, seed, k, percent):
    rows = near_copy_rows(seed)
    found = near_duplicates(make_docs(rows), shingle_words=k, percent=percent).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == linked(rows, k, percent)


def test_near_copies_of_odd_texts(odd_docs, make_docs):
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(odd_docs).collect()}
    assert found == linked(list(enumerate(ODD_TEXTS)), 5, 80)
    assert near_duplicates(make_docs([])).count() == 0


def test_near_copies_meet_once_and_not_for_each_shingle(spark):
    index = spark.createDataFrame([(shingle, node, node, 200, shingle, node) for shingle in range(15) for node in range(30)],
                                  "shingle long, set_a long, node long, n int, place int, component long")
    for sets in _different_lists(index, 85):
        assert sorted((r["node"], r["place"]) for r in sets.where("band_a = band_b").collect()) == [(n, 0) for n in range(30)]


def test_occurrence_search_counts_long_and_short_lists():
    rng = np.random.default_rng(5)
    query = np.unique(rng.integers(0, 400, 150)).astype(np.uint64)
    members = [np.unique(np.concatenate([query[rng.random(len(query)) < share],
                                         rng.integers(400, 900, 20).astype(np.uint64)]))
               for share in rng.random(60)]
    need = rng.integers(1, 120, 60)
    common = np.array([len(np.intersect1d(query, m)) for m in members])
    assert (occurrence_search(query, members, need) == (common >= need)).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (3, 129)]
    random.Random(1).shuffle(edges)
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups = defaultdict(set)
    for i, c in found.items():
        groups[c].add(i)
    assert groups == {10: set(range(11, 41)), 3: set(range(100, 130))}


def test_large_groups_meet_by_sizes_and_places(spark):
    """A group of 100 near copies of one size meets two texts with room for a link once each."""
    place = "shingle long, band_a long, band_b long, "
    smaller = spark.createDataFrame([(1, 0, 0, 7, a, 100, 3) for a in range(100)], place + "one long, a long, n_a int, place_a int")
    larger = spark.createDataFrame([(1, 0, 0, 8, 200, 100, 5), (1, 0, 0, 9, 300, 101, 5), (1, 0, 0, 9, 301, 100, 90),
                                    (1, 0, 0, 7, 1, 100, 3)], place + "other long, b long, n_b int, place_b int")
    found = _meeting(smaller, larger, 85).select("one", "other", "n_b", "place_b").collect()
    assert sorted(map(tuple, found)) == [(7, 8, 100, 5), (7, 9, 101, 5)]
