"""Quality rules, shards, languages, fingerprints, page text and the corpus pipeline."""

import hashlib
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightframe.llm import fingerprints, hilbert_shards, html_text, language_id, quality_rules
from flightframe.llm.text import mix, range_hashes
from tests.llm.conftest import ODD_TEXTS


def measured(text):
    w = (text or "").encode().split()
    windows = Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
    repeated = [False] * len(w)
    for j in range(len(w) - 7):
        if windows[tuple(w[j:j + 8])] > 1:
            repeated[j:j + 8] = [True] * 8
    lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
    return (len(w), sum(len(x.decode()) for x in w), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), sum(repeated), sum(a == b for a, b in zip(w, w[1:])))


def test_measures_equal_brute_force(make_docs):
    texts = [*ODD_TEXTS, "a b\na b\n a b\n\na b", "x\n\nx\n", "one two # three\n" * 12]
    for r in quality_rules.measures(make_docs(list(enumerate(texts)))).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "n_doubled_words"))
        assert got == measured(texts[r["id"]])
        assert r["base_failed"] == (got[0] < 20 or 100 * got[4] > 30 * got[0])


def test_limits_follow_language_and_source(make_docs):
    """In one source symbols are usual; elsewhere the same text is rejected."""
    words = [f"word{k}" for k in range(400)]
    plain = [" ".join(words[i:i + 40]) for i in range(150)]
    marked = [t.replace(" ", " # ") for t in plain]
    rows = ([(i, t, "en", "news") for i, t in enumerate(plain)]
            + [(1000 + i, t, "en", "code") for i, t in enumerate(marked)]
            + [(5000, marked[0], "en", "news"), (5001, marked[0], "en", "code"), (5002, plain[0], None, None)])
    found = {r["id"]: r["kept"] for r in quality_rules.judge(make_docs(rows)).collect()}
    assert [i for i, kept in found.items() if not kept] == [5000]


def test_limits_change_little_with_one_more_document(make_docs):
    """A source of its own kind, made up for this test, grows past any number of documents."""
    words = [f"word{k}" for k in range(400)]
    other = [(i, " ".join(words[i:i + 40]), "en", "news") for i in range(150)]

    def limit(n):
        rows = other + [(1000 + i, " # ".join(words[i:i + 40]), "en", "code") for i in range(n)]
        most = quality_rules.limits(quality_rules.measures(make_docs(rows))).where("source = 'code'").first()
        return most["limit"]["symbol_share"]

    found = [limit(n) for n in (5, 99, 100, 101)]
    assert abs(found[2] - found[1]) < 0.02 and abs(found[3] - found[2]) < 0.02


def test_words_said_over_and_over_are_unusual(make_docs):
    """Where doubled words are rare, a text that says each word five times is rejected, and one
    that doubles a single word is not.  All texts are made up for this test."""
    words = [f"word{k}" for k in range(100, 400)]
    rows = [(i, " ".join(words[i:i + 40 + i % 7]), "en", "news") for i in range(150)]
    rows += [(1000, " ".join(w for w in words[:12] for _ in range(5)), "en", "news"),
             (1001, " ".join([words[0], *words[:40]]), "en", "news")]
    found = quality_rules.judge(make_docs(rows)).where("not kept").collect()
    assert [(r["id"], r["base_failed"]) for r in found] == [(1000, False)]


def test_quality_of_odd_and_no_texts(odd_docs, make_docs):
    assert quality_rules.judge(odd_docs).count() == len(ODD_TEXTS)
    assert quality_rules.judge(make_docs([])).count() == 0


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3)])
def test_curve_visits_every_point_by_single_steps(dimensions, bits):
    axes = np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij")
    points = np.stack(axes, -1).reshape(-1, dimensions)
    index = hilbert_shards.hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_hold_every_row_in_curve_order(make_docs, tmp_path):
    """Against all rows sorted in one list; some rows have no id and some share one."""
    rows = [(None if i % 10 == 0 else i // 2, ODD_TEXTS[i % len(ODD_TEXTS)], "en", f"s{i % 3}") for i in range(101)]
    docs = make_docs(rows).withColumn("shard", F.lit("taken")).withColumn("slot", F.lit(None).cast("string"))
    found = hilbert_shards.write_shards(docs, 8, f"{tmp_path}/shards").collect()
    assert Counter(tuple(r["document"][:4]) for r in found) == Counter(rows)
    assert {r["document"]["shard"] for r in found} == {"taken"}

    def key(r):
        doc = r["document"]
        return r["curve"], doc["doc_id"] is not None, doc["doc_id"] or 0, zlib.crc32((doc["text"] or "").encode())

    found.sort(key=lambda r: (r["shard"], r["slot"]))
    assert [*map(key, found)] == sorted(map(key, found))
    starts = [-(-k * 101 // 8) for k in range(9)]
    assert [(r["shard"], r["slot"]) for r in found] == [
        (k, place) for k in range(8) for place in range(starts[k + 1] - starts[k])]
    assert hilbert_shards.write_shards(make_docs([]), 8, f"{tmp_path}/none").count() == 0


def test_filters_skip_shard_files(spark, data_dir, tmp_path):
    """By the smallest and largest values that the files themselves state."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null")
    hilbert_shards.write_shards(docs, 8, f"{tmp_path}/shards")
    ranges = []
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        lang = next(c for c in map(group.column, range(group.num_columns)) if c.path_in_schema == "document.lang")
        ranges.append((lang.statistics.min, lang.statistics.max))
    langs = [r["lang"] for r in docs.select("lang").distinct().collect()]
    read = [sum(low <= lang <= high for low, high in ranges) for lang in langs]
    assert len(ranges) >= 8 and sum(read) <= 0.6 * len(langs) * len(ranges)


def test_languages_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held))
    found = language_id.predict(docs.where(held), model).join(docs.withColumnRenamed("doc_id", "id"), "id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.98 * total


def test_code_lengths_equal_a_plain_context_search(make_docs):
    """Costs from the table against escapes followed one context at a time."""
    taught = {"aa": "abracadabra abra cadabra", "bb": "banana bandana ban"}
    model = language_id.train(make_docs([(i, t, lang) for i, (lang, t) in enumerate(taught.items())]))
    text = "abana xcadab"
    for column, known in enumerate(taught.values()):
        known, bits = b"    " + known.encode(), 0.0
        seen = [Counter(known[i - n:i + 1] for i in range(4, len(known))) for n in range(5)]
        padded = b"    " + text.encode()
        for i in range(4, len(padded)):
            for n in range(4, -1, -1):
                context = padded[i - n:i]
                after = {k: c for k, c in seen[n].items() if k[:-1] == context}
                count = after.get(padded[i - n:i + 1], 0)
                total = sum(after.values()) + len(after)
                if count:
                    bits -= np.log2(count / total)
                    break
                if after:
                    bits -= np.log2(len(after) / total)
            else:
                bits += 8
        data = np.frombuffer(text.encode(), np.uint8)
        assert model.bits(data, np.array([0, len(data)]))[0, column] == pytest.approx(bits, rel=1e-4)


def test_slices_of_a_long_text_cost_what_the_whole_does(make_docs, monkeypatch):
    model = language_id.train(make_docs([(1, "some words of a text", "en"), (2, "quelques mots d'un texte", "fr")]))
    texts = [b"", b"of words", b"", b"x", b"d'un texte de quelques mots " * 40, b"some text"]
    data, at = np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([*map(len, texts)]))
    whole = model.bits(data, at)
    for costs in (2, 14, 100):
        monkeypatch.setattr(language_id, "MOST_COSTS", costs)
        assert np.allclose(model.bits(data, at), whole)


def test_every_language_is_learned_within_the_bound(make_docs):
    """Few long texts, and one text in many copies, made up for this test."""
    rng = np.random.default_rng(3)
    long = ["".join(rng.choice([*"añoé   "], 60_000)) for _ in range(3)]
    rows = [(i, t, "aa") for i, t in enumerate(long)] + [(10 + i, "many copies of one text", "bb") for i in range(500)]
    found = {}
    for r in language_id.training_chunks(make_docs(rows), training_bytes=20_000).collect():
        found.setdefault(r["lang"], []).append(r["text"])
    assert found["bb"] == ["many copies of one text"]
    assert 17_000 < sum(len(t.encode()) for t in found["aa"]) <= 20_000
    assert all(any(t in text for text in long) for t in found["aa"])
    assert language_id.train(make_docs(rows), training_bytes=1).languages == ["aa", "bb"]


def test_languages_of_odd_texts(odd_docs, make_docs):
    model = language_id.train(make_docs([(1, "some words", "en"), (2, None, "de"), (3, "autres mots", None)]))
    found = {r["id"]: (r["lang_pred"], r["score"]) for r in language_id.predict(odd_docs, model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert found[i] == (("en", 1.0) if any(map(str.isalpha, text or "")) else ("und", 0.0))
    assert language_id.train(make_docs([])) is None
    assert {r["lang_pred"] for r in language_id.predict(odd_docs, None).collect()} == {"und"}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_edit_distances_equal_the_plain_recurrence():
    rng = np.random.default_rng(2)
    a, b = ([bytes(rng.integers(65, 69, n).tolist()) for n in rng.integers(0, 15, 200)] for _ in range(2))
    assert fingerprints.edit_distances(a, b).tolist() == [distance(x, y) for x, y in zip(a, b)]


def plain_signature(data, block):
    """Chunk by chunk: the hash of the last bytes ends a chunk, and the last character takes the rest."""
    codes = [int(x) >> 32 for x in mix(np.arange(1, 257, dtype=np.uint64))]
    chunks, start = [], 0
    for i in range(len(data)):
        roll = sum(codes[data[i - back]] * pow(0x01000193, back, 2**32) for back in range(7) if i >= back) % 2**32
        roll ^= roll >> 15
        ends = i >= 6 and roll % block == block - 1 and len(chunks) < fingerprints.MOST_CHUNKS - 1
        if ends or i == len(data) - 1:
            chunks.append(data[start:i + 1])
            start = i + 1
    hashes = [range_hashes(np.frombuffer(c, np.uint8).astype(np.uint64) + np.uint64(1), np.array([0]), np.array([len(c)]))
              for c in chunks]
    return "".join(chr(fingerprints.ALPHABET[int(h[0]) >> 58]) for h in hashes)


def test_signatures_equal_a_walk_over_the_bytes():
    """Repetitive texts, made up for this test, end a chunk every few bytes."""
    texts = [*(t or "" for t in ODD_TEXTS), "Es" * 3000, "abc" * 2000, "some words " * 300,
             " ".join(f"word{k}" for k in range(900))]
    for text, found in zip(texts, fingerprints.fingerprints(pa.array(texts))):
        size, one, two = found.split(":")
        assert (one, two) == tuple(plain_signature(text.encode(), int(size) * k) for k in (1, 2)), text[:20]
        assert max(len(one), len(two)) <= fingerprints.MOST_CHUNKS


def test_edited_texts_and_fingerprints(odd_docs, make_docs):
    found = {r["id"]: r for r in fingerprints.compare_with_edits(odd_docs).collect()}
    order = list(range(len(ODD_TEXTS)))[::-1]
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = ODD_TEXTS[i] or "", ODD_TEXTS[after] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text)
        if text == following:
            assert found[i]["near_next"] == 1
    assert found[13]["fingerprint"] == found[14]["fingerprint"]
    assert fingerprints.compare_with_edits(make_docs([])).count() == 0


def test_fingerprints_follow_the_edit(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("length(text) > 1000")
    near = fingerprints.compare_with_edits(docs).agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert near[0] > 0.4 and near[1] < 0.1


#: Pages that are made up for these tests, with their main text.
PAGES = [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>a<b>b</b>c &amp; d<p>e", "abc & d e"),
    ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy, buy, buy now.</div>"
     "<article><h1>Head</h1><p><b>One, two.<br><p>Three\n four.</p><section class='comments'><p>I agree, fully."
     "</p></section></article><footer>Foot</footer></body></html>", "Head One, two. Three four."),
    ("<body><header>Site</header><div id=content><h2>Head</h2><p>A long line, with marks. And more.</p>"
     "<script>if (a<b) x('</p>')</script><p>Next, please.</div><aside>More</aside><form>Name <input></form>",
     "Head A long line, with marks. And more. Next, please."),
    ("<body><div class='site no-sidebar'><div class='sidebar'><article><p>One, two.</p><section id='related-work'>"
     "<p>Three, four.</p></section><section id=search><p>Five, six.</p></section></article></div></div>"
     "<div class='comments'><article><p>I agree, fully.</p></article></div>",
     "One, two. Three, four. Five, six."),
    ("<body><div class=social><p>A long line, with marks. And more.</p></div><div class=ad><p>Buy, now.</p></div>",
     "A long line, with marks. And more."),
]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, None, p) for i, (p, _) in enumerate(PAGES)],
                                  "page_id long, url string, html string")
    found = {r["id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {i: text for i, (_, text) in enumerate(PAGES)}


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.dtypes == columns, name
    assert 0.7 * before < docs.count() < before
    assert corpus_pipeline.run(spark, path).select("doc_id").distinct().count() == docs.count()


def test_apostrophes_and_formulas_lose_no_text(spark):
    """A made-up page with an unquoted apostrophe in a tag, a formula, and an unclosed tag."""
    page = ("<html><body><article><p title=it's>First part, with a comma.</p><p>Energy is <math><mi>E</mi><mo>=</mo>"
            "<mn>1</mn></math> here, it's said.</p><p>Last part, as <b well.</p></article></body></html>")
    df = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert html_text.extract_text(df).first()["text"] == (
        "First part, with a comma. Energy is E=1 here, it's said. Last part, as")


@pytest.mark.parametrize("tag", ["<b ", "<div>", "<p x='"])
def test_broken_pages_take_time_in_proportion(tag):
    def seconds(n):
        start = time.process_time()
        list(html_text._marked_blocks(tag * n))
        return time.process_time() - start

    assert seconds(16_000) < 2


def test_finished_stages_leave_nothing_but_the_output(spark, data_dir):
    """What earlier stages saved does not add up."""
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(root.glob("stage-*")) | set(root.glob("corpus-*/*"))
    corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    left = (set(root.glob("stage-*")) | set(root.glob("corpus-*/*"))) - before
    assert [folder.name for folder in left] == ["packing"]


def test_language_stage_drops_letters_in_no_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    # Made up for this test: letters drawn at random, and no letters at all.
    letters = "".join(map(chr, np.random.default_rng(1).choice([*range(65, 91), *range(97, 123)], 400)))
    made_up = spark.createDataFrame([(-1, letters, None, None, 400), (-2, "12 34", None, None, 5)], docs.schema)
    both = docs.unionByName(made_up)
    kept = corpus_pipeline.identify_language(spark, both, "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.95 * docs.count()
    unnamed = both.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unnamed, "").count() == both.count()


def test_stages_judge_rows_that_share_or_lack_an_id(make_docs):
    one, two = (" ".join(f"{name}{k}" for k in range(80)) for name in ("word", "text"))
    docs = make_docs([(1, one, "en"), (1, "12 34", "en"), (None, "12 34", "en"), (1, one, "en"), (None, one, "en"),
                      (None, two, "en")])
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.apply_quality_rules):
        kept = stage(None, docs, "")
        assert sorted(r["text"] for r in kept.collect()) == [two, one, one, one]
    kept = corpus_pipeline.drop_near_duplicates(None, kept, "")
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, one), (None, two)}
    assert kept.count() == 2
    again = make_docs([(1, one), (1, f"{two} {one}")]).withColumn("n_chars", F.length("text"))
    texts = [r["text"] for r in corpus_pipeline.drop_repeated_passages(None, again, "").collect()]
    assert sum(t.count("word7 ") for t in texts) == 1


def test_pipeline_on_an_empty_table(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
