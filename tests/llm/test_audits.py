"""Exact copies, filter interactions and source divergence, against SQL over the same tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightframe.llm import exact_dedup, queries, source_divergence
from tests.compare import diff, duckdb_result
from tests.llm.conftest import ODD_TEXTS

QUERIES = {"exact_copies": queries.find_exact_copies, "filter_interactions": queries.audit_filters,
           "source_divergence": queries.measure_source_divergence}


def odd_rows():
    """Made-up documents: null ids, languages and sources, ids that several rows share, copies that differ in
    case, and a language whose terms are all too rare to count."""
    prose = ["The quick Ärger of THE été # one", "tea and cake and tea and more cake", "naïve tea\ncake"]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate([*ODD_TEXTS, *ODD_TEXTS, *prose * 5])]
    rows += [(200 + i, " ".join(f"w{(i * k) % 90}" for k in range(70)), "de", f"s{i % 4}") for i in range(30)]
    rows += [(7, "TEA and cake", "en", "s1"), (7, "tea and cake", "en", "s1"), (None, "tea and cake", None, None),
             (None, None, None, "s1"), (300, "solo", "xx", "s1"), (301, "other", "xx", None), (302, "Tea " * 60, "", "")]
    return rows


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory, make_docs, spark):
    path = tmp_path_factory.mktemp("odd")
    pq.write_table(make_docs(odd_rows()).toArrow(), path / "documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 330, 3)] + [(3, 1, 0), (9, None, None), (None, 1, 1)]
    pq.write_table(pa.table([*map(pa.array, zip(*labels))], ["doc_id", "quality", "toxic"]), path / "labels.parquet")
    return str(path)


@pytest.mark.parametrize("name", QUERIES)
def test_odd_documents_match_sql(spark, odd_tables, name):
    got = QUERIES[name](spark, odd_tables).collect()
    assert not (found := diff(got, duckdb_result(odd_tables, queries.reference_sql(name), ("documents", "labels")))), found


@pytest.mark.parametrize("name", QUERIES)
def test_whole_table_matches_sql(spark, data_dir, name):
    path = f"{data_dir}/sf0.01"
    got = QUERIES[name](spark, path).collect()
    assert not (found := diff(got, duckdb_result(path, queries.reference_sql(name), ("documents", "labels")))), found


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, tmp_path, make_docs, name):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert QUERIES[name](spark, str(tmp_path)).count() == 0


def test_only_shared_beginnings_are_hashed(make_docs):
    long = "a long text " * 50_000
    rows = {r["id"]: r for r in exact_dedup.find_copies(make_docs(
        [(1, long + "x"), (2, long + "y"), (3, long.upper() + "Y"), (4, "short"), (5, "other")])).collect()}
    assert [i for i, r in rows.items() if r["text_sha256"] is None] == [4, 5]
    assert [(i, r["keep_id"], r["kept"]) for i, r in sorted(rows.items())] == [
        (1, 1, True), (2, 3, False), (3, 3, True), (4, 4, True), (5, 5, True)]


def test_shares_stay_exact_for_large_counts(spark):
    df = spark.createDataFrame([(9 * 10**15, 10**16, 10**6)], "n long, total long, terms long")
    share = df.select(source_divergence._share("n", "total", "terms").alias("p")).first()["p"]
    assert share == 1 + 10**9 * (9 * 10**15 + 1) // (10**16 + 10**6)
