"""Typed loading of the table bundle."""

import tempfile

import pytest

from flightframe.sources.tables import SchemaMismatch, load_tables, table_row_counts


def test_row_counts_include_repeats(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    counts = {r.table_name: r.row_count for r in table_row_counts(t).collect()}
    assert len(counts) == 10
    assert counts["departure"] == spark.read.parquet(f"{data_dir}/odd/departure.parquet").count()


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "x")], "code long, name string").write.parquet(f"{folder}/airline.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, folder, ["airline"])
    spark.createDataFrame([("x",)], "code string").write.parquet(f"{folder}/airport.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, folder, ["airport"])


def test_every_file_of_a_table_is_checked(spark):
    """A good first file does not cover for a later one without a column or with another type."""
    good = spark.createDataFrame([("AC", "Air")], "code string, name string").coalesce(1)
    for bad in (spark.createDataFrame([("WS",)], "code string"),
                spark.createDataFrame([("WS", 1)], "code string, name int")):
        folder = tempfile.mkdtemp(prefix="files-")
        good.write.parquet(f"{folder}/airline.parquet")
        assert load_tables(spark, folder, ["airline"]).airline.count() == 1
        bad.coalesce(1).write.mode("append").parquet(f"{folder}/airline.parquet")
        with pytest.raises(SchemaMismatch):
            load_tables(spark, folder, ["airline"])


def test_rewritten_table_is_checked_again(spark):
    folder = tempfile.mkdtemp(prefix="rewrite-")
    spark.createDataFrame([("AC", "Air")], "code string, name string") \
        .write.parquet(f"{folder}/airline.parquet")
    assert load_tables(spark, folder, ["airline"]).airline.count() == 1
    spark.createDataFrame([(1, "x")], "code long, name string") \
        .write.mode("overwrite").parquet(f"{folder}/airline.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, folder, ["airline"])
