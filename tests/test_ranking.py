"""Bucketed ranks equal a plain row_number() within each key."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flightframe.functions.ranking import bucketed_row_number, bucketed_running_sums, range_buckets


def _rows():
    base = dt.datetime(2022, 9, 30, 8, 0)
    rows = []
    i = 0
    # A hot key spread over many minutes, a small key, ties in time, and one row per
    # key with no time at all.
    for key, n in (("hot", 500), ("cold", 7)):
        for j in range(n):
            i += 1
            rows.append((i, key, base + dt.timedelta(seconds=37 * (j // 3))))
        i += 1
        rows.append((i, key, None))
    rows.append((i + 1, None, base))
    rows.append((i + 2, None, base))
    return rows


@pytest.mark.parametrize("keys_nullable", [True, False])
def test_matches_row_number(spark, keys_nullable):
    rows = _rows()
    if not keys_nullable:
        rows = [r for r in rows if r[1] is not None]
    df = spark.createDataFrame(rows, "id long, k string, t timestamp_ntz").repartition(5)
    got = {r.id: r.rank for r in
           bucketed_row_number(df, ["k"], "t", "id", keys_nullable=keys_nullable).collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_global_rank(spark):
    df = spark.createDataFrame(_rows(), "id long, k string, t timestamp_ntz")
    got = {r.id: r.rank for r in bucketed_row_number(df, [], "t", "id").collect()}
    w = Window.orderBy("t", "id")
    want = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_offsets_do_not_reshuffle_ranked_rows(spark):
    df = spark.createDataFrame(_rows()[:-2], "id long, k string, t timestamp_ntz")
    plain = _exchanges(bucketed_row_number(df, ["k"], "t", "id", keys_nullable=False))
    null_safe = _exchanges(bucketed_row_number(df, ["k"], "t", "id"))
    # The rank window takes one exchange and the counts three (aggregate, running
    # sum, and matching the ranked rows' partitioning); with keys that are never
    # NULL the join reuses the window's partitioning instead of shuffling again.
    assert plain == 4 and null_safe == plain + 1


def test_one_busy_minute_is_spread_over_tasks(spark):
    """Rows of one key and one time; the offsets stay as few as the ranges."""
    df = spark.range(20_000).selectExpr("id", "'hot' k", "timestamp_ntz'2022-09-30 08:00:00' t")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sizes = [r["count"] for r in
                 range_buckets(df, ["k", "t", "id"]).groupBy("_rank_bucket").count().collect()]
        ranked = bucketed_row_number(df, ["k"], "t", "id", keys_nullable=False)
        assert ranked.where("rank <> id + 1").count() == 0 and ranked.count() == 20_000
    finally:
        spark.conf.set(key, before)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(sizes) == partitions and max(sizes) < 2 * 20_000 / partitions


def test_running_sums_match_a_window_per_key(spark):
    rows = [r for r in _rows() if r[1] is not None]
    df = (spark.createDataFrame(rows, "id long, k string, t timestamp_ntz").repartition(5)
          .withColumn("x", F.col("id") % 7 - 3))
    found = bucketed_running_sums(df, ["k"], ["t", "id"], {"total": "x", "ids": "id"})
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.withColumns({"total": F.sum("x").over(w), "ids": F.sum("id").over(w)})
    assert sorted(found.select("id", "total", "ids").collect()) == sorted(want.select("id", "total", "ids").collect())
    assert found.count() == len(rows)
