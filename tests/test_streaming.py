"""Streaming jobs over feeds split into several files: several micro-batches, a
stop between them, and the same final result as the batch queries."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from flightframe.operators import passengers, refunds, seating
from flightframe.sources.tables import load_tables
from flightframe.streaming import jobs
from flightframe.streaming.feeds import MAX_FILES_CONF, stream_dirs
from tests.compare import diff

STATIC = ("airline", "airport", "plane", "passenger", "flight", "price", "booking")


def _split_feed(spark, src, dst, name, order_col, parts):
    """Write a feed as ``parts`` files in ``order_col`` order into ``dst/<name>.parquet/``,
    each file written separately so they arrive as separate micro-batches."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    bounds = [lo + (hi - lo) * i / parts for i in range(1, parts)]
    folder = f"{dst}/{name}.parquet"
    os.makedirs(folder)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = df
        if order_col:
            lo, hi = edges[i], edges[i + 1]
            if lo is not None:
                part = part.filter(F.col(order_col) >= lo)
            if hi is not None:
                part = part.filter(F.col(order_col) < hi)
        tmp = tempfile.mkdtemp(prefix="part-")
        part.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/p")
        for f in sorted(os.listdir(f"{tmp}/p")):
            if f.endswith(".parquet"):
                shutil.copy(f"{tmp}/p/{f}", f"{folder}/part-{i:03d}.parquet")
                os.utime(f"{folder}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    dst = tempfile.mkdtemp(prefix="feeds-")
    for name in STATIC:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")
    _split_feed(spark, src, dst, "booking_requests", "received_at", 3)
    _split_feed(spark, src, dst, "departure", "recorded_at", 3)
    _split_feed(spark, src, dst, "arrival", "recorded_at", 3)
    return dst


@pytest.fixture()
def one_file_per_batch(spark):
    spark.conf.set(MAX_FILES_CONF, "1")
    yield
    spark.conf.unset(MAX_FILES_CONF)


def test_book_seats_in_batches_equals_batch_by_receipt(spark, feeds, one_file_per_batch):
    got = jobs.streaming_book_seats(spark, feeds).collect()
    t = load_tables(spark, feeds)
    want = seating.book_seats(t, order_col="received_at").collect()
    assert not diff(got, want), diff(got, want)
    out, _ = stream_dirs(spark, "streaming_book_seats", feeds)
    epochs = [n for n in os.listdir(f"{out}/decisions") if n.startswith("epoch=")]
    assert len(epochs) >= 3
    # A second run resumes from the checkpoint and decides nothing again.
    again = jobs.streaming_book_seats(spark, feeds).collect()
    assert not diff(again, want)
    # The booking table holds the snapshot and each accepted request once.
    booked = seating.apply_bookings(t, seating.book_seats(t, order_col="received_at")).collect()
    assert not diff(jobs.current_bookings(spark, feeds).collect(), booked)


def test_refunds_and_counts_in_batches(spark, feeds, one_file_per_batch):
    t = load_tables(spark, feeds)
    want_refunds = refunds.delay_refunds(t).collect()
    got = jobs.streaming_delay_refunds(spark, feeds).collect()
    assert not diff(got, want_refunds)
    assert not diff(jobs.streaming_delay_refunds(spark, feeds).collect(), want_refunds)
    want = passengers.passenger_airline_counts(t).collect()
    got = jobs.streaming_passenger_airline_counts(spark, feeds).collect()
    assert not diff(got, want)
    # A second run resumes from both streams' checkpoints and counts nothing again.
    assert not diff(jobs.streaming_passenger_airline_counts(spark, feeds).collect(), want)


def test_request_dedupe_in_batches(spark, feeds, one_file_per_batch):
    got = jobs.dedupe_booking_requests(spark, feeds)
    assert got.count() == got.select("request_id").distinct().count()
    t = load_tables(spark, feeds)
    assert got.count() == t.booking_requests.select("request_id").distinct().count()


@pytest.fixture(scope="module")
def late_retry_feeds(spark, data_dir):
    """Requests in two files, the second also carrying exact copies of 40 requests
    of the first, as client retries that arrive a batch later."""
    src = f"{data_dir}/sf0.01"
    dst = tempfile.mkdtemp(prefix="retry-feeds-")
    for name in STATIC:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")
    req = spark.read.parquet(f"{src}/booking_requests.parquet")
    cut = req.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    first = req.filter(F.col("received_at") < cut)
    second = req.filter(F.col("received_at") >= cut).unionByName(
        first.orderBy("request_id").limit(40))
    folder = f"{dst}/booking_requests.parquet"
    os.makedirs(folder)
    for i, part in enumerate((first, second)):
        tmp = tempfile.mkdtemp(prefix="part-")
        part.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/p")
        for f in sorted(os.listdir(f"{tmp}/p")):
            if f.endswith(".parquet"):
                shutil.copy(f"{tmp}/p/{f}", f"{folder}/part-{i:03d}.parquet")
                os.utime(f"{folder}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return dst


def test_late_retries_are_decided_once(spark, late_retry_feeds, one_file_per_batch):
    got = jobs.streaming_book_seats(spark, late_retry_feeds)
    t = load_tables(spark, late_retry_feeds, ["flight", "plane", "price", "passenger", "booking",
                                              "booking_requests"])
    want = seating.book_seats(t, order_col="received_at").collect()
    rows = got.collect()
    assert len(rows) == len({r.request_id for r in rows})
    assert not diff(rows, want), diff(rows, want)


def _write_feed(spark, df_parts, folder):
    """Each DataFrame of ``df_parts`` as one file of the feed folder, in order."""
    os.makedirs(folder)
    for i, part in enumerate(df_parts):
        tmp = tempfile.mkdtemp(prefix="part-")
        part.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/p")
        for f in sorted(os.listdir(f"{tmp}/p")):
            if f.endswith(".parquet"):
                shutil.copy(f"{tmp}/p/{f}", f"{folder}/part-{i:03d}.parquet")
                os.utime(f"{folder}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


def test_refund_withdrawn_when_an_earlier_departure_arrives(spark, one_file_per_batch):
    """A flight refunded after the first batch owes nothing once a later batch
    brings an earlier (on-time) departure time for it; the stream's totals must
    drop its amount, as the batch report over all rows does."""
    import datetime as dt

    from tests import fixture
    t = fixture.build(spark)
    dst = tempfile.mkdtemp(prefix="withdrawn-")
    for name in ("airline", "airport", "flight", "booking"):
        t[name].write.parquet(f"{dst}/{name}.parquet")
    flight_1 = [f for f in fixture.FLIGHTS if f[0] == 1][0]
    on_time = spark.createDataFrame([(1, flight_1[5], flight_1[5] + dt.timedelta(days=2))],
                                    t.departure.schema)
    _write_feed(spark, [t.departure, on_time], f"{dst}/departure.parquet")
    _write_feed(spark, [t.arrival], f"{dst}/arrival.parquet")
    before = {(r.airline, r.seat_class) for r in refunds.delay_refunds(t).collect()}
    full = load_tables(spark, dst, ["airline", "airport", "flight", "booking", "departure",
                                    "arrival"])
    want = refunds.delay_refunds(full).collect()
    assert {(r.airline, r.seat_class) for r in want} != before
    got = jobs.streaming_delay_refunds(spark, dst).collect()
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("job", ["live_flight_status", "hourly_departure_delays",
                                 "recording_lag_monitor"])
def test_flight_event_streams_do_not_depend_on_batching(spark, data_dir, feeds,
                                                       one_file_per_batch, job):
    run = getattr(jobs, job)
    in_batches = run(spark, feeds).collect()
    whole = run(spark, f"{data_dir}/sf0.01").collect()
    assert not diff(in_batches, whole), diff(in_batches, whole)
