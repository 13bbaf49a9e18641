"""Published tables, restartable jobs and the booking-table laws."""

import tempfile

from pyspark.sql import functions as F

from flightframe.operators import seating, upgrades
from flightframe.plans import batch
from flightframe.sources.store import publish, publish_built, read_current, read_published, version_path
from flightframe.sources.tables import load_tables


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_skips_committed_version(spark):
    root = tempfile.mkdtemp(prefix="store-")
    publish(spark.range(3), root, "t", "v1")
    publish(spark.range(5), root, "t", "v1")
    assert read_current(spark, "t").count() == 3
    publish(spark.range(5), root, "t", "v2")
    assert read_current(spark, "t").count() == 5
    assert read_published(spark, root, "t", "v1").count() == 3


def test_committed_version_is_not_built_again(spark):
    root = tempfile.mkdtemp(prefix="store-")
    publish_built(spark, lambda: spark.range(3), root, "t", "v1")

    def must_not_run():
        raise AssertionError("a committed version was built again")

    publish_built(spark, must_not_run, root, "t", "v1")
    assert read_current(spark, "t").count() == 3


def test_booking_run_restarts_to_identical_outputs(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="run-")
    first = _sorted(batch.booking_batch_run(t, root, "r1"))
    snapshot = _sorted(read_published(spark, root, "booking", "r1"))
    # A stop after the decisions were written: the snapshot is missing and is redone.
    again_root = tempfile.mkdtemp(prefix="run-")
    publish(seating.book_seats(t), again_root, "booking_decisions", "r1")
    assert _sorted(batch.booking_batch_run(t, again_root, "r1")) == first
    assert _sorted(read_published(spark, again_root, "booking", "r1")) == snapshot
    assert _sorted(batch.booking_batch_run(t, root, "r1")) == first
    quarantine = read_published(spark, root, "booking_quarantine", "r1")
    assert quarantine.count() == seating.quarantine_bad_requests(t).count()
    ids = read_published(spark, root, "booking", "r1").groupBy("id").count()
    assert ids.filter("count > 1").count() == 0


def test_a_rerun_does_not_bring_back_an_older_version(spark):
    root = tempfile.mkdtemp(prefix="store-")
    publish(spark.range(3), root, "t", "v1")
    publish(spark.range(5), root, "t", "v2")
    publish(spark.range(3), root, "t", "v1")
    assert read_current(spark, "t").count() == 5


def test_booking_and_upgrade_runs_keep_their_own_snapshots(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="run-")
    batch.booking_batch_run(t, root, "b").collect()
    booked = _sorted(read_current(spark, "booking"))
    batch.upgrade_batch_run(t, root, "u").collect()
    upgraded = _sorted(read_current(spark, "booking_upgraded"))
    batch.booking_batch_run(t, root, "b").collect()
    assert _sorted(read_current(spark, "booking")) == booked
    assert _sorted(read_current(spark, "booking_upgraded")) == upgraded
    assert len(booked) > t.booking.count() > len(upgraded)


def test_upgrading_chosen_flights_leaves_others_alone(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    every = _sorted(upgrades.upgrade_overbooked(t).fillna(0).fillna(""))
    one = every[0][1]
    chosen = spark.createDataFrame([(one,)], "flight_id long")
    assert _sorted(upgrades.upgrade_overbooked(t, chosen).fillna(0).fillna("")) == [
        r for r in every if r[1] == one]
    assert [r.flight_id for r in upgrades.upgrade_counts(t, flights=chosen).collect()] == [one]


def test_upgrade_run_then_nothing_left(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    root = tempfile.mkdtemp(prefix="run-")
    outcomes = {r.outcome: r.bookings for r in batch.upgrade_batch_run(t, root, "u1").collect()}
    assert set(outcomes) == {"to_business", "to_first", "removed"}
    after = t.with_tables(booking=read_published(spark, root, "booking_upgraded", "u1"))
    assert upgrades.upgrade_overbooked(after).count() == 0
    processed = (upgrades.upgrade_counts(t).filter(F.col("result") >= 0)
                 .join(upgrades.upgrade_eligibility(t).filter(F.col("verdict") == "process"),
                       "flight_id", "left_semi"))
    rerun = upgrades.upgrade_counts(after).join(processed.select("flight_id"), "flight_id")
    assert rerun.filter(F.col("result") != -1).count() == 0


def test_report_refresh_writes_typed_tables(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="run-")
    counts = {r.table_name: r.row_count for r in batch.report_tables_refresh(t, root, "x").collect()}
    assert set(counts) == {"q1", "q2", "q3", "q4", "q5"}
    q1 = read_published(spark, root, "q1", "x")
    assert q1.schema.simpleString() == "struct<pass_id:bigint,name:string,airlines:bigint>"
    assert q1.count() == counts["q1"] == t.passenger.count()
    assert version_path(root, "q1", "x").endswith("/q1/v=x")


def test_apply_bookings_appends_accepted_once(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    decisions = seating.book_seats(t)
    new = seating.apply_bookings(t, decisions)
    accepted = decisions.filter(F.col("status").isin("seated", "overbooked")).count()
    assert new.count() == t.booking.count() + accepted
    assert new.select("id").distinct().count() == new.count()
    assert _sorted(seating.apply_bookings(t, seating.book_seats(t))) == _sorted(new)
