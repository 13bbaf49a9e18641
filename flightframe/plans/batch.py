"""Restartable batch jobs that publish tables.

Each job names its run by a version id (by default a fingerprint of its input
files), writes every output as that version and skips outputs already committed
under it.  A run stopped part-way and started again therefore finishes the missing
steps and produces exactly the same tables; readers only ever see whole versions
(see :mod:`flightframe.sources.store`).  Inputs are never modified: new booking
snapshots are new tables, one per kind of run (``booking`` and ``booking_upgraded``).
To go on from a published snapshot, pass it in as the bundle's booking table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.operators import hops, passengers, refunds, routes, seating, upgrades, utilization
from flightframe.session import checkpointed
from flightframe.sources.schemas import BOOKING_SCHEMA, REPORT_SCHEMAS
from flightframe.sources.store import exists, publish, publish_built, read_published
from flightframe.sources.tables import Tables

# The five report tables, by the names the original scripts gave them.
REPORT_TABLES = (
    ("q1", "passenger_airline_counts", passengers.passenger_airline_counts),
    ("q2", "delay_refunds", refunds.delay_refunds),
    ("q3", "city_pair_connections", routes.city_pair_connections),
    ("q4", "plane_load_histogram", utilization.plane_load_histogram),
    ("q5", "flight_hops", hops.flight_hops),
)

DAY_SCHEMA = ("day date, requests long, accepted long, upgraded long, removed long, bookings long,"
              " last_booking_id long")


def typed(df: DataFrame, schema) -> DataFrame:
    """Project and cast to a declared schema, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _counts(spark, parts: list[tuple[str, DataFrame]], label: str, value: str) -> DataFrame:
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).cast("long").alias(value)).select(
            F.lit(name).alias(label), value)
        out = row if out is None else out.unionByName(row)
    return out


def report_tables_refresh(t: Tables, root: str, version: str) -> DataFrame:
    """Rebuild the five typed report tables q1..q5; returns their row counts."""
    spark = t.flight.sparkSession
    written = []
    for table, report, build in REPORT_TABLES:
        publish_built(spark, lambda b=build, r=report: typed(b(t), REPORT_SCHEMAS[r]),
                      root, table, version)
        written.append((table, read_published(spark, root, table, version)))
    return _counts(spark, written, "table_name", "row_count")


def booking_batch_run(t: Tables, root: str, version: str) -> DataFrame:
    """Decide a batch of booking requests and publish, in order: the decisions, the
    quarantine of undecidable requests, and the new booking snapshot.  Returns the
    number of requests per status."""
    spark = t.flight.sparkSession
    publish_built(spark, lambda: seating.book_seats(t), root, "booking_decisions", version)
    decisions = read_published(spark, root, "booking_decisions", version)
    quarantine = (decisions.filter(F.col("status").isin(*seating.INVALID_STATUSES))
                  .select("request_id", F.col("status").alias("reason"))
                  .join(seating.distinct_requests(t.booking_requests), "request_id")
                  .select(*seating.REQUEST_COLUMNS, "reason"))
    publish(quarantine, root, "booking_quarantine", version)
    publish(typed(seating.apply_bookings(t, decisions), BOOKING_SCHEMA), root, "booking", version)
    return (decisions.groupBy("status")
            .agg(F.count_distinct("request_id").cast("long").alias("requests")))


def upgrade_batch_run(t: Tables, root: str, version: str) -> DataFrame:
    """Upgrade or remove overbooked passengers on every eligible flight; publish the
    decisions, the per-flight results and the new booking snapshot.  Returns the
    bookings per outcome."""
    spark = t.flight.sparkSession
    publish_built(spark, lambda: upgrades.upgrade_overbooked(t), root, "upgrade_decisions",
                  version)
    decisions = read_published(spark, root, "upgrade_decisions", version)
    publish(upgrades.upgrade_counts(t, decisions), root, "upgrade_results", version)
    publish(typed(upgrades.apply_upgrades(t, decisions), BOOKING_SCHEMA),
            root, "booking_upgraded", version)
    return upgrades.upgrade_outcomes(decisions)


def _upgrade(t: Tables, leaving: DataFrame) -> DataFrame:
    """The upgrade decisions for one day's flights.  Their bookings are picked out and saved first, as the
    decisions read them several times: all bookings are scanned once and not shuffled."""
    theirs = checkpointed(t.booking.join(F.broadcast(leaving), "flight_id", "left_semi"))
    return upgrades.upgrade_overbooked(t.with_tables(booking=theirs), leaving)


def daily_booking_cycle(t: Tables, root: str, version: str) -> DataFrame:
    """Work through the requests day by day, from the first to the last day on which any were received.
    Each day decides its requests against the bookings of the evening before and adds the
    accepted ones; then it upgrades or removes the overbooked passengers of the next day's flights.

    Every evening's bookings are published as a version of their own (``daily_booking``), and so are the
    day's decisions.  A run that was stopped goes on after the last finished day, with the same
    result.  Returns one row per day with its counts."""
    spark = t.flight.sparkSession
    received = F.to_date("received_at")
    first, last = t.booking_requests.agg(F.min(received), F.max(received)).first()
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)] if first else []
    known = t.flight.join(t.plane.select(F.col("tail_number").alias("plane")), "plane", "left_semi")
    summary = spark.createDataFrame([(day, 0, 0, 0, 0, 0, None) for day in days], DAY_SCHEMA)
    for day in days:
        this = f"{version}-{day}"
        today = t.with_tables(booking_requests=t.booking_requests.where(received == F.lit(day)))
        publish_built(spark, lambda: seating.book_seats(today), root, "daily_booking_decisions", this)
        decided = read_published(spark, root, "daily_booking_decisions", this)
        booked = t.with_tables(booking=seating.apply_bookings(t, decided))
        leaving = known.where(F.to_date("s_dep") == F.lit(day + dt.timedelta(1))).select(F.col("id").alias("flight_id"))
        publish_built(spark, lambda: _upgrade(booked, leaving), root, "daily_upgrade_decisions", this)
        upgraded = read_published(spark, root, "daily_upgrade_decisions", this)
        publish_built(spark, lambda: typed(upgrades.apply_upgrades(booked, upgraded), BOOKING_SCHEMA),
                      root, "daily_booking", this)
        t = t.with_tables(booking=read_published(spark, root, "daily_booking", this))

        accepted = F.col("status").isin(*seating.ACCEPTED_STATUSES)
        for part in (decided.agg(F.count_distinct("request_id").alias("requests"), F.count_if(accepted).alias("accepted")),
                     upgraded.agg(*(F.count_if(F.col("action") == a).alias(a) for a in ("upgraded", "removed"))),
                     t.booking.agg(F.count("*").alias("bookings"), F.max("id").alias("last_booking_id"))):
            summary = summary.unionByName(part.withColumn("day", F.lit(day)), allowMissingColumns=True)
    counts = ("requests", "accepted", "upgraded", "removed", "bookings")
    return summary.groupBy("day").agg(*(F.sum(c).alias(c) for c in counts), F.max("last_booking_id").alias("last_booking_id"))


def refund_payment_run(t: Tables, path: str) -> DataFrame:
    """Pay the refunds of all monthly runs that have not taken place yet, and return all payments made.

    ``path`` holds the payments as a Parquet table partitioned by ``run_date``.  Each run's partition is
    put in place whole, and those that are there are never written again.  So a start after a
    stop makes only the missing runs, and what has been paid stays as it was."""
    spark = t.booking.sparkSession
    due = refunds.refund_payments(t).withColumn("refund", F.col("refund").cast("double"))
    payments = spark.read.schema(due.schema)
    if exists(spark, path):
        made = [r.run_date for r in payments.parquet(path).select("run_date").distinct().collect()]  # one a month
        due = due.where(~F.col("run_date").isin(made))
    (due.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(path))
    return payments.parquet(path).select(due.columns)
