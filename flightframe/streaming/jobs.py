"""Streaming jobs.  Each reads its feeds with ``readStream``, keeps exactly-once
progress in its checkpoint folder, and returns the job's current result once the
data available now is consumed (``Trigger.AvailableNow``); run with another
trigger it keeps the same tables current as files arrive.

No job uses a watermark: lateness never drops an event here, and copies are
recognised however late they come, so keyed state (one entry per flight or
request) is kept for the life of the stream, in the RocksDB state store that
:mod:`flightframe.session` configures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from flightframe.functions.columns import seconds_between
from flightframe.operators import refunds, seating
from flightframe.operators.passengers import passenger_name
from flightframe.sources.schemas import BOOKING_SCHEMA, TABLE_SCHEMAS
from flightframe.sources.store import RULES_VERSION, exists, input_fingerprint, publish, read_published
from flightframe.sources.tables import Tables, load_tables
from flightframe.streaming.feeds import StreamTable, read_feed, run_available, stream_dirs


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


L, S, TS = LongType(), StringType(), TimestampNTZType()


def _events(spark: SparkSession, path: str) -> DataFrame:
    """Departure and arrival feeds as one stream of tagged events."""
    def tagged(name):
        return read_feed(spark, path, name).select(
            F.lit(name).alias("event"), "flight_id", "datetime", "recorded_at")
    return tagged("departure").unionByName(tagged("arrival"))


def _flight_events(spark: SparkSession, path: str) -> DataFrame:
    """Per flight: its departure and arrival time once seen.  Copies of an event
    are exact, so ``min`` absorbs redeliveries, and the state holds one row per
    flight."""
    e = _events(spark, path)
    return e.groupBy("flight_id").agg(
        F.min(F.when(F.col("event") == "departure", F.col("datetime"))).alias("departed_at"),
        F.min(F.when(F.col("event") == "arrival", F.col("datetime"))).alias("arrived_at"))


# -- request retries ----------------------------------------------------------------------
def dedupe_booking_requests(spark: SparkSession, path: str) -> DataFrame:
    """Append each booking request once to a clean request table, however late a
    retry arrives.  The file sink's commit log makes the append exactly-once."""
    out, ck = stream_dirs(spark, "dedupe_booking_requests", path)
    clean = read_feed(spark, path, "booking_requests").dropDuplicates(["request_id"])
    run_available(clean.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out}/clean").option("checkpointLocation", ck))
    return spark.read.schema(TABLE_SCHEMAS["booking_requests"]).parquet(f"{out}/clean")


def _snapshot_version(spark: SparkSession, files: list[str]) -> str:
    """Names what a stream saves of the tables it joins with."""
    return f"{RULES_VERSION}-{input_fingerprint(spark, files)}"


# -- flight status --------------------------------------------------------------------------
STATUS_SCHEMA = _schema(("flight_id", L), ("status", S), ("departed_at", TS), ("arrived_at", TS),
                        ("dep_delay", L), ("arr_delay", L))


def _status_rows(events: DataFrame, flights: DataFrame, how: str = "left") -> DataFrame:
    """Status rows of every flight (``how="left"``) or only of the flights with
    events (``how="inner"``)."""
    j = flights.select(F.col("id").alias("flight_id"), "s_dep", "s_arv").join(
        events, "flight_id", how)
    status = (F.when(F.col("arrived_at").isNotNull(), "arrived")
              .when(F.col("departed_at").isNotNull(), "departed").otherwise("scheduled"))
    return j.select("flight_id", status.alias("status"), "departed_at", "arrived_at",
                    seconds_between("s_dep", "departed_at").alias("dep_delay"),
                    seconds_between("s_arv", "arrived_at").alias("arr_delay"))


def live_flight_status(spark: SparkSession, path: str) -> DataFrame:
    """Status (scheduled, departed, arrived), actual times and delays of every
    flight, upserted by flight as departure and arrival events stream in."""
    out, ck = stream_dirs(spark, "live_flight_status", path)
    flights = load_tables(spark, path, ["flight"]).flight
    log = StreamTable(out, "status", ["flight_id"], STATUS_SCHEMA)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        # Only the flights this batch touched, and only known ones.
        log.write(_status_rows(batch, flights, how="inner"), epoch_id)

    run_available(_flight_events(spark, path).writeStream.outputMode("update")
                  .foreachBatch(upsert).option("checkpointLocation", ck))
    seen = log.read(spark).select("flight_id", "departed_at", "arrived_at")
    return _status_rows(seen, flights)


# -- hourly departures ----------------------------------------------------------------------
HOURLY_SCHEMA = _schema(("window_start", TS), ("airport", S), ("departures", L),
                        ("avg_delay_min", DoubleType()), ("max_delay_min", DoubleType()))


def hourly_departure_delays(spark: SparkSession, path: str) -> DataFrame:
    """Per airport and clock hour of actual departure: flights that left, mean and
    largest delay in minutes.  Redelivered departures are dropped by flight before
    the windowed aggregate; windows are upserted as they change."""
    out, ck = stream_dirs(spark, "hourly_departure_delays", path)
    flights = load_tables(spark, path, ["flight"]).flight.select(
        F.col("id").alias("flight_id"), F.col("outbound").alias("airport"), "s_dep")
    dep = (read_feed(spark, path, "departure").select("flight_id", "datetime")
           .dropDuplicates(["flight_id"]).join(flights, "flight_id"))
    delay = F.timestamp_diff("MICROSECOND", F.col("s_dep"), F.col("datetime")) / 60_000_000.0
    hourly = (dep.groupBy(F.window("datetime", "1 hour").alias("w"), "airport")
              .agg(F.count(F.lit(1)).alias("departures"), F.avg(delay).alias("avg_delay_min"),
                   F.max(delay).alias("max_delay_min"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "airport",
                      "departures", "avg_delay_min", "max_delay_min"))
    log = StreamTable(out, "hourly", ["window_start", "airport"], HOURLY_SCHEMA)
    run_available(hourly.writeStream.outputMode("update").foreachBatch(log.write)
                  .option("checkpointLocation", ck))
    return log.read(spark)


# -- feed monitoring ------------------------------------------------------------------------
ROW_COUNTS = _schema(("event", S), ("flight_id", L), ("datetime", TS), ("recorded_at", TS),
                     ("copies", L))


def recording_lag_monitor(spark: SparkSession, path: str) -> DataFrame:
    """Daily, per feed: rows stored, rows that repeat an earlier row, rows recorded
    more than an hour after the event, and the largest recording lag in seconds.

    The stream keeps a count per distinct event row; the daily figures are sums
    over those counts."""
    out, ck = stream_dirs(spark, "recording_lag_monitor", path)
    copies = (_events(spark, path).groupBy("event", "flight_id", "datetime", "recorded_at")
              .agg(F.count(F.lit(1)).alias("copies")))
    log = StreamTable(out, "row_counts", ["event", "flight_id", "datetime", "recorded_at"],
                    ROW_COUNTS)
    run_available(copies.writeStream.outputMode("update").foreachBatch(log.write)
                  .option("checkpointLocation", ck))
    lag = seconds_between("datetime", "recorded_at")
    return (log.read(spark).groupBy("event", F.to_date("recorded_at").alias("day"))
            .agg(F.sum("copies").cast("long").alias("rows"),
                 F.sum(F.col("copies") - 1).cast("long").alias("repeats"),
                 F.sum(F.when(F.timestamp_diff("MICROSECOND", F.col("datetime"),
                                               F.col("recorded_at")) > 3_600_000_000,
                              F.col("copies")).otherwise(0)).cast("long").alias("late"),
                 F.max(lag).cast("long").alias("max_lag_s")))


# -- refunds -----------------------------------------------------------------------------------
OWED = _schema(("flight_id", L), ("seat_class", S), ("airline", S), ("year", S),
               ("owed", DecimalType(35, 2)))


def streaming_delay_refunds(spark: SparkSession, path: str) -> DataFrame:
    """Delay-refund totals kept current as departure and arrival events arrive.

    The stream's aggregation state holds one row per flight with the events seen
    so far, and each micro-batch receives the flights it touched.  For those that
    have both events, the amount owed per booked class is written to the batch's
    own partition (NULL only to cancel an earlier amount, so a changed flight leaves
    no stale amount); totals are then summed over the latest amount per (flight,
    class) and published as a new version.  A replayed batch rewrites the same
    partition and version, so nothing is counted twice, and a batch reads only the
    flights it touched plus the owed amounts, not every flight seen so far.  Fares
    per (flight, class) are summed once per run."""
    out, ck = stream_dirs(spark, "streaming_delay_refunds", path)
    t = load_tables(spark, path, ["flight", "airport", "booking", "airline"])
    revenue_version = _snapshot_version(spark, [f"{path}/booking.parquet"])
    publish(refunds.class_revenue(t), out, "class_revenue", revenue_version)
    revenue = read_published(spark, out, "class_revenue", revenue_version)
    owed_log = StreamTable(out, "owed", ["flight_id", "seat_class"], OWED)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        both = batch.filter(F.col("departed_at").isNotNull() & F.col("arrived_at").isNotNull())
        tt = t.with_tables(
            departure=both.select("flight_id", F.col("departed_at").alias("datetime")),
            arrival=both.select("flight_id", F.col("arrived_at").alias("datetime")))
        owed = (revenue.join(both.select("flight_id"), "flight_id", "left_semi")
                .join(refunds.refund_rates(tt), "flight_id", "left")
                .select("flight_id", "seat_class", "airline",
                        F.date_format("arrived_at", "yyyy").alias("year"),
                        (F.col("rate") * F.col("paid")).alias("owed")))
        # Amounts owed, plus a NULL only where an earlier amount must be cancelled,
        # so the table stays as small as the refundable flights.
        prior = owed_log.read(spark, below=epoch_id).filter(F.col("owed").isNotNull())
        cancelled = owed.filter(F.col("owed").isNull()).join(
            prior.select("flight_id", "seat_class"), ["flight_id", "seat_class"], "left_semi")
        owed_log.write(owed.filter(F.col("owed").isNotNull()).unionByName(cancelled), epoch_id)
        current = owed_log.read(spark, below=epoch_id + 1).filter(F.col("owed").isNotNull())
        publish(refunds.refund_totals(current, t.airline), out, "live_delay_refunds", f"{epoch_id:012d}")

    run_available(_flight_events(spark, path).writeStream.outputMode("update")
                  .foreachBatch(upsert).option("checkpointLocation", ck))
    return refunds.refund_totals(owed_log.read(spark).filter(F.col("owed").isNotNull()), t.airline)


# -- passenger airline counts -------------------------------------------------------------------
PAIRS = _schema(("pass_id", L), ("airline", S))
COUNTS = _schema(("pass_id", L), ("airlines", L))


def booked_pairs_by_arrival_day(t: Tables) -> DataFrame:
    """(flight_id, pass_id, airline, arv_day): who booked each flight and which
    airline operates it, one row per passenger and flight, with the flight's
    scheduled arrival day."""
    return (t.booking.select("flight_id", "pass_id").distinct()
            .join(t.flight.select(F.col("id").alias("flight_id"), "airline",
                                  F.to_date("s_arv").alias("arv_day")), "flight_id"))


def streaming_passenger_airline_counts(spark: SparkSession, path: str) -> DataFrame:
    """Each passenger's count of distinct airlines flown, kept current as arrival
    events stream in.

    Two chained streams.  The first drops redelivered arrivals with its
    de-duplication state and, per micro-batch, appends the (passenger, airline)
    pairs of the newly arrived flights, reading only the parts of the
    booked-pairs table (stored in arrival-day order) on those flights' arrival
    days.  The second keeps the distinct pairs in its de-duplication state and
    each passenger's pair count in its aggregation state, and upserts the counts
    that changed.  A replayed batch can
    only append pairs again, which the second stream drops, so no count can exceed
    the true one."""
    out, ck = stream_dirs(spark, "streaming_passenger_airline_counts", path)
    t = load_tables(spark, path, ["passenger", "booking", "flight"])
    version = _snapshot_version(spark, [f"{path}/booking.parquet", f"{path}/flight.parquet"])
    # Stored in arrival-day order (range-partitioned on day and flight, so a busy
    # day spreads over several files): a batch's day filter reaches the Parquet
    # scan, which skips the files and row groups of other days by their statistics.
    publish(booked_pairs_by_arrival_day(t).repartitionByRange("arv_day", "flight_id")
            .sortWithinPartitions("arv_day", "flight_id"), out, "booked_pairs", version)
    pairs_table = read_published(spark, out, "booked_pairs", version)
    arrival_days = t.flight.select(F.col("id").alias("flight_id"),
                                   F.to_date("s_arv").alias("arv_day"))
    pairs_dir = f"{out}/pairs"
    counts_log = StreamTable(out, "counts", ["pass_id"], COUNTS)

    def add_pairs(batch: DataFrame, epoch_id: int) -> None:
        flights = batch.join(arrival_days, "flight_id").persist()
        # The arrival days of this batch's flights: at most the days of the schedule.
        days = [r.arv_day for r in flights.select("arv_day").distinct().collect()]
        if days:
            on_days = F.col("arv_day").isin([d for d in days if d is not None])
            if None in days:
                on_days = on_days | F.col("arv_day").isNull()
            (pairs_table.filter(on_days)
             .join(flights.select("flight_id"), "flight_id", "left_semi")
             .select("pass_id", "airline").distinct()
             .write.mode("append").parquet(pairs_dir))
        flights.unpersist()

    arrived = read_feed(spark, path, "arrival").select("flight_id").dropDuplicates(["flight_id"])
    run_available(arrived.writeStream.foreachBatch(add_pairs)
                  .option("checkpointLocation", f"{ck}/pairs"))
    if exists(spark, pairs_dir):
        counts = (spark.readStream.schema(PAIRS).parquet(pairs_dir)
                  .dropDuplicates(["pass_id", "airline"])
                  .groupBy("pass_id").agg(F.count(F.lit(1)).alias("airlines")))
        run_available(counts.writeStream.outputMode("update").foreachBatch(counts_log.write)
                      .option("checkpointLocation", f"{ck}/counts"))
    return (t.passenger.select(F.col("id").alias("pass_id"), passenger_name().alias("name"))
            .join(counts_log.read(spark), "pass_id", "left")
            .select("pass_id", "name", F.coalesce("airlines", F.lit(0)).cast("long")
                    .alias("airlines")))


# -- booking requests as they arrive --------------------------------------------------------------
CABIN_ADDITIONS = _schema(("flight_id", L), ("seat_class", S), ("booked", L), ("max_id", L))


def streaming_book_seats(spark: SparkSession, path: str) -> DataFrame:
    """Decide booking requests micro-batch by micro-batch in order of receipt and
    append the accepted ones to the booking table.

    Client retries are dropped by the stream's own de-duplication state, however
    late they come, so each request reaches a batch once.  A batch ranks its
    requests by (received_at, request_id) against the cabin counts of the booking
    snapshot plus what earlier batches accepted, and continues the booking ids.
    Those running figures are kept as one row per cabin that has taken bookings
    (accepted so far and the largest id given), so a batch reads a table bounded by
    the cabins, not every decision made before it.

    Decisions, the bookings they add (see :func:`current_bookings`) and the cabin rows
    are written to the batch's own partitions, rewritten whole on a replay, and read
    below the batch's epoch, so no request is decided or booked twice."""
    out, ck = stream_dirs(spark, "streaming_book_seats", path)
    t = load_tables(spark, path, ["flight", "plane", "price", "passenger", "booking"])
    version = _snapshot_version(spark, [f"{path}/booking.parquet"])
    publish(seating.cabin_bookings(t).select("flight_id", "seat_class", "booked"),
            out, "snapshot_cabins", version)
    publish(t.booking.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("last_id")),
            out, "snapshot_last_id", version)
    base_cabins = read_published(spark, out, "snapshot_cabins", version)
    base_last = read_published(spark, out, "snapshot_last_id", version)
    # Each request is decided once, so the decision log is only appended to.
    decided = StreamTable(out, "decisions", ["request_id"], _decision_schema())
    added = StreamTable(out, "cabin_additions", ["flight_id", "seat_class"], CABIN_ADDITIONS)
    booked = _streamed_bookings(out)
    cabin = ["flight_id", "seat_class"]

    def decide(batch: DataFrame, epoch_id: int) -> None:
        prior = added.read(spark, below=epoch_id)
        cabins = (base_cabins.unionByName(prior.select(*cabin, "booked"))
                  .groupBy(*cabin).agg(F.sum("booked").alias("booked")))
        last_id = (base_last.select(F.col("last_id").alias("id"))
                   .unionByName(prior.select(F.col("max_id").alias("id")))
                   .agg(F.max("id"))).scalar()
        fresh = batch.persist()
        tt = t.with_tables(booking_requests=fresh)
        decided.write(seating.book_seats(tt, fresh, order_col="received_at", cabin_counts=cabins,
                                         last_id=last_id), epoch_id)
        fresh.unpersist()
        booked.write(seating.accepted_bookings(decided.read_epoch(spark, epoch_id)), epoch_id)
        now = (booked.read_epoch(spark, epoch_id).groupBy(*cabin)
               .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")))
        added.write(now.join(prior, cabin, "left").select(
            *cabin, (F.coalesce(F.col("booked"), F.lit(0)) + F.col("n")).alias("booked"),
            F.greatest(F.col("m"), F.coalesce(F.col("max_id"), F.col("m"))).alias("max_id")),
            epoch_id)

    requests = read_feed(spark, path, "booking_requests").dropDuplicates(["request_id"])
    run_available(requests.writeStream.foreachBatch(decide).option("checkpointLocation", ck))
    return decided.read(spark).select(*seating.DECISION_COLUMNS)


def _streamed_bookings(out: str) -> StreamTable:
    return StreamTable(out, "bookings", ["id"], BOOKING_SCHEMA)


def current_bookings(spark: SparkSession, path: str) -> DataFrame:
    """The booking table as it stands: the snapshot and every booking that
    :func:`streaming_book_seats` has accepted since."""
    out, _ = stream_dirs(spark, "streaming_book_seats", path)
    snapshot = load_tables(spark, path, ["booking"]).booking.select(*BOOKING_SCHEMA.names)
    return snapshot.unionByName(_streamed_bookings(out).read(spark))


def _decision_schema() -> StructType:
    b = {f.name: f.dataType for f in BOOKING_SCHEMA.fields}
    return _schema(("request_id", L), ("status", S), ("booking_id", L), ("pass_id", L),
                   ("flight_id", L), ("datetime", TS), ("price", b["price"]),
                   ("seat_class", S), ("row", b["row"]), ("letter", S))
