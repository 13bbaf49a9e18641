"""Upgrading overbooked passengers, for every flight in one plan.

An overbooked booking is economy with no row and no letter.  On each eligible flight
the waiting queue (oldest first) fills the free business seats, then the free first
seats, and whoever is left is removed.  Queue places are ranked by
ranges of the queue with running offsets, so no flight's queue is sorted in one task
however long it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.functions.columns import cabin_start_row, seat_letter, seat_row
from flightframe.functions.ranking import bucketed_row_number
from flightframe.sources.schemas import BOOKING_SCHEMA
from flightframe.sources.tables import Tables

VERDICTS = ("no_bookings", "none_overbooked", "departed", "room_in_economy", "process")
OUTCOMES = ("to_business", "to_first", "removed")


def is_overbooked():
    return ((F.col("seat_class") == "economy") & F.col("row").isNull()
            & F.col("letter").isNull())


def _queue(t: Tables, flights: DataFrame | None = None) -> DataFrame:
    waiting = t.booking.filter(is_overbooked()).select(
        "flight_id", F.col("id").alias("booking_id"), "pass_id", "datetime")
    if flights is not None:
        waiting = waiting.join(flights.select("flight_id"), "flight_id", "left_semi")
    return bucketed_row_number(waiting, ["flight_id"], "datetime", "booking_id", out="position",
                               keys_nullable=False)


def overbooking_queue(t: Tables, flights: DataFrame | None = None) -> DataFrame:
    """Seatless economy bookings of every flight, or of those in ``flights``, ranked
    oldest first by (datetime, id)."""
    return _queue(t, flights).select("flight_id", "booking_id", "position")


def _flight_state(t: Tables, flights: DataFrame | None = None) -> DataFrame:
    """Per flight (all, or those in ``flights``): booking counts by class, the queue
    length, capacities and whether it has departed."""
    if flights is not None:
        chosen = flights.select("flight_id").distinct()
        t = t.with_tables(
            flight=t.flight.join(chosen.withColumnRenamed("flight_id", "id"), "id", "left_semi"),
            booking=t.booking.join(chosen, "flight_id", "left_semi"))
    counts = t.booking.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(is_overbooked()).alias("waiting"),
        F.count_if(F.col("seat_class") == "economy").alias("n_economy"),
        F.count_if(F.col("seat_class") == "business").alias("n_business"),
        F.count_if(F.col("seat_class") == "first").alias("n_first"))
    departed = t.departure.select("flight_id").distinct().withColumn("departed", F.lit(True))
    planes = t.plane.select(F.col("tail_number").alias("plane"), "capacity_economy",
                            "capacity_business", "capacity_first")
    f = (t.flight.select(F.col("id").alias("flight_id"), "plane", "s_dep")
         .join(planes, "plane", "left").join(counts, "flight_id", "left")
         .join(departed, "flight_id", "left"))
    waiting = F.coalesce(F.col("waiting"), F.lit(0)).cast("long")
    verdict = (F.when(F.col("bookings").isNull(), "no_bookings")
               .when(waiting == 0, "none_overbooked")
               .when(F.col("departed").isNotNull(), "departed")
               .when(F.col("capacity_economy") - F.col("n_economy") >= waiting, "room_in_economy")
               .otherwise("process"))
    return f.withColumn("waiting", waiting).withColumn("verdict", verdict)


def upgrade_eligibility(t: Tables, flights: DataFrame | None = None) -> DataFrame:
    """For every flight (or those in ``flights``), its queue length and whether it would
    be processed, or why not: no_bookings, none_overbooked, departed, room_in_economy,
    else process."""
    return _flight_state(t, flights).select("flight_id", "waiting", "verdict")


def _to_process(t: Tables, flights: DataFrame | None = None) -> DataFrame:
    """The flights whose queue is to be cleared, with their free business and first seats."""
    return (_flight_state(t, flights).filter(F.col("verdict") == "process")
            .withColumn("free_b", F.greatest(F.lit(0), F.col("capacity_business") - F.col("n_business")))
            .withColumn("free_f", F.greatest(F.lit(0), F.col("capacity_first") - F.col("n_first"))))


def cabin_upgrade_candidates(t: Tables, flights: DataFrame | None = None) -> DataFrame:
    """The waiting list for a desk that upgrades by hand: overbooked passengers of flights
    still to depart, in order of booking, with the seats free in business and first.
    Flights without a known plane, or with room in economy for everyone, are left out."""
    f = _to_process(t, flights).filter(F.col("capacity_economy").isNotNull())
    return _queue(t, f).join(f, "flight_id").select(
        "flight_id", "s_dep", "position", "booking_id", "pass_id",
        F.col("free_b").cast("long").alias("free_business"),
        F.col("free_f").cast("long").alias("free_first"))


def upgrade_overbooked(t: Tables, flights: DataFrame | None = None) -> DataFrame:
    """One row per overbooked booking on a processed flight, of all flights or of those
    in ``flights`` (a ``flight_id`` column): ``upgraded`` with its
    new class and seat, or ``removed``.  Queue position p goes to business while
    p <= b, to first while p <= b + f (b, f the free seats, floored at 0), and is
    removed beyond that.  Upgrades take consecutive seats after the cabin's current
    bookings."""
    f = _to_process(t, flights)
    q = overbooking_queue(t, f).join(f, "flight_id")
    p = F.col("position")
    to_b = p <= F.col("free_b")
    to_f = p <= F.col("free_b") + F.col("free_f")
    cls = F.when(to_b, "business").when(to_f, "first")
    seat_pos = (F.when(to_b, F.col("n_business") + p - 1)
                .when(to_f, F.col("n_first") + p - F.col("free_b") - 1))
    start = cabin_start_row(cls, "capacity_first", "capacity_business")
    return q.select("booking_id", "flight_id",
                    F.when(to_f, "upgraded").otherwise("removed").alias("action"),
                    cls.alias("seat_class"),
                    seat_row(start, seat_pos).alias("row"),
                    F.when(to_f, seat_letter(seat_pos)).alias("letter"))


def upgrade_counts(t: Tables, decisions: DataFrame | None = None,
                   flights: DataFrame | None = None) -> DataFrame:
    """Per flight (all, or those in ``flights``): passengers upgraded, or -1 when the
    flight is not eligible (no booking, nobody overbooked, or departed)."""
    d = upgrade_overbooked(t, flights) if decisions is None else decisions
    ups = d.groupBy("flight_id").agg(F.count_if(F.col("action") == "upgraded").alias("ups"))
    s = _flight_state(t, flights).select("flight_id", "verdict").join(ups, "flight_id", "left")
    return s.select("flight_id",
                    F.when(F.col("verdict").isin("no_bookings", "none_overbooked", "departed"), -1)
                    .otherwise(F.coalesce(F.col("ups"), F.lit(0))).cast("int").alias("result"))


def apply_upgrades(t: Tables, decisions: DataFrame | None = None) -> DataFrame:
    """The booking table after the decisions: removed bookings dropped, upgraded
    ones given their new class and seat, prices and everything else unchanged."""
    d = upgrade_overbooked(t) if decisions is None else decisions
    d = d.select(F.col("booking_id").alias("id"), "action", F.col("seat_class").alias("new_class"),
                 F.col("row").alias("new_row"), F.col("letter").alias("new_letter"))
    b = t.booking.join(d, "id", "left").filter(
        F.col("action").isNull() | (F.col("action") != "removed"))
    up = F.col("action") == "upgraded"
    return b.select("id", "pass_id", "flight_id", "datetime", "price",
                    F.when(up, F.col("new_class")).otherwise(F.col("seat_class")).alias("seat_class"),
                    F.when(up, F.col("new_row")).otherwise(F.col("row")).cast("int").alias("row"),
                    F.when(up, F.col("new_letter")).otherwise(F.col("letter")).alias("letter")) \
        .select(*BOOKING_SCHEMA.names)


def upgrade_outcomes(decisions: DataFrame) -> DataFrame:
    """Bookings per outcome (to_business, to_first, removed), zeros included."""
    out = decisions.select(F.when(F.col("action") == "removed", "removed")
                           .when(F.col("seat_class") == "business", "to_business")
                           .otherwise("to_first").alias("outcome"))
    agg = out.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("long").alias("bookings"))
        for o in OUTCOMES])).alias("x")).select("x.outcome", "x.bookings")
