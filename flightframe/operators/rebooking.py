"""New flights for overbooked passengers who were removed from theirs.

Passengers are served in order of booking, and each takes the first later flight on the
route that still has an economy seat.  Done one passenger at a time this cannot be
distributed.  Instead everybody asks for the first flight that suits, each flight keeps
the earliest bookings that it has seats for, and the others ask for the next flight,
possibly taking a seat from a later booking there.  As all flights rank passengers alike,
this ends with the same seats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.functions.ranking import bucketed_row_number
from flightframe.operators import upgrades
from flightframe.session import checkpointed
from flightframe.sources.tables import Tables

ROUTE = ["outbound", "inbound"]


def free_economy_seats(t: Tables, decisions: DataFrame) -> DataFrame:
    """``flight_id`` and ``free``: economy seats left once ``decisions`` have been applied, of flights
    that have a known plane, have neither left nor landed, and have a seat left.  Every decision
    takes one booking out of economy."""
    booked = (t.booking.where("seat_class = 'economy'").groupBy("flight_id").agg(F.count("*").alias("n"))
              .unionByName(decisions.groupBy("flight_id").agg((-F.count("*")).alias("n")))
              .groupBy("flight_id").agg(F.sum("n").alias("booked")))
    gone = t.departure.select("flight_id").unionByName(t.arrival.select("flight_id")).distinct()
    planes = t.plane.select(F.col("tail_number").alias("plane"), "capacity_economy")
    return (t.flight.select(F.col("id").alias("flight_id"), "plane").join(planes, "plane")
            .join(gone, "flight_id", "left_anti").join(booked, "flight_id", "left")
            .select("flight_id", (F.col("capacity_economy") - F.coalesce("booked", F.lit(0))).alias("free"))
            .where("free > 0"))


def _numbered_by_route(t: Tables, free: DataFrame) -> DataFrame:
    """Every flight with ``next``, the place on its route of the first later flight with free seats, and
    its own ``place`` and ``free`` seats if it is one of those."""
    flights = t.flight.select(F.col("id").alias("flight_id"), *ROUTE, "s_dep").join(free, "flight_id", "left")
    has_room = F.col("free").isNotNull().cast("int")
    until_now = Window.partitionBy(*ROUTE).orderBy("s_dep", "flight_id").rowsBetween(Window.unboundedPreceding, 0)
    same_time = Window.partitionBy(*ROUTE).orderBy("s_dep")  # all flights up to this time, ties included
    return flights.withColumn("next", F.sum(has_room).over(same_time) + 1).withColumn(
        "place", F.when(F.col("free").isNotNull(), F.sum(has_room).over(until_now)))


def rebook_removed_passengers(t: Tables, decisions: DataFrame | None = None) -> DataFrame:
    """One row per booking that the upgrade run removes: ``booking_id``, ``pass_id``, the ``flight_id`` it
    was removed from and ``new_flight_id``, null if no later flight on the route has a seat.

    Bookings are served by (datetime, id), and flights are tried by (s_dep, id).  The search takes one
    round for each full flight that the unluckiest passenger has to pass."""
    d = checkpointed(upgrades.upgrade_overbooked(t) if decisions is None else decisions)
    flights = checkpointed(_numbered_by_route(t, free_economy_seats(t, d)))
    rooms = flights.where("place is not null").select(*ROUTE, "place", F.col("flight_id").alias("new_flight_id"), "free")
    known = t.flight.join(t.plane.select(F.col("tail_number").alias("plane")), "plane", "left_semi")
    removed = (d.where("action = 'removed'").select("booking_id", "flight_id")
               .join(known.select(F.col("id").alias("flight_id")), "flight_id", "left_semi")
               .join(t.booking.select(F.col("id").alias("booking_id"), "pass_id", "datetime"), "booking_id")
               .join(flights.select("flight_id", *ROUTE, "next"), "flight_id"))
    asking = checkpointed(removed.select("booking_id", "pass_id", "flight_id", "datetime", *ROUTE,
                                         F.col("next").alias("place")))
    while True:
        asked = checkpointed(asking.join(rooms, [*ROUTE, "place"], "left")
                             .withColumn("asked", F.coalesce("new_flight_id", F.lit(-1))))
        ranked = bucketed_row_number(asked, ["asked"], "datetime", "booking_id", keys_nullable=False)
        refused = F.coalesce(F.col("rank") > F.col("free"), F.lit(False))
        after = checkpointed(ranked.withColumn("refused", refused))
        if after.where("refused").isEmpty():
            return after.select("booking_id", "pass_id", "flight_id", "new_flight_id")
        asking = after.select("booking_id", "pass_id", "flight_id", "datetime", *ROUTE,
                              (F.col("place") + F.col("refused").cast("int")).alias("place"))
