"""Distinct airlines each passenger has flown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.operators.flights import completed_flights
from flightframe.sources.tables import Tables


def passenger_name(first="firstname", last="surname"):
    """First name, one space, surname, exactly as stored; NULL if either is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def airlines_per_passenger(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """(pass_id, airlines) over bookings of the given flights.

    Distinct (passenger, airline) pairs first: the map-side partial aggregate
    collapses a heavy passenger (a group desk holding a tenth of all bookings) to at
    most one row per airline in each task, so no single task sees that passenger's
    bookings.  The join key is the flight, which no passenger dominates.
    """
    pairs = (bookings.select("pass_id", F.col("flight_id").alias("id"))
             .join(flights.select("id", "airline"), "id")
             .select("pass_id", "airline").distinct())
    return pairs.groupBy("pass_id").agg(F.count(F.lit(1)).alias("airlines"))


def passenger_airline_counts(t: Tables) -> DataFrame:
    """For every passenger, how many distinct operating airlines flew a completed
    flight they booked; 0 when none."""
    counts = airlines_per_passenger(t.booking, completed_flights(t))
    return (t.passenger.select(F.col("id").alias("pass_id"), passenger_name().alias("name"))
            .join(counts, "pass_id", "left")
            .select("pass_id", "name",
                    F.coalesce(F.col("airlines"), F.lit(0)).cast("long").alias("airlines")))
