"""Flight events: completed and departed flights, actual times and delays.

The departure and arrival feeds may hold redelivered copies of an event.  Copies
are exact, so one event per flight is recovered with a grouped ``min`` that Spark
pre-aggregates on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.functions.columns import seconds_between
from flightframe.sources.tables import Tables


def event_times(events: DataFrame, name: str = "datetime") -> DataFrame:
    """One row per flight_id of a departure or arrival feed with its event time."""
    return events.groupBy("flight_id").agg(F.min("datetime").alias(name))


def completed_flights(t: Tables) -> DataFrame:
    """Flights with at least one arrival row, all seven flight columns unchanged."""
    arrived = t.arrival.select(F.col("flight_id").alias("id"))
    return t.flight.join(arrived, "id", "left_semi")


def departed_flights(t: Tables) -> DataFrame:
    """Flights with a departure row and their actual departure time."""
    return (event_times(t.departure, "departed_at")
            .join(t.flight.select(F.col("id").alias("flight_id")), "flight_id", "inner")
            .select("flight_id", "departed_at"))


def flight_delays(t: Tables) -> DataFrame:
    """Actual minus scheduled departure and arrival, in whole seconds, for every
    flight having both a departure and an arrival."""
    dep = event_times(t.departure, "departed_at")
    arr = event_times(t.arrival, "arrived_at")
    return (t.flight.select(F.col("id").alias("flight_id"), "s_dep", "s_arv")
            .join(dep, "flight_id").join(arr, "flight_id")
            .select("flight_id",
                    seconds_between("s_dep", "departed_at").alias("dep_delay"),
                    seconds_between("s_arv", "arrived_at").alias("arr_delay"),
                    "arrived_at"))


def dedupe_flight_events(t: Tables) -> DataFrame:
    """Departure and arrival feeds as one table of events, redelivered copies
    removed.  Events of unknown flights are kept."""
    def tagged(df: DataFrame, event: str) -> DataFrame:
        return df.select(F.lit(event).alias("event"), "flight_id", "datetime", "recorded_at")
    events = tagged(t.departure, "departure").unionByName(tagged(t.arrival, "arrival"))
    return events.dropDuplicates(["event", "flight_id", "datetime", "recorded_at"])
