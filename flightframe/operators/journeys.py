"""Journeys: the connecting flights that a passenger has booked, seen as one trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.functions.columns import hours, micros_between, minutes
from flightframe.functions.ranking import bucketed_lag, bucketed_running_sums
from flightframe.sources.tables import Tables


def journey_demand(t: Tables, min_connection_min: int = 30, max_connection_h: float = 24) -> DataFrame:
    """Demand between the airports where journeys begin and end: ``origin``, ``destination``, the number
    of ``journeys``, how many of them are ``connecting`` (two flights or more), and their ``fares``.

    A flight continues the journey of the passenger's flight before it if it leaves where that one
    lands, and in time.  Bookings without a passenger or with an unknown flight are left out; of rows
    that share a flight id, the earliest counts.  An account with very many bookings is
    spread over tasks."""
    flights = t.flight.groupBy(F.col("id").alias("flight_id")).agg(
        F.min(F.struct("s_dep", "s_arv", "outbound", "inbound")).alias("flight"))
    booked = (t.booking.where("pass_id is not null").groupBy("pass_id", "flight_id")
              .agg(F.sum("price").alias("fares")).join(flights, "flight_id")
              .select("pass_id", "flight_id", "fares", "flight.*"))
    order = ["s_dep", "flight_id"]
    after = bucketed_lag(booked, ["pass_id"], order, {"landed_in": "inbound", "landed_at": "s_arv"})
    continues = (F.col("landed_in") == F.col("outbound")) & micros_between("landed_at", "s_dep").between(
        minutes(min_connection_min), hours(max_connection_h))
    numbered = bucketed_running_sums(after.withColumn("begins", F.when(continues, 0).otherwise(1)),
                                     ["pass_id"], order, {"journey": "begins"})
    journeys = numbered.groupBy("pass_id", "journey").agg(
        F.min_by("outbound", F.struct(*order)).alias("origin"), F.max_by("inbound", F.struct(*order)).alias("destination"),
        F.count("*").alias("flights"), F.sum("fares").alias("fares"))
    return journeys.groupBy("origin", "destination").agg(
        F.count("*").alias("journeys"), F.count_if(F.col("flights") > 1).alias("connecting"), F.sum("fares").alias("fares"))
