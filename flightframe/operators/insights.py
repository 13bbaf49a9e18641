"""Operational statistics: top routes, approximate distinct passengers and delay
quantiles per airline.

The approximate aggregates are Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), built per task and merged after the shuffle,
so their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.functions.columns import micros_between
from flightframe.operators.flights import event_times
from flightframe.sources.tables import Tables

QUANTILES = (0.5, 0.9, 0.99)
# Relative accuracy 1/10000 of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def top_routes_by_bookings(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` (outbound, inbound) routes with the most bookings; ties broken by
    the airport codes.  Bookings are counted per flight first, and the top ``k``
    is taken per partition before one small final merge."""
    per_flight = t.booking.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"))
    routes = (per_flight.join(t.flight.select(F.col("id").alias("flight_id"), "outbound", "inbound"),
                              "flight_id")
              .groupBy("outbound", "inbound").agg(F.sum("n").cast("long").alias("bookings")))
    order = [F.col("bookings").desc(), F.col("outbound").asc(), F.col("inbound").asc()]
    top = routes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "outbound", "inbound", "bookings")


def approx_distinct_passengers_per_airline(t: Tables) -> DataFrame:
    """Approximate distinct passengers booked on each operating airline's flights."""
    return (t.booking.select("pass_id", F.col("flight_id").alias("id"))
            .join(t.flight.select("id", "airline"), "id")
            .groupBy("airline")
            .agg(F.approx_count_distinct("pass_id", DISTINCT_RSD).cast("double").alias("passengers")))


def approx_delay_quantiles(t: Tables) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay (minutes) per
    operating airline."""
    dep = event_times(t.departure, "departed_at")
    delays = (t.flight.select(F.col("id").alias("flight_id"), "airline", "s_dep").join(dep, "flight_id")
              .select("airline", (micros_between("s_dep", "departed_at") / 60_000_000.0)
                      .alias("delay")))
    q = F.percentile_approx("delay", list(QUANTILES), QUANTILE_ACCURACY)
    return (delays.groupBy("airline").agg(q.alias("q"))
            .select("airline", *[F.col("q")[i].cast("double").alias(name)
                                 for i, name in enumerate(("p50", "p90", "p99"))]))


ON_TIME_MINUTES = 15


def airline_punctuality(t: Tables) -> DataFrame:
    """Per operating airline and month of scheduled departure (yyyy-MM): departed
    flights, how many left within 15 minutes of schedule, that share, and the mean
    departure delay in minutes.  Redelivered departure events count once."""
    dep = event_times(t.departure, "departed_at")
    f = (t.flight.select(F.col("id").alias("flight_id"), "airline", "s_dep").join(dep, "flight_id")
         .select("airline", F.date_format("s_dep", "yyyy-MM").alias("month"),
                 (micros_between("s_dep", "departed_at") / 60_000_000.0).alias("delay")))
    return (f.groupBy("airline", "month")
            .agg(F.count(F.lit(1)).cast("long").alias("departures"),
                 F.count_if(F.col("delay") <= ON_TIME_MINUTES).cast("long").alias("on_time"),
                 F.avg("delay").alias("avg_delay_min"))
            .select("airline", "month", "departures", "on_time",
                    (F.col("on_time") / F.col("departures")).alias("on_time_share"),
                    "avg_delay_min"))
