"""How many bookings a flight will end up with, from how bookings of past flights came in.

Past flights give the booking curve, the share of all bookings that is in by a number of
weeks before departure, and how full flights get and how much they differ.  A flight's
forecast is what is booked so far plus what the curve says is still to come; with few
bookings so far it leans on the usual load of its plane (the mean of a gamma-Poisson model).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.functions.columns import SEAT_CLASSES, seconds_between
from flightframe.session import checkpointed
from flightframe.sources.tables import Tables

WEEK = 7 * 24 * 3600
# Forecasts are made so many weeks ahead, and the curve begins so many weeks before departure.
WEEKS_AHEAD = 2
CURVE_WEEKS = 60
# One departed flight in so many is never learned from, so the error can be measured on it.
HELD_OUT = 5


def final_bookings_forecast(t: Tables) -> DataFrame:
    """``flight_id`` and ``forecast`` for flights with a known plane that have not departed, and for the
    departed ones held out to measure the error.

    A forecast uses no booking made later than ``WEEKS_AHEAD`` weeks before the flight.  If that time has
    not come yet, it uses the curve at the last full week that has.  It is never negative."""
    seats = sum(F.col(f"capacity_{c}") for c in SEAT_CLASSES)
    departed = t.departure.select("flight_id").distinct().withColumn("departed", F.lit(True))
    flights = (t.flight.select(F.col("id").alias("flight_id"), "plane", "s_dep")
               .join(t.plane.select(F.col("tail_number").alias("plane"), F.greatest(seats, F.lit(1)).alias("seats")), "plane")
               .join(departed, "flight_id", "left").select(
                   "flight_id", "s_dep", "seats", F.col("departed").isNotNull().alias("departed"),
                   (F.col("departed").isNotNull() & (F.col("flight_id") % HELD_OUT != 0)).alias("past")))
    weeks = F.floor(seconds_between("datetime", "s_dep") / WEEK)
    booked = checkpointed(
        t.booking.select("flight_id", "datetime").join(flights, "flight_id")
        .groupBy("flight_id", "past", "seats", F.least(weeks, F.lit(CURVE_WEEKS)).alias("week"))
        .agg(F.count("*").alias("n"), F.max("datetime").alias("latest")))
    past = booked.where("past")
    known_until = past.agg(F.max("latest")).scalar()

    by_week = past.groupBy("week").agg(F.sum("n").alias("n"))
    grid = t.flight.sparkSession.range(WEEKS_AHEAD, CURVE_WEEKS + 1).select(F.col("id").alias("from_week"))
    curve = (grid.join(by_week, F.col("week") >= F.col("from_week"), "left").groupBy("from_week")
             .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
             .select("from_week", (F.col("n") / F.greatest(by_week.agg(F.sum("n")).scalar(), F.lit(1))).alias("share")))
    loads = (flights.where("past").select("flight_id", "seats")
             .join(past.groupBy("flight_id").agg(F.sum("n").alias("n")), "flight_id", "left")
             .select((F.coalesce("n", F.lit(0)) / F.col("seats")).alias("load"), "seats").where("seats > 1"))
    usual = loads.agg(F.coalesce(F.avg("load"), F.lit(0.0)).alias("mean"), F.coalesce(F.var_pop("load"), F.lit(0.0)).alias("var"))
    mean, spread = usual.select("mean").scalar(), usual.select("var").scalar()

    wanted = flights.where("not past").withColumn("from_week", F.least(F.lit(CURVE_WEEKS), F.greatest(
        F.lit(WEEKS_AHEAD), F.ceil(seconds_between(known_until, "s_dep") / WEEK))))
    so_far = (booked.where("not past").select("flight_id", "week", "n").join(wanted.select("flight_id", "from_week"), "flight_id")
              .where("week >= from_week").groupBy("flight_id").agg(F.sum("n").alias("so_far")))
    n, share = F.coalesce("so_far", F.lit(0)), F.coalesce("share", F.lit(0.0))
    # The prior counts as much as ``weight`` bookings where flights' loads differ little.
    weight = F.greatest(mean * mean / F.greatest(spread, F.lit(1e-6)), F.lit(1e-6))
    expected = F.greatest(mean * F.col("seats"), F.lit(1e-6))
    to_come = (1 - share) * (weight + n) / (weight / expected + share)
    return (wanted.join(so_far, "flight_id", "left").join(curve, "from_week", "left")
            .select("flight_id", (n + to_come).alias("forecast")))
