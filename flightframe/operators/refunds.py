"""Delay refunds: which completed flights owe money, at what rate, and how much.

The rate table is a handful of rows, so it becomes one CASE expression evaluated in
the scan's codegen stage rather than a join.  Bookings, the largest table, are summed
per (flight, class) before they meet the flights, and money stays decimal until the
final cast so totals are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightframe.functions.columns import hours, micros_between
from flightframe.operators.flights import completed_flights, event_times
from flightframe.sources.tables import Tables


@dataclass(frozen=True)
class RefundTier:
    """Refund ``rate`` for departure delays in [min_hours, max_hours); no upper edge
    when ``max_hours`` is None."""
    domestic: bool
    min_hours: float
    max_hours: float | None
    rate: str  # decimal text, kept exact


# Refund rates by scope and departure delay.
DEFAULT_TIERS = (
    RefundTier(True, 5, 10, "0.35"),
    RefundTier(True, 10, None, "0.50"),
    RefundTier(False, 8, 12, "0.35"),
    RefundTier(False, 12, None, "0.50"),
)

RATE_TYPE = "decimal(4,2)"


def refund_rate(domestic: Column, dep_micros: Column, tiers=DEFAULT_TIERS) -> Column:
    """Rate of the first tier the flight falls in, else NULL."""
    expr = None
    for tier in tiers:
        cond = (domestic == F.lit(tier.domestic)) & (dep_micros >= F.lit(hours(tier.min_hours)))
        if tier.max_hours is not None:
            cond = cond & (dep_micros < F.lit(hours(tier.max_hours)))
        value = F.lit(tier.rate).cast(RATE_TYPE)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def airport_countries(t: Tables, code: str, country: str) -> DataFrame:
    """Airport codes and countries, under the given column names."""
    return t.airport.select(F.col("code").alias(code), F.col("country").alias(country))


def flight_scope(t: Tables) -> DataFrame:
    """Take-off and landing countries of completed flights, and whether equal."""
    return (completed_flights(t)
            .join(airport_countries(t, "outbound", "takeoff"), "outbound")
            .join(airport_countries(t, "inbound", "landing"), "inbound")
            .select(F.col("id").alias("flight_id"), "takeoff", "landing",
                    (F.col("takeoff") == F.col("landing")).alias("domestic")))


def _refundable(t: Tables, tiers) -> DataFrame:
    dep = event_times(t.departure, "departed_at")
    arr = event_times(t.arrival, "arrived_at")
    f = (t.flight.select(F.col("id").alias("flight_id"), "airline", "outbound", "inbound",
                         "s_dep", "s_arv")
         .join(dep, "flight_id").join(arr, "flight_id")
         .join(airport_countries(t, "outbound", "takeoff"), "outbound")
         .join(airport_countries(t, "inbound", "landing"), "inbound"))
    dep_us = micros_between("s_dep", "departed_at")
    arr_us = micros_between("s_arv", "arrived_at")
    rated = f.select("flight_id", "airline", "arrived_at",
                     refund_rate(F.col("takeoff") == F.col("landing"), dep_us, tiers).alias("rate"),
                     (arr_us * 2 > dep_us).alias("not_made_up"))
    return rated.filter(F.col("rate").isNotNull() & F.col("not_made_up")).drop("not_made_up")


def refund_rates(t: Tables, tiers=DEFAULT_TIERS) -> DataFrame:
    """(flight_id, airline, arrived_at, rate) of the flights owed a refund, the rate
    exact (decimal)."""
    return _refundable(t, tiers)


def refundable_flights(t: Tables, tiers=DEFAULT_TIERS) -> DataFrame:
    """Completed flights owed a refund, with the actual arrival and the rate.

    A flight qualifies when it has both events, both airports are known, its
    departure delay falls in a tier and it did not make up half of that delay in the
    air (arrival delay strictly above half the departure delay)."""
    return _refundable(t, tiers).select("flight_id", "arrived_at",
                                        F.col("rate").cast("double").alias("rate"))


def class_revenue(t: Tables, flights: DataFrame | None = None) -> DataFrame:
    """(flight_id, seat_class) -> fares paid, summed exactly, for all flights or those
    in ``flights``.  Bookings are reduced to one row per cabin before they meet others."""
    booking = t.booking
    if flights is not None:
        booking = booking.join(flights.select("flight_id"), "flight_id", "left_semi")
    return (booking.groupBy("flight_id", "seat_class")
            .agg(F.sum(F.col("price").cast("long")).cast("decimal(30,0)").alias("paid")))


def flight_refunds(t: Tables, tiers=DEFAULT_TIERS) -> DataFrame:
    """Refund per refundable flight and booked seat class: rate times the fares paid."""
    flights = _refundable(t, tiers)
    return (flights.join(class_revenue(t, flights), "flight_id")
            .select("flight_id", F.date_format("arrived_at", "yyyy").alias("year"), "seat_class",
                    (F.col("rate") * F.col("paid")).cast("double").alias("refund")))


def delay_refunds(t: Tables, tiers=DEFAULT_TIERS, revenue: DataFrame | None = None) -> DataFrame:
    """Total refunds per airline, year of actual arrival and seat class.

    ``revenue`` may supply :func:`class_revenue` precomputed (e.g. once for a
    stream that recomputes refunds as events arrive)."""
    flights = _refundable(t, tiers)
    rev = class_revenue(t, flights) if revenue is None else revenue
    owed = (flights.join(rev, "flight_id")
            .select("airline", F.date_format("arrived_at", "yyyy").alias("year"), "seat_class",
                    (F.col("rate") * F.col("paid")).alias("owed")))
    return refund_totals(owed, t.airline)


def refund_totals(owed: DataFrame, airline: DataFrame) -> DataFrame:
    """Sum exact ``owed`` amounts per (airline, year, seat_class) and name the
    airline; cast to double once, at the end."""
    totals = owed.groupBy("airline", "year", "seat_class").agg(F.sum("owed").alias("refund"))
    names = airline.select(F.col("code").alias("airline"), "name")
    return (totals.join(names, "airline")
            .select("airline", "name", "year", "seat_class",
                    F.col("refund").cast("double").alias("refund")))


def airline_revenue_after_refunds(t: Tables, tiers=DEFAULT_TIERS) -> DataFrame:
    """Fares taken, delay refunds owed and what remains, per operating airline, month of
    scheduled departure and seat class.  Bookings are summed per cabin of a flight before
    they meet the flights, and money stays decimal until the end."""
    fares = t.booking.groupBy("flight_id", "seat_class").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").cast("decimal(30,0)").alias("paid"))
    flights = t.flight.select(F.col("id").alias("flight_id"), "airline",
                              F.trunc("s_dep", "month").alias("month"))
    totals = (fares.join(flights, "flight_id")
              .join(_refundable(t, tiers).select("flight_id", "rate"), "flight_id", "left")
              .groupBy("airline", "month", "seat_class")
              .agg(F.sum("n").alias("bookings"), F.sum("paid").alias("fares"),
                   F.coalesce(F.sum(F.col("rate") * F.col("paid")), F.lit(0)).alias("refunds")))
    return totals.select("airline", "month", "seat_class", "bookings", F.col("fares").cast("long"),
                         F.col("refunds").cast("double"),
                         (F.col("fares") - F.col("refunds")).cast("double").alias("net"))


def refund_payments(t: Tables, tiers=DEFAULT_TIERS) -> DataFrame:
    """Refunds to pay per monthly run and passenger: ``run_date``, ``pass_id``, the number of
    ``bookings`` and their exact ``refund`` (decimal).

    Runs take place on the first of each month at midnight.  A booking is paid in the first one
    by which both the departure and the arrival of its flight have been recorded; later copies of
    these events change nothing."""
    def recorded(events: DataFrame, name: str) -> DataFrame:
        return events.where("recorded_at is not null").groupBy("flight_id").agg(F.min("recorded_at").alias(name))

    known = F.greatest("departure_known", "arrival_known")
    flights = (_refundable(t, tiers).select("flight_id", "rate").join(recorded(t.departure, "departure_known"), "flight_id")
               .join(recorded(t.arrival, "arrival_known"), "flight_id")
               .select("flight_id", "rate", F.add_months(F.trunc(known, "month"), 1).alias("run_date")))
    return (t.booking.select("flight_id", "pass_id", "price").join(flights, "flight_id").groupBy("run_date", "pass_id")
            .agg(F.count("*").alias("bookings"),
                 F.sum(F.col("rate") * F.col("price").cast("decimal(18,0)")).alias("refund")))
