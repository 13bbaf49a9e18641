"""Plane utilisation: seats per flight, load factors and a per-plane histogram.

Bookings are counted per flight before they meet the flights (a map-side partial
aggregate), so the large table never takes part in a join.  Bands use exact integer
comparisons, so an edge value lands in the upper band as stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightframe.functions.columns import LOAD_BANDS, load_band
from flightframe.sources.tables import Tables


def plane_capacity(corrected: bool = False) -> Column:
    """Seats counted by the report: economy twice plus first (the original formula,
    which leaves business out), or all three cabins when ``corrected``."""
    if corrected:
        return (F.col("capacity_economy") + F.col("capacity_business")
                + F.col("capacity_first")).cast("long")
    return (2 * F.col("capacity_economy") + F.col("capacity_first")).cast("long")


def scheduled_planes(t: Tables) -> DataFrame:
    """Planes with at least one flight, with their owning airline."""
    used = t.flight.select(F.col("plane").alias("tail_number"))
    return t.plane.join(used, "tail_number", "left_semi").select("airline", "tail_number")


def flight_capacity(t: Tables, corrected: bool = False) -> DataFrame:
    """Seats per flight; planes with no flight are kept with NULL flight and airline."""
    p = t.plane.select("tail_number", plane_capacity(corrected).alias("capacity"))
    f = t.flight.select(F.col("id").alias("flight_id"), "airline", "plane")
    return (f.join(p, f["plane"] == p["tail_number"], "full")
            .select("flight_id", "airline", "tail_number", "capacity"))


def bookings_per_flight(t: Tables) -> DataFrame:
    return t.booking.groupBy("flight_id").agg(F.count(F.lit(1)).alias("booked"))


def _planned_flights(t: Tables, all_cabins: bool = False, departed_only: bool = False) -> DataFrame:
    """Flights whose plane is known, with the report's capacity and booked count."""
    p = t.plane.select(F.col("tail_number"), plane_capacity(all_cabins).alias("capacity"))
    f = t.flight.select(F.col("id").alias("flight_id"), "airline",
                        F.col("plane").alias("tail_number"))
    if departed_only:
        f = f.join(t.departure.select(F.col("flight_id")), "flight_id", "left_semi")
    return (f.join(p, "tail_number").join(bookings_per_flight(t), "flight_id", "left")
            .withColumn("booked", F.coalesce(F.col("booked"), F.lit(0)).cast("long")))


def flight_load_factors(t: Tables) -> DataFrame:
    """Bookings as a percentage of the report's seats for flights with a known plane;
    NULL percentage when there are no seats."""
    f = _planned_flights(t)
    pct = F.try_divide(F.col("booked").cast("double"), F.col("capacity").cast("double")) * 100
    return f.select("flight_id", "airline", "tail_number", "booked",
                    F.when(F.col("capacity") != 0, pct).alias("percentage"))


def flight_load_bands(t: Tables, bands=LOAD_BANDS) -> DataFrame:
    """Load-factor band of each flight with a known plane (NULL without seats)."""
    return _planned_flights(t).select("flight_id", "airline", "tail_number",
                                      load_band("booked", "capacity", bands).alias("band"))


def plane_load_histogram(t: Tables, all_cabins: bool = False, departed_only: bool = False,
                         idle_planes: bool = False, bands=LOAD_BANDS) -> DataFrame:
    """Per (operating airline, plane): flights in each load-factor band, one column a band.

    By default the original report: economy counted twice, business left out,
    every scheduled flight counted, and planes without a banded flight absent.
    ``all_cabins`` counts the seats of all three cabins once, ``departed_only`` leaves out
    flights that have not left, and ``idle_planes`` gives planes without a banded flight a
    row of zeros under their owner."""
    f = (_planned_flights(t, all_cabins, departed_only)
         .withColumn("band", load_band("booked", "capacity", bands)).filter(F.col("band").isNotNull()))
    hist = f.groupBy("airline", "tail_number").agg(
        *[F.count_if(F.col("band") == name).cast("long").alias(name) for name, _ in bands])
    if idle_planes:
        idle = (t.plane.join(hist.select("tail_number"), "tail_number", "left_anti")
                .select("airline", "tail_number",
                        *[F.lit(0).cast("long").alias(name) for name, _ in bands]))
        hist = hist.unionByName(idle)
    return hist


def plane_load_histogram_corrected(t: Tables) -> DataFrame:
    return plane_load_histogram(t, all_cabins=True, departed_only=True, idle_planes=True)


def route_load_factors(t: Tables) -> DataFrame:
    """Per route (outbound, inbound) and month of scheduled departure (yyyy-MM),
    over flights with a known plane: flights, seats in all three cabins, bookings
    (seatless ones included) and bookings per seat, NULL when the flights have no
    seats.  The route-level view of the per-plane load histogram, for sizing
    aircraft to routes.  Bookings are counted per flight before the join."""
    p = t.plane.select("tail_number", plane_capacity(corrected=True).alias("seats"))
    f = t.flight.select(F.col("id").alias("flight_id"), "outbound", "inbound",
                        F.date_format("s_dep", "yyyy-MM").alias("month"),
                        F.col("plane").alias("tail_number"))
    per_route = (f.join(p, "tail_number").join(bookings_per_flight(t), "flight_id", "left")
                 .groupBy("outbound", "inbound", "month")
                 .agg(F.count(F.lit(1)).cast("long").alias("flights"),
                      F.sum("seats").cast("long").alias("seats"),
                      F.sum(F.coalesce(F.col("booked"), F.lit(0))).cast("long").alias("bookings")))
    return per_route.select(
        "outbound", "inbound", "month", "flights", "seats", "bookings",
        F.try_divide(F.col("bookings").cast("double"), F.col("seats").cast("double"))
        .alias("load_factor"))
