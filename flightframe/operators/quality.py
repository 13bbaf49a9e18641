"""Data checks run before reports or booking jobs rely on the raw tables.

Lookups against another table count a key's rows first (a map-side partial
aggregate), then join one row per key, so a heavy key such as the group-desk
passenger never reaches a join in bulk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.functions.columns import is_seat_class
from flightframe.sources.tables import Tables

# About how many bookings a task compares when it looks for seats held twice.
SEATS_PER_TASK = 250_000

# (table, check) pairs the validation report always lists, in report order.
CHECKS = (
    ("passenger", "duplicate_id"),
    ("flight", "null_plane"),
    ("flight", "unknown_plane"),
    ("flight", "unknown_airport"),
    ("flight", "arrives_before_departs"),
    ("booking", "unknown_flight"),
    ("booking", "unknown_passenger"),
    ("booking", "bad_class"),
    ("booking", "half_seat"),
    ("booking", "seatless_premium"),
    ("price", "unknown_flight"),
    ("arrival", "no_departure"),
    ("departure", "repeated_row"),
    ("arrival", "repeated_row"),
    ("booking_requests", "repeated_row"),
)


def _rows(table: str, agg: DataFrame) -> DataFrame:
    """Turn a one-row aggregate with one column per check into report rows."""
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                 F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations"))
        for c in agg.columns])).alias("r")).select("r.*")


def _orphans(keys: DataFrame, key: str, reference: DataFrame, ref_key: str) -> DataFrame:
    """Rows of ``keys`` whose ``key`` matches no ``reference`` row, counted per key
    before the join."""
    per_key = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    ref = reference.select(F.col(ref_key).alias(key)).distinct()
    return per_key.join(ref, key, "left_anti").agg(F.sum("n").alias("v"))


def _repeats(df: DataFrame) -> DataFrame:
    """Stored rows minus distinct rows (a struct of all columns is never NULL)."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*df.columns)))
                  .alias("repeated_row"))


def validate_air_travel_tables(t: Tables) -> DataFrame:
    """Rule violations per (table, check), every listed check present, 0 if none."""
    dup = (t.passenger.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
           .agg(F.sum("n").alias("duplicate_id")))
    codes = t.airport.select(F.col("code")).distinct()
    fl = (t.flight
          .join(t.plane.select(F.col("tail_number").alias("plane"), F.lit(True).alias("_p"))
                .dropDuplicates(["plane"]), "plane", "left")
          .join(codes.select(F.col("code").alias("outbound"), F.lit(True).alias("_o")),
                "outbound", "left")
          .join(codes.select(F.col("code").alias("inbound"), F.lit(True).alias("_i")),
                "inbound", "left")
          .agg(F.count_if(F.col("plane").isNull()).alias("null_plane"),
               F.count_if(F.col("plane").isNotNull() & F.col("_p").isNull()).alias("unknown_plane"),
               F.count_if(F.col("_o").isNull() | F.col("_i").isNull()).alias("unknown_airport"),
               F.count_if(F.col("s_arv") < F.col("s_dep")).alias("arrives_before_departs")))
    b = t.booking
    bk_local = b.agg(
        F.count_if(~is_seat_class("seat_class")).alias("bad_class"),
        F.count_if(F.col("row").isNull() != F.col("letter").isNull()).alias("half_seat"),
        F.count_if(F.col("row").isNull() & F.col("letter").isNull()
                   & ~F.coalesce(F.col("seat_class") == "economy", F.lit(False)))
        .alias("seatless_premium"))
    bk_flight = _orphans(b, "flight_id", t.flight, "id").withColumnRenamed("v", "unknown_flight")
    bk_pass = _orphans(b, "pass_id", t.passenger, "id").withColumnRenamed("v", "unknown_passenger")
    pr = _orphans(t.price, "flight_id", t.flight, "id").withColumnRenamed("v", "unknown_flight")
    arr = _orphans(t.arrival, "flight_id", t.departure, "flight_id") \
        .withColumnRenamed("v", "no_departure")
    parts = [_rows("passenger", dup), _rows("flight", fl), _rows("booking", bk_flight),
             _rows("booking", bk_pass), _rows("booking", bk_local),
             _rows("price", pr), _rows("arrival", arr),
             _rows("departure", _repeats(t.departure)), _rows("arrival", _repeats(t.arrival)),
             _rows("booking_requests", _repeats(t.booking_requests))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_seat_check(t: Tables) -> DataFrame:
    """Seats (flight, row, letter) held by more than one booking.

    Nearly every booking has a seat of its own, so a task holds a group for each of its rows.
    The number of tasks therefore follows the number of bookings."""
    seat = ["flight_id", "row", "letter"]
    tasks = -(-t.booking.count() // SEATS_PER_TASK) or 1
    return (t.booking.filter(F.col("row").isNotNull() & F.col("letter").isNotNull())
            .select(*seat).repartition(tasks, *seat).groupBy(*seat).agg(F.count(F.lit(1)).alias("bookings"))
            .filter(F.col("bookings") > 1))
