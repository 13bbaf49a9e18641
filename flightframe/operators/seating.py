"""Seat booking for a whole table of requests at once.

Handling requests one at a time in time order gives the same outcome as ranking
them: within a cabin (flight, class) a request's place ``k`` is the cabin's
existing bookings plus the valid requests before it, and a cabin that refuses one
request refuses every later one.  So the batch is: validate, rank per cabin,
compare with capacity, number the seats and give the accepted requests gap-free ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.functions.columns import (ECONOMY_OVERBOOKING, SEAT_CLASSES, cabin_start_row,
                                           is_seat_class, seat_letter, seat_row)
from flightframe.functions.ranking import bucketed_row_number
from flightframe.session import checkpointed
from flightframe.sources.schemas import BOOKING_SCHEMA
from flightframe.sources.tables import Tables

INVALID_STATUSES = ("bad_class", "unknown_flight", "no_fare", "unknown_passenger")
ACCEPTED_STATUSES = ("seated", "overbooked")
STATUSES = INVALID_STATUSES + ACCEPTED_STATUSES + ("full",)
REQUEST_COLUMNS = ("request_id", "pass_id", "flight_id", "seat_class", "requested_at",
                   "received_at")
DECISION_COLUMNS = ("request_id", "status", "booking_id", "pass_id", "flight_id", "datetime",
                    "price", "seat_class", "row", "letter")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Client retries are exact copies: keep one row per request_id."""
    return requests.dropDuplicates(["request_id"])


def known_flights(t: Tables) -> DataFrame:
    """Flights whose plane is in the plane table, with the cabin capacities."""
    return (t.flight.select(F.col("id").alias("flight_id"), F.col("plane").alias("tail_number"))
            .join(t.plane.select("tail_number", "capacity_economy", "capacity_business",
                                 "capacity_first"), "tail_number")
            .drop("tail_number"))


def _by_class(prefix: str):
    sc = F.col("seat_class")
    return (F.when(sc == "economy", F.col(f"{prefix}economy"))
            .when(sc == "business", F.col(f"{prefix}business"))
            .when(sc == "first", F.col(f"{prefix}first")))


def cabin_bookings(t: Tables) -> DataFrame:
    """(flight_id, seat_class) -> bookings already in the cabin, seatless included."""
    return (t.booking.groupBy("flight_id", "seat_class")
            .agg(F.count(F.lit(1)).alias("booked"), F.max("row").alias("max_row")))


def _cabins(t: Tables, cabin_counts: DataFrame | None = None) -> DataFrame:
    """One row per cabin (flight_id, seat_class) of every flight with a known plane:
    its capacity, the first and business capacities (for seat rows), the fare
    (NULL when the flight has no fare row) and the bookings already in it.  Built
    from flight-sized tables, so requests meet all flight-side facts in one join."""
    fl = known_flights(t)
    cabins = fl.select("flight_id", "capacity_first", "capacity_business", F.explode(F.array(*[
        F.struct(F.lit(c).alias("seat_class"), F.col(f"capacity_{c}").alias("capacity"))
        for c in SEAT_CLASSES])).alias("c")).select(
        "flight_id", "c.seat_class", "c.capacity", "capacity_first", "capacity_business")
    pr = t.price.select("flight_id", F.col("economy").alias("fare_economy"),
                        F.col("business").alias("fare_business"),
                        F.col("first").alias("fare_first"), F.lit(True).alias("_priced"))
    counts = (cabin_bookings(t) if cabin_counts is None else cabin_counts) \
        .select("flight_id", "seat_class", "booked")
    return (cabins.join(pr, "flight_id", "left")
            .join(counts, ["flight_id", "seat_class"], "left")
            .select("flight_id", "seat_class", "capacity", "capacity_first", "capacity_business",
                    _by_class("fare_").alias("fare"), "_priced",
                    F.coalesce(F.col("booked"), F.lit(0)).cast("long").alias("booked"),
                    F.lit(True).alias("_known_flight")))


def classify_requests(t: Tables, requests: DataFrame | None = None,
                      cabin_counts: DataFrame | None = None) -> DataFrame:
    """Every distinct request with its refusal reason (``invalid``, NULL when valid),
    the cabin's capacity, the fare and the bookings already in the cabin
    (``cabin_counts`` may supply :func:`cabin_bookings` precomputed).

    Requests are joined once to the per-cabin table on (flight, class) and once to
    the passengers; a request with a bad class matches no cabin and is refused
    for its class first."""
    r = distinct_requests(t.booking_requests if requests is None else requests)
    ps = t.passenger.select(F.col("id").alias("pass_id"), F.lit(True).alias("_known_pass")) \
        .dropDuplicates(["pass_id"])
    j = (r.join(_cabins(t, cabin_counts), ["flight_id", "seat_class"], "left")
         .join(ps, "pass_id", "left"))
    invalid = (F.when(~is_seat_class("seat_class"), "bad_class")
               .when(F.col("_known_flight").isNull(), "unknown_flight")
               .when(F.col("_priced").isNull(), "no_fare")
               .when(F.col("_known_pass").isNull(), "unknown_passenger"))
    return j.select(*REQUEST_COLUMNS, invalid.alias("invalid"),
                    F.col("capacity").cast("int").alias("capacity"),
                    "capacity_first", "capacity_business", "fare",
                    F.coalesce(F.col("booked"), F.lit(0)).cast("long").alias("booked"))


def _ranked(t: Tables, requests, order_col: str, cabin_counts=None) -> DataFrame:
    """Every distinct request; valid ones carry ``position``, their place in the
    cabin (bookings already there plus earlier valid requests).  Invalid requests
    are ranked in a group of their own and their position is NULL.

    The classified requests are saved once: the rank and the per-bucket counts
    both read them, and recomputing means another dedupe of the requests and four
    more lookups.  The cabin key is never NULL (a valid request has a known flight
    and class; invalid ones only need a group of their own), so the offsets join
    onto the ranked rows without shuffling them again."""
    c = checkpointed(classify_requests(t, requests, cabin_counts)
                     .withColumn("_valid", F.col("invalid").isNull())
                     .withColumn("_cabin_flight", F.coalesce(F.col("flight_id"), F.lit(-1)))
                     .withColumn("_cabin_class", F.coalesce(F.col("seat_class"), F.lit(""))))
    ranked = bucketed_row_number(c, ["_valid", "_cabin_flight", "_cabin_class"], order_col,
                                 "request_id", out="_rn", keys_nullable=False)
    return ranked.withColumn(
        "position", F.when(F.col("_valid"), F.col("booked") + F.col("_rn") - 1)) \
        .drop("_rn", "_cabin_flight", "_cabin_class")


def _ranked_valid(t: Tables, requests, order_col: str) -> DataFrame:
    return _ranked(t, requests, order_col).filter(F.col("_valid"))


def cabin_request_positions(t: Tables, requests: DataFrame | None = None,
                            order_col: str = "requested_at") -> DataFrame:
    """Place of each valid request in its cabin: bookings already there plus the
    valid requests for that cabin before it."""
    return _ranked_valid(t, requests, order_col).select(
        "request_id", "flight_id", "seat_class", F.col("position").cast("long"),
        F.col("capacity").cast("int"))


def quarantine_bad_requests(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Requests that can never be decided, with the first reason that applies."""
    return (classify_requests(t, requests).filter(F.col("invalid").isNotNull())
            .select(*REQUEST_COLUMNS, F.col("invalid").alias("reason")))


def fare_quotes(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Current fare for the requested class of every well-formed request on a priced
    flight."""
    r = distinct_requests(t.booking_requests if requests is None else requests)
    return (r.filter(is_seat_class("seat_class"))
            .join(t.price.select("flight_id", F.col("economy").alias("fare_economy"),
                                 F.col("business").alias("fare_business"),
                                 F.col("first").alias("fare_first")), "flight_id")
            .select("request_id", _by_class("fare_").cast("int").alias("price")))


def max_booking_id(t: Tables):
    """Largest existing booking id, 0 for an empty table, as a scalar subquery."""
    return t.booking.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


def book_seats(t: Tables, requests: DataFrame | None = None, layout: str = "dense",
               order_col: str = "requested_at", cabin_counts: DataFrame | None = None,
               last_id=None) -> DataFrame:
    """Decide every request: ``bad_class``, ``unknown_flight``, ``no_fare`` or
    ``unknown_passenger`` when it cannot be decided, else ``seated`` while the cabin
    has seats, ``overbooked`` for up to ten economy bookings beyond them, and
    ``full`` after that.  Accepted requests get the next booking ids in time
    order, the time of the request, the class fare and (when seated) a seat.

    ``order_col`` is the time that orders requests and dates the bookings
    (``requested_at``, or ``received_at`` for requests decided as they arrive).
    ``cabin_counts`` and ``last_id`` (the largest booking id) may be supplied when
    the caller keeps them up to date instead of rescanning the booking table.

    Two saved stages: rank within cabins and decide, then rank the accepted
    requests for their ids.  Each rank is taken over all rows grouped by a flag,
    so the request table flows through without being split and rejoined, and each
    reads the saved output of the stage before it."""
    k, cap = F.col("position"), F.col("capacity")
    status = (F.when(~F.col("_valid"), F.col("invalid"))
              .when(k < cap, "seated")
              .when((F.col("seat_class") == "economy") & (k < cap + ECONOMY_OVERBOOKING),
                    "overbooked")
              .otherwise("full"))
    decided = checkpointed(_ranked(t, requests, order_col, cabin_counts)
                           .withColumn("status", status)
                           .withColumn("_accepted", F.col("status").isin(*ACCEPTED_STATUSES)))
    numbered = bucketed_row_number(decided, ["_accepted"], order_col, "request_id", out="_acc",
                                   keys_nullable=False)
    acc, seated = F.col("_accepted"), F.col("status") == "seated"
    start = cabin_start_row("seat_class", "capacity_first", "capacity_business", layout)
    return numbered.select(
        "request_id", "status",
        F.when(acc, (max_booking_id(t) if last_id is None else last_id) + F.col("_acc"))
        .alias("booking_id"),
        "pass_id", "flight_id",
        F.when(acc, F.col(order_col)).cast("timestamp_ntz").alias("datetime"),
        F.when(acc, F.col("fare")).cast("int").alias("price"), "seat_class",
        F.when(seated, seat_row(start, k, layout)).alias("row"),
        F.when(seated, seat_letter(k)).alias("letter"))


def book_seats_as_written(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """``book_seats`` with seats numbered by the original row formula."""
    return book_seats(t, requests, layout="as_written")


def assign_booking_ids(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Booking ids of accepted requests: the largest existing id plus the rank among
    accepted requests by (requested_at, request_id)."""
    return (book_seats(t, requests).filter(F.col("status").isin(*ACCEPTED_STATUSES))
            .select("request_id", "booking_id"))


def accepted_bookings(decisions: DataFrame) -> DataFrame:
    """The accepted decisions as rows of the booking table."""
    return (decisions.filter(F.col("status").isin(*ACCEPTED_STATUSES))
            .withColumnRenamed("booking_id", "id").select(*BOOKING_SCHEMA.names))


def apply_bookings(t: Tables, decisions: DataFrame) -> DataFrame:
    """The booking table with the accepted decisions appended."""
    return t.booking.select(*BOOKING_SCHEMA.names).unionByName(accepted_bookings(decisions))


def cabin_inventory(t: Tables) -> DataFrame:
    """Occupancy of every cabin of every flight with a known plane, empty cabins
    included: capacity, bookings (seatless included), seats left (negative when
    oversold) and the last row used."""
    cabins = known_flights(t).select(
        "flight_id", F.explode(F.array(*[
            F.struct(F.lit(c).alias("seat_class"), F.col(f"capacity_{c}").alias("capacity"))
            for c in SEAT_CLASSES])).alias("c")).select("flight_id", "c.seat_class", "c.capacity")
    return (cabins.join(cabin_bookings(t), ["flight_id", "seat_class"], "left")
            .select("flight_id", "seat_class", F.col("capacity").cast("int"),
                    F.coalesce(F.col("booked"), F.lit(0)).cast("long").alias("booked"),
                    (F.col("capacity") - F.coalesce(F.col("booked"), F.lit(0))).cast("long")
                    .alias("available"),
                    F.col("max_row").cast("int")))


def seat_plan(t: Tables, layout: str = "dense") -> DataFrame:
    """The seat each booking should hold given its place in its cabin's booking
    order by (datetime, id); NULL beyond the cabin's seats.  Places are ranked by
    ranges with running offsets, so even a cabin holding a large share of all
    bookings is not sorted in one task; flight and booking keys are never NULL."""
    b = t.booking.select(F.col("id").alias("booking_id"), "flight_id", "seat_class", "datetime")
    ranked = bucketed_row_number(b, ["flight_id", "seat_class"], "datetime", "booking_id",
                                 out="_rn", keys_nullable=False)
    j = (ranked.join(known_flights(t), "flight_id")
         .withColumn("position", (F.col("_rn") - 1).cast("long"))
         .withColumn("capacity", _by_class("capacity_")))
    inside = F.col("position") < F.col("capacity")
    start = cabin_start_row("seat_class", "capacity_first", "capacity_business", layout)
    return j.select("booking_id", "position",
                    F.when(inside, seat_row(start, "position", layout)).alias("row"),
                    F.when(inside, seat_letter("position")).alias("letter"))
