"""Column expressions: time differences, the seat layout and load-factor bands.

All are compositions of built-in functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "SEAT_CLASSES", "SEAT_LETTERS", "SEATS_PER_ROW", "ECONOMY_OVERBOOKING",
    "LOAD_BANDS", "micros_between", "seconds_between", "hours", "minutes",
    "seat_letter", "cabin_start_row", "seat_row", "load_band", "is_seat_class",
]

# The three cabins, as stored in booking.seat_class.
SEAT_CLASSES = ("economy", "business", "first")
# Seat letters of a six-abreast row, in order.
SEAT_LETTERS = "ABCDEF"
SEATS_PER_ROW = 6
# Economy accepts this many bookings beyond its seats; they wait without a seat.
ECONOMY_OVERBOOKING = 10
# Load-factor bands: (name, lower edge in percent); each runs to the next edge.
LOAD_BANDS = (("very_low", 0), ("low", 20), ("fair", 40), ("normal", 60), ("high", 80))

MICROS_PER_SECOND = 1_000_000


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds, exact for timestamp_ntz values."""
    return F.timestamp_diff("MICROSECOND", start, end)


def ntz_literal(value) -> Column:
    """A wall-clock time computed on the driver (e.g. a scalar bound) as a
    timestamp_ntz literal, written as text so no time zone is applied; NULL for
    ``None``."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start, end) -> Column:
    """``end - start`` in whole seconds, negative when ``end`` is earlier."""
    return F.timestamp_diff("SECOND", start, end)


def hours(n: float) -> int:
    """``n`` hours in microseconds."""
    return int(round(n * 3600 * MICROS_PER_SECOND))


def minutes(n: float) -> int:
    """``n`` minutes in microseconds."""
    return int(round(n * 60 * MICROS_PER_SECOND))


def is_seat_class(col) -> Column:
    """True only for exactly 'economy', 'business' or 'first' (case and blanks count)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*SEAT_CLASSES), F.lit(False))


def seat_letter(position) -> Column:
    """Letter of the seat at 0-based ``position`` in a six-abreast cabin."""
    p = F.col(position) if isinstance(position, str) else position
    letters = F.array(*[F.lit(ch) for ch in SEAT_LETTERS])
    return F.element_at(letters, (F.pmod(p, F.lit(SEATS_PER_ROW)) + 1).cast("int"))


def _ceil_rows(seats: Column) -> Column:
    return F.floor((seats + (SEATS_PER_ROW - 1)) / SEATS_PER_ROW)


def cabin_start_row(seat_class, cap_first, cap_business, layout: str = "dense") -> Column:
    """First row of a cabin.  First class starts at row 1 and each cabin starts on a
    fresh row after the one before it.

    ``dense`` packs cabins with no gap: 1 + ceil(F/6) for business and
    1 + ceil(F/6) + ceil(B/6) for economy.  ``as_written`` is the original formula,
    F div 6 + 2 and F div 6 + B div 6 + 3, which leaves a spare row when a
    capacity is a multiple of six.
    """
    sc = F.col(seat_class) if isinstance(seat_class, str) else seat_class
    f = (F.col(cap_first) if isinstance(cap_first, str) else cap_first).cast("long")
    b = (F.col(cap_business) if isinstance(cap_business, str) else cap_business).cast("long")
    if layout == "dense":
        business, economy = 1 + _ceil_rows(f), 1 + _ceil_rows(f) + _ceil_rows(b)
    elif layout == "as_written":
        business = F.floor(f / SEATS_PER_ROW) + 2
        economy = F.floor(f / SEATS_PER_ROW) + F.floor(b / SEATS_PER_ROW) + 3
    else:
        raise ValueError(f"unknown seat layout {layout!r}")
    return (F.when(sc == "first", F.lit(1).cast("long"))
            .when(sc == "business", business)
            .when(sc == "economy", economy))


def seat_row(start, position, layout: str = "dense") -> Column:
    """Row of the seat at 0-based ``position`` in a cabin starting at ``start``.

    ``as_written`` adds one more row whenever the position is a multiple of six,
    reproducing the original numbering."""
    s = F.col(start) if isinstance(start, str) else start
    p = F.col(position) if isinstance(position, str) else position
    row = s + F.floor(p / SEATS_PER_ROW)
    if layout == "as_written":
        row = row + F.when(F.pmod(p, F.lit(SEATS_PER_ROW)) == 0, 1).otherwise(0)
    return row.cast("int")


def load_band(booked, capacity, bands=LOAD_BANDS) -> Column:
    """Band of ``booked / capacity * 100`` by exact integer comparison, so an edge
    value falls in the upper band; NULL when capacity is 0 or NULL.  ``bands`` are
    (name, lower edge in whole percent), lowest first."""
    bk = (F.col(booked) if isinstance(booked, str) else booked).cast("long")
    cap = (F.col(capacity) if isinstance(capacity, str) else capacity).cast("long")
    pct100 = bk * 100
    expr = None
    for name, edge in reversed(bands):
        cond = pct100 >= cap * edge
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(cap.isNull() | (cap == 0), F.lit(None).cast("string")).otherwise(expr)
