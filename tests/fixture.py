"""A small hand-made airline, built to hit the boundaries of every rule.

The rows are invented for the tests: two carriers, five airports in Toronto,
Montreal, Boston and Seattle, three planes, six passengers, seven flights and
twelve bookings."""

from __future__ import annotations

import datetime as dt

from flightframe.sources.schemas import TABLE_SCHEMAS
from flightframe.sources.tables import Tables

DAY = dt.datetime(2021, 4, 30)


def at(hh: int, mm: int = 0, day: dt.datetime = DAY) -> dt.datetime:
    return day.replace(hour=hh, minute=mm)


# (id, airline, plane, from, to, s_dep, s_arv, departure delay h, arrival delay h)
FLIGHTS = [
    (1, "NA", "P0001", "YYZ", "YUL", at(6), at(7), 5, 5),
    (2, "SB", "P0002", "YUL", "BOS", at(7, 30), at(9), 8, 4),
    (3, "SB", "P0002", "YUL", "BOS", at(13), at(14, 30), 12, 7),
    (4, "NA", "P0001", "YYZ", "BOS", at(10), at(11, 30), 8, 5),
    (5, "SB", "P0002", "BOS", "YUL", at(9, 30), at(11), 0, None),
    (6, "NA", "P0001", "BOS", "YYZ", at(11, 30, dt.datetime(2021, 5, 1)),
     at(13, 0, dt.datetime(2021, 5, 1)), None, None),
    (7, "NA", "P0001", "YYZ", "YUL", at(15, 0, dt.datetime(2021, 12, 31)),
     at(16, 0, dt.datetime(2021, 12, 31)), 10, 10),
]

BOOKED = dt.datetime(2021, 4, 1)
# (id, pass_id, flight_id, hour booked, price, class, row, letter)
BOOKINGS = [
    (1, 1, 1, 1, 100, "economy", 3, "A"),
    (2, 2, 1, 2, 300, "business", 2, "A"),
    (3, 1, 2, 3, 200, "economy", 3, "A"),
    (4, 2, 3, 4, 200, "economy", 3, "A"),
    (5, 3, 3, 5, 200, "economy", 3, "B"),
    (6, 1, 4, 6, 400, "first", 1, "A"),
    (7, 4, 7, 7, 120, "economy", 3, "A"),
    (8, 1, 6, 8, 100, "economy", 3, "A"),
    (9, 2, 6, 9, 100, "economy", 3, "B"),
    (10, 3, 6, 12, 100, "economy", None, None),
    (11, 4, 6, 10, 100, "economy", None, None),
    (12, 5, 6, 11, 100, "economy", None, None),
]

REQUESTED = dt.datetime(2021, 4, 2)
# (request_id, pass_id, flight_id, class); request i is made i minutes after REQUESTED.
REQUESTS = [(1, 99, 1, "first"), (2, 6, 1, "first"), (3, 5, 1, "first"), (4, 6, 1, "economy"),
            (5, 6, 99, "economy"), (6, 6, 7, "economy")] + \
    [(i, 6, 6, "economy") for i in range(7, 15)]


def rows(t: Tables, name: str) -> list:
    return [tuple(r) for r in t[name].collect()]


def build(spark, requests=REQUESTS, bookings=BOOKINGS) -> Tables:
    def df(name, data):
        return spark.createDataFrame(data, TABLE_SCHEMAS[name])

    hours = dt.timedelta(hours=1)
    dep = [(f[0], f[5] + f[7] * hours, f[5] + f[7] * hours) for f in FLIGHTS if f[7] is not None]
    arr = [(f[0], f[6] + f[8] * hours, f[6] + f[8] * hours) for f in FLIGHTS if f[8] is not None]
    return Tables(
        airline=df("airline", [("NA", "North Air"), ("SB", "South Bound")]),
        airport=df("airport", [("YYZ", "Toronto", "Canada"), ("YTZ", "Toronto", "Canada"),
                               ("YUL", "Montreal", "Canada"), ("BOS", "Boston", "USA"),
                               ("SEA", "Seattle", "USA")]),
        plane=df("plane", [("P0001", "NA", 2, 1, 1), ("P0002", "SB", 4, 2, 2),
                           ("P0003", "SB", 6, 6, 6)]),
        passenger=df("passenger", [(i, f"F{i}", f"S{i}") for i in range(1, 7)]),
        flight=df("flight", [f[:7] for f in FLIGHTS]),
        departure=df("departure", dep),
        arrival=df("arrival", arr),
        price=df("price", [(i, 100, 300, 400) for i in range(1, 7)]),
        booking=df("booking", [(b[0], b[1], b[2], BOOKED.replace(hour=b[3]), b[4], b[5], b[6], b[7])
                               for b in bookings]),
        booking_requests=df("booking_requests", [
            (r[0], r[1], r[2], r[3], REQUESTED + dt.timedelta(minutes=r[0]),
             REQUESTED + dt.timedelta(minutes=r[0])) for r in requests]),
    )
