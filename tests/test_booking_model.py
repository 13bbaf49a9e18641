"""Batch booking and upgrading against plain Python models that handle one request,
or one flight, at a time, on small random worlds with odd rows: bad classes,
unknown flights, planes and passengers, missing fares, retried requests, tied
times, zero-seat cabins and a cabin wanted far beyond its seats."""

import datetime as dt
import math
import random

import pytest

from flightframe.operators import seating, upgrades
from flightframe.sources.schemas import TABLE_SCHEMAS
from flightframe.sources.tables import Tables

CLASSES = ("economy", "business", "first")
T0 = dt.datetime(2022, 9, 30, 8, 0)


def _world(seed: int) -> dict[str, list[tuple]]:
    """Made-up tables for the test."""
    rnd = random.Random(seed)
    planes = [(f"P{i}", "NA", rnd.randint(0, 8), rnd.randint(0, 4), rnd.randint(0, 3))
              for i in range(1, 5)] + [("P0", "NA", 0, 0, 0)]
    tails = [p[0] for p in planes] + [None, "PX"]
    flights = [(i, "NA", rnd.choice(tails), "YYZ", "YUL", T0, T0 + dt.timedelta(hours=1))
               for i in range(1, 9)]
    flights[0] = (1, "NA", "P1", "YYZ", "YUL", T0, T0 + dt.timedelta(hours=1))
    prices = [(i, 100 + i, 300 + i, 500 + i) for i in range(1, 9) if i != 7]
    passengers = [(i, f"F{i}", f"S{i}") for i in range(1, 6)]
    caps = {p[0]: dict(zip(("economy", "business", "first"), p[2:])) for p in planes}
    bookings, bid = [], 0
    for f in flights:
        if f[2] not in caps:
            continue
        for c in CLASSES:
            # Even flights may already be oversold in economy; odd ones have room.
            most = caps[f[2]][c] + 3 if c == "economy" and f[0] % 2 == 0 else caps[f[2]][c] // 2
            for k in range(rnd.randint(0, most)):
                bid += rnd.choice([1, 1, 2])
                seated = k < caps[f[2]][c]
                row, letter = (1 + k // 6, "ABCDEF"[k % 6]) if seated else (None, None)
                bookings.append((bid, rnd.randint(1, 5), f[0], T0 - dt.timedelta(days=1), 90, c,
                                 row, letter))
    odd_classes = (["economy"] * 6 + ["business"] * 2
                   + ["first", "Economy", None, "premium", " first"])
    requests = []
    for rid in range(1, 121):
        flight = 1 if rid % 3 == 0 else rnd.randint(1, 9)
        at = T0 + dt.timedelta(seconds=rnd.randrange(0, 3 * 3600, 20))
        requests.append((rid, rnd.randint(1, 6), flight, rnd.choice(odd_classes), at,
                         at + dt.timedelta(seconds=rnd.randint(0, 90))))
    requests += [requests[i] for i in rnd.sample(range(len(requests)), 8)]
    return {"plane": planes, "flight": flights, "price": prices, "passenger": passengers,
            "booking": bookings, "booking_requests": requests}


def _tables(spark, world) -> Tables:
    return Tables(**{name: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
                     for name, rows in world.items()})


def _start_row(seat_class, cap):
    first_rows = math.ceil(cap["first"] / 6)
    return {"first": 1, "business": 1 + first_rows,
            "economy": 1 + first_rows + math.ceil(cap["business"] / 6)}[seat_class]


def _book_one_at_a_time(world):
    caps = {p[0]: dict(zip(CLASSES, p[2:])) for p in world["plane"]}
    plane_of = {f[0]: f[2] for f in world["flight"] if f[2] in caps}
    fares = {p[0]: dict(zip(CLASSES, p[1:])) for p in world["price"]}
    known = {p[0] for p in world["passenger"]}
    count = {}
    for b in world["booking"]:
        count[(b[2], b[5])] = count.get((b[2], b[5]), 0) + 1
    last_id = max([b[0] for b in world["booking"]], default=0)
    requests = sorted({r[0]: r for r in world["booking_requests"]}.values(),
                      key=lambda r: (r[4], r[0]))
    out = []
    for rid, pid, fid, cls, at, _ in requests:
        row = [rid, None, None, pid, fid, None, None, cls, None, None]
        if cls not in CLASSES:
            row[1] = "bad_class"
        elif fid not in plane_of:
            row[1] = "unknown_flight"
        elif fid not in fares:
            row[1] = "no_fare"
        elif pid not in known:
            row[1] = "unknown_passenger"
        else:
            cap = caps[plane_of[fid]]
            k = count.get((fid, cls), 0)
            if k < cap[cls]:
                row[1] = "seated"
                row[8], row[9] = _start_row(cls, cap) + k // 6, "ABCDEF"[k % 6]
            elif cls == "economy" and k < cap[cls] + 10:
                row[1] = "overbooked"
            else:
                row[1] = "full"
            if row[1] != "full":
                count[(fid, cls)] = k + 1
                last_id += 1
                row[2], row[5], row[6] = last_id, at, fares[fid][cls]
        out.append(tuple(row))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_batch_equals_one_request_at_a_time(spark, seed):
    world = _world(seed)
    got = sorted(tuple(r) for r in seating.book_seats(_tables(spark, world)).collect())
    want = _book_one_at_a_time(world)
    assert {r[1] for r in want} >= {"seated", "overbooked", "full", "bad_class"}
    assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_splitting_requests_by_time_changes_nothing(spark, seed):
    world = _world(seed)
    t = _tables(spark, world)
    whole = sorted(tuple(r) for r in seating.book_seats(t).collect())
    cut = T0 + dt.timedelta(hours=1, minutes=30)
    early = t.booking_requests.filter(t.booking_requests.requested_at < cut)
    late = t.booking_requests.filter(t.booking_requests.requested_at >= cut)
    first = seating.book_seats(t.with_tables(booking_requests=early))
    after = t.with_tables(booking=seating.apply_bookings(t, first), booking_requests=late)
    second = seating.book_seats(after)
    assert sorted(tuple(r) for r in first.unionByName(second).collect()) == whole


def _upgrade_one_flight_at_a_time(world):
    """Upgrades for every flight with a plane and no departure (none here)."""
    caps = {p[0]: dict(zip(CLASSES, p[2:])) for p in world["plane"]}
    out = []
    for f in world["flight"]:
        books = [b for b in world["booking"] if b[2] == f[0]]
        queue = sorted((b for b in books if b[5] == "economy" and b[6] is None and b[7] is None),
                       key=lambda b: (b[3], b[0]))
        if not books or not queue or f[2] not in caps:
            continue
        cap = caps[f[2]]
        n = {c: sum(1 for b in books if b[5] == c) for c in CLASSES}
        if cap["economy"] - n["economy"] >= len(queue):
            continue
        free_b, free_f = max(0, cap["business"] - n["business"]), max(0, cap["first"] - n["first"])
        for p, b in enumerate(queue, start=1):
            if p <= free_b:
                cls, k = "business", n["business"] + p - 1
            elif p <= free_b + free_f:
                cls, k = "first", n["first"] + p - free_b - 1
            else:
                out.append((b[0], f[0], "removed", None, None, None))
                continue
            seat_row = _start_row(cls, cap) + k // 6
            out.append((b[0], f[0], "upgraded", cls, seat_row, "ABCDEF"[k % 6]))
    return sorted(out)


# Worlds with business and first upgrades and removals among them.
UPGRADE_SEEDS = [7, 8, 15, 20]


def test_upgrade_worlds_cover_every_outcome():
    outcomes = {(r[2], r[3]) for s in UPGRADE_SEEDS
                for r in _upgrade_one_flight_at_a_time(_world(s))}
    assert outcomes == {("upgraded", "business"), ("upgraded", "first"), ("removed", None)}


@pytest.mark.parametrize("seed", UPGRADE_SEEDS)
def test_upgrades_equal_one_flight_at_a_time(spark, seed):
    world = _world(seed)
    t = _tables(spark, world).with_tables(
        departure=spark.createDataFrame([], TABLE_SCHEMAS["departure"]))
    got = sorted(tuple(r) for r in upgrades.upgrade_overbooked(t).collect())
    assert got == _upgrade_one_flight_at_a_time(world)
