"""Rebooking, the daily cycle and the forecast of bookings, against plain Python models."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from flightframe.operators import forecasts, rebooking, seating, upgrades
from flightframe.plans import batch
from flightframe.sources.schemas import TABLE_SCHEMAS
from flightframe.sources.store import publish, read_published
from flightframe.sources.tables import Tables, load_tables

T0 = dt.datetime(2022, 10, 1, 6)


def _world(spark, seed):
    """Made-up flights on two routes: small planes, tied times, oversold, full, departed and planeless flights."""
    rnd = random.Random(seed)
    planes = [(f"P{k}", "NA", rnd.randint(0, 3), 0, rnd.randint(0, 1)) for k in range(6)]
    flights = [(i, "NA", rnd.choice([*(p[0] for p in planes), None, "PX"]), "YYZ", rnd.choice(["YUL", "YVR"]),
                T0 + dt.timedelta(hours=rnd.randint(0, 12)), T0 + dt.timedelta(hours=20)) for i in range(1, 31)]
    size = {p[0]: p[2] for p in planes}
    bookings = []
    for f in flights:
        seats = size.get(f[2], 0)
        for k in range(rnd.choice([0, seats, seats + 4])):
            seat = (k // 6 + 1, "ABCDEF"[k % 6]) if k < seats else (None, None)
            at = T0 - dt.timedelta(days=2, minutes=rnd.randint(0, 40))
            bookings.append((len(bookings) + 1, rnd.randint(1, 5), f[0], at, 90, "economy", *seat))
    events = [[(f[0], T0, T0) for f in rnd.sample(flights, 2)] for _ in range(2)]
    world = dict(plane=planes, flight=flights, booking=bookings, departure=events[0], arrival=events[1])
    return world, Tables(**{n: spark.createDataFrame(rows, TABLE_SCHEMAS[n]) for n, rows in world.items()})


def _one_at_a_time(world, decisions):
    size = {p[0]: p[2] for p in world["plane"]}
    moved = {d["booking_id"] for d in decisions}
    free = {f[0]: size[f[2]] - sum(b[2] == f[0] and b[0] not in moved for b in world["booking"])
            for f in world["flight"] if f[2] in size}
    gone = {e[0] for e in world["departure"] + world["arrival"]}
    flight = {f[0]: f for f in world["flight"]}
    removed = {d["booking_id"] for d in decisions if d["action"] == "removed"}
    out = []
    for b in sorted((b for b in world["booking"] if b[0] in removed), key=lambda b: (b[3], b[0])):
        own = flight[b[2]]
        if own[2] not in size:
            continue
        found = [f for f in world["flight"] if f[3:5] == own[3:5] and f[5] > own[5] and f[0] not in gone
                 and free.get(f[0], 0) > 0]
        new = min(found, key=lambda f: (f[5], f[0]))[0] if found else None
        if new:
            free[new] -= 1
        out.append((b[0], b[1], b[2], new))
    return sorted(out)


@pytest.mark.parametrize("seed", range(4))
def test_rebooking_equals_one_passenger_at_a_time(spark, seed):
    world, t = _world(spark, seed)
    want = _one_at_a_time(world, upgrades.upgrade_overbooked(t).collect())
    assert {new is None for *_, new in want} == {True, False}
    assert sorted(tuple(r) for r in rebooking.rebook_removed_passengers(t).collect()) == want


def test_daily_cycle_goes_on_after_a_stop(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    root, other = (tempfile.mkdtemp(prefix="daily-") for _ in range(2))
    rows = sorted(batch.daily_booking_cycle(t, root, "r").collect())
    days = [r["day"] for r in rows]
    assert days == [days[0] + dt.timedelta(n) for n in range(len(days))]
    assert sum(r["requests"] for r in rows) == t.booking_requests.select("request_id").distinct().count()
    before = t.booking.count()
    for r in rows:
        assert r["bookings"] == before + r["accepted"] - r["removed"]
        before = r["bookings"]
    # The first day by hand, as if the run had been stopped in the middle of it.
    today = t.with_tables(booking_requests=t.booking_requests.where(F.to_date("received_at") == F.lit(days[0])))
    publish(seating.book_seats(today), other, "daily_booking_decisions", f"r-{days[0]}")
    assert sorted(batch.daily_booking_cycle(t, other, "r").collect()) == rows
    evening = [sorted(read_published(spark, r, "daily_booking", f"r-{days[-1]}").fillna(0).fillna("").collect())
               for r in (root, other)]
    assert evening[0] == evening[1]


def test_daily_cycle_upgrades_from_the_bookings_of_the_next_days_flights_only(spark, data_dir, monkeypatch):
    t, decide, others = load_tables(spark, f"{data_dir}/sf0.001"), upgrades.upgrade_overbooked, []

    def watched(tables, flights):
        others.append(tables.booking.join(flights, "flight_id", "left_anti").count())
        return decide(tables, flights)

    monkeypatch.setattr(upgrades, "upgrade_overbooked", watched)
    one = t.with_tables(booking_requests=t.booking_requests.limit(1))
    batch.daily_booking_cycle(one, tempfile.mkdtemp(prefix="daily-"), "r")
    assert others == [0]


def test_daily_cycle_without_requests(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    none = t.with_tables(booking_requests=t.booking_requests.limit(0))
    assert batch.daily_booking_cycle(none, tempfile.mkdtemp(prefix="daily-"), "r").count() == 0


def test_forecasts_are_near_and_ignore_late_bookings(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    found = {r["flight_id"]: r["forecast"] for r in forecasts.final_bookings_forecast(t).collect()}
    departed = {r["flight_id"] for r in t.departure.collect()}
    final = {r["flight_id"]: r["count"] for r in t.booking.groupBy("flight_id").count().collect()}
    held_out = [f for f in found if f in departed]
    assert held_out and all(f % forecasts.HELD_OUT == 0 for f in held_out) and min(found.values()) >= 0
    error = sum(abs(found[f] - final.get(f, 0)) for f in held_out)
    assert error <= 0.1 * sum(final.get(f, 0) for f in held_out)

    flight = t.flight.select(F.col("id").alias("flight_id"), "s_dep")
    known = t.booking.join(flight, "flight_id").where(
        (F.col("flight_id") % 5 != 0) | (F.col("datetime") <= F.col("s_dep") - F.expr("interval 14 days")))
    fewer = t.with_tables(booking=known.select(*t.booking.columns))
    again = {r["flight_id"]: r["forecast"] for r in forecasts.final_bookings_forecast(fewer).collect()}
    assert again == pytest.approx(found)
