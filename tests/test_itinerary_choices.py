"""Itineraries worth offering and airports that others depend on, against plain Python searches
over small made-up schedules."""

import datetime as dt
import random

import pytest

from flightframe.operators import itineraries
from flightframe.sources.schemas import TABLE_SCHEMAS
from flightframe.sources.tables import Tables
from tests.test_itinerary_search import AIRPORTS, _pairs_brute, _schedule

DAY = dt.date(2021, 4, 30)


def _tables(spark, **rows):
    return Tables(**{n: spark.createDataFrame(r, TABLE_SCHEMAS[n]) for n, r in rows.items()})


def _offers(flights, fares):
    """Follow every itinerary, keeping the best (fare, flights) of each landing."""
    flights = [f for f in flights if f[6] > f[5] and fares.get(f[0], -1) >= 0]
    best, todo = {}, [(f, fares[f[0]], 1) for f in flights if f[3] == "YYZ" and f[5].date() == DAY]
    while todo:
        f, fare, n = todo.pop()
        if (fare, n) < best.get((f[4], f[6]), (10**9, 0)):
            best[f[4], f[6]] = fare, n
            todo += [(g, fare + fares[g[0]], n + 1) for g in flights
                     if g[3] == f[4] and f[6] <= g[5] <= f[6] + dt.timedelta(hours=24)]
    return sorted((a, at, fare, n) for (a, at), (fare, n) in best.items()
                  if not any(b == a and other < at and paid <= fare for (b, other), (paid, _) in best.items()))


@pytest.mark.parametrize("seed, dearest", [(1, 300), (2, 300), (3, 3)])
def test_offers_equal_a_search_of_every_itinerary(spark, seed, dearest):
    rnd = random.Random(seed)
    flights = _schedule(seed, 150)
    # Free flights, ties, a flight without a fare and one with a fare that is no fare.
    fares = {f[0]: rnd.choice([0, rnd.randint(1, dearest), rnd.randint(1, dearest)]) for f in flights[2:]}
    fares[flights[0][0]] = -1
    got = itineraries.cheapest_fastest_itineraries(_tables(
        spark, flight=flights, price=[(i, fare, 0, 0) for i, fare in fares.items()])).collect()
    want = _offers(flights, fares)
    assert len(want) > len({a for a, *_ in want})
    assert sorted(map(tuple, got)) == want


def test_no_offers_from_an_airport_without_flights(spark):
    t = _tables(spark, flight=_schedule(1), price=[(1, 10, 0, 0)])
    assert itineraries.cheapest_fastest_itineraries(t, origin="XXX").collect() == []


@pytest.mark.parametrize("seed, size", [(1, 80), (2, 40), (4, 30)])
def test_closures_equal_removing_each_airport(spark, seed, size):
    flights = _schedule(seed, size)
    pairs = {(o, d) for o, d, _, _ in _pairs_brute(flights)}
    want = []
    for a in [*AIRPORTS[:-1], "XXX"]:  # the last code has no row, and XXX no flight
        own = {p for p in pairs if a in p}
        left = {(o, d) for o, d, _, _ in _pairs_brute([f for f in flights if a not in f[3:5]])}
        want.append((a, len(own), len(pairs - own - left)))
    t = _tables(spark, flight=flights, airport=[(a, a, "Canada") for a, _, _ in want])
    assert sum(cut for *_, cut in want) > 0
    assert sorted(map(tuple, itineraries.airport_closure_impact(t).collect())) == sorted(want)


def test_unbeaten_legs_leave_later_or_land_sooner(spark):
    from flightframe.operators.itineraries import _unbeaten
    legs = spark.sql("""
        select 'A' outbound, 'B' inbound, true is_source, ends, timestamp_ntz'2021-04-30 00:00:00' + make_dt_interval(0, dep) s_dep,
               timestamp_ntz'2021-04-30 00:00:00' + make_dt_interval(0, arv) s_arv
        from values (false, 6, 9), (false, 7, 9), (false, 7, 10), (false, 8, 12), (true, 6, 9) as legs(ends, dep, arv)""")
    kept = sorted((r.ends, r.s_dep.hour, r.s_arv.hour) for r in _unbeaten(legs).collect())
    assert kept == [(False, 7, 9), (False, 8, 12), (True, 6, 9)]
