"""Unbounded itinerary searches against a plain breadth-first search in Python, on
small random schedules with connections across midnight and keying errors
(flights that land before they leave)."""

import datetime as dt
import random

import pytest

from flightframe.operators import hops
from flightframe.sources.schemas import TABLE_SCHEMAS
from flightframe.sources.tables import Tables

DAY = dt.date(2021, 4, 30)
AIRPORTS = ["YYZ", "YUL", "BOS", "SEA", "JFK", "LAX", "ORD", "YVR", "MIA", "DEN"]

# A keying error lets the second flight of an itinerary leave the day before:
# 901 is keyed to land before it leaves, and 902 connects to it.
KEYED_BACKWARDS = [
    (901, "NA", None, "YYZ", "YUL",
     dt.datetime(2021, 4, 30, 23, 0), dt.datetime(2021, 4, 29, 22, 0)),
    (902, "NA", None, "YUL", "MIA",
     dt.datetime(2021, 4, 29, 23, 0), dt.datetime(2021, 4, 30, 1, 0)),
]


def _schedule(seed: int, n: int = 80) -> list[tuple]:
    """Made-up flights over three days around DAY, plus the keyed-backwards pair."""
    rnd = random.Random(seed)
    start = dt.datetime(2021, 4, 29)
    rows = []
    for i in range(1, n + 1):
        a, b = rnd.sample(AIRPORTS, 2)
        dep = start + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60, 15))
        dur = dt.timedelta(minutes=rnd.choice([30, 45, 60, 90, 150, 300]))
        arv = dep - dur if rnd.random() < 0.05 else dep + dur
        rows.append((i, "NA", None, a, b, dep, arv))
    return rows + KEYED_BACKWARDS


def _tables(spark, rows) -> Tables:
    return Tables(flight=spark.createDataFrame(rows, TABLE_SCHEMAS["flight"]))


def _bfs(first, follows):
    """Fewest flights to each reachable flight from the ``first`` flights."""
    level = {f: 1 for f in first}
    frontier = list(first)
    while frontier:
        nxt = []
        for f in frontier:
            for g in follows(f):
                if g not in level:
                    level[g] = level[f] + 1
                    nxt.append(g)
        frontier = nxt
    return level


def _pairs_brute(rows, gap=dt.timedelta(minutes=30)):
    best = {}
    for src in rows:
        if src[5].date() != DAY:
            continue
        levels = _bfs([src], lambda f: [g for g in rows
                                         if g[3] == f[4] and g[5] >= f[6] + gap])
        for f, k in levels.items():
            if f[6].date() == DAY and src[3] != f[4]:
                key = (src[3], f[4])
                k0, t0 = best.get(key, (k, f[6]))
                best[key] = (min(k0, k), min(t0, f[6]))
    return sorted((o, d, k, t) for (o, d), (k, t) in best.items())


def _hub_brute(rows, origin="YYZ", window=dt.timedelta(hours=24)):
    first = [f for f in rows if f[3] == origin and f[5].date() == DAY]
    levels = _bfs(first, lambda f: [g for g in rows
                                    if g[3] == f[4] and f[6] <= g[5] <= f[6] + window])
    best = {}
    for f, k in levels.items():
        k0, t0 = best.get(f[4], (k, f[6]))
        best[f[4]] = (min(k0, k), min(t0, f[6]))
    return sorted((a, t, k) for a, (k, t) in best.items())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_airport_pairs_match_search(spark, seed):
    rows = _schedule(seed)
    got = sorted(tuple(r) for r in hops.airport_pair_min_flights(_tables(spark, rows)).collect())
    want = _pairs_brute(rows)
    assert ("YYZ", "MIA") in {(o, d) for o, d, _, _ in want}
    assert max(k for _, _, k, _ in want) >= 3
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_earliest_arrivals_match_search(spark, seed):
    rows = _schedule(seed)
    got = sorted(tuple(r) for r in hops.earliest_arrivals_from_hub(_tables(spark, rows)).collect())
    assert got == _hub_brute(rows)


def test_hub_search_ends_with_its_answer(spark, monkeypatch):
    """Flights that go on for a month after every airport has been reached are not followed."""
    rows = _schedule(4)
    start = dt.datetime(2021, 5, 3)
    for n in range(60):
        a, b = ("YYZ", "YUL") if n % 2 else ("YUL", "YYZ")
        dep = start + dt.timedelta(hours=12 * n)
        rows.append((2000 + n, "NA", None, a, b, dep, dep + dt.timedelta(hours=1)))
    saves = []
    save = hops.checkpointed
    monkeypatch.setattr(hops, "checkpointed", lambda df: saves.append(1) or save(df))
    got = sorted(tuple(r) for r in hops.earliest_arrivals_from_hub(_tables(spark, rows)).collect())
    assert got == _hub_brute(rows)
    assert len(saves) < 20
