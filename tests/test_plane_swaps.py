"""Plane swaps against trying every exchange, on small made-up groups of flights."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from flightframe.operators.plane_swaps import cheapest_assignment, plane_swap_plan
from flightframe.sources.schemas import TABLE_SCHEMAS
from flightframe.sources.tables import Tables

T0 = dt.datetime(2022, 10, 1, 6)


@pytest.mark.parametrize("seed", range(20))
def test_assignment_costs_least(seed):
    rnd = np.random.default_rng(seed)
    n = seed % 6 + 1
    cost = rnd.integers(0, 8, (n, n))
    best = min(sum(cost[i, j] for i, j in enumerate(p)) for p in itertools.permutations(range(n)))
    found = cheapest_assignment(cost)
    assert sorted(found) == [*range(n)] and cost[np.arange(n), found].sum() == best


def test_swaps_equal_the_best_of_all_exchanges(spark):
    rnd = random.Random(5)
    planes = {f"P{k}": [rnd.randint(0, 4) for _ in range(3)] for k in range(7)}
    flights = [(i, "NA", rnd.choice([*planes, None, "PX"]), rnd.choice(["YYZ", "YUL"]), "YVR",
                T0 + dt.timedelta(hours=rnd.randint(0, 72)), T0 + dt.timedelta(days=4)) for i in range(1, 41)]
    classes = ["economy", "business", "first"]
    bookings = [(k, k, rnd.randint(1, 42), T0, 9, rnd.choice(classes), None, None) for k in range(250)]
    left, landed = [(1, T0, T0), (2, T0, T0)], [(3, T0, T0), (3, T0, T0)]
    t = Tables(**{n: spark.createDataFrame(rows, TABLE_SCHEMAS[n]) for n, rows in dict(
        plane=[(p, "NA", *c) for p, c in planes.items()], flight=flights, booking=bookings,
        departure=left, arrival=landed).items()})
    plan = {r.flight_id: r for r in plane_swap_plan(t).collect()}

    groups = defaultdict(list)
    for f in flights:
        if f[0] > 3 and f[2] in planes:
            groups[f[3], f[5].date()].append(f)
    assert set(plan) == {f[0] for g in groups.values() for f in g}
    assert max(map(len, groups.values())) >= 4

    def unseated(flight, plane):
        return sum(max(0, sum(b[2] == flight[0] and b[5] == c for b in bookings) - size)
                   for c, size in zip(classes, planes[plane]))

    for group in groups.values():
        table = {(f[0], p): unseated(f, p) for f in group for p in planes}
        best = min((sum(table[f[0], p] for f, p in zip(group, new)), sum(f[2] != p for f, p in zip(group, new)))
                   for new in set(itertools.permutations([f[2] for f in group])))
        rows = [plan[f[0]] for f in group]
        assert sorted(r.new_plane for r in rows) == sorted(r.plane for r in rows)
        assert all(r.unseated == table[r.flight_id, r.new_plane] for r in rows)
        assert {r.group_unseated for r in rows} == {best[0]} == {sum(r.unseated for r in rows)}
        assert sum(r.plane != r.new_plane for r in rows) == best[1]
