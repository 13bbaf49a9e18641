"""Plan shape: no Python in the hot path, no product of two tables, filters and
column pruning at the scan."""

import pytest

from flightframe.operators import (hops, insights, passengers, quality, refunds, routes, seating,
                                   upgrades, utilization)
from flightframe.sources.tables import load_tables

OPERATORS = {
    "passenger_airline_counts": passengers.passenger_airline_counts,
    "delay_refunds": refunds.delay_refunds,
    "city_pair_connections": routes.city_pair_connections,
    "flight_hops": hops.flight_hops,
    "plane_load_histogram": utilization.plane_load_histogram,
    "book_seats": seating.book_seats,
    "upgrade_overbooked": upgrades.upgrade_overbooked,
    "cabin_inventory": seating.cabin_inventory,
    "validate_air_travel_tables": quality.validate_air_travel_tables,
    "top_routes_by_bookings": insights.top_routes_by_bookings,
    "route_load_factors": utilization.route_load_factors,
}


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_no_python_evaluation(t, name):
    plan = _plan(OPERATORS[name](t))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", sorted(n for n in OPERATORS if n != "city_pair_connections"))
def test_no_cartesian_product(t, name):
    plan = _plan(OPERATORS[name](t))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_day_filter_reaches_the_scan(t):
    plan = routes.direct_routes(t)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters" in plan and "s_dep" in plan


def test_only_needed_columns_read(t):
    df = passengers.passenger_airline_counts(t)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<id:bigint,airline:string>" in plan


def _unpartitioned_windows(df) -> list[str]:
    """Window operators with no partition keys: one task would see all their rows."""
    return [line.strip() for line in _plan(df).splitlines()
            if "Window [" in line and line.count("], [") < 2]


WINDOWED = {
    "book_seats": seating.book_seats,
    "book_seats_as_written": seating.book_seats_as_written,
    "assign_booking_ids": seating.assign_booking_ids,
    "cabin_request_positions": seating.cabin_request_positions,
    "seat_plan": seating.seat_plan,
    "overbooking_queue": upgrades.overbooking_queue,
    "upgrade_overbooked": upgrades.upgrade_overbooked,
    "apply_upgrades": upgrades.apply_upgrades,
}


@pytest.mark.parametrize("name", sorted(WINDOWED))
def test_no_window_over_a_whole_table(t, name):
    assert not _unpartitioned_windows(WINDOWED[name](t))


def test_top_routes_ranks_only_the_top(t):
    # The one unpartitioned window ranks the k rows left after the top-k limit.
    plan = _plan(insights.top_routes_by_bookings(t))
    assert len(_unpartitioned_windows(insights.top_routes_by_bookings(t))) == 1
    assert "TakeOrderedAndProject" in plan or "Limit" in plan
