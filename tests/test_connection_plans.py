"""Searches over the schedule never pair landings with flights: their work would grow with the
square of the flights at an airport.  Waiting times between two flights are only
computed where pairs are compared, so they show in a plan."""

import re

import pytest

from flightframe.operators import hops, routes
from flightframe.sources.tables import load_tables


@pytest.fixture
def tables(spark, data_dir, monkeypatch):
    """The smallest tables; nothing is saved on the way, so plans show every step."""
    for module in (hops, routes):
        monkeypatch.setattr(module, "checkpointed", lambda df: df)
    return load_tables(spark, f"{data_dir}/sf0.001", ["flight", "airport"])


def _pairs_flights(df) -> bool:
    return "timestampdiff" in df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_path_counts_pair_no_flights(tables):
    assert not _pairs_flights(hops.hop_path_counts(tables, n=3))


def test_two_stop_routes_pair_no_flights(tables):
    assert not _pairs_flights(routes.two_stop_routes(tables))


def test_corrected_city_pairs_pair_no_flights(tables):
    assert not _pairs_flights(routes.city_pair_connections_corrected(tables))


def test_city_pairs_pair_no_flights(tables):
    assert not _pairs_flights(routes.city_pair_connections(tables))


def test_one_stop_routes_pair_no_flights(tables):
    assert not _pairs_flights(routes.one_stop_routes(tables))


def _repeats_flights_by_airport(df) -> bool:
    """Whether flights meet the origins in a join by airport alone, which puts all of a hub's into one task."""
    joins = re.findall(r"Join Inner.*at#\d+ = at#\d+.*", df._jdf.queryExecution().optimizedPlan().toString())
    assert joins
    return any("dep#" not in join and "strategy=broadcast" not in join for join in joins)


def test_corrected_city_pairs_spread_a_hubs_flights(tables):
    assert not _repeats_flights_by_airport(routes.city_pair_connections_corrected(tables))


def test_city_pairs_spread_a_hubs_flights(tables):
    assert not _repeats_flights_by_airport(routes.city_pair_connections(tables))


def test_one_stop_routes_spread_a_hubs_flights(tables):
    assert not _repeats_flights_by_airport(routes.one_stop_routes(tables))
