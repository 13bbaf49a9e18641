"""Golden results on the hand-made fixture, one test per rule and per switch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightframe.operators import (hops, passengers, refunds, risk, routes, seating, upgrades,
                                   utilization)
from tests import fixture


@pytest.fixture(scope="module")
def t(spark):
    return fixture.build(spark)


def _nine(h, m=0):
    return dt.datetime(2021, 4, 30, h, m)


def test_passenger_airline_counts(t):
    got = {r.pass_id: r.airlines for r in passengers.passenger_airline_counts(t).collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 1, 5: 0, 6: 0}


def test_delay_refunds(t):
    got = {(r.airline, r.year, r.seat_class): r.refund for r in refunds.delay_refunds(t).collect()}
    assert got == {("NA", "2021", "economy"): 35.0, ("NA", "2021", "business"): 105.0,
                   ("NA", "2021", "first"): 140.0, ("NA", "2022", "economy"): 60.0,
                   ("SB", "2021", "economy"): 200.0}


def _pairs(df):
    return {(r.outbound, r.inbound): (r.direct, r.one_con, r.two_con, r.earliest)
            for r in df.collect()}


def test_city_pair_connections_default_and_corrected(t):
    default = _pairs(routes.city_pair_connections(t))
    assert len(default) == 8
    assert default[("Toronto", "Boston")] == (2, 2, 0, _nine(9))
    assert default[("Montreal", "Boston")] == (2, 0, 1, _nine(9))
    assert default[("Boston", "Montreal")] == (1, 0, 0, _nine(11))
    assert sum(1 for v in default.values() if v == (0, 0, 0, None)) == 5
    corrected = _pairs(routes.city_pair_connections_corrected(t))
    assert corrected[("Toronto", "Boston")] == (1, 2, 0, _nine(9))
    assert corrected[("Montreal", "Boston")] == (2, 0, 1, _nine(9))


def test_city_pair_switches_alone(t):
    exact_off = _pairs(routes.city_pair_connections(t, exact_layover_from_first=False))
    assert exact_off[("Toronto", "Boston")][1] == 4
    pairs_off = _pairs(routes.city_pair_connections(t, per_airport_pair=False))
    assert pairs_off[("Toronto", "Boston")][1] == 1


def test_plane_load_histogram(t):
    def hist(df):
        return {(r.airline, r.tail_number): (r.very_low, r.low, r.fair, r.normal, r.high)
                for r in df.collect()}
    assert hist(utilization.plane_load_histogram(t)) == {
        ("NA", "P0001"): (0, 2, 1, 0, 1), ("SB", "P0002"): (2, 1, 0, 0, 0)}
    assert hist(utilization.plane_load_histogram_corrected(t)) == {
        ("NA", "P0001"): (0, 2, 1, 0, 0), ("SB", "P0002"): (2, 1, 0, 0, 0),
        ("SB", "P0003"): (0, 0, 0, 0, 0)}


def test_plane_load_histogram_options(t):
    def rows(**options):
        return {tuple(r) for r in utilization.plane_load_histogram(t, **options).collect()}
    halves = (("half_empty", 0), ("half_full", 50))
    assert rows(bands=halves) == {("NA", "P0001", 3, 1), ("SB", "P0002", 3, 0)}
    # Each correction alone: seats of all cabins, only flights that left, planes without flights.
    assert rows(all_cabins=True) == {("NA", "P0001", 0, 2, 1, 0, 1), ("SB", "P0002", 2, 1, 0, 0, 0)}
    assert rows(departed_only=True) == {("NA", "P0001", 0, 2, 1, 0, 0), ("SB", "P0002", 2, 1, 0, 0, 0)}
    assert ("SB", "P0003", 0, 0, 0, 0, 0) in rows(idle_planes=True)


def test_refund_exposure_of_the_one_flight_to_come(spark, t):
    """Flight 6 crosses the border and has five bookings of 100: 0.2 * 0.35 * 500."""
    scores = spark.createDataFrame([(n, 0.2) for n in range(1, 8)], "flight_id long, risk double")
    row, = risk.refund_exposure_forecast(t, scores).collect()
    assert (row.airline, row.name, row.flights, row.booked_revenue) == ("NA", "North Air", 1, 500.0)
    assert abs(row.mean_risk - 0.2) < 1e-9 and abs(row.expected_refund - 35.0) < 1e-9


def test_flight_capacity_switch(t):
    def cap(corrected):
        df = utilization.flight_capacity(t, corrected).filter(F.col("flight_id") == 1)
        return df.first().capacity
    assert cap(False) == 5 and cap(True) == 4


def test_flight_hops(t):
    got = sorted((r.destination, r.num_flights) for r in hops.flight_hops(t).collect())
    assert got == sorted([("YUL", 1), ("BOS", 1), ("BOS", 2), ("BOS", 2), ("YYZ", 2),
                          ("YUL", 3), ("YYZ", 3)])


def test_flight_hops_keeps_level_one_below_one(t):
    got = sorted((r.destination, r.num_flights) for r in hops.flight_hops(t, n=0).collect())
    assert got == [("BOS", 1), ("YUL", 1)]


def test_book_seats(t):
    got = {r.request_id: r for r in seating.book_seats(t).collect()}
    assert got[1].status == "unknown_passenger"
    assert (got[2].status, got[2].booking_id, got[2].price, got[2].row, got[2].letter) == \
        ("seated", 13, 400, 1, "A")
    assert got[3].status == "full"
    assert (got[4].status, got[4].booking_id, got[4].price, got[4].row, got[4].letter) == \
        ("seated", 14, 100, 3, "B")
    assert got[5].status == "unknown_flight" and got[6].status == "no_fare"
    assert [(got[i].status, got[i].booking_id) for i in range(7, 14)] == \
        [("overbooked", 14 + i - 6) for i in range(7, 14)]
    assert got[14].status == "full" and got[14].booking_id is None


def test_book_seats_as_written(t):
    got = {r.request_id: r for r in seating.book_seats_as_written(t).collect()}
    assert (got[2].row, got[2].letter) == (2, "A")


def test_upgrade_overbooked(t):
    got = {r.booking_id: (r.action, r.seat_class, r.row, r.letter)
           for r in upgrades.upgrade_overbooked(t).collect()}
    assert got == {11: ("upgraded", "business", 2, "A"), 12: ("upgraded", "first", 1, "A"),
                   10: ("removed", None, None, None)}
    counts = {r.flight_id: r.result for r in upgrades.upgrade_counts(t).collect()}
    assert counts == {1: -1, 2: -1, 3: -1, 4: -1, 5: -1, 6: 2, 7: -1}


def test_second_upgrade_changes_nothing(t):
    after = t.with_tables(booking=upgrades.apply_upgrades(t))
    assert upgrades.upgrade_overbooked(after).count() == 0
    assert {r.result for r in upgrades.upgrade_counts(after).collect()} == {-1}


def test_room_in_economy_skips_flight(spark):
    # Flight 6 keeps one seatless economy booking and no other: 2 seats - 1 booking >= 1 waiting.
    bookings = [b for b in fixture.BOOKINGS if b[0] not in (8, 9, 11, 12)]
    t = fixture.build(spark, bookings=bookings)
    verdicts = {r.flight_id: r.verdict for r in upgrades.upgrade_eligibility(t).collect()}
    assert verdicts[6] == "room_in_economy"
    assert {r.flight_id: r.result for r in upgrades.upgrade_counts(t).collect()}[6] == 0


def test_empty_booking_table_starts_ids_at_one(spark):
    t = fixture.build(spark, bookings=[])
    got = {r.request_id: r.booking_id for r in seating.assign_booking_ids(t).collect()}
    assert sorted(got.values()) == list(range(1, len(got) + 1))


def test_invalid_class_is_refused_first(spark):
    # Made-up requests: bad classes on an unknown flight still report bad_class.
    reqs = [(1, 1, 99, "Economy"), (2, 1, 1, " first"), (3, 1, 1, "premium")]
    t = fixture.build(spark, requests=reqs)
    got = {r.request_id: r.status for r in seating.book_seats(t).collect()}
    assert got == {1: "bad_class", 2: "bad_class", 3: "bad_class"}


def test_null_name_gives_null(spark):
    t = fixture.build(spark)
    p = spark.createDataFrame([(1, None, "S1"), (2, "F2", "S2")], t.passenger.schema)
    got = {r.pass_id: r.name for r in
           passengers.passenger_airline_counts(t.with_tables(passenger=p)).collect()}
    assert got == {1: None, 2: "F2 S2"}


def test_zero_capacity_has_no_band(spark):
    t = fixture.build(spark)
    plane = spark.createDataFrame([("P0001", "NA", 0, 1, 0), ("P0002", "SB", 4, 2, 2)],
                                  t.plane.schema)
    bands = {r.flight_id: r.band for r in
             utilization.flight_load_bands(t.with_tables(plane=plane)).collect()}
    assert bands[1] is None and bands[2] is not None


def test_same_city_name_in_both_countries(spark):
    t = fixture.build(spark)
    ap = spark.createDataFrame([("YYZ", "Toronto", "Canada"), ("BOS", "Toronto", "USA")],
                               t.airport.schema)
    rows = routes.city_pair_connections(t.with_tables(airport=ap)).collect()
    # The two directions stay apart: Canada to USA has flight 4, the reverse nothing.
    assert sorted((r.outbound, r.inbound, r.direct) for r in rows) == \
        [("Toronto", "Toronto", 0), ("Toronto", "Toronto", 1)]
    # When both directions are unserved their rows are equal and appear once.
    quiet = t.with_tables(airport=ap, flight=t.flight.filter(F.col("id") == 7))
    assert routes.city_pair_connections(quiet).count() == 1
