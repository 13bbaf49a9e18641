"""Data checks on small tables of their own."""

from flightframe.operators import quality
from flightframe.sources.tables import Tables


def test_seats_are_compared_in_more_tasks_when_there_are_more_bookings(spark, monkeypatch):
    monkeypatch.setattr(quality, "SEATS_PER_TASK", 10)
    seats = [(i % 20, i // 20, "A") for i in range(100)] + [(3, 1, "A"), (3, None, "A"), (3, None, "A"), (4, 1, None)]
    booking = spark.createDataFrame(seats, "flight_id long, row int, letter string")
    found = quality.duplicate_seat_check(Tables(booking=booking))
    assert [tuple(r) for r in found.collect()] == [(3, 1, "A", 2)]
    assert found.rdd.getNumPartitions() == 11
