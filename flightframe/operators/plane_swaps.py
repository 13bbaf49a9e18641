"""Exchanging planes between flights so that fewer booked passengers are left without a seat."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.functions.columns import SEAT_CLASSES
from flightframe.sources.tables import Tables

PLAN_SCHEMA = "flight_id long, plane string, new_plane string, unseated long, group_unseated long"


def cheapest_assignment(cost: np.ndarray) -> np.ndarray:
    """The column for each row of a square matrix of whole numbers that together cost least.

    Rows are placed one after another.  Each takes the cheapest chain of moves that ends in a free
    column; prices of rows and columns keep the costs left over from earlier moves at 0 or more."""
    n = len(cost)
    owner = np.full(n + 1, -1)  # row that holds each column; the last column stands for the row to place
    row_price, column_price = np.zeros(n, np.int64), np.zeros(n + 1, np.int64)
    for row in range(n):
        owner[n], at = row, n
        open_, slack, came_from = np.ones(n, bool), np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
        visited = [n]
        while owner[at] >= 0:
            left = cost[owner[at]] - row_price[owner[at]] - column_price[:n]
            better = open_ & (left < slack)
            slack[better], came_from[better] = left[better], at
            free = np.flatnonzero(open_)
            at = free[np.argmin(slack[free])]
            step = slack[at]
            row_price[owner[visited]] += step
            column_price[visited] -= step
            slack[free] -= step
            open_[at] = False
            visited.append(at)
        while at != n:
            owner[at] = owner[came_from[at]]
            at = came_from[at]
    return np.argsort(owner[:n])


def _swap(flights: pd.DataFrame) -> pd.DataFrame:
    """The best exchange among the flights of one airport and day."""
    flights = flights.sort_values(["flight_id", "plane"], ignore_index=True)
    unseated = sum(np.maximum(flights[f"booked_{c}"].to_numpy()[:, None] - flights[f"capacity_{c}"].to_numpy(), 0)
                   for c in SEAT_CLASSES)
    planes = flights["plane"].to_numpy()
    # One passenger without a seat weighs more than changing the plane of every flight.
    new = cheapest_assignment(unseated * (len(flights) + 1) + (planes[:, None] != planes))
    left = unseated[np.arange(len(flights)), new]
    return pd.DataFrame({"flight_id": flights["flight_id"], "plane": planes, "new_plane": planes[new],
                         "unseated": left, "group_unseated": left.sum()})


def plane_swap_plan(t: Tables) -> DataFrame:
    """For every flight that has neither left nor landed, the plane it should get (``new_plane``) if flights
    leaving the same airport on the same day exchange theirs, and the bookings left ``unseated``.

    The plan leaves the fewest passengers of the group without a seat in their class and, among such
    plans, changes the fewest flights.  A group is solved in one task: what an airport's runways
    let leave in a day bounds it.  Flights without a known plane take no part."""
    gone = t.departure.select("flight_id").unionByName(t.arrival.select("flight_id")).distinct()
    booked = t.booking.groupBy("flight_id").agg(
        *(F.count_if(F.col("seat_class") == c).alias(f"booked_{c}") for c in SEAT_CLASSES))
    planes = t.plane.select(F.col("tail_number").alias("plane"),
                            *(F.col(f"capacity_{c}").cast("long") for c in SEAT_CLASSES))
    flights = (t.flight.select(F.col("id").alias("flight_id"), "plane", "outbound", F.to_date("s_dep").alias("day"))
               .join(gone, "flight_id", "left_anti").join(planes, "plane").join(booked, "flight_id", "left")
               .fillna(0, [f"{kind}_{c}" for kind in ("booked", "capacity") for c in SEAT_CLASSES]))
    return flights.groupBy("outbound", "day").applyInPandas(_swap, PLAN_SCHEMA)
