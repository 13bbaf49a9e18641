"""What goes on at the same time: planes parked at an airport, and flights that one passenger
has booked.

Intervals are not paired with each other.  Their beginnings and ends are sorted together and
counted in order, so the work grows with the number of intervals and not with the number that
overlap, and a busy airport or an account with very many bookings is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.functions.ranking import bucketed_running_sums
from flightframe.sources.tables import Tables


def ground_stays(t: Tables) -> DataFrame:
    """``airport``, ``since`` and ``until`` of every stay of a plane between two flights, by
    schedule: the next flight leaves the airport where the last one landed, and later.

    A plane flies a few flights a day, so its schedule is sorted in one task."""
    schedule = Window.partitionBy("plane").orderBy("s_dep", "id")
    flights = t.flight.where("plane is not null").select(
        F.col("inbound").alias("airport"), F.col("s_arv").alias("since"),
        F.lead("s_dep").over(schedule).alias("until"), F.lead("outbound").over(schedule).alias("next_from"))
    return flights.where("next_from = airport and until > since").drop("next_from")


def peak_planes_on_ground(t: Tables) -> DataFrame:
    """The most planes that stand at each airport at one time between two flights, and when that
    number is first reached, for planning parking stands.  A plane that leaves at the moment
    another lands makes room for it.  Airports without a stay have no row."""
    change = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("planes")),
                               F.struct(F.col("until").alias("at"), F.lit(-1).alias("planes"))))
    changes = (ground_stays(t).select("airport", change.alias("change"))
               .groupBy("airport", "change.at").agg(F.sum("change.planes").alias("planes")))
    standing = bucketed_running_sums(changes, ["airport"], ["at"], {"standing": "planes"})
    # The smallest pair has the most planes, then the earliest time.
    return (standing.groupBy("airport").agg(F.min(F.struct((-F.col("standing")).alias("n"), "at")).alias("peak"))
            .select("airport", (-F.col("peak.n")).alias("peak"), F.col("peak.at").alias("peak_from")))


def overlapping_bookings(t: Tables) -> DataFrame:
    """Flights that a passenger has booked although others of their flights are in the air at the
    same time, with the number of those, so that seats held in vain can be freed.

    A flight overlaps with those that leave before it lands, less those that have landed when it
    leaves, less itself.  Both numbers are running counts over the passenger's departures and
    landings.  Flights that do not land after they leave are keying errors and left out; of rows
    that share a flight id, the earliest counts."""
    times = (t.flight.where("s_arv > s_dep").groupBy(F.col("id").alias("flight_id"))
             .agg(F.min(F.struct("s_dep", "s_arv")).alias("times")))
    booked = t.booking.where("pass_id is not null").select("pass_id", "flight_id").distinct()
    # At equal times landings come first: those flights do not overlap.
    event = F.explode(F.array(
        F.struct(F.col("times.s_arv").alias("at"), F.lit(0).alias("leaves"), F.lit(1).alias("lands")),
        F.struct(F.col("times.s_dep").alias("at"), F.lit(1).alias("leaves"), F.lit(0).alias("lands"))))
    events = booked.join(times, "flight_id").select("pass_id", "flight_id", event.alias("event")).select(
        "pass_id", "flight_id", "event.*")
    counted = bucketed_running_sums(events, ["pass_id"], ["at", "leaves", "flight_id"],
                                    {"left": "leaves", "landed": "lands"})
    others = F.sum(F.when(F.col("lands") == 1, F.col("left")).otherwise(-F.col("landed"))) - 1
    return counted.groupBy("pass_id", "flight_id").agg(others.alias("overlaps")).where("overlaps > 0")
