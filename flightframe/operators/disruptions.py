"""What delays do to the flights after them: connections passengers miss, and delays an
aircraft carries from one flight to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.functions.columns import MICROS_PER_SECOND, micros_between, seconds_between
from flightframe.operators.flights import event_times
from flightframe.sources.tables import Tables


def _flown(t: Tables) -> DataFrame:
    """All flights with their actual times, NULL where the feeds have no event."""
    return (t.flight.withColumnRenamed("id", "flight_id")
            .join(event_times(t.departure, "departed_at"), "flight_id", "left")
            .join(event_times(t.arrival, "arrived_at"), "flight_id", "left"))


def missed_connections(t: Tables) -> DataFrame:
    """Passengers whose onward flight left before the flight that was to bring them landed.

    The onward flight is the first the passenger booked from the airport of arrival, 30
    minutes to 24 hours after the scheduled arrival.  Landings and departures are sorted
    together per passenger, airport and day, so each landing meets its next departure
    without pairing flights, and an account with very many bookings is split by airport
    and day."""
    booked = t.booking.select("pass_id", "flight_id").distinct().join(_flown(t), "flight_id")
    landings = (booked.where("arrived_at is not null")
                .select("pass_id", F.col("inbound").alias("airport"), "flight_id", "arrived_at",
                        F.expr("s_arv + interval 30 minutes").alias("at"),
                        F.expr("s_arv + interval 24 hours").alias("until"))
                .withColumn("day", F.explode(F.array_distinct(
                    F.array(F.to_date("at"), F.to_date("until"))))))
    departures = booked.select(
        "pass_id", F.col("outbound").alias("airport"), F.col("s_dep").alias("at"),
        F.to_date("s_dep").alias("day"), F.struct("s_dep", "flight_id", "departed_at").alias("next"))
    # Latest first, so the departures at or after a landing are those already seen.
    later = Window.partitionBy("pass_id", "airport", "day").orderBy(F.col("at").desc())
    onward = (landings.unionByName(departures, allowMissingColumns=True)
              .withColumn("next", F.min("next").over(later))
              .where("flight_id is not null and next.s_dep <= until")
              .groupBy("pass_id", "flight_id", "airport", "arrived_at").agg(F.min("next").alias("next")))
    return onward.where("next.departed_at < arrived_at").select(
        "pass_id", "flight_id", F.col("next.flight_id").alias("missed_flight_id"), "airport",
        seconds_between("next.departed_at", "arrived_at").alias("late_s"))


def aircraft_delay_chains(t: Tables) -> DataFrame:
    """Runs of flights that left late because their plane came in late, each with the flight
    where the run began, and how much of the delay the late plane explains.

    A plane flies a few flights a day, so its schedule is sorted in one task."""
    schedule = Window.partitionBy("plane").orderBy("s_dep", "flight_id")
    so_far = schedule.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plane_in = F.lag("arrived_at").over(schedule)
    flights = (_flown(t).where("plane is not null")
               .withColumn("plane_in", F.when(plane_in > F.lag("s_arv").over(schedule), plane_in))
               .withColumn("held", F.coalesce((F.col("plane_in") > F.col("s_dep"))
                                              & (F.col("departed_at") > F.col("s_dep")), F.lit(False)))
               .withColumn("root_flight_id", F.last(F.when(~F.col("held"), F.col("flight_id")),
                                                    ignorenulls=True).over(so_far)))
    carried = micros_between("s_dep", F.least("departed_at", "plane_in"))
    return (flights.where("held").groupBy("root_flight_id", "plane")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum(carried).alias("carried"))
            .select("root_flight_id", "plane", "flights",
                    F.expr(f"carried div {MICROS_PER_SECOND}").alias("delay_s")))
