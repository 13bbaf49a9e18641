"""Choices between itineraries: which are worth offering, and which airports they depend on.

Itineraries are never listed.  What can follow a landing depends only on where and when it is, so
the searches keep one row per landing or pair of airports and improve it round by round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.functions.columns import micros_between, minutes
from flightframe.operators.hops import (DEFAULT_DAY, DEFAULT_MAX_LAYOVER_H, DEFAULT_ORIGIN, _connect, _day,
                                        _departures_by_day, flights_within_day)
from flightframe.session import checkpointed
from flightframe.sources.tables import Tables


def _airports_in_reach(flights: DataFrame, origin: str) -> int:
    """How many airports the routes lead to from ``origin``, whatever the times."""
    routes = checkpointed(flights.select("outbound", "inbound").distinct())
    seen, before = routes.where(F.col("outbound") == origin).select(F.col("inbound").alias("outbound")), -1
    while True:
        seen = checkpointed(seen.distinct())
        now = seen.count()
        if now == before:
            return now
        before = now
        seen = seen.unionByName(routes.join(seen, "outbound").select(F.col("inbound").alias("outbound")))


def _enough(offers: DataFrame, airports: int, last_day) -> DataFrame:
    """``day`` and ``enough``: the fare for which, before that day, every airport has been reached.
    Who lands on that day and has paid as much can reach no airport both sooner and cheaper."""
    days = Window.partitionBy("at").orderBy("day")
    lowest = (offers.groupBy("at", F.to_date("t").alias("day")).agg(F.min("fare").alias("fare"))
              .select("at", "day", F.min("fare").over(days).alias("fare"),
                      F.coalesce(F.lead("day").over(days), F.lit(last_day)).alias("until")))
    return (lowest.where("day < until").select("fare", F.explode(F.expr("sequence(day + 1, until)")).alias("day"))
            .groupBy("day").agg(F.count("*").alias("n"), F.max("fare").alias("enough"))
            .where(F.col("n") == airports).drop("n"))


def cheapest_fastest_itineraries(t: Tables, origin: str = DEFAULT_ORIGIN, day=DEFAULT_DAY,
                                 max_layover_h: float = DEFAULT_MAX_LAYOVER_H) -> DataFrame:
    """The itineraries from ``origin``, starting on ``day``, that no other to the same airport beats on
    arrival and economy fare: ``airport``, ``arrival``, ``fare`` and the fewest ``flights`` for them.

    Connections take 0 to ``max_layover_h`` hours, and there may be any number.  Flights without a
    fare, or that do not land after they leave, are left out; of several fares the lowest counts.
    A landing is followed further only while it may still lead to an offer, so the search ends
    once every airport has been reached for less than the landings that are left have cost."""
    fares = t.price.where("economy >= 0").groupBy(F.col("flight_id").alias("id")).agg(
        F.min("economy").cast("long").alias("price"))
    flights = checkpointed(_departures_by_day(t).where("s_arv > s_dep and inbound is not null")
                           .where(F.col("dep_day") >= F.lit(_day(day))).join(fares, "id"))
    airports = _airports_in_reach(flights, origin)

    def landings(legs: DataFrame, at: str = "at", time: str = "t") -> DataFrame:
        return (legs.groupBy(F.col(at).alias("at"), F.col(time).alias("t"))
                .agg(F.min(F.struct("fare", "flights")).alias("best")).select("at", "t", "best.*"))

    first = flights.where((F.col("outbound") == origin) & (F.col("dep_day") == F.lit(_day(day))))
    new = known = checkpointed(landings(first.select("inbound", "s_arv", F.col("price").alias("fare"),
                                                     F.lit(1).alias("flights")), "inbound", "s_arv"))
    while (last_day := new.agg(F.max(F.to_date("t"))).first()[0]) is not None:
        going = (new.withColumn("day", F.to_date("t")).join(_enough(known, airports, last_day), "day", "left")
                 .where("enough is null or fare < enough").select("at", "t", "fare", "flights"))
        found = landings(_connect(going, flights, max_layover_h).select(
            "inbound", "s_arv", (F.col("fare") + F.col("price")).alias("fare"),
            (F.col("flights") + 1).alias("flights")), "inbound", "s_arv")
        old = known.select("at", "t", F.struct("fare", "flights").alias("old"))
        new = checkpointed(found.join(old, ["at", "t"], "left")
                           .where("old is null or struct(fare, flights) < old").drop("old"))
        known = checkpointed(landings(known.unionByName(new)))
    sooner = Window.partitionBy("at").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    return (known.withColumn("sooner", F.min("fare").over(sooner)).where("sooner is null or fare < sooner")
            .select(F.col("at").alias("airport"), F.col("t").alias("arrival"), "fare", "flights"))


def _until_settled(state: DataFrame, advance) -> DataFrame:
    """Repeat ``advance`` until no time ``t`` changes.  Rows are only added and times only fall, so
    their number and the sum of the times tell."""
    before = None
    while True:
        state = checkpointed(state)
        now = state.agg(F.count("*"), F.sum(F.unix_micros(F.col("t").cast("timestamp")).cast("decimal(38,0)"))).first()
        if now == before:
            return state
        before, state = now, advance(state)


def _unbeaten(legs: DataFrame) -> DataFrame:
    """The legs of each route that no other beats by leaving later and landing no later.  Where any wait is
    allowed, they lead everywhere as soon as all legs do.  Each departure time keeps its first
    landing before times are sorted, so a busy route has no more rows than the day has minutes."""
    route = ["outbound", "inbound", "is_source", "ends"]
    later = Window.partitionBy(*route).orderBy(F.desc("s_dep")).rowsBetween(Window.unboundedPreceding, -1)
    return (legs.groupBy(*route, "s_dep").agg(F.min("s_arv").alias("s_arv"))
            .withColumn("sooner", F.min("s_arv").over(later)).where("sooner is null or s_arv < sooner").drop("sooner"))


def airport_closure_impact(t: Tables, day=DEFAULT_DAY, min_layover_min: int = 30) -> DataFrame:
    """For every row of ``airport``, how many pairs of airports lose their last itinerary within
    ``day`` if it closes: ``own_pairs`` begin or end there, ``cut_pairs`` lie between others.

    An airport can only cut a pair if it is a stop of the pair's earliest itinerary.  So one earliest
    itinerary per pair is found first, and then, for each of its stops, the earliest one that
    avoids that stop.  That is a few rows per pair, not one search per airport."""
    gap = minutes(min_layover_min)
    # The last flight must land on the day, others need not: ``ends`` marks the arrivals that may be last.
    ends = F.when(F.col("is_target"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    legs = checkpointed(_unbeaten(flights_within_day(t, day, gap).select(
        "outbound", "inbound", "s_dep", "s_arv", "is_source", F.explode(ends).alias("ends"))))
    place = ["origin", "at", "ends"]

    def onward(state: DataFrame, *kept: str) -> DataFrame:
        """Earliest next landings, per airport that the connection is made at."""
        waiting = state.where("not ends").select("origin", F.col("at").alias("outbound"), "t", *kept)
        return (legs.join(waiting, "outbound").where(micros_between("t", "s_dep") >= gap)
                .groupBy("origin", F.col("inbound").alias("at"), "ends", "outbound", *kept)
                .agg(F.min("s_arv").alias("t")))

    direct = (legs.where("is_source").groupBy(F.col("outbound").alias("origin"), F.col("inbound").alias("at"), "ends")
              .agg(F.min("s_arv").alias("t")).withColumn("stops", F.array().cast("array<string>")))

    def ways(state: DataFrame) -> DataFrame:
        return direct.unionByName(onward(state, "stops").select(
            *place, "t", F.array_union("stops", F.array("outbound")).alias("stops")))

    def earliest(found: DataFrame) -> DataFrame:
        return found.groupBy(*place).agg(F.min(F.struct("t", "stops")).alias("first")).select(*place, "first.*")

    reached = _until_settled(earliest(direct), lambda state: earliest(ways(state)))
    lost = checkpointed(reached.select(*place, F.explode("stops").alias("closed"))
                        .where("closed <> origin and closed <> at"))
    case = [*place, "closed"]
    around = (lost.join(ways(reached), place).where("not array_contains(stops, closed)")
              .groupBy(*case).agg(F.min("t").alias("t")))
    around = _until_settled(around, lambda state: state.unionByName(
        onward(state, "closed").select(*case, "t").join(lost, case, "left_semi")).groupBy(*case).agg(F.min("t").alias("t")))

    pair = "ends and origin <> at"
    cut = (lost.where(pair).join(around, case, "left_anti").groupBy(F.col("closed").alias("airport"))
           .agg(F.count("*").alias("cut_pairs")))
    own = (reached.where(pair).select(F.explode(F.array("origin", "at")).alias("airport"))
           .groupBy("airport").agg(F.count("*").alias("own_pairs")))
    return (t.airport.select(F.col("code").alias("airport")).join(own, "airport", "left").join(cut, "airport", "left")
            .select("airport", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("own_pairs", "cut_pairs"))))
