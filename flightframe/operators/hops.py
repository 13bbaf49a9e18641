"""Itineraries through the schedule graph: airports are nodes, flights timed edges.

Path counts grow exponentially with length, but two partial itineraries that land
at the same airport at the same time have the same future.  Every step therefore
carries states (airport, landing time, number of paths) and sums equal states, so
the frontier never exceeds the number of distinct (airport, arrival) pairs.

Who can board a flight is a running sum over the landings and departures of its
airport, sorted by time (:func:`waiting`), so landings are never paired with flights.
For connections of at most ``max_layover`` there is one sum per airport and day, to
which each state is offered on every day its window touches: a hub is spread over its days.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from flightframe.functions.columns import micros_between, minutes, ntz_literal
from flightframe.session import checkpointed
from flightframe.sources.tables import Tables

DEFAULT_ORIGIN = "YYZ"
DEFAULT_DAY = dt.date(2021, 4, 30)
DEFAULT_MAX_LAYOVER_H = 24
PATHS_TYPE = DecimalType(38, 0)
# The hub search merges the flights it has reached into one saved table every
# this many levels, so the union of saved levels it reads stays short.
CHECKPOINT_EVERY = 3


def _day(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def _interval_hours(h: float):
    return F.expr(f"INTERVAL {int(h * 3600)} SECONDS")


def _departures_by_day(t: Tables) -> DataFrame:
    return t.flight.select("id", "outbound", "inbound", "s_dep", "s_arv",
                           F.to_date("s_dep").alias("dep_day"))


def _offer_days(states: DataFrame, max_layover_h: float) -> DataFrame:
    """Each state once per calendar day its connection window [t, t + max] touches."""
    return states.withColumn(
        "dep_day", F.explode(F.sequence(F.to_date("t"),
                                        F.to_date(F.col("t") + _interval_hours(max_layover_h)))))


def _connect(states: DataFrame, flights: DataFrame, max_layover_h: float) -> DataFrame:
    """Join states (at, t, ...) to the flights leaving ``at`` from ``t`` to ``t + max``,
    both ends included."""
    offered = _offer_days(states, max_layover_h)
    lay = micros_between(F.col("t"), F.col("s_dep"))
    return (offered.join(flights, (offered["at"] == flights["outbound"])
                         & (offered["dep_day"] == flights["dep_day"]))
            .filter((lay >= 0) & (lay <= int(max_layover_h * 3600 * 1_000_000))))


def waiting(landings: DataFrame, departures: DataFrame, place: list[str]) -> DataFrame:
    """How many of ``n`` wait at every time of ``departures`` (``place``, ``time``).

    ``landings`` (``place``, ``time``, ``n``) add to those who wait from their time on, or take from
    them where ``n`` is negative.  Returns ``place``, ``time``, ``n`` and ``n_now``, the part that
    came at that very time, where anybody waits.  A task sorts one row per time of a place."""
    events = (landings.withColumn("leaves", F.lit(False))
              .unionByName(departures.distinct().withColumn("leaves", F.lit(True)), allowMissingColumns=True)
              .groupBy(*place, "time").agg(F.sum("n").alias("n_now"), F.max("leaves").alias("leaves")))
    so_far = Window.partitionBy(*place).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("n", F.sum("n_now").over(so_far)).where("leaves and n > 0").drop("leaves")


def _board(states: DataFrame, flights: DataFrame, max_layover_h: float) -> DataFrame:
    """The flights that leave an airport 0 to ``max_layover_h`` hours after a state (``at``, ``t``,
    ``n``) landed there, both ends included, with the sum ``n`` of those states."""
    offered = _offer_days(states, max_layover_h)
    until = F.col("t") + _interval_hours(max_layover_h)
    begin = offered.select("at", "dep_day", F.greatest("t", F.col("dep_day").cast("timestamp_ntz")).alias("time"), "n")
    end = offered.where(F.to_date(until) == F.col("dep_day")).select(
        "at", "dep_day", (until + F.expr("INTERVAL 0.000001 SECONDS")).alias("time"), (-F.col("n")).alias("n"))
    there = flights.select(F.col("outbound").alias("at"), "dep_day", F.col("s_dep").alias("time"))
    ready = waiting(begin.unionByName(end), there, ["at", "dep_day"])
    return flights.join(ready.select(F.col("at").alias("outbound"), F.col("time").alias("s_dep"), "n"),
                        ["outbound", "s_dep"])


def hop_path_counts(t: Tables, origin: str = DEFAULT_ORIGIN, day=DEFAULT_DAY, n: int = 3,
                    max_layover_h: float = DEFAULT_MAX_LAYOVER_H,
                    exact: bool = False) -> DataFrame:
    """Number of itineraries of 1..n flights from ``origin`` starting on ``day``,
    per (destination, num_flights).  Level 1 is kept even when ``n < 1``.

    Counts are BIGINT, or DECIMAL(38,0) with ``exact=True`` for long itineraries
    whose counts leave 64-bit range."""
    flights = _departures_by_day(t)
    ptype = PATHS_TYPE if exact else "long"
    states = (flights.filter((F.col("outbound") == origin) & (F.col("dep_day") == F.lit(_day(day))))
              .groupBy(F.col("inbound").alias("at"), F.col("s_arv").alias("t"))
              .agg(F.count(F.lit(1)).cast(ptype).alias("paths")))
    levels = [states.withColumn("num_flights", F.lit(1))]
    for i in range(2, max(n, 1) + 1):
        states = (_board(states.withColumnRenamed("paths", "n"), flights, max_layover_h)
                  .groupBy(F.col("inbound").alias("at"), F.col("s_arv").alias("t"))
                  .agg(F.sum("n").cast(ptype).alias("paths")))
        # Saved every level: the next level and the final union both read it.
        states = checkpointed(states)
        levels.append(states.withColumn("num_flights", F.lit(i)))
    allv = levels[0]
    for lv in levels[1:]:
        allv = allv.unionByName(lv)
    return (allv.groupBy(F.col("at").alias("destination"), "num_flights")
            .agg(F.sum("paths").cast(ptype).alias("paths"))
            .select("destination", F.col("num_flights").cast("int"), "paths"))


def hop_path_counts_deep(t: Tables, origin: str = DEFAULT_ORIGIN, day=DEFAULT_DAY,
                         n: int = 8) -> DataFrame:
    """Exact itinerary counts for long itineraries, as DECIMAL(38,0)."""
    return hop_path_counts(t, origin, day, n, exact=True)


# Rows of one (destination, length) group are produced in blocks of this many, so
# no single row ever carries an array as long as the path count.
REPEAT_BLOCK = 4096


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row repeated ``count_col`` times (the column is dropped).  The few counted
    rows are dealt out in blocks before they grow into the full result."""
    blocks = df.withColumn("_blk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / REPEAT_BLOCK).cast("long"))))
    size = F.least(F.lit(REPEAT_BLOCK).cast("long"),
                   F.col(count_col).cast("long") - F.col("_blk") * REPEAT_BLOCK)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (blocks.repartition(tasks)
            .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), size)))
            .drop("_blk", "_i", count_col))


def flight_hops(t: Tables, origin: str = DEFAULT_ORIGIN, day=DEFAULT_DAY, n: int = 3,
                max_layover_h: float = DEFAULT_MAX_LAYOVER_H) -> DataFrame:
    """Every itinerary of up to ``n`` flights from ``origin`` starting on ``day``,
    one row per itinerary: (destination, num_flights).  A bag: equal rows repeat."""
    counts = hop_path_counts(t, origin, day, n, max_layover_h)
    return repeat_rows(counts.filter(F.col("paths") > 0), "paths") \
        .select("destination", "num_flights")


def _last_landings(flights: DataFrame, origin: str) -> dict:
    """When the last flight lands at each airport that routes lead to from ``origin``.  There are
    at most as many routes as pairs of airports."""
    routes = {}
    for r in flights.groupBy("outbound", "inbound").agg(F.max("s_arv").alias("last")).collect():
        routes.setdefault(r.outbound, []).append((r.inbound, r.last))
    last, todo, seen = {}, [origin], {origin}
    while todo:
        for airport, landing in routes.get(todo.pop(), []):
            if landing is not None:
                last[airport] = max(last.get(airport, landing), landing)
            if airport not in seen:
                seen.add(airport)
                todo.append(airport)
    return last


def _backwards(flights: DataFrame) -> list[tuple]:
    """Landing and take-off of flights keyed to land before they leave, one row for each hour that has any."""
    return sorted(tuple(r) for r in flights.where("s_arv < s_dep").groupBy(F.date_trunc("hour", "s_arv").alias("hour"))
                  .agg(F.min("s_arv").alias("landed"), F.max("s_dep").alias("left")).select("landed", "left").collect())


def earliest_arrivals_from_hub(t: Tables, origin: str = DEFAULT_ORIGIN, day=DEFAULT_DAY,
                               max_layover_h: float = DEFAULT_MAX_LAYOVER_H) -> DataFrame:
    """Earliest arrival and fewest flights to each airport from ``origin``, starting
    on ``day``, with any number of connections of 0 to ``max_layover_h`` hours.

    A breadth-first search over landings (airport and time): each is reached at the
    first level any itinerary reaches it, and only new ones are followed further.

    A landing is followed only while it may still lead to an airport not reached yet, or
    to one sooner than before.  That ends with the latest of the earliest arrivals; for an airport not
    reached yet, with the last flight there.  Only flights keyed to land before they
    leave lead back in time, so the end is moved past those that cross it.  A level reads
    only the flights that leave in the window of the landings it follows."""
    flights = _departures_by_day(t)
    last, backwards = _last_landings(flights, origin), _backwards(flights)
    found = flights.filter((F.col("outbound") == origin) & (F.col("dep_day") == F.lit(_day(day))))
    reached, best, level = None, {}, 0
    while True:
        level += 1
        new = found.select(F.col("inbound").alias("at"), F.col("s_arv").alias("t")).distinct()
        if reached is not None:
            new = new.join(reached, ["at", "t"], "left_anti")
        new = checkpointed(new.withColumn("level", F.lit(level)))
        reached = new if reached is None else reached.unionByName(new)
        if level % CHECKPOINT_EVERY == 0:
            reached = checkpointed(reached)
        landed = (new.where("t is not null").groupBy("at")
                  .agg(F.min("t").alias("lo"), F.max("t").alias("hi")).collect())  # one row an airport
        for r in landed:
            best[r["at"]] = min(best.get(r["at"], r.lo), r.lo)
        end = max((best.get(airport, landing) for airport, landing in last.items()), default=None)
        for landing, left in backwards:
            if end is not None and landing <= end:
                end = max(end, left)
        lo = min((r.lo for r in landed), default=None)
        if lo is None or end is None or lo > end:
            break
        hi = min(end, max(r.hi for r in landed))
        going = new.where(F.col("t") <= ntz_literal(end))
        window = ((F.col("s_dep") >= ntz_literal(lo))
                  & (F.col("s_dep") <= ntz_literal(hi) + _interval_hours(max_layover_h)))
        found = _board(going.select("at", "t", F.lit(1).cast("long").alias("n")), flights.filter(window), max_layover_h)
    return (reached.groupBy(F.col("at").alias("airport"))
            .agg(F.min("t").alias("earliest_arrival"),
                 F.min("level").cast("int").alias("min_flights")))


def _path_summary(state: DataFrame, origin_time) -> tuple:
    """Per direction, the entry count and the sum of times (micros after
    ``origin_time``) of a search state.  Forward times only fall and backward times
    only rise as a search advances, and entries are only added, so an unchanged
    summary means an unchanged state."""
    micros = micros_between(ntz_literal(origin_time), F.col("t")).cast("decimal(38,0)")
    return tuple(state.agg(*[
        agg for d in ("f", "b")
        for agg in (F.count_if(F.col("dir") == d), F.sum(F.when(F.col("dir") == d, micros)))
    ]).first())


def _on_some_path(flights: DataFrame, gap: int, origin_time) -> DataFrame:
    """Flights (with ``is_source`` and ``is_target`` flags) lying on some itinerary
    from a source flight to a target flight, connections at least ``gap`` apart.

    Forward, a flight is reached when it is a source, or when some reached flight
    lands at its airport ``gap`` before it leaves: only the earliest such landing per
    airport matters.  Backward, symmetrically, only the latest take-off per airport
    of a flight reaching a target matters.  The search state is therefore one row
    per airport and direction (``dir``, ``at``, ``t``), bounded by the fixed airport
    table and broadcast; each round is one scan of the flights, and the rounds stop
    when the state no longer changes."""
    def marked(state: DataFrame | None) -> DataFrame:
        if state is None:
            return (flights.withColumn("_in_f", F.col("is_source"))
                    .withColumn("_in_b", F.col("is_target")))
        fwd = F.broadcast(state.filter(F.col("dir") == "f")
                          .select(F.col("at").alias("_f_at"), F.col("t").alias("_f_t")))
        bwd = F.broadcast(state.filter(F.col("dir") == "b")
                          .select(F.col("at").alias("_b_at"), F.col("t").alias("_b_t")))
        m = (flights.join(fwd, flights["outbound"] == fwd["_f_at"], "left")
             .join(bwd, flights["inbound"] == bwd["_b_at"], "left"))
        in_f = F.col("is_source") | F.coalesce(micros_between("_f_t", "s_dep") >= gap, F.lit(False))
        in_b = F.col("is_target") | F.coalesce(micros_between("s_arv", "_b_t") >= gap, F.lit(False))
        return (m.withColumn("_in_f", in_f).withColumn("_in_b", in_b)
                .drop("_f_at", "_f_t", "_b_at", "_b_t"))

    def advance(m: DataFrame) -> DataFrame:
        ends = m.select(F.explode(F.array(
            F.when(F.col("_in_f"), F.struct(F.lit("f").alias("dir"), F.col("inbound").alias("at"),
                                            F.col("s_arv").alias("t"))),
            F.when(F.col("_in_b"), F.struct(F.lit("b").alias("dir"), F.col("outbound").alias("at"),
                                            F.col("s_dep").alias("t"))))).alias("e"))
        return checkpointed(
            ends.filter(F.col("e").isNotNull()).groupBy("e.dir", "e.at")
            .agg(F.min("e.t").alias("lo"), F.max("e.t").alias("hi"))
            .select("dir", "at", F.when(F.col("dir") == "f", F.col("lo"))
                    .otherwise(F.col("hi")).alias("t")))

    state = advance(marked(None))
    summary = _path_summary(state, origin_time)
    while True:
        nxt = advance(marked(state))
        nxt_summary = _path_summary(nxt, origin_time)
        state = nxt
        if nxt_summary == summary:
            break
        summary = nxt_summary
    return marked(state).filter(F.col("_in_f") & F.col("_in_b")).drop("_in_f", "_in_b")


def flights_within_day(t: Tables, day, gap: int) -> DataFrame:
    """Flights on some itinerary that starts and ends on ``day``, connections at least
    ``gap`` microseconds apart; ``is_source`` and ``is_target`` mark those that may be
    its first and its last."""
    d = F.lit(_day(day))
    flagged = (t.flight.select("id", "outbound", "inbound", "s_dep", "s_arv")
               .withColumn("is_source", F.to_date("s_dep") == d)
               .withColumn("is_target", F.to_date("s_arv") == d))
    return _on_some_path(flagged, gap, dt.datetime.combine(_day(day), dt.time()))


def airport_pair_min_flights(t: Tables, day=DEFAULT_DAY, min_layover_min: int = 30) -> DataFrame:
    """For every ordered pair of airports joined by an itinerary that starts and ends
    on ``day`` (connections at least ``min_layover_min`` apart, any length), the
    fewest flights and the earliest arrival.

    Rounds of a Bellman-Ford relaxation over (origin, airport) -> earliest landing:
    a flight is reachable from an origin within k+1 flights exactly when the
    earliest landing at its airport within k flights is ``gap`` before it leaves.
    That table has at most airports x airports rows, and the search stops when a
    round improves no entry.  Candidates are first narrowed to flights lying on some
    source-to-target itinerary."""
    gap = minutes(min_layover_min)
    day_start = dt.datetime.combine(_day(day), dt.time())
    cand = checkpointed(flights_within_day(t, day, gap))

    level1 = cand.filter("is_source").select(F.col("outbound").alias("origin"), "id", "inbound",
                                            "s_arv", "is_target")
    reach = level1
    best = None
    hits = []
    for k in itertools.count(1):
        # Per (origin, airport): the earliest landing within k flights, and the
        # earliest landing of a flight that ends on the day (a finished itinerary).
        earliest = checkpointed(reach.groupBy("origin", F.col("inbound").alias("at"))
                                .agg(F.min("s_arv").alias("e"),
                                     F.min(F.when(F.col("is_target"), F.col("s_arv")))
                                     .alias("hit")))
        hits.append(earliest.filter(F.col("hit").isNotNull())
                    .select("origin", F.col("at").alias("destination"),
                            F.col("hit").alias("earliest_arrival"), F.lit(k).alias("min_flights")))
        # Reach only grows from round to round, so entries are only added or
        # lowered: an unchanged entry count and sum of times means no entry
        # changed.  One scan of the saved rows, no join with the previous round.
        since_day = micros_between(ntz_literal(day_start), F.col("e")).cast("decimal(38,0)")
        summary = tuple(earliest.agg(F.count(F.lit(1)), F.sum(since_day)).first())
        if summary == best:
            break
        best = summary
        known = earliest.select("origin", "at", "e")
        reach = (cand.join(known, (cand["outbound"] == known["at"])
                           & (micros_between(known["e"], cand["s_dep"]) >= gap))
                 .select("origin", "id", "inbound", "s_arv", "is_target")
                 .unionByName(level1))
    allh = hits[0]
    for h in hits[1:]:
        allh = allh.unionByName(h)
    return (allh.filter(F.col("origin") != F.col("destination"))
            .groupBy("origin", "destination")
            .agg(F.min("min_flights").cast("int").alias("min_flights"),
                 F.min("earliest_arrival").alias("earliest_arrival"))
            .select("origin", "destination", "min_flights", "earliest_arrival"))
