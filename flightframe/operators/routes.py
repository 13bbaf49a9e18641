"""Routes between the cities of two countries on one day, with up to two stops.

A route is 1 to 3 flights: the first leaves an airport of the outbound city on the
day (by schedule), the last reaches an airport of the inbound city on the day, and
each connection leaves the airport where the previous flight landed at least
``min_layover`` after it landed.  Stops may be anywhere and may repeat.

Neither the listings (``direct_routes`` ... ``two_stop_routes``) nor the counts of
``city_pair_connections`` pair flights with flights.  They carry states (origin city,
airport, time) with the number of partial routes that reach each.  How many of them can take
a flight is a running sum over the times of its airport, so the work follows the distinct
(city, airport, minute) triples and not the number of routes, which grows with the cube of
the flights per day.  The listings then repeat each different row as often as it counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.functions.columns import minutes
from flightframe.operators.hops import repeat_rows
from flightframe.session import checkpointed
from flightframe.sources.tables import Tables

DEFAULT_DAY = dt.date(2021, 4, 30)
DEFAULT_COUNTRIES = ("Canada", "USA")
DEFAULT_LAYOVER_MIN = 30


def _day(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def _country_airports(t: Tables, countries, prefix: str) -> DataFrame:
    return (t.airport.filter(F.col("country").isin(*countries))
            .select(F.col("code").alias(f"{prefix}_code"), F.col("city").alias(f"{prefix}_city"),
                    F.col("country").alias(f"{prefix}_country")))


def city_pairs(t: Tables, country_a: str = "Canada", country_b: str = "USA") -> DataFrame:
    """Every (city of A, city of B) and (city of B, city of A) with the number of
    airport pairs behind it.

    The result is the grid itself, so it is built as a product of the two city
    lists, both drawn from the fixed airport table and counted per city first."""
    per_city = (t.airport.filter(F.col("country").isin(country_a, country_b))
                .groupBy("country", "city").agg(F.count(F.lit(1)).alias("n")))

    def side(country: str, role: str) -> DataFrame:
        return per_city.filter(F.col("country") == country).select(
            F.col("city").alias(role), F.col("n").alias(f"n_{role}"))

    def grid(src: str, dst: str) -> DataFrame:
        return (side(src, "outbound").crossJoin(side(dst, "inbound"))
                .select(F.lit(src).alias("from_country"), "outbound", "inbound",
                        (F.col("n_outbound") * F.col("n_inbound")).cast("long")
                        .alias("airport_pairs")))

    return grid(country_a, country_b).unionByName(grid(country_b, country_a))


def _legs(t: Tables) -> DataFrame:
    return t.flight.select("id", "outbound", "inbound", "s_dep", "s_arv")


def _first_legs(t: Tables, day, countries) -> DataFrame:
    """Flights leaving an airport of either country on the day."""
    return (_legs(t).filter(F.to_date("s_dep") == F.lit(_day(day)))
            .join(_country_airports(t, countries, "o"), F.col("outbound") == F.col("o_code")))


def _last_legs(t: Tables, day, countries) -> DataFrame:
    """Flights reaching an airport of either country on the day."""
    return (_legs(t).filter(F.to_date("s_arv") == F.lit(_day(day)))
            .join(_country_airports(t, countries, "d"), F.col("inbound") == F.col("d_code")))


def _route_row(from_country, outbound, inbound, s_arv) -> list:
    return [from_country.alias("from_country"), outbound.alias("outbound"),
            inbound.alias("inbound"), s_arv.alias("s_arv")]


def direct_routes(t: Tables, day=DEFAULT_DAY, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """One row per flight between the two countries leaving and landing on the day."""
    f = (_first_legs(t, day, countries).filter(F.to_date("s_arv") == F.lit(_day(day)))
         .join(_country_airports(t, countries, "d"), F.col("inbound") == F.col("d_code"))
         .filter(F.col("o_country") != F.col("d_country")))
    return f.select(*_route_row(F.col("o_country"), F.col("o_city"), F.col("d_city"),
                                F.col("s_arv")))


_ORIGIN = ["from_country", "origin"]
_ABROAD = "from_country <> d_country"


def _seconds(gap: int):
    return F.expr(f"INTERVAL {gap // 1_000_000} SECONDS")


def _first_states(t: Tables, day, countries) -> DataFrame:
    """Landings of first flights: (from_country, origin city, airport, time) and their number."""
    return (_first_legs(t, day, countries)
            .groupBy(F.col("o_country").alias("from_country"), F.col("o_city").alias("origin"),
                     F.col("inbound").alias("at"), F.col("s_arv").alias("t"))
            .agg(F.count(F.lit(1)).alias("n")))


def _last_flights(t: Tables, day, countries) -> DataFrame:
    """Last flights by airport and time of departure, city and time of arrival, and their number."""
    return (_last_legs(t, day, countries)
            .groupBy(F.col("outbound").alias("at"), F.col("s_dep").alias("dep"), "d_country", "d_city",
                     F.col("s_arv").alias("arv"))
            .agg(F.count(F.lit(1)).alias("flights")))


def _board(states: DataFrame, flights: DataFrame, gap: int, wanted: str = "true") -> DataFrame:
    """``flights`` (``at``, ``dep``, ``flights``, ...) once for every origin with states that landed there
    at least ``gap`` before, with the number ``n`` of routes that this makes, and ``n_exact``,
    those with a layover of exactly ``gap``.  Only what is ``wanted`` of an origin and a flight is made.

    Flights are dealt out evenly before they are repeated for the origins, of which an airport has
    at most one a city: by airport, a hub's would all be repeated in one task."""
    place = [*_ORIGIN, "at"]
    landed = states.select(*place, (F.col("t") + _seconds(gap)).alias("time"), "n")
    since = landed.groupBy(*place).agg(F.min("time").alias("since"))
    tasks = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaving = (flights.repartition(tasks).join(F.broadcast(since), "at")
               .where(f"dep >= since AND {wanted}").withColumn("time", F.col("dep")).drop("since"))
    now = Window.partitionBy(*place).orderBy("time").rangeBetween(Window.currentRow, Window.currentRow)
    so_far = now.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (landed.unionByName(leaving, allowMissingColumns=True)
            .withColumns({"n": F.sum("n").over(so_far), "n_exact": F.coalesce(F.sum("n").over(now), F.lit(0))})
            .where("flights IS NOT NULL")
            .withColumns({c: F.col(c) * F.col("flights") for c in ("n", "n_exact")}).drop("time", "flights"))


def _reported(countries, exact_layover_from_first: bool):
    """Which one-stop routes count: from the first country only those with an exact layover, if asked."""
    if not exact_layover_from_first:
        return F.col("n")
    return F.when(F.col("from_country") == countries[0], F.col("n_exact")).otherwise(F.col("n"))


def _listed(routes: DataFrame) -> DataFrame:
    """One row per route, from rows that count ``n`` of them."""
    row = _route_row(F.col("from_country"), F.col("origin"), F.col("d_city"), F.col("arv"))
    counted = (routes.where(F.col("n") > 0)
               .groupBy(*row).agg(F.sum("n").alias("n")))
    return repeat_rows(counted, "n")


def one_stop_routes(t: Tables, day=DEFAULT_DAY, countries=DEFAULT_COUNTRIES,
                    min_layover_min: int = DEFAULT_LAYOVER_MIN,
                    exact_layover_from_first: bool = True) -> DataFrame:
    """One row per two-flight route between the two countries.

    With ``exact_layover_from_first`` (the original rule) routes from the first
    country need a layover of exactly ``min_layover_min``; all others need at least
    that much."""
    routes = _board(_first_states(t, day, countries), _last_flights(t, day, countries),
                    minutes(min_layover_min), _ABROAD)
    return _listed(routes.withColumn("n", _reported(countries, exact_layover_from_first)))


def _second_states(t: Tables, day, first: DataFrame, last: DataFrame, gap: int) -> DataFrame:
    """States after two flights.  A middle flight leaves at least ``gap`` after the earliest
    first landing, and lands on the day or at least ``gap`` before the latest last take-off.  These
    bounds drop no route, and they confine the scan of all flights to the day's window."""
    lo = first.agg(F.min("t")).scalar() + _seconds(gap)
    hi = last.agg(F.max("dep")).scalar() - _seconds(gap)
    day_end = F.lit(f"{_day(day) + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    middle = (_legs(t).filter((F.col("s_dep") >= lo) & ((F.col("s_arv") < day_end) | (F.col("s_arv") <= hi)))
              .groupBy(F.col("outbound").alias("at"), F.col("s_dep").alias("dep"),
                       F.col("inbound").alias("to"), F.col("s_arv").alias("t"))
              .agg(F.count(F.lit(1)).alias("flights")))
    return (_board(first, middle, gap).groupBy(*_ORIGIN, F.col("to").alias("at"), "t")
            .agg(F.sum("n").alias("n"), F.sum("n_exact").alias("n_exact")))


def two_stop_routes(t: Tables, day=DEFAULT_DAY, countries=DEFAULT_COUNTRIES,
                    min_layover_min: int = DEFAULT_LAYOVER_MIN) -> DataFrame:
    """One row per three-flight route between the two countries."""
    gap = minutes(min_layover_min)
    first, last = _first_states(t, day, countries), _last_flights(t, day, countries)
    return _listed(_board(_second_states(t, day, first, last, gap), last, gap, _ABROAD))


def _route_counts(t: Tables, day, countries, min_layover_min: int,
                  exact_layover_from_first: bool) -> DataFrame:
    """Per (from_country, outbound city, inbound city): direct, one_con and two_con
    route counts and the earliest final arrival.  Each level's states are saved once: the
    finished routes and the next level both read them."""
    gap = minutes(min_layover_min)
    d = F.lit(_day(day))
    s1 = checkpointed(_first_states(t, day, countries))
    last = checkpointed(_last_flights(t, day, countries))

    def finish(states: DataFrame, count_col: str, label: str) -> DataFrame:
        """States that already stand at an airport of the other country on the day."""
        dest = _country_airports(t, countries, "d")
        return (states.filter((F.to_date("t") == d) & (F.col(count_col) > 0))
                .join(dest, F.col("at") == F.col("d_code"))
                .filter(F.col("from_country") != F.col("d_country"))
                .groupBy("from_country", "origin", F.col("d_city").alias("dest"))
                .agg(F.sum(count_col).alias(label), F.min("t").alias(f"{label}_earliest")))

    direct = finish(s1, "n", "direct")
    s2 = checkpointed(_second_states(t, day, s1, last, gap)
                      .withColumn("n_report", _reported(countries, exact_layover_from_first)))
    one = finish(s2, "n_report", "one_con")
    # The last flight must land at the other country on the day.
    two = (_board(s2, last, gap, _ABROAD)
           .groupBy("from_country", "origin", F.col("d_city").alias("dest"))
           .agg(F.sum("n").alias("two_con"), F.min("arv").alias("two_con_earliest")))

    keys = ["from_country", "origin", "dest"]
    allc = direct.join(one, keys, "full").join(two, keys, "full")
    return allc.select(
        "from_country", F.col("origin").alias("outbound"), F.col("dest").alias("inbound"),
        F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
        F.coalesce("one_con", F.lit(0)).cast("long").alias("one_con"),
        F.coalesce("two_con", F.lit(0)).cast("long").alias("two_con"),
        F.least("direct_earliest", "one_con_earliest", "two_con_earliest").alias("earliest"))


def city_pair_connections(t: Tables, day=DEFAULT_DAY, countries=DEFAULT_COUNTRIES,
                          min_layover_min: int = DEFAULT_LAYOVER_MIN,
                          exact_layover_from_first: bool = True,
                          per_airport_pair: bool = True) -> DataFrame:
    """Direct, one-stop and two-stop route counts and the earliest arrival for every
    city pair of the two countries in both directions, served or not.

    The defaults reproduce the original report: one-stop routes from the first
    country need a layover of exactly ``min_layover_min``, and every count is
    multiplied by the number of airport pairs of the two cities.  Rows equal in all
    six columns appear once."""
    grid = city_pairs(t, *countries)
    counts = _route_counts(t, day, countries, min_layover_min, exact_layover_from_first)
    j = grid.join(counts, ["from_country", "outbound", "inbound"], "left")
    mult = F.col("airport_pairs") if per_airport_pair else F.lit(1)

    def cnt(c):
        return (F.coalesce(F.col(c), F.lit(0)) * mult).cast("long").alias(c)

    return j.select("outbound", "inbound", cnt("direct"), cnt("one_con"), cnt("two_con"),
                    "earliest").distinct()


def city_pair_connections_corrected(t: Tables, day=DEFAULT_DAY,
                                    countries=DEFAULT_COUNTRIES) -> DataFrame:
    """City-pair route counts with a uniform minimum layover and each route counted
    once."""
    return city_pair_connections(t, day, countries, exact_layover_from_first=False,
                                 per_airport_pair=False)
