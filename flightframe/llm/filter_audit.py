"""How five document filters act together: what each of them removes in every order in which
they can be applied.

A document is fully described by the filters that it fails.  So the documents are first counted
per part of the corpus and set of failed filters (32 at most), and only these counts meet the
120 orders: each is folded along every order with higher-order functions, and the results are
summed element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightframe.llm.groups import with_group_totals
from flightframe.llm.selection import saved

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
SPACES = r"[ \t-\r]+"


def _bit(letter: Column | str) -> Column:
    """The place of a filter in a set of filters, as a number with one bit."""
    return F.call_function("shiftleft", F.lit(1), F.instr(F.lit(FILTERS), letter) - 1)


def failed_filters(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   part_column: str = "source") -> DataFrame:
    """``id``, ``part`` and ``fails`` of each row, the sum of a bit for every filter that it fails:

    A (1): under ``MIN_WORDS`` words; B (2): under ``MIN_DISTINCT_PERCENT`` of them distinct;
    C (4): over ``MAX_CAPITALS_PERCENT`` of the characters are A to Z; D (8): holds one of
    ``SYMBOLS``; E (16): a row with a smaller id has the same text.

    A null text is empty, and a null part is the part ''.  A row without an id never fails E.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split("text", SPACES), lambda w: w != "")
    counted = (docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"),
                           F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"))
               .withColumn("words", words))
    n, length = F.size("words"), F.length("text")
    capitals = length - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    fails = {1: n < MIN_WORDS,
             2: 100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * n,
             4: 100 * capitals > MAX_CAPITALS_PERCENT * length,
             8: F.col("text").rlike(SYMBOLS)}
    rows = saved(counted.select("id", "part", F.unhex(F.sha2("text", 256)).alias("content"),
                                F.monotonically_increasing_id().alias("row"),
                                sum((F.when(c, bit).otherwise(0) for bit, c in fails.items()), F.lit(0)).alias("own")))
    first = with_group_totals(rows, ["content"], "row", {"first": F.min("id")}, {"first": F.min("first")})
    copy = F.when(F.col("id") > F.col("first"), 16).otherwise(0)
    return first.select("id", "part", (F.col("own") + copy).alias("fails"))


def _folded() -> Column:
    """For a set of failed filters counted ``n`` times, the counts of every order and step."""
    def step(so_far: Column, letter: Column) -> Column:
        here, before = F.col("fails").bitwiseAND(_bit(letter)) != 0, so_far["gone"]
        removed = here & ~before
        is_so = {"kept": ~here & ~before, "removed": removed, "redundant": here & before,
                 "unique_fails": F.col("fails") == _bit(letter), "good_lost": removed, "toxic_lost": removed}
        weight = {"good_lost": "good", "toxic_lost": "toxic"}
        counts = F.struct(*(F.when(so, F.col(weight.get(name, "n"))).otherwise(0).alias(name)
                            for name, so in is_so.items()))
        return F.struct((here | before).alias("gone"), F.concat(so_far["steps"], F.array(counts)).alias("steps"))

    nothing = F.struct(F.lit(False).alias("gone"), F.array().cast(
        f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>").alias("steps"))
    orders = F.array(*(F.array(*map(F.lit, order)) for order in ORDERS))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, nothing, step, lambda end: end["steps"])))


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per part.

    ``failed`` has the columns of ``failed_filters``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  Returns 600 rows per part: ``part``, ``filter_order``, ``step`` and the documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, but were gone before),
    ``unique_fails`` (fail no other), ``good_lost`` and ``toxic_lost`` (removed here, labelled good or
    toxic), and ``shapley``: what its filter removes in all orders together.

    A document is good or toxic if any of its labels says so.  No documents give no rows.
    """
    marks = (labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").cast("long").alias("id"))
             .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("long")).alias("toxic")))
    sets = (failed.join(marks, "id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic"))))
    sums = (sets.select("part", F.posexplode(_folded()).alias("at", "counts"))
            .groupBy("part", "at").agg(*(F.sum(f"counts.{c}").alias(c) for c in COUNTS)))
    place, step = (F.col("at") / len(FILTERS)).cast("int"), F.col("at") % len(FILTERS) + 1
    steps = sums.select("part", F.array(*map(F.lit, ORDERS))[place].alias("filter_order"), step.alias("step"), *COUNTS)
    of_filter = steps.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    shapley = of_filter.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return of_filter.join(shapley, ["part", "filter"]).drop("filter")
