"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.llm.selection import saved


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is connected with) for every end of the
    edges ``a``, ``b`` that is not itself the smallest of its component.

    Each round hangs the neighbours of every node on the smallest of them, first the larger
    and then the smaller neighbours, until all edges lead to their component's smallest id.
    The number of rounds grows with the logarithm of the longest chain.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        """Move each neighbour ``v`` of ``u`` to the smallest neighbour of ``u``, or ``u``."""
        low = pairs.groupBy("u").agg(F.min("v").alias("low"))
        return pairs.join(low.select("u", F.least("u", "low").alias("low")), "u")

    state, before = saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()), None
    while True:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = hang(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smaller = hang(larger)
        state = saved(
            smaller.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(smaller.select("u", F.col("low").alias("v"))).distinct())
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return state.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
