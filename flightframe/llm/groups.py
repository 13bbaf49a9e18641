"""Totals of groups, joined back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Into how many parts a group is dealt.  One that holds a third of all rows then takes 1/192 of them to a task.
PARTS = 64


def with_group_totals(rows: DataFrame, keys: list[str], deal_by: str, partial: dict[str, Column],
                      total: dict[str, Column]) -> DataFrame:
    """``rows`` with the columns ``total`` of their group of equal ``keys``.

    ``partial`` aggregates the rows of a part of a group, and ``total`` those results over the
    parts.  Rows of a group are dealt to parts by ``deal_by``, which should differ between them,
    and each part meets its own copy of the totals: no task sees a whole large group.  The rows
    are read twice, so give a saved table.  Keys must not be null.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(deal_by), F.lit(PARTS)))
    parts = dealt.groupBy(*keys, "_part").agg(*(c.alias(name) for name, c in partial.items()))
    totals = parts.groupBy(*keys).agg(*(c.alias(name) for name, c in total.items()))
    return (dealt.join(parts.select(*keys, "_part").join(totals, keys), [*keys, "_part"]).drop("_part"))
