"""Running totals over a whole table in a given order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.llm.selection import saved

_ROW_BITS = 33  # monotonically_increasing_id(): partition above, row within it below


def with_running_totals(df: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``new_column: column`` of ``totals``, the sum of ``column`` over all
    rows that come earlier in ``order``.

    ``order`` must tell all rows apart.  Rows are dealt to tasks by ranges of the order, so
    a frequent leading key is split; what passes between tasks is one row per partition.
    The input is saved once, since range boundaries are drawn anew on each run.  Give this
    function narrow rows.
    """
    row = F.monotonically_increasing_id()
    rows = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_row", row)
                         .withColumn("_part", F.shiftright("_row", _ROW_BITS)))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = (Window.partitionBy("_part").orderBy("_row")
                    .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0).cast("long")
    parts = rows.groupBy("_part").agg(*(F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()))
    offsets = parts.select("_part", *(F.coalesce(F.sum(f"_sum_{n}").over(earlier_parts), zero)
                                      .alias(f"_offset_{n}") for n in totals))
    return (rows.withColumns({n: F.coalesce(F.sum(c).over(earlier_rows), zero)
                               for n, c in totals.items()})
            .join(offsets, "_part")
            .withColumns({n: F.col(n) + F.col(f"_offset_{n}") for n in totals})
            .drop("_row", "_part", *(f"_offset_{n}" for n in totals)))
