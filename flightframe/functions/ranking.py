"""Exact ranks that do not put a hot group into one task.

``row_number()`` over a window partitioned by a key sorts each key's rows in one
task, so a key holding a third of the rows becomes a third of the work on one core,
and a global rank runs entirely on one core.  Here the rows are dealt out by range of
(key, time, tie-breaker), so a hot key spreads over several partitions however its
times lie.  Rows are ranked inside their key and partition, and the earlier partitions
of the key are added as an offset.  The offsets come from a table of at most one row
per key and one per partition.  The result equals ``row_number()`` ordered by
(time, tie-breaker) within the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightframe.session import checkpointed

_BUCKET = "_rank_bucket"


def range_buckets(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with ``_rank_bucket``: the number of the row's range of ``order``, later
    ranges higher.  Saved, so that every reader sees the same ranges."""
    return checkpointed(df.repartitionByRange(*order).withColumn(_BUCKET, F.spark_partition_id()))


def bucketed_row_number(df: DataFrame, keys: list[str], time_col: str, tie_col: str,
                        out: str = "rank", keys_nullable: bool = True) -> DataFrame:
    """Add ``out``: the 1-based rank of each row within ``keys`` by
    (``time_col``, ``tie_col``).  ``keys`` may be empty for a global rank.

    ``df`` is read twice (to find the ranges and to deal out the rows), so it should
    be cheap to read again: a scan or a checkpoint, not a chain of joins.

    With ``keys_nullable=False`` the caller guarantees the keys are never NULL;
    the offsets are then joined on the keys themselves, which the ranked rows are
    already partitioned by, so the large side is not shuffled again.  Otherwise NULL
    keys form their own group, matched null-safely."""
    d = range_buckets(df, [*keys, time_col, tie_col])
    local = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(time_col), F.col(tie_col))
    ranked = d.withColumn("_rank_local", F.row_number().over(local))
    counts = d.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = (Window.partitionBy(*keys).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    off = F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_off")
    if keys_nullable:
        offsets = counts.select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                                F.col(_BUCKET).alias("_o_b"), off)
        cond = ranked[_BUCKET] == offsets["_o_b"]
        for k in keys:
            cond = cond & ranked[k].eqNullSafe(offsets[f"_o_{k}"])
        joined = ranked.join(offsets, cond).drop("_o_b", *[f"_o_{k}" for k in keys])
    else:
        joined = ranked.join(counts.select(*keys, _BUCKET, off), [*keys, _BUCKET])
    return (joined.withColumn(out, (F.col("_rank_off") + F.col("_rank_local")).cast("long"))
            .drop(_BUCKET, "_rank_local", "_rank_off"))


def bucketed_running_sums(df: DataFrame, keys: list[str], order: list[str],
                          sums: dict[str, str]) -> DataFrame:
    """Add, for each ``new_column: column`` of ``sums``, the sum of ``column`` over the rows of
    the same ``keys`` up to this one in ``order``.

    ``keys`` must not be NULL and ``order`` must tell the rows of a key apart.  As with the
    ranks, a hot key is spread over ranges, and ``df`` is read twice."""
    d = range_buckets(df, [*keys, *order])
    local = (Window.partitionBy(*keys, _BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*keys).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (d.groupBy(*keys, _BUCKET).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
               .select(*keys, _BUCKET, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_off_{n}")
                                         for n in sums]))
    return (d.withColumns({n: F.sum(c).over(local) for n, c in sums.items()})
            .join(offsets, [*keys, _BUCKET])
            .withColumns({n: F.col(n) + F.col(f"_off_{n}") for n in sums})
            .drop(_BUCKET, *[f"_off_{n}" for n in sums]))


def bucketed_lag(df: DataFrame, keys: list[str], order: list[str], values: dict[str, str]) -> DataFrame:
    """Add, for each ``new_column: column`` of ``values``, the value of ``column`` in the row before
    this one in ``order`` among those of the same ``keys``; NULL in the first.

    The same holds for ``keys``, ``order`` and ``df`` as for the running sums.  The first row of a
    range looks back to the last row of the key's range before it."""
    d = range_buckets(df, [*keys, *order])
    row = F.struct(*[F.col(c).alias(n) for n, c in values.items()])
    last = d.groupBy(*keys, _BUCKET).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    earlier = last.select(*keys, _BUCKET, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(_BUCKET)).alias("_earlier"))
    local = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    return (d.withColumn("_before", F.lag(row).over(local)).join(earlier, [*keys, _BUCKET])
            .withColumn("_before", F.coalesce("_before", "_earlier"))
            .withColumns({n: F.col(f"_before.{n}") for n in values})
            .drop(_BUCKET, "_before", "_earlier"))
