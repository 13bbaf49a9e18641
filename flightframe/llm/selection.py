"""Rows of a wide table by a list of ids, and tables that are kept while a job needs them."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightframe.session import checkpoint_root

# Up to this many ids (8 bytes each) are sent to every task; more are joined by shuffling.
BROADCAST_IDS = 500_000


_listeners: list[list[str]] = []


def join_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``df`` joined with the one column of ``ids``, a saved table; ``how`` is ``left_semi`` to
    keep the listed rows or ``left_anti`` to drop them."""
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, ids.columns[0], how)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a Parquet table of its own on the shared storage, for
    plans that read it more than once.  A lost executor costs a new read, and Parquet takes a
    third of the space that a checkpoint of the same rows does."""
    path = f"{checkpoint_root(df.sparkSession)}/stage-{uuid.uuid4().hex}"
    for made in _listeners:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def listing_saved() -> Iterator[list[str]]:
    """A list of the folders that :func:`saved` makes meanwhile."""
    made: list[str] = []
    _listeners.append(made)
    try:
        yield made
    finally:
        _listeners.remove(made)


def discard(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that this process wrote and that no later plan reads."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    drop_finished_plans(spark)


def drop_finished_plans(spark: SparkSession) -> None:
    """Free the memory, shuffles and broadcasts of plans that are no longer needed.  Spark drops them
    when the session's JVM collects garbage, which may take half an hour to happen by itself."""
    gc.collect()  # plans that only Python still holds
    spark._jvm.System.gc()
