"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: adaptive execution (runtime broadcast
# decisions from measured sizes, skew-join splitting, partition coalescing), UTC
# for the few conversions that touch a zone, no web UI, saved stages deleted once no
# plan refers to them, and streaming state kept
# in RocksDB (off the JVM heap, one entry per flight or request for the life of a
# stream) with changelog checkpoints, so each micro-batch uploads only its changes.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

OUTPUT_DIR_CONF = "spark.flightframe.output.dir"


def build_session(master: str | None = None, app_name: str = "flightframe",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (it names storage every executor
    reaches).  Only a local-mode session, where the machine's own disk is the
    shared storage, gets a fresh scratch folder when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="flightframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables: ``spark.flightframe.output.dir``, else a
    folder under the checkpoint root."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_root(spark) + "/tables"
        spark.conf.set(OUTPUT_DIR_CONF, root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the checkpoint root, with its lineage
    cut.  Later plans that read the result more than once (a rank and the offsets
    joined back onto it, or the next round of an iterative search) read the saved
    rows instead of recomputing them, and a lost executor costs a re-read, not a
    recomputation from the sources."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
