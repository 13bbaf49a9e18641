"""Reading the raw feeds as streams, and the tables the jobs keep current."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flightframe.session import checkpoint_root, output_root
from flightframe.sources.schemas import TABLE_SCHEMAS
from flightframe.sources.store import exists, is_folder


MAX_FILES_CONF = "spark.flightframe.stream.maxFilesPerTrigger"


def read_feed(spark: SparkSession, path: str, name: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a feed with its declared schema.  ``<path>/<name>.parquet`` may be a
    folder that files keep arriving in, or a single file in ``path``.  Files are
    taken oldest first; ``max_files_per_trigger`` (or the session setting
    ``spark.flightframe.stream.maxFilesPerTrigger``) bounds each micro-batch."""
    location = f"{path.rstrip('/')}/{name}.parquet"
    if max_files_per_trigger is None:
        conf = spark.conf.get(MAX_FILES_CONF, None)
        max_files_per_trigger = int(conf) if conf else None
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)


def stream_dirs(spark: SparkSession, job: str, path: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a streaming job over the feeds at
    ``path``: stable across restarts, distinct per input location."""
    tag = f"{job}-{hashlib.sha1(path.rstrip('/').encode()).hexdigest()[:10]}"
    return f"{output_root(spark)}/streams/{tag}", f"{checkpoint_root(spark)}/streams/{tag}"


def run_available(writer) -> None:
    """Start a stream that processes everything available now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


class StreamTable:
    """A table kept current by key from a stream, with exactly-once results.

    It is a Parquet table partitioned by micro-batch (``epoch``).  Each batch writes its changed
    rows, as absolute values and not as increments, to its own partition, which Spark puts in place
    whole and replaces if the batch is repeated after a failure.  The current rows are the latest
    of each key, so reading takes longer the more batches there have been."""

    def __init__(self, root: str, name: str, keys: list[str], schema: StructType):
        self.path = f"{root.rstrip('/')}/{name}"
        self.keys = list(keys)
        self.schema = schema

    def _rows(self, spark: SparkSession) -> DataFrame:
        stored = StructType([*self.schema.fields, StructField("epoch", LongType())])
        if not exists(spark, self.path):
            return spark.createDataFrame([], stored)
        return spark.read.schema(stored).parquet(self.path)

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        """Latest row per key over the batches before ``below`` (all when None)."""
        rows = self._rows(spark)
        if below is not None:
            rows = rows.where(F.col("epoch") < below)
        latest = F.max_by(F.struct(*self.schema.names), "epoch").alias("latest")
        return rows.groupBy(*self.keys).agg(latest).select("latest.*")

    def read_epoch(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        """The rows one batch wrote, as written."""
        return self._rows(spark).where(F.col("epoch") == epoch_id).drop("epoch")

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        (batch.select(*self.schema.names, F.lit(epoch_id).cast("long").alias("epoch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(self.path))
