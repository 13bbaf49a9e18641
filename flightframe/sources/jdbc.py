"""Reading the air-travel tables from the operational database over JDBC.

Each table is read in parallel: the key's range is fetched first with a pushed-
down ``min``/``max`` query, then ``numPartitions`` range reads split it, so no
single connection streams a whole table.  Columns are projected and cast to the
declared schemas, and a missing column fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightframe.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS
from flightframe.sources.tables import Tables, check_schema

# Numeric key used to split each table's read into ranges.
PARTITION_KEYS = {
    "passenger": "id", "flight": "id", "departure": "flight_id", "arrival": "flight_id",
    "price": "flight_id", "booking": "id", "booking_requests": "request_id",
}


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    namespace: str | None = "air_travel", partitions: int = 64) -> DataFrame:
    props = dict(properties or {})
    table = f"{namespace}.{name}" if namespace else name
    key = PARTITION_KEYS.get(name)

    def connect():
        # A reader keeps its options, and "query" and "dbtable" exclude each other.
        return spark.read.format("jdbc").option("url", url).options(**props)

    reader = connect()
    if key and partitions > 1:
        bounds = (connect().option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
                  .load().first())
        if bounds is not None and bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", key)
                      .option("lowerBound", str(bounds["lo"]))
                      .option("upperBound", str(int(bounds["hi"]) + 1))
                      .option("numPartitions", str(partitions)))
    df = reader.option("dbtable", table).load()
    declared = TABLE_SCHEMAS[name]
    lowered = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in lowered]
    if missing:
        check_schema(name, df.schema, declared)
    out = df.select(*[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name)
                      for f in declared.fields])
    return out


def load_tables_jdbc(spark: SparkSession, url: str, properties: dict | None = None,
                     names=None, namespace: str | None = "air_travel",
                     partitions: int = 64) -> Tables:
    """The table bundle read over a JDBC connection instead of from files."""
    wanted = list(names) if names else list(TABLE_NAMES)
    return Tables(**{n: read_table_jdbc(spark, url, n, properties, namespace, partitions)
                     for n in wanted})
