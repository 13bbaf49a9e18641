"""The table bundle: the ten air-travel tables read with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, IntegerType, LongType, StructType, TimestampNTZType,
                               TimestampType)

from flightframe.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS
from flightframe.sources.store import input_fingerprint


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class Tables:
    """Named DataFrames of one database snapshot.  Missing tables are ``None``."""

    airline: DataFrame | None = None
    airport: DataFrame | None = None
    plane: DataFrame | None = None
    passenger: DataFrame | None = None
    flight: DataFrame | None = None
    departure: DataFrame | None = None
    arrival: DataFrame | None = None
    price: DataFrame | None = None
    booking: DataFrame | None = None
    booking_requests: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        value = getattr(self, name, None) if name in TABLE_NAMES else self.extra.get(name)
        if value is None:
            raise KeyError(f"table {name!r} is not in the bundle")
        return value

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced, e.g. a new booking snapshot."""
        return replace(self, **frames)

    def names(self) -> list[str]:
        return [n for n in TABLE_NAMES if getattr(self, n) is not None]


# Readable-as: a stored type the declared type may be read from without loss.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    LongType: (LongType, IntegerType),
    TimestampNTZType: (TimestampNTZType,),
    TimestampType: (TimestampType,),
}


def _readable(stored: DataType, declared: DataType) -> bool:
    allowed = _WIDENINGS.get(type(declared))
    if allowed is not None:
        return isinstance(stored, allowed)
    return stored == declared


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with a
    type it can be read as."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif not _readable(by_name[f.name], f.dataType):
            problems.append(f"{f.name} is {by_name[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Stored schemas already read in this process, keyed by location and the
# fingerprint of its files (names, sizes, modification times).  Reading a Parquet
# schema runs a Spark job over a footer; unchanged files need not be read again.
_STORED_SCHEMAS: dict[tuple[str, str], list[StructType]] = {}
# Footers read at the same time.
_FOOTER_JOBS = 16


def stored_schemas(spark: SparkSession, location: str) -> list[StructType]:
    """The schema of every Parquet file at ``location``."""
    key = (location, input_fingerprint(spark, [location]))
    schemas = _STORED_SCHEMAS.get(key)
    if schemas is None:
        stored = spark.read.parquet(location)
        files = stored.inputFiles()
        if len(files) > 1:
            with ThreadPoolExecutor(_FOOTER_JOBS) as jobs:
                schemas = [*jobs.map(lambda file: spark.read.parquet(file).schema, files)]
        else:
            schemas = [stored.schema]
        _STORED_SCHEMAS[key] = schemas
    return schemas


def read_table(spark: SparkSession, path: str, name: str, validate: bool = True) -> DataFrame:
    """Read ``<path>/<name>.parquet`` with its declared schema."""
    declared = TABLE_SCHEMAS[name]
    location = f"{path.rstrip('/')}/{name}.parquet"
    if validate:
        for stored in stored_schemas(spark, location):
            check_schema(name, stored, declared)
    return spark.read.schema(declared).parquet(location)


def load_tables(spark: SparkSession, path: str, names=None, validate: bool = True) -> Tables:
    """Read the named air-travel tables (all ten by default) into a bundle.

    Each table is read with its declared schema, after its stored schema is
    checked, so a missing or retyped column fails here instead of reading as NULL.
    """
    wanted = list(names) if names else list(TABLE_NAMES)
    return Tables(**{n: read_table(spark, path, n, validate) for n in wanted})


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table of the bundle with its stored row count, repeats included."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in tables.names()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
