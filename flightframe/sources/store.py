"""Published tables: Parquet folders that the session's catalog names.

A job writes each version of its result to a folder of its own, and Spark's ``_SUCCESS``
file shows there that all of it is in place.  Then the view ``flightframe_<name>`` is pointed at the new
version, so readers see the previous table or the new one, never a part.  A rerun with the
same version id finds the version complete and does not write it again, which makes jobs of
several steps restartable.  With a metastore the views outlast the session.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Part of every published version's name.  Raise it when a query's rules or fixed
# parameters change, so tables are built anew from unchanged inputs.
RULES_VERSION = 3
SUCCESS = "_SUCCESS"
VIEW_PREFIX = "flightframe_"


def _jpath(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _jpath(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jpath(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).getFileStatus(_jpath(spark, path)).isDirectory())


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/v={version}"


def publish(df: DataFrame, root: str, name: str, version: str) -> str:
    """Write ``df`` as version ``version`` of table ``name`` (unless that version is
    complete already) and make it current.  Returns the version's path."""
    return publish_built(df.sparkSession, lambda: df, root, name, version)


def publish_built(spark: SparkSession, build, root: str, name: str, version: str) -> str:
    """:func:`publish` for the table ``build()`` returns, calling it only when the
    version is not complete yet, so builders that run Spark jobs when called
    (saved stages, fitted models) cost nothing on a restart.  A rerun never makes an
    older version current again."""
    path = version_path(root, name, version)
    missing = not exists(spark, f"{path}/{SUCCESS}")
    if missing:
        build().write.mode("overwrite").parquet(path)
    view = VIEW_PREFIX + name
    if missing or not spark.catalog.tableExists(view):
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
    return path


def read_published(spark: SparkSession, root: str, name: str, version: str) -> DataFrame:
    """The given version of a published table."""
    return spark.read.parquet(version_path(root, name, version))


def read_current(spark: SparkSession, name: str) -> DataFrame:
    """The version of a table that was published last."""
    return spark.table(VIEW_PREFIX + name)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short id for the current content of input files: their names, sizes and
    modification times.  The same inputs give the same id, so a restarted run
    finds the versions it already committed."""
    h = hashlib.sha1()
    for path in sorted(paths):
        fs, p = _fs(spark, path), _jpath(spark, path)
        for status in sorted(fs.globStatus(p) or [], key=lambda s: str(s.getPath())):
            stack = [status]
            while stack:
                s = stack.pop()
                if s.isDirectory():
                    stack.extend(fs.listStatus(s.getPath()))
                else:
                    h.update(f"{s.getPath()}|{s.getLen()}|{s.getModificationTime()};".encode())
    return h.hexdigest()[:16]
