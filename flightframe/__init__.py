"""flightframe: air-travel reporting and booking operations as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames built from Spark's own
joins, aggregates and windows, so Catalyst plans it and the work spreads over the
cluster.  The table bundle (:class:`flightframe.sources.tables.Tables`) is the common
input; :mod:`flightframe.plans.jobs` has one ``(spark, path)`` entry point per query.
"""

from flightframe.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
