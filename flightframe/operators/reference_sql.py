"""Reference SQL for the queries, as plain SQL over tables registered under their
own names.  Each statement states what a query returns in a different shape from
the Spark plan (correlated subqueries, recursive CTEs, one window over everything),
so that the two can be checked against each other, e.g. in DuckDB."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, from the ``sql`` folder beside the operators."""
    folder = resources.files("flightframe.operators") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
