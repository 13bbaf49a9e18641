"""Order-free comparison of query results from Spark and from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from flightframe.sources.schemas import TABLE_NAMES


def duckdb_result(path: str, sql: str, tables=TABLE_NAMES) -> list[tuple]:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
        return (2, f"{float(d):.9g}") if d != d.to_integral_value() else (3, str(int(d)))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"spark {len(a)} rows, duckdb {len(b)} rows\n only in spark: {only_a}\n"
            f" only in duckdb: {only_b}")
