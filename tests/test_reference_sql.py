"""Every query against its reference SQL run by DuckDB over the same Parquet files."""

import pytest

from flightframe.operators.reference_sql import reference_sql
from flightframe.plans import jobs as batch_jobs
from flightframe.streaming import jobs as stream_jobs
from tests.compare import diff, duckdb_result

SQL = reference_sql()


def _job(name):
    return getattr(batch_jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, scale, name):
    path = f"{data_dir}/{scale}"
    got = _job(name)(spark, path).collect()
    want = duckdb_result(path, SQL[name])
    assert not diff(got, want), diff(got, want)
