"""Jobs compared with their DuckDB reference SQL on the landed test tables."""

from __future__ import annotations

import duckdb
import pytest
from compare import duckdb_rows, first_difference, spark_rows

from blotter.operators.reference_sql import REFERENCE_SQL
from blotter.plans import analyses, refresh

TABLES = ["incident_reports", "fetch_runs", "fetch_pages", "police_areas", "offense_codes", "mo_codes"]


def job(name):
    return getattr(refresh, name, None) or getattr(analyses, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, duck, name):
    got = spark_rows(job(name)(spark, folder))
    want = duckdb_rows(duck, REFERENCE_SQL[name])
    assert got == want, first_difference(got, want)
