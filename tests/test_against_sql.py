"""Every job with an independent SQL statement returns the same rows as DuckDB.

Run on the smallest tables and, when present, on the copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from orderwash.plans import jobs, oracle
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows

NAMES = sorted(n for n in oracle.ORACLE_SQL if hasattr(jobs, n))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, duck, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(duck, oracle.ORACLE_SQL[name])
    assert diff(got, want) is None, diff(got, want)


def test_every_sql_statement_names_a_job():
    streamed = {n for n in oracle.ORACLE_SQL if n.startswith("streaming_")}
    assert set(oracle.ORACLE_SQL) - streamed <= set(NAMES)
