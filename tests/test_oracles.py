"""Every table with a DuckDB formulation equals it on the sample tables."""

import pytest

from compare import duck, diff
from conftest import data_dir
from shopflow import jobs, stream_jobs
from shopflow.oracles import ORACLE_SQL


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb(spark, tables, name):
    d, con = tables
    problem = diff(_job(name)(spark, d), con, ORACLE_SQL[name])
    assert problem is None, problem
