"""Every query with reference SQL gives the same rows on Spark as the SQL on DuckDB."""

from __future__ import annotations

import importlib

import pytest

from starlathe.plans.oracle import ORACLE_SQL
from tests.compare import duckdb_rows, same_rows

MODULES = ["music", "music_loads", "arrivals", "arrivals_loads", "demographics", "rental",
           "bikes", "documents", "locations", "posts", "reviews", "service", "state_profile", "catalog_loads"]
#: Loads with a run for each of 30 files; two sizes are enough for them.
FILE_BY_FILE = {"daily_table_refresh", "user_change_stamps"}
SCALES = ["sf_small", "odd_tables", "sf_mid"]
CASES = [(name, scale) for name in sorted(ORACLE_SQL) for scale in SCALES[:2 if name in FILE_BY_FILE else 3]]


def job_for(name: str):
    for mod in MODULES:
        m = importlib.import_module(f"starlathe.plans.{mod}")
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name,scale", CASES)
def test_matches_reference_sql(spark, name, scale, request):
    tables_dir = request.getfixturevalue(scale)
    got = [tuple(r) for r in job_for(name)(spark, tables_dir).collect()]
    want = duckdb_rows(tables_dir, ORACLE_SQL[name])
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
