"""Every read-only job runs to completion on the odd tables (NULLs, repeated
rows, repeated keys) and returns rows with its declared columns."""

from __future__ import annotations

import pytest

from tests.test_plans import read_only_jobs

JOBS = read_only_jobs()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_odd_rows(spark, odd_tables, name, job):
    df = job(spark, odd_tables)
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)
