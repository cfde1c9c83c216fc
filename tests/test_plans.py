"""Plan checks: no query joins without keys, and Python runs only where a
query needs the similarity score."""

from __future__ import annotations

import contextlib
import importlib
import io

import pytest

MODULES = ["music", "arrivals", "demographics", "rental", "bikes", "documents", "locations",
           "posts", "reviews", "service", "state_profile"]
PYTHON_ALLOWED = {"demographics_population"}


#: Jobs that write tables before they return a plan.
STORING = ("bike_trip_backfill_job", "rental_star_fact_job", "revenue_title_city_month_star_job",
           "posts_master_load_job", "review_csv_load_job", "play_log_json_load_job",
           "artist_location_enrichment_job", "artists_by_country_job", "title_search_job")


def read_only_jobs():
    jobs = []
    for mod in MODULES:
        m = importlib.import_module(f"starlathe.plans.{mod}")
        for name in sorted(dir(m)):
            if name.endswith("_job") and not name.startswith("_") and name not in STORING:
                jobs.append((name[:-4], getattr(m, name)))
    return jobs


@pytest.mark.parametrize("name,job", read_only_jobs(), ids=[n for n, _ in read_only_jobs()])
def test_plan_has_no_keyless_join_or_stray_python(spark, sf_small, name, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, sf_small).explain(mode="formatted")
    plan = buf.getvalue()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
