"""Test that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from beatbook.catalog import JOBS, RECIPE_JOBS, TABLE_JOBS
from beatbook.plain_sql import sql_for
from tests.building import LARGE_DATA_SETTINGS, settings
from tests.comparison import assert_matches_sql

EXACT_JOBS = [job.__name__ for job in TABLE_JOBS if sql_for(job)]

# Jobs that execute differently when lookup tables are too large to broadcast and rows span many partitions.
SIZE_DEPENDENT_JOBS = [
    "case_status_history",
    "crime_series",
    "double_filed_reports",
    "export_reports_in_order",
    "fill_missing_coordinates",
    "hotspot_zones",
    "income_deciles",
    "merge_report_feed",
    "near_repeat_reports",
    "similar_mo_reports",
    "station_coverage_rings",
    "unmatched_areas",
    "validate_reports",
    "weapon_incidents_by_division",
]


def check(spark, name, data_dir):
    assert_matches_sql(JOBS[name](spark, data_dir), sql_for(JOBS[name]), data_dir)


def run_comparisons_concurrently(request, spark, data_dir) -> dict[str, Future]:
    """Run the SQL comparison for every selected test that uses the requesting fixture.

    A single job on such a small dataset leaves most cores idle, so the jobs run concurrently and
    each test then reads the result from its own future.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in job_names}


@pytest.fixture(scope="module")
def city_checks(request, spark, city_dir):
    return run_comparisons_concurrently(request, spark, city_dir)


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    return run_comparisons_concurrently(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def large_input_checks(request, spark, awkward_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        return run_comparisons_concurrently(request, spark, awkward_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_city_dataset(city_checks, name):
    city_checks[name].result()


@pytest.mark.parametrize(
    "name", EXACT_JOBS + [recipe.__name__ for recipe in RECIPE_JOBS]
)
def test_job_matches_sql_on_edge_case_rows(awkward_checks, name):
    awkward_checks[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_with_large_data_settings(large_input_checks, name):
    large_input_checks[name].result()
