"""Verify that each job with a reference query in a ``*_sql`` module returns the same rows."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from staycourse.catalog import all_jobs
from tests.helpers import (
    SMALL_DATA_DIR,
    query_duckdb,
    assert_same_rows,
    size_checks_failing,
)


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [job for job in all_jobs().values() if get_reference_sql(job)]


@pytest.fixture(scope="module", params=["standard", "awkward"])
def data_dir(request):
    return (
        SMALL_DATA_DIR
        if request.param == "standard"
        else request.getfixturevalue("awkward")
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, forcing large-table code paths for the edge-case data."""
    tests = [test for test in request.session.items if test.module is request.module]
    jobs = {test.callspec.params["job"] for test in tests}
    size_check_context = (
        nullcontext() if data_dir == SMALL_DATA_DIR else size_checks_failing(spark)
    )
    with size_check_context, ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job_fn: job_fn(spark, data_dir).toArrow(), job)
            for job in jobs
        }


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_output_matches_reference_sql(data_dir, results, job):
    assert_same_rows(
        results[job].result(), query_duckdb(get_reference_sql(job), data_dir)
    )
