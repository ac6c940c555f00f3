"""Contract tests that apply to every job."""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from forecourt import jobs
from forecourt.equivalents import get_equivalent_sql
from forecourt.session import session_settings
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, collect_rows, run_sql

JOBS = [getattr(jobs, name) for name in jobs.__all__]
JOBS_WITH_SQL_EQUIVALENT = [job for job in JOBS if get_equivalent_sql(job)]
FIXED_ROW_COUNTS = {
    "column_profile": 10,
    "validation_report": 10,
    "full_run_resume": 4,
    "fetch_and_export": 3,
}


def run_selected_jobs(request, spark, input_dir: str) -> dict[Callable, Future]:
    """Run each job whose test uses the calling fixture and return a future of (columns, rows) per job.

    The jobs are small, so they run concurrently.
    """

    def run_job(job: Callable) -> tuple[list[str], list[tuple]]:
        result_df = job(spark, input_dir)
        return result_df.columns, collect_rows(result_df)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in (test.callspec.params["job"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


def assert_matches_sql(job: Callable, future: Future, input_dir: str) -> None:
    (columns, rows), (expected_columns, expected_rows) = future.result(), run_sql(
        input_dir, get_equivalent_sql(job)
    )
    assert columns == expected_columns
    assert expected_rows
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("job", JOBS_WITH_SQL_EQUIVALENT)
def test_matches_equivalent_sql(job, sample_results, data_dir):
    assert_matches_sql(job, sample_results[job], data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL_EQUIVALENT)
def test_matches_equivalent_sql_on_edge_cases_with_skew_handling(
    job, awkward_results, awkward_dir
):
    assert_matches_sql(job, awkward_results[job], awkward_dir)


@pytest.mark.parametrize("job", JOBS)
def test_runs_on_empty_tables(job, empty_results):
    _, rows = empty_results[job].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(job.__name__, 0)


def test_every_job_has_docstring_and_requires_only_spark_and_data_dir():
    for job in JOBS:
        required = [
            name
            for name, param in inspect.signature(job).parameters.items()
            if param.default is param.empty
        ]
        assert required == ["spark", "data_dir"]
        assert inspect.getdoc(job)
