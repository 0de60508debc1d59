"""Verify that every job with a plain SQL definition returns exactly the same result as that SQL."""

import inspect
from functools import partial
from pathlib import Path

import pytest

from orderlake.cli import discover_jobs
from orderlake.definitions import get_sql_definition
from tests.support import assert_matches_sql, submit_concurrently

SQL_DEFINED_JOBS = {
    name: job for name, job in discover_jobs().items() if get_sql_definition(job)
}


@pytest.fixture(
    scope="module",
    params=[
        ("sample", "spark"),
        ("awkward", "spark"),
        ("awkward", "spark_at_scale"),
        ("empty", "spark"),
    ],
    ids="-".join,
)
def comparisons(request):
    data_dir, spark = map(request.getfixturevalue, request.param)

    def assert_job_matches_sql(job):
        assert_matches_sql(job(spark, data_dir), get_sql_definition(job), data_dir)

    comparison_tests = [
        item
        for item in request.session.items
        if item.function is test_job_matches_its_definition
    ]
    selected_names = {item.callspec.params["name"] for item in comparison_tests}
    yield from submit_concurrently(
        {
            name: partial(assert_job_matches_sql, job)
            for name, job in SQL_DEFINED_JOBS.items()
            if name in selected_names
        }
    )


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_its_definition(comparisons, name):
    comparisons[name].result()


def test_every_sql_file_belongs_to_a_job():
    package_dirs = {
        Path(inspect.getfile(job)).parent for job in discover_jobs().values()
    }
    assert {
        path.stem for package_dir in package_dirs for path in package_dir.glob("*.sql")
    } == set(SQL_DEFINED_JOBS)
