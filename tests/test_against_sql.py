"""Test every job that has a single correct result against its brute-force SQL reference query."""

from pathlib import Path

import pytest

from steadyfit import plans, streaming
from steadyfit.catalog import get_all_jobs
from steadyfit.plain_sql import load_plain_sql

EXACT_JOBS = {name: job for name, job in get_all_jobs().items() if load_plain_sql(job)}


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql(tables, name):
    tables.assert_matches_sql(EXACT_JOBS[name])


def test_every_sql_file_belongs_to_a_job():
    package_dirs = (Path(package.__file__).parent for package in (plans, streaming))
    query_names = {
        path.stem for package_dir in package_dirs for path in package_dir.rglob("*.sql")
    }
    assert query_names - {"shared_terms"} == set(EXACT_JOBS)
