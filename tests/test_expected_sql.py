"""Check that every job with a reference SQL query matches it exactly on dirty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.cli import discover_jobs
from millrace.plans.expected import load_expected_sql
from tests.support import assert_matches_sql

JOBS = discover_jobs()
STATEMENTS = load_expected_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_tables):
    """Check the selected jobs concurrently, since one job on small data leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, rough_tables), rough_tables, STATEMENTS[name]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in STATEMENTS])
def test_job_matches_expected_sql(comparisons, name):
    comparisons[name].result()
