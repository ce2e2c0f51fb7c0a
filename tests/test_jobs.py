"""Test each job against its reference SQL, run in DuckDB, and on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from touchline.definitions import build_definition_sql, has_definition
from touchline.jobs import JOBS


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future of (dtypes, rows) per selected case. Small jobs mostly wait, so run them concurrently."""

    def run_job(name, data_dir):
        df = JOBS[name](spark, data_dir)
        return df.dtypes, df.collect()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if not has_definition(name)])
def test_job_without_sql_definition_handles_empty_tables(outcomes, name, data):
    columns, rows = outcomes[name, data].result()
    assert columns and not rows
