"""Compare each job that has reference SQL with that query's result on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfrank.jobs import JOBS
from shelfrank.sql import list_statement_names
from tests.support import assert_tables_equal, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in list_statement_names() if name in JOBS]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on small tables."""

    def run_job(name: str, folder: str):
        return JOBS[name](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [(case["name"], request.getfixturevalue(case["tables"])) for case in cases]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, *job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["shop", "odd", "empty"])
def test_job_matches_reference_sql(results, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_tables_equal(results[name, folder].result(), run_reference_sql(folder, name))
