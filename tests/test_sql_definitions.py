"""Verify that every job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clinilake.cli import JOBS
from clinilake.sql import has_sql
from tests.support.comparing import assert_matches_sql
from tests.support.faults import NO_BROADCAST_SETTINGS

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql(job)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_its_sql
    ]

    # Disable broadcast joins for the "awkward" dataset so that it exercises the salted joins.
    no_broadcast_spark = spark.newSession()
    for key, value in NO_BROADCAST_SETTINGS.items():
        no_broadcast_spark.conf.set(key, value)

    def run_job(tables: str, name: str, data_dir: str):
        return JOBS[name](
            no_broadcast_spark if tables == "awkward" else spark, data_dir
        ).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_job, *case, request.getfixturevalue(case[0]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_its_sql(request, results, tables, name):
    result = results.pop((tables, name)).result()
    assert_matches_sql(result, JOBS[name], request.getfixturevalue(tables))
    assert tables == "empty" or result.num_rows > 0
