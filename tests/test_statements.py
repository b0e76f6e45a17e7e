"""Tests that each job's output matches its reference SQL, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_job_matches_sql
from txforge.catalog import get_table_jobs
from txforge.session import overriding
from txforge.statements import get_statement_path

JOBS_WITH_REFERENCE_SQL = [
    job for job in get_table_jobs().values() if get_statement_path(job).exists()
]

# The edge-case data runs with auto-broadcast disabled, to exercise the shuffle joins used at scale,
# and in a time zone with a fractional-hour offset.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(job, data_dir, settings):
        session = spark.newSession()
        with overriding(session, settings):
            assert_job_matches_sql(job, session, data_dir)

    futures, pool = {}, ThreadPoolExecutor(4)
    for item in request.session.items:
        if item.module is request.module:
            job, dataset = item.callspec.params["job"], item.callspec.params["dataset"]
            data_dir = request.getfixturevalue(dataset)
            futures[job, dataset] = pool.submit(
                compare, job, data_dir, SETTINGS[dataset]
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", SETTINGS)
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, job, dataset):
    comparisons[job, dataset].result()
