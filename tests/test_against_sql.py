"""Compare each job that can be expressed in SQL with its reference statement run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import fleetpulse
from fleetpulse.crosscheck import load_expected_sql
from fleetpulse.jobs import JOBS
from tests.support import assert_matches_sql

SQL_STATEMENT_NAMES = {
    path.stem for path in Path(fleetpulse.__file__).parent.rglob("*.sql")
} - {"shared_views"}

# Maps each job to the name of the SQL statement that produces its expected result.
SQL_STATEMENT_BY_JOB = {job: job for job in JOBS if job in SQL_STATEMENT_NAMES} | {
    "bi_extract": "fleet_health_report",
    "stream_fleet_report": "fleet_health_report",
    "stream_latest_summary": "latest_summaries",
    "stream_summary_ingest": "ingested_reports",
    "stream_facility_signal": "facility_signal_windows",
    "stream_overheat_alerts": "overheat_alerts",
    "stream_gateway_status": "current_gateway_status",
    "stream_gateway_sessions": "gateway_sessions",
    "stream_outage_attribution": "current_outage_attribution",
    "stream_report_heartbeat_match": "report_heartbeat_matches",
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one cannot saturate the CPU cores."""

    def compare(job, source):
        assert_matches_sql(
            JOBS[job](spark, source),
            source,
            load_expected_sql(SQL_STATEMENT_BY_JOB[job]),
        )

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if "comparisons" in item.fixturenames:
            job, snapshot = (
                item.callspec.params["job"],
                item.callspec.params["snapshot"],
            )
            futures[job, snapshot] = pool.submit(
                compare, job, request.getfixturevalue(snapshot)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_is_used():
    assert set(SQL_STATEMENT_BY_JOB.values()) == SQL_STATEMENT_NAMES


@pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL_STATEMENT_BY_JOB)
def test_job_matches_reference_sql(comparisons, job, snapshot):
    comparisons[job, snapshot].result()
