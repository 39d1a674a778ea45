"""Tests that streaming jobs match the batch result regardless of arrival order, batch size and restarts."""

import sys
import threading
import time
from collections import defaultdict

import pytest

from fleetpulse.crosscheck import load_expected_sql
from fleetpulse.functions.times import to_millis
from fleetpulse.jobs import JOBS
from fleetpulse.settings import DAY, DEFAULTS, HOUR, MINUTE, Settings
from fleetpulse.sources.stored import DailyTable, KeyedTable
from fleetpulse.streaming.gateways import stream_gateway_sessions, stream_gateway_status
from fleetpulse.streaming.overheating import stream_overheat_alerts
from fleetpulse.streaming.runner import Pace, read_stream, run_stream
from fleetpulse.streaming.summaries import (
    get_latest_summary_table,
    stream_latest_summary,
)
from tests.awkward import generate_edge_case_fleet
from tests.support import (
    assert_matches_sql,
    make_daily_reports,
    make_single_sensor_tables,
    write_snapshot,
    write_table,
)
from tests.test_against_sql import SQL_STATEMENT_BY_JOB

FEEDS = ("endpoint_summaries", "gateway_heartbeats")

# The table each streaming job writes last. Failing just before it commits leaves a micro-batch partially applied.
FINAL_TABLE_BY_JOB = {
    "stream_latest_summary": "latest_summaries",
    "stream_fleet_report": "changes-batch",
    "stream_summary_ingest": "quarantined",
    "stream_facility_signal": "windows",
    "stream_overheat_alerts": "runs",
    "stream_gateway_status": "changes-batch",
    "stream_gateway_sessions": "gateway_sessions/sessions",
    "stream_outage_attribution": "diagnoses/version=00000004-changes",
    "stream_report_heartbeat_match": "matches",
}


def write_feed_batch(folder, table, batch_id, rows):
    write_table(folder / f"{table}.parquet" / f"part-{batch_id}.parquet", table, rows)


@pytest.mark.parametrize("name", FINAL_TABLE_BY_JOB)
def test_out_of_order_data_and_restart_do_not_change_result(
    spark, tmp_path, stopping, name
):
    job = JOBS[name]
    tables = generate_edge_case_fleet(seed=2)
    output = f"{tmp_path}/out"
    source = write_snapshot(
        tmp_path / "in", **{**tables, **{feed: tables[feed][::3] for feed in FEEDS}}
    )
    job(spark, source, output)
    for batch_id in (1, 2):
        for feed in FEEDS:
            write_feed_batch(tmp_path / "in", feed, batch_id, tables[feed][batch_id::3])
    with stopping(FINAL_TABLE_BY_JOB[name]):
        job(spark, source, output, pace=Pace(files_per_batch=1))
    result_df = job(spark, source, output, pace=Pace(files_per_batch=1))
    assert_matches_sql(result_df, source, load_expected_sql(SQL_STATEMENT_BY_JOB[name]))


def build_monthly_feeds(days):
    """Build daily feeds for 30 sensor/gateway pairs. Sensor 0 overheats every day, the rest on even days."""
    reports = [
        {
            **report,
            "summary_id": 100 * day + n,
            "reported_at": DEFAULTS.as_of + (day - 31) * DAY,
        }
        for day in days
        for n, report in enumerate(
            make_daily_reports(
                {"id": f"S{n}", "temperature": 20 if n and day % 2 else 70}
                for n in range(30)
            )
        )
    ]
    heartbeats = [
        {
            "gateway_id": f"G{row['summary_id'] % 100}",
            "health_check_date": to_millis(row["reported_at"]),
        }
        for row in reports
    ]
    return dict(zip(FEEDS, (reports, heartbeats)))


@pytest.mark.parametrize(
    ("name", "most_parts"),
    [
        ("stream_fleet_report", {"live_fleet_report": 1}),
        ("stream_outage_attribution", {"diagnoses": 1, "heartbeats": 1}),
        ("stream_gateway_sessions", {"sessions": 4, "beats": 1}),
        ("stream_facility_signal", {"windows": 3, "reports": 1}),
        ("stream_overheat_alerts", {"runs": 1, "cool": 1, "hot": 31}),
    ],
)
def test_single_row_batch_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, name, most_parts
):
    tables = make_single_sensor_tables(last_acquisition_date=DEFAULTS.as_of - DAY)
    facility_ids = range(30)
    tables["positions"] = [
        {**tables["positions"][0], "position_id": n, "board_id": n}
        for n in facility_ids
    ]
    tables["boards"] = [
        {"board_id": n, "asset_id": n, "activator_id": f"S{n}"} for n in facility_ids
    ]
    tables["assets"] = [{"asset_id": n, "facility_id": n} for n in facility_ids]
    tables["facilities"] = [{"facility_id": n, "tenant_id": 1} for n in facility_ids]
    tables["gateways"] = [
        {"gateway_id": f"G{n}", "facility_id": str(n), "health_check_date": 0}
        for n in facility_ids
    ]
    job, output = JOBS[name], f"{tmp_path}/out"
    source = write_snapshot(tmp_path / "in", **tables | build_monthly_feeds(range(30)))
    job(spark, source, output)
    for feed, rows in build_monthly_feeds([30]).items():
        write_feed_batch(tmp_path / "in", feed, 1, rows[:1])

    scanned_partitions = defaultdict(set)
    original_scan = KeyedTable._scan

    def spy_scan(table, folders, schema):
        scanned_partitions[table.folder.rpartition("/")[2]] |= {
            folder.partition("/")[2] for folder in folders
        }
        return original_scan(table, folders, schema)

    def run_stream_with_spy(*args):
        with monkeypatch.context() as patch:
            for table_class in (KeyedTable, DailyTable):
                patch.setattr(table_class, "_scan", spy_scan)
            run_stream(*args)

    monkeypatch.setattr(sys.modules[job.__module__], "run_stream", run_stream_with_spy)
    assert_matches_sql(
        job(spark, source, output),
        source,
        load_expected_sql(SQL_STATEMENT_BY_JOB[name]),
    )
    assert scanned_partitions.keys() == most_parts.keys()
    assert all(
        len(partitions) <= most_parts[table]
        for table, partitions in scanned_partitions.items()
    ), scanned_partitions


def test_late_reports_retract_and_reissue_alert(spark, tmp_path):
    reports = make_daily_reports(
        {"id": "S1", "temperature": temperature}
        for temperature in (70, 20, 71, 90, 72, 20)
    )
    source = write_snapshot(tmp_path / "in")
    for batch_id, (report_indices, expected_alerts) in enumerate(
        [([0, 2, 4, 5], [(0, 72)]), ([1], []), ([3], [(2, 90)])], 1
    ):
        write_feed_batch(
            tmp_path / "in",
            "endpoint_summaries",
            batch_id,
            [reports[i] for i in report_indices],
        )
        alerts_df = stream_overheat_alerts(spark, source, f"{tmp_path}/out")
        assert (
            alerts_df.select("first_summary_id", "peak_temperature").collect()
            == expected_alerts
        )


def test_late_heartbeat_merges_two_sessions(spark, tmp_path):
    source = write_snapshot(tmp_path / "in")
    for batch_id, (minutes, expected_counts) in enumerate(
        [([0, 60], [1, 1]), ([30, 60], [3])], 1
    ):
        timestamps = [to_millis(DEFAULTS.as_of + minute * MINUTE) for minute in minutes]
        rows = [
            {"gateway_id": "A", "health_check_date": millis} for millis in timestamps
        ]
        write_feed_batch(tmp_path / "in", "gateway_heartbeats", batch_id, rows)
        sessions_df = stream_gateway_sessions(spark, source, f"{tmp_path}/out")
        assert [row.beats for row in sessions_df.collect()] == expected_counts


def test_gateway_without_new_heartbeats_goes_offline_in_later_run(spark, tmp_path):
    heartbeats = [{"gateway_id": "A", "health_check_date": to_millis(DEFAULTS.as_of)}]
    source = write_snapshot(tmp_path / "in", gateway_heartbeats=heartbeats)
    for as_of, expected_connected in (
        (DEFAULTS.as_of, "Sim"),
        (DEFAULTS.as_of + HOUR, "Não"),
    ):
        status_df = stream_gateway_status(
            spark, source, f"{tmp_path}/out", Settings(as_of=as_of)
        )
        assert status_df.first().connected == expected_connected


def test_stateful_stream_processes_batches_with_aqe_enabled(spark, awkward, tmp_path):
    aqe_settings = []
    counts_df = (
        read_stream(spark, awkward, "gateway_heartbeats", Pace())
        .groupBy("gateway_id")
        .count()
    )

    def process_batch(batch_df, step):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run_stream(counts_df, process_batch, str(tmp_path), Pace())
    assert aqe_settings == ["true"]


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    source = write_snapshot(tmp_path / "in")
    output = f"{tmp_path}/out"
    table = get_latest_summary_table(spark, output)
    stream_thread = threading.Thread(
        target=stream_latest_summary, args=(spark, source, output, Pace("1 second"))
    )
    stream_thread.start()
    try:
        for batch_id, report in enumerate(make_daily_reports([{"id": "S1"}] * 2), 1):
            staging_path = (
                tmp_path / "in" / "endpoint_summaries.parquet" / f"_{batch_id}"
            )
            write_table(staging_path, "endpoint_summaries", [report])
            staging_path.rename(staging_path.with_name(f"part-{batch_id}.parquet"))
            deadline = time.monotonic() + 120
            while len(table.versions()) < batch_id and time.monotonic() < deadline:
                time.sleep(0.2)
            assert table.read().first().summary_id == report["summary_id"]
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
