"""Tests that incrementally refreshed summaries match those of a full run."""

import json
from functools import partial
from random import Random

import pytest

from fleetpulse import Action, Rule, RuleError
from fleetpulse.crosscheck import load_expected_sql
from fleetpulse.operators.reports import latest_daily
from fleetpulse.plans.report import health, summary_store
from fleetpulse.plans.report.layout import REPORT_COLUMNS, get_report_table
from fleetpulse.plans.report.problem_log import (
    get_diagnosed_report_table,
    refresh_diagnoses,
)
from fleetpulse.plans.report.publish import (
    bi_extract,
    publish_action_report,
    refresh_fleet_report,
)
from fleetpulse.plans.report.star import load_star_model
from fleetpulse.plans.report.summary_store import SummaryStore
from fleetpulse.sources import scratch
from fleetpulse.sources.snapshot import read_table
from tests.awkward import generate_edge_case_fleet
from tests.support import assert_matches_sql, write_snapshot, write_table

PUBLISHERS = [
    partial(job, incremental=True)
    for job in (bi_extract, publish_action_report, load_star_model)
]


@pytest.fixture
def history(spark, tmp_path_factory):
    """Return a factory that writes and reads back reports with the given ids, each for sensor ``id % 50``."""

    def create_reports(ids, batch="L"):
        snapshot_dir = tmp_path_factory.mktemp("history")
        payloads = {
            n: {
                "id": str(n % 50),
                "type": "DAILY" if n % 7 else "WEEKLY",
                "batch": batch,
            }
            for n in ids
        }
        rows = [{"summary_id": n, "report": json.dumps(payloads[n])} for n in ids]
        write_table(
            snapshot_dir / "endpoint_summaries.parquet", "endpoint_summaries", rows
        )
        return read_table(spark, str(snapshot_dir), "endpoint_summaries")

    return create_reports


@pytest.fixture
def parsed(monkeypatch):
    """Capture the report DataFrames parsed by the store or by a full run."""
    parsed_dfs = []

    def parse_spy(reports_df, *fields):
        parsed_dfs.append(reports_df)
        return latest_daily(reports_df, *fields)

    for module in (summary_store, health):
        monkeypatch.setattr(module, "latest_daily", parse_spy)
    return parsed_dfs


def assert_summaries(summaries_df, ids):
    expected = {str(n % 50): n for n in sorted(ids) if n % 7}
    assert sorted(summaries_df.select("sensor", "summary_id").collect()) == sorted(
        expected.items()
    )


def test_parses_only_new_reports_and_pushes_down_watermark_filter(
    spark, tmp_path, history, parsed, capsys
):
    store = SummaryStore(spark, str(tmp_path))
    store.refresh(history(range(200)))
    assert_summaries(store.refresh(history([*range(230), 5, 229])), range(230))
    assert {row.summary_id for row in parsed[-1].collect()} == set(range(200, 230))
    parsed[-1].explain("formatted")
    assert "GreaterThanOrEqual(summary_id,200)" in capsys.readouterr().out
    assert_summaries(store.refresh(history(range(230))), range(230))
    assert len(parsed) == len(store.versions()) == 2


@pytest.mark.parametrize("late", [{3}, {-1, 0, 63, 64, 127, 190}])
def test_parses_late_reports_without_reparsing_adjacent_ids(
    spark, tmp_path, history, parsed, late
):
    store = SummaryStore(spark, str(tmp_path))
    initial_ids = set(range(192)) - late
    store.refresh(history(initial_ids))
    parsed.clear()
    assert_summaries(
        store.refresh(history([*initial_ids, *late, *late, 192])),
        {*initial_ids, *late, 192},
    )
    assert {row.summary_id for df in parsed for row in df.collect()} == {*late, 192}


def test_refresh_without_new_reports_writes_no_rows(
    spark, tmp_path, history, monkeypatch
):
    store = SummaryStore(spark, str(tmp_path))
    original_write = scratch._write
    written_dfs = []

    def write_spy(*args):
        written_dfs.append(original_write(*args))
        return written_dfs[-1]

    store.refresh(history(range(200)))
    monkeypatch.setattr(scratch, "_write", write_spy)
    assert_summaries(store.refresh(history([*range(200), 7])), range(200))
    assert sum(df.count() for df in written_dfs) == 0 and len(store.versions()) == 1


def test_ledger_tracks_ids_despite_duplicates_and_null_rows(spark, tmp_path, history):
    store = SummaryStore(spark, f"{tmp_path}/out")
    write_table(
        tmp_path / "endpoint_summaries.parquet",
        "endpoint_summaries",
        [{}, {"summary_id": 3}],
    )
    null_reports_df = read_table(spark, str(tmp_path), "endpoint_summaries")
    store.refresh(history([1, 1, 2, 64]).unionByName(null_reports_df))
    assert_summaries(
        store.refresh(history([-1, 1, 128, 128]).unionByName(null_reports_df)),
        [-1, 1, 128],
    )
    ledger_df = spark.read.parquet(f"{store.current()[-1].path}/ledger").dropna()
    assert dict(ledger_df.collect()) == {-1: -(2**63), 0: 0b1010, 2: 1}


def test_does_not_scan_reports_or_ledger_just_to_collect_stats(
    spark, tmp_path, history, parsed, monkeypatch
):
    store = SummaryStore(spark, f"{tmp_path}/out")
    initial_df = history(range(0, 200, 2))
    original_collect = type(initial_df).collect
    scanned_files = []

    def collect_spy(df):
        scanned_files.extend(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(type(initial_df), "collect", collect_spy)
    store.refresh(initial_df)
    assert_summaries(store.refresh(history(range(210))), range(210))
    assert scanned_files and not [
        file
        for file in scanned_files
        if "endpoint_summaries" in file or "/ledger/" in file
    ]
    # The second refresh parses late-arriving and new reports in a single pass.
    assert len(parsed) == 2


def test_empty_reports_and_duplicate_input_files_do_not_affect_summaries(
    spark, tmp_path, history
):
    store = SummaryStore(spark, f"{tmp_path}/out")
    empty_reports_path = tmp_path / "blank.parquet"
    rows = [{"summary_id": 300}, {"summary_id": 301, "report": '{"type": "DAILY"}'}]
    write_table(empty_reports_path, "endpoint_summaries", rows)
    for ids in ([], [2, 52, 70], [1, 2, 53, 70, 302]):
        reports_df = spark.read.parquet(
            str(empty_reports_path), *history(ids).inputFiles() * 2
        )
        assert_summaries(store.refresh(reports_df), ids)


def test_empty_store_ingests_first_reports(spark, tmp_path, history):
    store = SummaryStore(spark, str(tmp_path))
    store.refresh(history([]))
    assert_summaries(store.refresh(history([-3, 1, 51])), [-3, 1, 51])


def test_refresh_matches_full_run_with_late_expired_and_deleted_reports(
    spark, tmp_path, history, stopping
):
    store = SummaryStore(spark, str(tmp_path))
    rng = Random(2)
    ids = {-(2**63), -1, *rng.sample(range(300), 150)} - {191, 2**63 - 2}
    store.refresh(history(ids))
    with stopping("sensor_summaries"):
        store.refresh(history([9000]))
    retained_ids = {n for n in ids if n > 120}
    for current_ids in (
        ids | {191, 2**63 - 2},
        retained_ids | {400},
        set(rng.sample(sorted(retained_ids), 40)),
        set(),
    ):
        assert_summaries(store.refresh(history(current_ids)), current_ids)


def test_reports_updated_in_place_require_rebuild(spark, tmp_path, history):
    store = SummaryStore(spark, str(tmp_path))
    store.refresh(history([1], "wrong"))
    assert store.refresh(history([1], "right")).first().batch == "wrong"
    assert store.rebuild(history([1], "right")).first().batch == "right"


def test_refreshed_report_matches_full_run(spark, awkward, tmp_path, parsed):
    tables = generate_edge_case_fleet()
    output_dir = f"{tmp_path}/out"
    tables["endpoint_summaries"] = [
        row for row in tables["endpoint_summaries"] if row["summary_id"] < 850
    ]
    refresh_fleet_report(
        spark, write_snapshot(tmp_path / "earlier", **tables), output_dir
    )
    refresh_fleet_report(spark, awkward, output_dir)
    assert min(row.summary_id for row in parsed[-1].collect()) == 850
    assert_matches_sql(
        get_report_table(spark, output_dir).read(),
        awkward,
        load_expected_sql("fleet_health_report"),
    )


def test_new_reports_are_parsed_once_across_daily_jobs(
    spark, awkward, tmp_path, parsed
):
    output_dir = str(tmp_path)
    expected_sql = load_expected_sql("fleet_health_report")
    initial_df = read_table(spark, awkward, "endpoint_summaries").filter(
        "summary_id < 850"
    )
    SummaryStore(spark, output_dir).rebuild(initial_df)
    parsed.clear()
    refresh_diagnoses(spark, awkward, output_dir)
    published_dfs = (job(spark, awkward, output_dir) for job in PUBLISHERS)
    for result_df in (
        get_diagnosed_report_table(spark, output_dir).read(),
        *published_dfs,
    ):
        assert_matches_sql(result_df.select(*REPORT_COLUMNS), awkward, expected_sql)
    (new_reports_df,) = parsed
    assert min(row.summary_id for row in new_reports_df.collect()) == 850


@pytest.mark.parametrize("job", [*PUBLISHERS, refresh_diagnoses, refresh_fleet_report])
def test_rejects_invalid_rule_before_writing_summaries(spark, empty, tmp_path, job):
    with pytest.raises(RuleError, match="'Mistake'"):
        job(spark, empty, str(tmp_path), late_rules=[Rule("voltge < 3", "Mistake")])
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "job", [partial(publish_action_report, incremental=True), refresh_diagnoses]
)
def test_rejects_invalid_action_before_writing_summaries(spark, empty, tmp_path, job):
    with pytest.raises(RuleError, match="'Mistake'"):
        job(spark, empty, str(tmp_path), actions={"Mistake": Action(1, "Swap", True)})
    assert not list(tmp_path.iterdir())
