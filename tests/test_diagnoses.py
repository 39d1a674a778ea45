"""Tests for publishing, refreshing and backtesting diagnoses, with hand-computed expected results."""

import csv
import json
from datetime import datetime

import pytest

from fleetpulse import Action, Rule, RuleError, Settings
from fleetpulse.plans.report.backtest import rule_backtest
from fleetpulse.plans.report.health import fleet_health_report
from fleetpulse.plans.report.layout import HEADERS, REPORT_COLUMNS
from fleetpulse.plans.report.maintenance import house_rules, maintenance_actions
from fleetpulse.plans.report.problem_log import (
    get_diagnosed_report_table,
    problem_log,
    refresh_diagnoses,
)
from fleetpulse.plans.report.publish import publish_action_report
from tests.support import assert_same_rows, make_single_sensor_tables, write_snapshot

RULES = {
    "early_rules": [Rule("voltage < 3", "Low")],
    "late_rules": [Rule("voltage < 2", "Flat")],
    "actions": {"Low": Action(2, "Order", False), "Flat": Action(1, "Swap", True)},
}


@pytest.fixture
def fleet(tmp_path_factory):
    """Return a function that writes a snapshot with the given battery voltage for each position."""

    def write_fleet_snapshot(voltages):
        tables = make_single_sensor_tables()
        (position,) = tables.pop("positions")
        positions = [
            {**position, "position_id": n, "battery_voltage": v}
            for n, v in voltages.items()
        ]
        return write_snapshot(
            tmp_path_factory.mktemp("fleet"), **tables, positions=positions
        )

    return write_fleet_snapshot


def read_published_output(output):
    """Read the CSV files listed in the manifest, as an external consumer without this library would."""
    rows = []
    for line in (output / "action_report" / "current.txt").read_text().splitlines():
        with (output / "action_report" / line).open(
            encoding="utf-8", newline=""
        ) as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == [
                *(HEADERS[name] for name in REPORT_COLUMNS),
                "Ação",
                "Prioridade",
            ]
            rows += [
                (row["Position"], row["Problema"], row["Ação"], row["Prioridade"])
                for row in reader
            ]
    return sorted(rows)


def test_manifest_always_points_to_one_complete_report(
    spark, fleet, tmp_path, stopping
):
    output = tmp_path / "relatório de ações"
    new_snapshot = fleet({1: 1.5, 3: 3.6})
    publish_action_report(spark, fleet({1: 1.5, 2: 3.6}), str(output))
    with stopping("action_report"):
        publish_action_report(spark, new_snapshot, str(output), **RULES)
    assert read_published_output(output) == [
        ("1", "Normal", "", ""),
        ("2", "Normal", "", ""),
    ]
    assert publish_action_report(spark, new_snapshot, str(output), **RULES).count() == 2
    assert read_published_output(output) == [
        ("1", "Flat", "Swap", "1"),
        ("3", "Normal", "", ""),
    ]


def test_published_report_merges_health_report_with_maintenance_diagnoses(
    spark, awkward
):
    expected = {
        row.position_id: row.asDict()
        for row in fleet_health_report(spark, awkward).collect()
    }
    for row in maintenance_actions(spark, awkward).collect():
        diagnosis_columns = (
            "problem",
            "problem_2",
            "problem_3",
            "problem_4",
            "action",
            "priority",
        )
        expected[row.position_id] |= {name: row[name] for name in diagnosis_columns}
    rows = publish_action_report(spark, awkward, **house_rules()).collect()
    assert_same_rows(rows, (row.values() for row in expected.values()))


def test_empty_fleet_publishes_headers_only(spark, empty, tmp_path):
    assert publish_action_report(spark, empty, str(tmp_path), **RULES).isEmpty()
    assert read_published_output(tmp_path) == []


@pytest.mark.parametrize(
    "wrong",
    [
        {"early_rules": [Rule("voltge < 3", "Mistake")]},
        {"early_rules": [Rule("voltage <", "Mistake")]},
        {"late_rules": [Rule("firmware", "Mistake")]},
        {"late_rules": [Rule("voltage < avg(voltage)", "Mistake")]},
        {**RULES, "actions": {"Mistake": Action(1, "Swap", True)}},
    ],
)
def test_invalid_rule_or_action_raises_with_label_before_writing(
    spark, empty, tmp_path, wrong
):
    with pytest.raises(RuleError, match="'Mistake'.* cannot be applied"):
        publish_action_report(spark, empty, str(tmp_path), **wrong)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("stopped_in", ["problem_log", "diagnosed_report"])
def test_refresh_logs_each_change_exactly_once_after_interruption(
    spark, fleet, tmp_path, stopping, stopped_in
):
    output = f"{tmp_path}/out"
    new_snapshot = fleet({2: 3.6, 3: 1.5, 4: 2.4, 5: 2.5})
    initial_entries = refresh_diagnoses(
        spark, fleet({1: 2.5, 2: 2.5, 3: 2.5, 4: 2.5}), output, **RULES
    ).collect()
    assert_same_rows(
        initial_entries, [(n, "Low", "raised", None, "Order") for n in (1, 2, 3, 4)]
    )
    with stopping(stopped_in):
        refresh_diagnoses(spark, fleet({9: 1.0}), output, **RULES)
    expected_entries = [
        (1, "Low", "retired", "Order", None),
        (2, "Low", "cleared", "Order", None),
        (3, "Flat", "raised", "Order", "Swap"),
        (5, "Low", "raised", None, "Order"),
    ]
    assert_same_rows(
        refresh_diagnoses(spark, new_snapshot, output, **RULES).collect(),
        expected_entries,
    )
    assert refresh_diagnoses(spark, new_snapshot, output, **RULES).isEmpty()
    assert_same_rows(
        [row[2:] for row in problem_log(spark, output).read().collect()],
        initial_entries + expected_entries,
    )
    report_df = (
        get_diagnosed_report_table(spark, output)
        .read()
        .select("position_id", "voltage", "findings", "priority")
    )
    expected_report = [
        (2, 3.6, [], None),
        (3, 1.5, ["Flat", "Low"], 1),
        (4, 2.4, ["Low"], 2),
        (5, 2.5, ["Low"], 2),
    ]
    assert_same_rows(report_df.collect(), expected_report)


def test_finding_displaced_from_problem_columns_is_not_logged(spark, fleet, tmp_path):
    rules = [Rule("true", "Old"), *(Rule("voltage < 3", label) for label in "ABCDD")]
    refresh_diagnoses(spark, fleet({1: 3.6}), str(tmp_path), late_rules=rules)
    entries_df = refresh_diagnoses(
        spark, fleet({1: 2.5}), str(tmp_path), late_rules=rules
    )
    assert_same_rows(
        entries_df.collect(), [(1, label, "raised", None, None) for label in "ABCD"]
    )
    row = get_diagnosed_report_table(spark, str(tmp_path)).read().first()
    assert "Old" in row.findings and "Old" not in (
        row.problem,
        row.problem_2,
        row.problem_3,
        row.problem_4,
    )


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write a snapshot with daily reports from sensor A on January 10, 13 and 17 and B on 26 and 27 (local time)."""
    reports = [
        (datetime(2024, 1, 10, 12), {"id": "A", "temperature": 20}),
        (datetime(2024, 1, 11, 2, 59), {"id": "A", "temperature": 60.01}),
        (
            datetime(2024, 1, 13, 12),
            {"id": "A", "temperature": 70, "lastCollectRSSI": -91},
        ),
        (datetime(2024, 1, 15, 12), {"id": "A", "temperature": 70, "type": "WEEKLY"}),
        (datetime(2024, 1, 17, 3), {"id": "A", "temperature": "7,0"}),
        (
            datetime(2024, 1, 26, 12),
            {"id": "B", "temperature": 60, "lastCollectRSSI": -95},
        ),
        (datetime(2024, 1, 27, 12), {"id": "B", "temperature": 70}),
        (None, {"id": "C", "temperature": 70}),
    ]
    rows = [
        {
            "summary_id": n,
            "reported_at": reported_at,
            "report": json.dumps({"type": "DAILY", **fields}),
        }
        for n, (reported_at, fields) in enumerate(reports)
    ]
    sensor_asset_pairs = [("A", 1), ("A", 2), ("A", 2), ("B", 3), ("B", None)]
    tickets = [
        {"asset_id": 1, "created_at": datetime(2024, 1, 12)},
        {"asset_id": 2, "created_at": datetime(2024, 1, 14, 2, 59)},
        {"asset_id": 2, "created_at": datetime(2024, 1, 20, 12)},
        {
            "asset_id": 3,
            "created_at": datetime(2024, 1, 28),
            "deleted_at": datetime(2024, 1, 29),
        },
        {"asset_id": None, "created_at": datetime(2024, 1, 28)},
    ]
    return write_snapshot(
        tmp_path_factory.mktemp("history"),
        endpoint_summaries=rows * 2,
        boards=[
            {"board_id": n, "activator_id": sensor_id, "asset_id": asset_id}
            for n, (sensor_id, asset_id) in enumerate(sensor_asset_pairs)
        ],
        occurrences=[
            {"occurrence_id": n, **ticket} for n, ticket in enumerate(tickets)
        ],
    )


def test_backtest_scores_each_rule_against_subsequent_outcomes(spark, history):
    expected = [
        ("demo_hot", "silence", 4, 2, 2, 1, 0.5, 0.5),
        ("demo_hot", "ticket", 4, 2, 2, 1, 0.5, 0.5),
        ("demo_drain", "silence", 4, 0, 2, 0, None, 0.0),
        ("demo_drain", "ticket", 4, 0, 2, 0, None, 0.0),
        ("demo_signal", "silence", 4, 2, 2, 1, 0.5, 0.5),
        ("demo_signal", "ticket", 4, 2, 2, 0, 0.0, 0.0),
    ]
    assert_same_rows(rule_backtest(spark, history).collect(), expected)


def test_backtest_accepts_custom_rules_as_of_and_days_ahead(spark, history):
    rules = [Rule("temperature = 20", "Odd"), Rule("RSSI < -90", "Odd")]
    scores_df = rule_backtest(
        spark, history, Settings(as_of=datetime(2024, 1, 18, 12)), rules, days_ahead=1
    )
    expected = [
        ("Odd", "silence", 2, 2, 2, 2, 1.0, 1.0),
        ("Odd", "ticket", 2, 2, 1, 1, 0.5, 1.0),
    ]
    assert_same_rows(scores_df.collect(), expected)


def test_backtest_rejects_rule_on_column_missing_from_reports(spark, history):
    with pytest.raises(RuleError, match="'Low'"):
        rule_backtest(spark, history, rules=[Rule("voltage < 3", "Low")])
