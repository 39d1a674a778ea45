"""Test replayed diagnoses against the daily report run on manually built point-in-time tables."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetpulse import Action, Rule, RuleError
from fleetpulse.operators.problems import get_referenced_columns
from fleetpulse.operators.reports import (
    READING_FIELDS,
    get_required_fields,
    with_fields,
    with_unread_fields,
)
from fleetpulse.plans.report.backtest import rule_backtest
from fleetpulse.plans.report.health import (
    assess_fleet,
    read_report_sources,
    with_readings_and_version,
)
from fleetpulse.plans.report.history import (
    diagnosis_history,
    diagnosis_history_backfill,
    problem_episode_scorecard,
)
from fleetpulse.plans.report.maintenance import (
    ASSET_RULES,
    maintenance_actions,
    build_sensor_rules,
)
from fleetpulse.plans.report.replay import Cuts, replay_fleet
from fleetpulse.settings import DAY, DEFAULTS, HOUR, MICROSECOND
from fleetpulse.sources.snapshot import read_table
from tests.awkward import generate_edge_case_fleet
from tests.support import (
    assert_same_rows,
    frame,
    make_single_sensor_tables,
    write_snapshot,
)


def cutoff_on_day(day):
    return datetime(2024, 1, day, 1)


def rewind_tables(tables, cutoff):
    """Return the tables as of ``cutoff`` and the IDs of positions whose last signal is after it."""

    def is_after_cutoff(timestamp):
        return timestamp is not None and timestamp > cutoff

    def clear_future_timestamps(row):
        return row | {
            name: None
            for name in ("deleted_at", "closed_at")
            if is_after_cutoff(row.get(name))
        }

    def get_daily_sensor_id(row):
        try:
            report = json.loads(row["report"])
            return report["id"] if report["type"] == "DAILY" else None
        except (ValueError, TypeError, KeyError):
            return None

    as_of_tables = {
        name: [
            clear_future_timestamps(row)
            for row in rows
            if not is_after_cutoff(row.get("updated_at") or row.get("reported_at"))
        ]
        for name, rows in tables.items()
    }
    sorted_summaries = sorted(
        as_of_tables["endpoint_summaries"],
        key=lambda row: row["reported_at"] or datetime.min,
    )
    last_reported_at = {
        get_daily_sensor_id(row): row["reported_at"] for row in sorted_summaries
    }
    serials = {row["board_id"]: row["activator_id"] for row in as_of_tables["boards"]}
    rewound_positions = [
        row
        for row in as_of_tables["positions"]
        if is_after_cutoff(row["last_acquisition_date"])
    ]
    for row in rewound_positions:
        row.update(
            last_acquisition_date=last_reported_at.get(serials.get(row["board_id"])),
            battery_voltage=None,
        )
    return as_of_tables, {row["position_id"] for row in rewound_positions}


def test_replayed_rule_columns_match_point_in_time_report(spark, awkward, tmp_path):
    # A rule that references every column forces the replay to parse every field.
    rules = [
        *build_sensor_rules(DEFAULTS),
        Rule("hash(*) IS NULL", "Never"),
    ], ASSET_RULES
    tables, rewound_ids = rewind_tables(generate_edge_case_fleet(), cutoff_on_day(26))
    as_of_sources = read_report_sources(
        spark, write_snapshot(tmp_path, **tables), with_rules=True
    )
    expected = []
    for timeout, is_rewound in ((3 * HOUR, False), (27 * HOUR, True)):
        report_df = assess_fleet(
            as_of_sources,
            replace(DEFAULTS, as_of=cutoff_on_day(26), sensor_timeout=timeout),
            *rules,
        )
        expected += [
            repr(row)
            for row in report_df.collect()
            if (row.position_id in rewound_ids) == is_rewound
        ]
    replayed_df = replay_fleet(
        read_report_sources(spark, awkward, True),
        Cuts(cutoff_on_day(23), 6),
        DEFAULTS,
        *rules,
    )
    assert sorted(
        map(repr, replayed_df.filter("cut = 3").select(report_df.columns).collect())
    ) == sorted(expected)
    assert all(
        any(substring in row for row in expected)
        for substring in ("explained=True", "aged_fault_since='2")
    )


def test_required_fields_are_sufficient_to_compute_each_column(spark, awkward):
    reports_df = with_fields(
        read_table(spark, awkward, "endpoint_summaries"), *READING_FIELDS
    )
    reports_df = spark.createDataFrame(
        reports_df.select("summary_id", *READING_FIELDS).toArrow()
    )

    def compute_readings(*fields):
        positions_df = reports_df.selectExpr(
            "summary_id", "'Vibração e temperatura' AS sensor_type", *fields
        )
        return with_readings_and_version(with_unread_fields(positions_df), DEFAULTS)

    expected = compute_readings(*READING_FIELDS).toArrow()
    for column in expected.column_names:
        assert (
            compute_readings(*get_required_fields([column]))
            .select(column)
            .toArrow()[column]
            == expected[column]
        ), column


def test_get_referenced_columns_resolves_sql_and_column_rules(spark):
    df = frame(
        spark,
        "rssi int, batch int, firmware int, firmware_missing boolean, uuid string",
        [],
    )
    rules = [
        Rule("`RSSI` < -90 AND uuid <> 'batch' -- not firmware", "Text"),
        Rule(F.exists(F.array("firmware_missing"), lambda batch: batch), "Column"),
    ]
    assert get_referenced_columns(df, rules) == {"rssi", "uuid", "firmware_missing"}


def test_rules_flag_same_sensors_in_report_and_backtest(spark, tmp_path):
    payloads = [
        {"firmware": "17", "lastCollectRSSI": 5.0, "spectralWindow": 2048},
        {
            "firmware": "FwC-1.7",
            "lastCollectRSSI": "3,6",
            "batteryLifeForecast": 1706000000000,
        },
        {"lastCollectRSSI": -40, "spectralWindow": 1024},
    ]
    tables = build_fleet_tables(
        {n: [(cutoff_on_day(20), report)] for n, report in enumerate(payloads)}
    )
    expected_counts = {
        "firmware = 'Indefinido' AND summary_id IS NOT NULL": 2,
        "NOT silent AND firmware_missing": 2,
        "rssi = 50": 1,
        "rssi > -50": 2,
        "spectral_window = 1024": 1,
        "year(battery_forecast_at) = 1969": 2,
    }
    rules = [Rule(condition, condition) for condition in expected_counts]
    source = write_snapshot(tmp_path, **tables)
    findings_df = maintenance_actions(spark, source, early_rules=rules).select(
        F.explode("findings")
    )
    assert dict(findings_df.groupBy("col").count().collect()) == expected_counts
    assert (
        dict(
            rule_backtest(spark, source, rules=rules)
            .select("rule", "flagged")
            .collect()
        )
        == expected_counts
    )


def build_fleet_tables(reports):
    """Build tables with one position, board and asset per sensor from its list of (timestamp, fields) reports."""
    tables = make_single_sensor_tables()
    (position,) = tables["positions"]
    summaries = [
        (time, {"id": f"S{n}", "type": "DAILY"} | extra_fields)
        for n in reports
        for time, extra_fields in reports[n]
    ]
    return tables | {
        "positions": [{**position, "position_id": n, "board_id": n} for n in reports],
        "boards": [
            {"board_id": n, "asset_id": n, "activator_id": f"S{n}"} for n in reports
        ],
        "assets": [{"asset_id": n, "facility_id": 1} for n in reports],
        "endpoint_summaries": [
            {
                "summary_id": summary_id,
                "reported_at": time,
                "report": json.dumps(fields),
            }
            for summary_id, (time, fields) in enumerate(summaries)
        ],
    }


def build_temperature_reports(*hot_days):
    return [
        (cutoff_on_day(day), {"temperature": 70 if day in hot_days else 20})
        for day in range(20, 32)
    ]


def build_overheat_rules(threshold):
    rules = {
        "early_rules": [Rule(f"temperature > {threshold}", "Hot")],
        "late_rules": [],
    }
    return rules | {"actions": {"Hot": Action(1, "Cool", True)}}


def test_replay_emits_one_row_per_position_per_active_day(spark, tmp_path):
    # Covers a late first report followed by a gap, out-of-order reports, a null timestamp and a sensor with no reports.
    report_times = {
        1: [cutoff_on_day(22), cutoff_on_day(24)],
        2: [cutoff_on_day(23), cutoff_on_day(21)],
        3: [None],
        4: [],
        5: [cutoff_on_day(24)],
    }
    tables = build_fleet_tables(
        {
            n: [(time, {}) for time in timestamps]
            for n, timestamps in report_times.items()
        }
    )
    tables["endpoint_summaries"] *= 2
    tables["endpoint_summaries"] += [
        {"summary_id": 8},
        {"summary_id": 9, "report": '{"type": "DAILY"}'},
    ]
    tables["boards"][4]["updated_at"], tables["positions"][4]["deleted_at"] = (
        cutoff_on_day(21),
        cutoff_on_day(23),
    )
    tables["assets"][0]["asset_type_id"] = 1
    tables["lookups"] = [
        {"lookup_id": 1, "kind": "asset_type", "name": DEFAULTS.fault_asset_type}
    ]
    ticket = {"created_at": cutoff_on_day(15), "closed_at": cutoff_on_day(23)}
    tables["occurrences"] = [
        {"occurrence_id": 1, "asset_id": 1, **ticket},
        {"occurrence_id": 2, **ticket},
    ]
    tables["occurrence_diagnostics"] = [
        {"occurrence_id": n, "diagnostic": DEFAULTS.fault_diagnostic}
        for n in (1, 1, 2, None)
    ]
    sources = read_report_sources(
        spark, write_snapshot(tmp_path, **tables), with_rules=True
    )
    replayed_df = replay_fleet(sources, Cuts(cutoff_on_day(20), 5), DEFAULTS, [], [])
    rows = sorted(
        replayed_df.select(
            "position_id", "cut", "summary_id", "aged_fault_since"
        ).collect()
    )
    summary_ids = [
        [row.summary_id for row in rows if row.position_id == n] for n in report_times
    ]
    assert summary_ids == [
        [None, None, 0, 0, 1],
        [None, 3, 3, 3, 3],
        [4] * 5,
        [None] * 5,
        [None] * 2,
    ]
    assert [row.cut for row in rows if row.position_id == 5] == [1, 2]
    assert [row[:2] for row in rows if row.aged_fault_since] == [(1, 1), (1, 2)]


def test_backfill_rerun_overwrites_only_requested_days(spark, tmp_path, stopping):
    tables = build_fleet_tables({1: build_temperature_reports(21, 22, 23)})
    output = f"{tmp_path}/out"

    def run_backfill(snapshot_name, first_day, last_day, threshold):
        date_range = {
            "first_day": date(2024, 1, first_day),
            "last_day": date(2024, 1, last_day),
        }
        source = write_snapshot(tmp_path / snapshot_name, **tables)
        return diagnosis_history_backfill(
            spark, source, output, **date_range, **build_overheat_rules(threshold)
        )

    def read_stored_actions():
        return sorted(
            diagnosis_history(spark, output)
            .read()
            .select(F.day("cut_at"), "action")
            .collect()
        )

    rows = run_backfill("first", 20, 23, 60).filter("day(cut_at) < 22").collect()
    normal = ("Sim", "Normal", [], None, None)
    hot = ("Sim", "Hot", ["Hot"], "Cool", 1)
    assert_same_rows(
        rows, [(cutoff_on_day(20), 1, 0, *normal), (cutoff_on_day(21), 1, 1, *hot)]
    )
    tables["positions"][0]["deleted_at"] = cutoff_on_day(23)
    with stopping("diagnosis_history"):
        run_backfill("second", 22, 23, 80)
    assert read_stored_actions() == [
        (20, None),
        (21, "Cool"),
        (22, "Cool"),
        (23, "Cool"),
    ]
    run_backfill("second", 22, 23, 80)
    assert read_stored_actions() == [(20, None), (21, "Cool"), (22, None)]


def test_episodes_are_scored_by_duration_and_subsequent_tickets(spark, tmp_path):
    tables = build_fleet_tables(
        {
            1: build_temperature_reports(20, 22, 23, 25, 30, 31),
            2: build_temperature_reports(24, 25, 26),
            3: build_temperature_reports(29),
        }
    )
    tables["positions"][1]["deleted_at"] = cutoff_on_day(27)
    tickets = [
        {"asset_id": 1, "created_at": cutoff_on_day(24)},
        {"asset_id": 1, "created_at": cutoff_on_day(23)},
        {"asset_id": 1, "created_at": cutoff_on_day(25)},
        {"asset_id": 2, "created_at": cutoff_on_day(26) + MICROSECOND},
        {
            "asset_id": 3,
            "created_at": cutoff_on_day(30),
            "deleted_at": cutoff_on_day(31),
        },
    ]
    tables["occurrences"] = [
        {"occurrence_id": n, **ticket} for n, ticket in enumerate(tickets)
    ]
    scores_df = problem_episode_scorecard(
        spark,
        write_snapshot(tmp_path, **tables),
        early_rules=[Rule("temperature > 60", "Hot")],
        late_rules=[],
        first_day=date(2024, 1, 20),
        days_ahead=2,
    )
    expected = [
        ("Hot", 5, 3, 3, 1.0, 4, 1, 0.25),
        ("Gateway Offline", 0, 0, 0, None, 0, 0, None),
    ]
    assert_same_rows(scores_df.collect(), expected)


def test_backfill_rejects_invalid_dates_and_rules_before_writing(
    spark, empty, tmp_path
):
    with pytest.raises(ValueError, match="after as_of"):
        diagnosis_history_backfill(
            spark, empty, str(tmp_path), last_day=DEFAULTS.as_of.date() + DAY
        )
    with pytest.raises(RuleError, match="'Mistake'"):
        diagnosis_history_backfill(
            spark, empty, str(tmp_path), late_rules=[Rule("voltge < 3", "Mistake")]
        )
    assert not list(tmp_path.iterdir())
