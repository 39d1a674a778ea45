"""Tests for the fleet health report's thresholds, settings, rules and publishing."""

import csv
import json
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetpulse.functions.times import to_millis
from fleetpulse.operators.problems import Rule
from fleetpulse.plans.gateways.status import gateway_status
from fleetpulse.plans.report import maintenance, publish
from fleetpulse.plans.report.health import fleet_health_report
from fleetpulse.plans.report.layout import HEADERS, REPORT_COLUMNS, get_report_table
from fleetpulse.plans.report.views import sensor_connectivity, summary_readings
from fleetpulse.settings import (
    DAY,
    DEFAULTS,
    HOUR,
    MILLISECOND,
    MINUTE,
    Labels,
    Settings,
)
from fleetpulse.sources.csv_files import write_csv
from tests.support import (
    assert_same_rows,
    make_daily_reports,
    make_single_sensor_tables,
    write_snapshot,
)

AS_OF = DEFAULTS.as_of


def test_freshness_thresholds_use_whole_minutes(spark, tmp_path):
    tables = make_single_sensor_tables()
    ages = [179 * MINUTE, 179 * MINUTE + MILLISECOND, -HOUR]
    tables["positions"] = [
        {
            **tables["positions"][0],
            "position_id": n,
            "last_acquisition_date": AS_OF - age,
        }
        for n, age in enumerate(ages)
    ]
    tables["gateways"] = [
        {"gateway_id": str(n), "health_check_date": to_millis(AS_OF - age)}
        for n, age in enumerate([30 * MINUTE, 30 * MINUTE + MILLISECOND, -HOUR])
    ]
    source = write_snapshot(tmp_path, **tables)
    for job in (sensor_connectivity, gateway_status):
        assert [row.connected for row in sorted(job(spark, source).collect())] == [
            "Sim",
            "Não",
            "Sim",
        ]


def test_position_without_summary_uses_default_values(spark, tmp_path):
    (row,) = fleet_health_report(
        spark, write_snapshot(tmp_path, **make_single_sensor_tables())
    ).collect()
    assert (row.rssi, row.firmware, row.temperature) == (0.0, "Indefinido", None)
    assert row.battery_forecast_at == datetime(1969, 12, 31, 21, 0)
    assert (row.connected, row.problem, row.problem_2) == ("Sim", "Normal", "")


def test_settings_override_as_of_utc_offset_and_labels(spark, tmp_path):
    gateways = [{"facility_id": "1", "health_check_date": to_millis(AS_OF)}]
    settings = Settings(
        as_of=AS_OF + DAY,
        utc_offset=330 * MINUTE,
        link_base="https://fleet.example.org/",
        missing_forecast_as_null=True,
        labels=Labels(no="No", gateway_offline="Gateway down"),
    )
    source = write_snapshot(tmp_path, **make_single_sensor_tables(), gateways=gateways)
    (row,) = fleet_health_report(spark, source, settings=settings).collect()
    assert (row.connected, row.problem, row.battery_forecast_at) == (
        "No",
        "Gateway down",
        None,
    )
    assert row.last_signal_at == datetime(2024, 1, 31, 6, 30)
    assert row.link == "https://fleet.example.org/positions/1?tab=global"


@pytest.mark.parametrize(
    "wrong",
    [
        {"as_of": datetime.now(UTC)},
        {"utc_offset": MILLISECOND},
        {"outage_window": 0 * HOUR},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


@pytest.mark.parametrize(
    ("integer_rssi", "shown"),
    [
        (False, [50, 99, 7.25, 10, -7, -75, -100, 0]),
        (True, [50, 9.9, 7.25, 100, -70, -750, -100, 0]),
    ],
)
def test_rssi_values_are_scaled(spark, tmp_path, integer_rssi, shown):
    raw_rssi = [5, 9.9, 7.25, 10, -7, -75, -100, None]
    source = write_snapshot(
        tmp_path,
        endpoint_summaries=make_daily_reports({"lastCollectRSSI": x} for x in raw_rssi),
    )
    readings_df = summary_readings(spark, source, Settings(integer_rssi=integer_rssi))
    assert [row.rssi for row in readings_df.orderBy("summary_id").collect()] == shown


def test_early_rules_use_raw_values_and_late_rules_use_rounded_values(spark, tmp_path):
    source = write_snapshot(
        tmp_path, **make_single_sensor_tables({"temperature": 60.4})
    )
    early_rule = Rule("temperature > 60", "early")
    late_rule = Rule("temperature > 60", "late")
    (row,) = fleet_health_report(
        spark, source, early_rules=[early_rule], late_rules=[late_rule]
    ).collect()
    assert (row.problem, row.problem_2) == ("early", "")


def test_rerun_overwrites_report_unless_interrupted(spark, awkward, tmp_path, stopping):
    output = f"{tmp_path}/out"
    small_source = write_snapshot(tmp_path / "small", **make_single_sensor_tables())
    published_count = fleet_health_report(spark, awkward, output).count()
    with stopping("fleet_health_report"):
        fleet_health_report(spark, small_source, output)
    assert get_report_table(spark, output).read().count() == published_count > 1
    fleet_health_report(spark, small_source, output)
    assert get_report_table(spark, output).read().count() == 1


def test_refresh_applies_inserts_updates_and_deletes_exactly_once(
    spark, tmp_path, stopping
):
    def write_voltage_snapshot(name, voltages):
        tables = make_single_sensor_tables({"firmware": "FwC-1.7"})
        (position,) = tables.pop("positions")
        positions = [
            {**position, "position_id": n, "battery_voltage": v}
            for n, v in voltages.items()
        ]
        return write_snapshot(tmp_path / name, **tables, positions=positions)

    output = f"{tmp_path}/out"
    today_source = write_voltage_snapshot("today", {2: None, 3: 3.0, 4: 3.6})
    fleet_health_report(
        spark, write_voltage_snapshot("yesterday", {1: 3.6, 2: None, 3: None}), output
    )
    with stopping("changes"):
        publish.refresh_fleet_report(spark, today_source, output)
    changes_df = publish.refresh_fleet_report(spark, today_source, output).select(
        "position_id", "change"
    )
    assert dict(changes_df.collect()) == {
        1: "deleted",
        2: "unchanged",
        3: "updated",
        4: "inserted",
    }
    stored_df = get_report_table(spark, output).read()
    assert_same_rows(
        stored_df.collect(), fleet_health_report(spark, today_source).collect()
    )
    rerun_df = publish.refresh_fleet_report(spark, today_source, output)
    assert {row.change for row in rerun_df.collect()} == {"unchanged"}


def test_extract_is_standard_csv_with_dashboard_headers(spark, awkward, tmp_path):
    publish.bi_extract(spark, awkward, str(tmp_path))
    (version,) = publish.get_extract_folder(spark, str(tmp_path)).current()
    points = {}
    for file in Path(version.path.removeprefix("file:"), "csv").glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames == [HEADERS[name] for name in REPORT_COLUMNS]
            points |= {int(row["Position"]): row["Ponto"] for row in reader}
    parquet_df = spark.read.parquet(f"{version.path}/table")
    assert points == {row.position_id: row.point or "" for row in parquet_df.collect()}


def read_manifest_files(folder, suffix):
    """Return the manifest's file paths that end with `suffix`, as an external reader would find them."""
    manifest = json.loads((folder / "_current.json").read_text())
    return [folder / name for name in manifest["files"] if name.endswith(suffix)]


def test_manifest_points_to_current_extract_with_problems_and_actions(
    spark, tmp_path, stopping
):
    cool_source, hot_source = (
        write_snapshot(
            tmp_path / str(n), **make_single_sensor_tables({"temperature": n})
        )
        for n in (20, 80)
    )
    publish.bi_extract(spark, cool_source, str(tmp_path))
    publish.bi_extract(spark, hot_source, str(tmp_path), **maintenance.house_rules())
    with stopping("bi_extract"):
        publish.bi_extract(spark, cool_source, str(tmp_path))
    files = read_manifest_files(tmp_path / "bi_extract", ".csv")
    (row,) = (
        row
        for file in files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    )
    assert (row["Temperatura"], row["Problema"]) == ("80.0", "Superaquecimento")
    assert (row["Prioridade"], row["Ação"], row["Visita"]) == (
        "1",
        "Inspecionar o equipamento",
        "true",
    )


def test_refresh_applies_rules_and_writes_plain_parquet(spark, tmp_path):
    rules = [Rule("temperature > 60", "Hot")]
    old_source, new_source = (
        write_snapshot(
            tmp_path / str(n), **make_single_sensor_tables({"temperature": n})
        )
        for n in (70, 80)
    )
    fleet_health_report(spark, old_source, str(tmp_path), late_rules=rules)
    publish.refresh_fleet_report(spark, new_source, str(tmp_path), late_rules=rules)
    files = read_manifest_files(tmp_path / "fleet_health_report", ".parquet")
    (row,) = (row for file in files for row in pq.ParquetFile(file).read().to_pylist())
    assert (row["temperature"], row["problem"]) == (80, "Hot")


def test_extract_failing_round_trip_validation_is_not_published(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        publish, "write_csv", lambda df, *args: write_csv(df.fillna(""), *args)
    )
    with pytest.raises(publish.ExtractError):
        publish.bi_extract(
            spark,
            write_snapshot(tmp_path / "in", **make_single_sensor_tables()),
            str(tmp_path),
        )
    assert publish.get_extract_folder(spark, str(tmp_path)).versions() == []


def test_maintenance_recommends_highest_priority_action(spark, tmp_path):
    offline_in_outage = {"last_acquisition_date": AS_OF - DAY}
    offline_before_outage = {"last_acquisition_date": AS_OF - 9 * DAY}
    cases = [
        ({}, {}, None),
        ({"battery_voltage": 0.0}, {}, None),
        ({"battery_voltage": 2.5}, {"temperature": 80}, maintenance.OVERHEATING),
        ({}, {"temperature": -127}, maintenance.PROBE_FAULT),
        (
            {},
            {"lastCollectRSSI": -95, "batteryConsumption": 0.2},
            maintenance.WEAK_SIGNAL,
        ),
        (
            {},
            {"batteryLifeForecast": to_millis(AS_OF + DAY)},
            maintenance.BATTERY_END_OF_LIFE,
        ),
        ({}, {"firmware": "17"}, maintenance.UNKNOWN_FIRMWARE),
        ({"last_acquisition_date": None}, {}, maintenance.NEVER_REPORTED),
        (offline_in_outage, {}, "Gateway Offline"),
        (offline_before_outage, {"temperature": 80}, "Desconectado"),
        (
            {**offline_before_outage, "battery_voltage": 2.5},
            {},
            maintenance.LOW_BATTERY,
        ),
        # A milder fault displaces the disconnection from the problem columns, but must not lower the priority.
        (offline_before_outage, {"lastCollectRSSI": -95}, "Desconectado"),
        (
            offline_before_outage,
            {"batteryLifeForecast": to_millis(AS_OF + DAY)},
            "Desconectado",
        ),
    ]
    tables = make_single_sensor_tables()
    tables["positions"] = [
        {**tables["positions"][0], "position_id": n, "board_id": n, **case[0]}
        for n, case in enumerate(cases)
    ]
    tables["boards"] = [
        {"board_id": n, "asset_id": 1, "activator_id": f"S{n}"}
        for n in range(len(cases))
    ]
    tables["endpoint_summaries"] = make_daily_reports(
        {"id": f"S{n}", "firmware": "FwC-1.7", **case[1]}
        for n, case in enumerate(cases)
    )
    tables["gateways"] = [
        {"facility_id": "1", "health_check_date": to_millis(AS_OF - DAY)}
    ]
    rows = maintenance.maintenance_actions(
        spark, write_snapshot(tmp_path, **tables)
    ).collect()
    assert [row.cause for row in sorted(rows)] == [case[2] for case in cases]


def test_every_built_in_rule_problem_has_an_action(spark, awkward):
    rows = maintenance.maintenance_actions(spark, awkward).collect()
    assert maintenance.LIGHT_FAULT in {row.cause for row in rows}
    assert all((row.action is None) == (row.problem == "Normal") for row in rows)


def test_work_orders_list_each_action_once_in_priority_order(spark, awkward):
    actions_by_facility = defaultdict(lambda: defaultdict(list))
    for row in maintenance.maintenance_actions(spark, awkward).collect():
        if row.action:
            actions_by_facility[row.facility_id][
                row.priority, row.cause, row.action, row.site_visit
            ].append(row.asset_id)
    expected = [
        (facility_id, *action_key, len(asset_ids), len(set(asset_ids)), step)
        for facility_id, assets_by_action in actions_by_facility.items()
        for step, (action_key, asset_ids) in enumerate(
            sorted(assets_by_action.items()), 1
        )
    ]
    assert_same_rows(
        maintenance.facility_work_orders(spark, awkward).collect(), expected
    )
