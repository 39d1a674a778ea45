"""Job tests on small fleets with hand-computed expected results. The snapshot time is 2024-01-31 01:00 UTC."""

from datetime import datetime

from fleetpulse.functions.times import to_millis
from fleetpulse.jobs import JOBS
from fleetpulse.settings import DAY, DEFAULTS, HOUR, MILLISECOND, MINUTE
from tests.support import (
    assert_same_rows,
    make_daily_reports,
    make_single_sensor_tables,
    write_snapshot,
)

AS_OF = DEFAULTS.as_of


def build_row_dicts(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def build_connected_fleet(*facility_ids):
    """Build fleet tables in which connected position n has sensor Sn and belongs to the n-th given facility."""
    tables = make_single_sensor_tables()
    indices = range(len(facility_ids))
    return tables | {
        "facilities": [
            {"facility_id": facility_id, "tenant_id": 1}
            for facility_id in set(facility_ids)
        ],
        "assets": [{"asset_id": n, "facility_id": facility_ids[n]} for n in indices],
        "boards": [
            {"board_id": n, "asset_id": n, "activator_id": f"S{n}"} for n in indices
        ],
        "positions": [
            {**tables["positions"][0], "position_id": n, "board_id": n} for n in indices
        ],
    }


def build_gateway_registry(*gateways):
    """Build gateway registry rows from (gateway ID, facility ID, heartbeat age) tuples."""
    rows = (
        (gateway_id, facility_id, age and to_millis(AS_OF - age))
        for gateway_id, facility_id, age in gateways
    )
    return build_row_dicts("gateway_id facility_id health_check_date", *rows)


def run_job(spark, snapshot_dir, job_name, tables):
    return JOBS[job_name](spark, write_snapshot(snapshot_dir, **tables))


def test_outages_are_listed_per_facility_in_local_time(spark, tmp_path):
    gateways = build_gateway_registry(
        ("A", "012", 30 * MINUTE + MILLISECOND),
        ("B", "12.0", DAY),
        ("B", "12.0", DAY),
        ("C", "12", 30 * MINUTE),
        ("D", " 7 ", HOUR),
        ("E", "8", -HOUR),
        ("F", "8", None),
        ("G", "estoque", DAY),
    )
    assert_same_rows(
        run_job(spark, tmp_path, "gateway_outages", {"gateways": gateways}).collect(),
        [
            (12, "2024-01-29 22:00, 2024-01-29 22:00, 2024-01-30 21:29"),
            (7, "2024-01-30 21:00"),
        ],
    )


def test_inventory_has_one_row_per_daily_report_or_a_default_row(spark, tmp_path):
    tables = build_connected_fleet(1, 1, 1)
    tables["lookups"] = build_row_dicts(
        "lookup_id kind name", (2, "sys_sensor_type", "Vibração e temperatura")
    )
    tables["positions"][0]["sys_sensor_type_id"] = 2
    tables["positions"][2]["visible"] = False
    reports = make_daily_reports(
        [
            dict(
                id="S0",
                firmware="FwC-1.7",
                temperature=24.5,
                lastCollectRSSI=7,
                spectralWindow=9,
            ),
            {
                "id": "S0",
                "firmware": "2.0",
                "hardwareVersion": "1.3",
                "lastCollectRSSI": -70,
            },
            {"id": "S1", "type": "WEEKLY", "temperature": 99},
            {"id": "s1", "temperature": 99},
            {"id": "S2", "temperature": 99},
        ]
    )
    tables["endpoint_summaries"] = [*reports, reports[1]]
    inventory_df = run_job(spark, tmp_path, "sensor_inventory", tables)
    columns = "position_id summary_id firmware version temperature rssi spectral_window".split()
    assert_same_rows(
        inventory_df.select(columns).collect(),
        [
            (0, 0, "FwC-1.7", "1.2", 24.0, 70.0, 4),
            (0, 1, "Indefinido", "1.3", None, -70.0, None),
            (0, 1, "Indefinido", "1.3", None, -70.0, None),
            (1, None, "Indefinido", "Indefinido", None, 0.0, None),
        ],
    )


def test_live_positions_are_enriched_with_location_and_others_are_excluded(
    spark, tmp_path
):
    tables = build_connected_fleet(1, 1, 1, 1, 2, 3, 1)
    tables["positions"][0] |= {"name": "Mancal", "count_acquisitions": 12}
    tables["boards"][0]["activator_id"] = "00AB12CD34EF"
    tables["assets"][0] |= {
        "name": "Bomba",
        "sys_asset_type_id": 4,
        "facility_sector_id": 4,
    }
    tables["assets"][0]["deleted_at"] = AS_OF
    tables["facilities"] = build_row_dicts(
        "facility_id tenant_id name", (1, 1, "Usina"), (2, 2), (3, 3)
    )
    tables["companies"] = build_row_dicts(
        "company_id skip_metrics name representative_id",
        (1, False, "Águas", 4),
        (2, True),
        (3, None),
    )
    lookups = (
        (4, "sys_asset_type", "Motor"),
        (4, "asset_type", "Poste"),
        (4, "representative", "Norte"),
    )
    tables["lookups"] = build_row_dicts("lookup_id kind name", *lookups)
    tables["positions"][1]["visible"] = None
    tables["positions"][2]["deleted_at"] = AS_OF
    tables["boards"][3]["activator_id"] = None
    tables["boards"][6]["asset_id"] = 99
    position = (0, "Mancal", "00AB12CD34EF", "CD34EF", 12)
    location = (0, "Bomba", "Motor", None, 1, "Usina", 1, "Águas", "Norte")
    link = "https://example.com/positions/0?tab=global"
    assert run_job(spark, tmp_path, "live_positions", tables).collect() == [
        (*position, *location, link)
    ]


def test_sensors_are_classified_by_catalogue_label_board_and_latest_report(
    spark, tmp_path
):
    tables = build_connected_fleet(*[1] * 7)
    vibration_type = "Vibração e temperatura"
    lookups = (
        (1, "sys_sensor_type", vibration_type),
        (2, "sys_sensor_type", "Mod Bus"),
        (5, "sys_board_type"),
    )
    tables["lookups"] = build_row_dicts("lookup_id kind name", *lookups)
    details = '{"measures": [{"label": "Nível da caixa"}, {"label": "Vazão"}]}'
    for position, type_id in zip(tables["positions"], (1, 1, 1, 1, 2, 2, 9)):
        position |= {
            "sys_sensor_type_id": type_id,
            "details": None if position["position_id"] == 5 else details,
        }
    tables["boards"][3]["sys_board_type_id"] = 5
    tables["endpoint_summaries"] = make_daily_reports(
        [
            {"id": "S1", "hardwareVersion": "1.3"},
            {"id": "S1", "firmware": "FwC-1.6"},
            {"id": "S2", "firmware": "FwC-1.6", "hardwareVersion": 1.3},
            {"id": "S3", "hardwareVersion": "1.3"},
        ]
    )
    expected = [
        (0, vibration_type, "1.1"),
        (1, vibration_type, "1.2"),
        (2, vibration_type, "1.3"),
    ]
    expected += [
        (n, model, "Indefinido")
        for n, model in enumerate(["Variante EX", "Nível", "Outro", None], 3)
    ]
    assert_same_rows(
        run_job(spark, tmp_path, "sensor_models", tables).collect(), expected
    )


def test_installer_role_determines_who_deployed_sensor(spark, tmp_path):
    tables = build_connected_fleet(1, 1, 1, 1)
    tables["boards"] = [
        board | {"updated_by": n} for n, board in enumerate(tables["boards"])
    ]
    tables["lookups"] = build_row_dicts(
        "lookup_id kind name", (7, "representative", "Sul")
    )
    users = (
        (0, "A", "MESA_MASTER", 7),
        (1, "B", "MESA_ANALISTA", 8),
        (2, "C", "cliente_comum", 7),
    )
    tables["app_users"] = build_row_dicts(
        "user_id name profile representative_id", *users
    )
    assert_same_rows(
        run_job(spark, tmp_path, "sensor_deployment", tables).collect(),
        [
            (0, "A", "MESA_MASTER", "Sul", "Fabricante"),
            (1, "B", "MESA_ANALISTA", None, "Cliente"),
            (2, "C", "cliente_comum", "Sul", "Representante"),
            (3, None, None, None, "Representante"),
        ],
    )


def with_light_faults(tables, asset_id, *created_times):
    """Mark an asset as a street light and return the tables with an open fault created at each given time."""
    tables["assets"][asset_id]["asset_type_id"] = 1
    occurrences = [
        (n, asset_id, created_at, DEFAULTS.fault_diagnostic)
        for n, created_at in enumerate(created_times)
    ]
    occurrences = build_row_dicts(
        "occurrence_id asset_id created_at diagnostic", *occurrences
    )
    lookups = build_row_dicts(
        "lookup_id kind name", (1, "asset_type", DEFAULTS.fault_asset_type)
    )
    return tables | {
        "lookups": lookups,
        "occurrences": occurrences,
        "occurrence_diagnostics": occurrences * 2,
    }


def test_aged_light_faults_are_joined_to_every_sensor_on_the_asset(spark, tmp_path):
    created_times = datetime(2024, 1, 5, 2), datetime(2024, 1, 9, 15), AS_OF - DAY
    tables = with_light_faults(build_connected_fleet(1, 1, 1), 0, *created_times)
    tables["boards"][1]["asset_id"] = 0
    faults = [
        (n, 0, local_time)
        for n in (0, 1)
        for local_time in ("2024-01-04 23:00:00", "2024-01-09 12:00:00")
    ]
    result_df = run_job(spark, tmp_path, "sensor_occurrences", tables)
    assert_same_rows(
        result_df["position_id", "asset_id", "created_local"].collect(),
        [*faults, (2, 2, None)],
    )


def test_outage_overrides_early_rules_and_late_rules_use_rounded_values(
    spark, tmp_path
):
    tables = with_light_faults(build_connected_fleet(1, 2, 2, 2), 2, AS_OF - 9 * DAY)
    tables["gateways"] = build_gateway_registry(("G", "1", DAY))
    for n, overrides in enumerate([{"battery_voltage": 2.999}, {}]):
        tables["positions"][n] |= {"last_acquisition_date": AS_OF - DAY, **overrides}
    tables["endpoint_summaries"] = make_daily_reports(
        [
            {"id": "S0", "temperature": 60.1, "lastCollectRSSI": -91},
            {"id": "S2", "batteryConsumption": 0.1006},
            {"id": "S3", "batteryConsumption": 0.1004, "temperature": "70,5"},
        ]
    )
    assert_same_rows(
        run_job(spark, tmp_path, "fleet_report_with_rules", tables).collect(),
        [
            (0, "demo_signal", "Gateway Offline", "demo_battery", ""),
            (1, "Desconectado", "", "", ""),
            (2, "demo_drain", "demo_light", "", ""),
            (3, "Normal", "", "", ""),
        ],
    )


def test_distinct_outage_times_are_listed_only_for_facilities_with_disconnected_sensors(
    spark, tmp_path
):
    gateways = build_gateway_registry(
        ("A", "1", DAY), ("B", "1", DAY), ("C", "1", HOUR), ("D", "3", HOUR)
    )
    tables = build_connected_fleet(1, 1, 1, 2, 3) | {"gateways": gateways}
    for n in (0, 1, 3):
        tables["positions"][n]["last_acquisition_date"] = None
    rows = run_job(spark, tmp_path, "facility_outage_lists", tables).collect()
    assert_same_rows(
        rows, [(1, 2, 1, "2024-01-29 22:00, 2024-01-30 21:00"), (2, 1, 0, "")]
    )


def test_aged_light_fault_cutoff_is_midnight_five_days_before_snapshot(spark, tmp_path):
    diagnostic = "Provável defeito na Luminária"
    cutoff = datetime(2024, 1, 26)
    tables = {
        "lookups": build_row_dicts(
            "lookup_id kind name", (1, "asset_type", "Luminária Pública")
        ),
        "assets": build_row_dicts(
            "asset_id asset_type_id deleted_at", (1, 1), (2, 1, AS_OF), (3, 2)
        ),
        "occurrences": build_row_dicts(
            "occurrence_id asset_id created_at closed_at deleted_at",
            (0, 1, cutoff),
            (1, 1, cutoff + MILLISECOND),
            (2, 1, cutoff - MILLISECOND),
            (3, 1, cutoff - 900 * MILLISECOND),
            (4, 1, cutoff - DAY, AS_OF),
            (5, 1, cutoff - DAY, None, AS_OF),
            (6, 2, cutoff),
            (7, 3, cutoff),
            (8, 1, cutoff - DAY),
        ),
        "occurrence_diagnostics": build_row_dicts(
            "occurrence_id diagnostic deleted_at",
            *((occurrence_id, diagnostic) for occurrence_id in range(8)),
            (8, diagnostic.lower()),
            (8, diagnostic, AS_OF),
        ),
    }
    assert_same_rows(
        run_job(spark, tmp_path, "aged_occurrences", tables).collect(),
        [
            (1, "2024-01-25 21:00:00", diagnostic),
            (1, "2024-01-25 20:59:59", diagnostic),
        ],
    )


def test_firmware_rollback_counts_as_separate_change(spark, tmp_path):
    reports = [("S0", "A", 0.1), ("S0", "B", 0.2), ("S0", "A", 0.9)]
    reports += [
        ("S1", "A", 0.2),
        ("S1", "A", 0.4),
        ("S1", "B", 0.6),
        ("S1", "C", None),
        ("S1", "D", 0.5),
    ]
    tables = {
        "endpoint_summaries": make_daily_reports(
            build_row_dicts("id firmware batteryConsumption", *reports)
        )
    }
    # From firmware A to B, battery drain rises by 0.1 and 0.3: a mean of 0.2 with a standard error of 0.1.
    assert_same_rows(
        run_job(spark, tmp_path, "firmware_drain_change", tables).collect(),
        [("A", "B", 2, 0.2, 0.4, 2.0), ("B", "A", 1, 0.2, 0.9, None)],
    )


def test_only_daily_report_that_supersedes_a_newer_one_counts_as_out_of_order(
    spark, tmp_path
):
    reports = [
        ("S0", "G0", "DAILY"),
        ("S0", "G0", "DAILY"),
        ("S1", "G1", "DAILY"),
        ("S1", "G1", "WEEKLY"),
    ]
    older, newer, daily, weekly = make_daily_reports(
        build_row_dicts("id gatewayId type", *reports)
    )
    arrivals = [
        older,
        newer,
        newer,
        weekly,
        {**daily, "summary_id": 8},
        {**older, "summary_id": 9},
    ]
    assert_same_rows(
        run_job(
            spark, tmp_path, "report_delivery_audit", {"endpoint_summaries": arrivals}
        ).collect(),
        [("G0", 2, 1, 1, 1, 1 / 60), ("G1", 2, 0, 0, 0, 0.0)],
    )


def test_position_has_no_failover_unless_it_reported_via_another_online_gateway(
    spark, tmp_path
):
    tables = build_connected_fleet(1, 1, 1, 1)
    tables["positions"][3]["last_acquisition_date"] = AS_OF - DAY
    reports = [
        ("S0", "A"),
        ("S0", "A"),
        ("S1", "A"),
        ("S1", "B"),
        ("S2", "A"),
        ("S2", "down"),
        ("S3", "B"),
    ]
    tables["endpoint_summaries"] = make_daily_reports(
        build_row_dicts("id gatewayId", *reports)
    )
    tables["gateways"] = build_gateway_registry(
        ("A", "1", MINUTE), ("B", "1", MINUTE), ("down", "1", DAY)
    )
    assert_same_rows(
        run_job(spark, tmp_path, "gateway_failure_exposure", tables).collect(),
        [("A", 3, 2, 2 / 3), ("B", 1, 0, 0.0)],
    )


def test_gateway_is_misplaced_if_clear_majority_of_sensors_is_at_another_facility(
    spark, tmp_path
):
    sensor_facilities = {
        "moved": [2, 2, 2, 1],
        "stock": [1] * 3,
        "right": [1] * 3,
        "few": [2],
        "tied": [1, 2] * 3,
    }
    sensors = [
        (gateway, facility)
        for gateway, facilities in sensor_facilities.items()
        for facility in facilities
    ]
    tables = build_connected_fleet(*(facility for _, facility in sensors))
    tables["endpoint_summaries"] = make_daily_reports(
        {"id": f"S{n}", "gatewayId": gateway} for n, (gateway, _) in enumerate(sensors)
    )
    registered_facilities = ("1", "estoque", "1", "1", "3")
    tables["gateways"] = build_gateway_registry(
        *(
            (gateway, facility, MINUTE)
            for gateway, facility in zip(sensor_facilities, registered_facilities)
        )
    )
    assert_same_rows(
        run_job(spark, tmp_path, "misplaced_gateways", tables).collect(),
        [("moved", 1, 2, 3, 4), ("stock", None, 1, 3, 3)],
    )


def test_feed_quality_measures_heartbeat_latency_from_first_arrival(spark, tmp_path):
    deliveries = [
        (AS_OF, MINUTE),
        (AS_OF, HOUR),
        (AS_OF - HOUR, 30 * MINUTE),
        (AS_OF - 2 * HOUR, 40 * MINUTE),
    ]
    heartbeats = [
        ("A", to_millis(event_time), event_time + delay)
        for event_time, delay in deliveries
    ]
    heartbeats += [("A", to_millis(AS_OF) // 1000, AS_OF), ("A", None, AS_OF)]
    tables = {
        "gateway_heartbeats": build_row_dicts(
            "gateway_id health_check_date received_at", *heartbeats
        )
    }
    assert_same_rows(
        run_job(spark, tmp_path, "heartbeat_feed_quality", tables).collect(),
        [("A", 3, 2, 1, 1, 1800.0, 2340.0)],
    )


def test_excess_acquisitions_do_not_offset_missing_acquisitions(spark, tmp_path):
    tables = build_connected_fleet(1, 1, 1)
    for n, (uptime, count) in enumerate([(DAY, 6), (DAY, 100), (HOUR, 0)]):
        tables["boards"][n]["updated_at"] = AS_OF - uptime
        tables["positions"][n]["count_acquisitions"] = count
    tables["endpoint_summaries"] = make_daily_reports(
        {"id": f"S{n}", "acquisitionInterval": 60} for n in range(3)
    )
    rows = run_job(spark, tmp_path, "acquisition_yield", tables).collect()
    assert_same_rows(rows, [(1, 1, 2, 1, 48.0, 30 / 48)])
