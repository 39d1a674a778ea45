"""Tests for the command-line interface."""

import json
from datetime import datetime

import pytest

from fleetpulse import cli
from fleetpulse.jobs import JOBS
from fleetpulse.plans.report.layout import get_report_table
from tests.support import make_single_sensor_tables, write_snapshot


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a function that runs a job on a single-sensor snapshot and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    source = write_snapshot(
        tmp_path / "in", **make_single_sensor_tables({"temperature": 70})
    )

    def run_job(job, *options):
        cli.main([job, "--source", source, "--output", f"{tmp_path}/out", *options])
        return capsys.readouterr().out.strip()

    return run_job


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_query_writes_result_and_prints_output_path(spark, run):
    output_path = run("sensor_connectivity", "--as-of", "2024-01-31T01:00:00-03:00")
    assert spark.read.parquet(output_path).first().connected == "Não"


def test_loads_settings_labels_and_rules_from_config_file(spark, tmp_path, run):
    rules = [{"condition": "temperature > 60", "label": "Hot"}]
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps({"utc_offset": 60, "labels": {"yes": "Yes"}, "late_rules": rules})
    )
    stdout = run(
        "fleet_health_report",
        "--as-of",
        "2024-01-31T01:00",
        "--config",
        str(config_path),
    )
    table = get_report_table(spark, f"{tmp_path}/out")
    assert stdout == table.current()[0].path
    row = table.read().first()
    assert (row.connected, row.problem, row.last_signal_at) == (
        "Yes",
        "Hot",
        datetime(2024, 1, 31, 2),
    )


def test_combines_config_actions_with_built_in_rules(spark, tmp_path, run):
    config_path = tmp_path / "config.json"
    action = {"priority": 3, "action": "Cool it", "site_visit": False}
    config_path.write_text(json.dumps({"actions": {"Superaquecimento": action}}))
    run(
        "fleet_health_report",
        "--as-of",
        "2024-01-31T01:00",
        "--house-rules",
        "--config",
        str(config_path),
    )
    row = get_report_table(spark, f"{tmp_path}/out", with_actions=True).read().first()
    assert row[-4:] == (3, "Superaquecimento", "Cool it", False)


def test_rejects_rules_unsupported_by_job(tmp_path, run):
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps({"rules": [{"condition": "silent", "label": "Silent"}]})
    )
    with pytest.raises(SystemExit, match="bi_extract cannot apply the rules"):
        run("bi_extract", "--as-of", "2024-01-31T01:00", "--config", str(config_path))


def test_loads_database_config_from_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    db_config_path = tmp_path / "database.json"
    db_config_path.write_text(
        json.dumps({"url": "jdbc:derby:memory:absent", "connections": 2})
    )
    with pytest.raises(Exception, match="absent"):
        cli.main(
            [
                "extract_database",
                "--database",
                str(db_config_path),
                "--output",
                str(tmp_path),
            ]
        )


def test_freshness_job_requires_as_of(run):
    with pytest.raises(SystemExit):
        run("gateway_status")
