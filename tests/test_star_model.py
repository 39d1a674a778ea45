"""Tests for the star schema: report round trip, stable surrogate keys and restarts."""

import json

import pyarrow.parquet as pq

from fleetpulse.crosscheck import load_expected_sql
from fleetpulse.plans.report.layout import REPORT_COLUMNS, get_report_schema
from fleetpulse.plans.report.star import DIMENSIONS, StarSchema, load_star_model
from tests.support import assert_matches_sql, assert_same_rows, frame


def build_firmware_report(spark, *firmwares):
    """Build a report with one position per firmware value and nulls in all other columns."""
    rows = (
        {"position_id": n, "firmware": firmware} for n, firmware in enumerate(firmwares)
    )
    return frame(
        spark, get_report_schema(), [map(row.get, REPORT_COLUMNS) for row in rows]
    )


def read_manifest_rows(folder, *columns):
    """Read the given columns from the files in a table's manifest, as an external reader would."""
    files = json.loads((folder / "_current.json").read_text())["files"]
    rows = (
        row
        for name in files
        for row in pq.ParquetFile(folder / name).read().to_pylist()
    )
    return [tuple(row[column] for column in columns) for row in rows]


def test_joining_facts_and_dimensions_reproduces_report(spark, awkward):
    joined_df = load_star_model(spark, awkward)
    assert_matches_sql(
        joined_df.select(*REPORT_COLUMNS),
        awkward,
        load_expected_sql("fleet_health_report"),
    )
    rows = joined_df.collect()
    for dimension, columns in DIMENSIONS.items():
        surrogate_keys = {
            tuple(row[column] for column in columns): row[f"{dimension}_key"]
            for row in rows
        }
        assert sorted(surrogate_keys.values()) == list(
            range(1, len(surrogate_keys) + 1)
        )


def test_surrogate_keys_are_stable_across_loads_and_interruptions(
    spark, tmp_path, stopping
):
    star_schema = StarSchema(spark, str(tmp_path))
    folder = tmp_path / "star_model"

    def read_facts():
        return sorted(
            star_schema.read()
            .select("position_id", "firmware", "model_key", "model_load")
            .collect()
        )

    star_schema.load(build_firmware_report(spark, "b", None, "b"))
    initial_facts = read_facts()
    assert initial_facts == [(0, "b", 2, 1), (1, None, 1, 1), (2, "b", 2, 1)]
    with stopping("star_model/facts"):
        star_schema.load(build_firmware_report(spark, "B", None))
    assert read_facts() == initial_facts
    for _ in range(2):
        star_schema.load(build_firmware_report(spark, "B", None, ""))
        assert read_facts() == [(0, "B", 3, 2), (1, None, 1, 1), (2, "", 4, 2)]
        dimension_rows = read_manifest_rows(folder / "model", "model_key", "firmware")
        assert_same_rows(dimension_rows, [(1, None), (2, "b"), (3, "B"), (4, "")])
        assert read_manifest_rows(folder / "place", "place_key", "place_load") == [
            (1, 1)
        ]


def test_empty_report_writes_empty_fact_and_dimension_tables(spark, tmp_path):
    star_schema = StarSchema(spark, str(tmp_path))
    star_schema.load(build_firmware_report(spark))
    assert star_schema.read().isEmpty()
    assert all(
        read_manifest_rows(tmp_path / "star_model" / name) == []
        for name in ("facts", *DIMENSIONS)
    )
