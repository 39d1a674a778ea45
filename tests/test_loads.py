"""Test the load jobs for round trips, idempotency and recovery after interruption."""

import json
import uuid
from random import Random

import pyarrow.parquet as pq
import pytest

from fleetpulse.crosscheck import load_expected_sql
from fleetpulse.plans.loads.history import get_history_table, merge_into_history
from fleetpulse.plans.loads.registry import (
    gateway_registry_upsert,
    get_registry_table,
)
from fleetpulse.sources.snapshot import read_table
from tests.support import assert_matches_sql, assert_same_rows, write_snapshot


def create_derby_database(tables):
    """Load tables into an in-memory Derby database and return its URL. Derby ships with Spark and runs in its JVM."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for name, df in tables.items():
        insert_jdbc_rows(df, url, name)
    return url


def insert_jdbc_rows(df, url, table):
    df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(
        url, table, mode="append"
    )


def write_export(directory, *files):
    directory.mkdir()
    for index, items in enumerate(files):
        (directory / f"{index}.json").write_text(
            "".join(json.dumps(item) + "\n" for item in items)
        )
    return str(directory)


def test_registry_upsert_preserves_config_and_is_idempotent(spark, tmp_path, stopping):
    gateway = {
        "gateway_id": "A\n",
        "facility_id": "1",
        "health_check_date": 5,
        "config": {"firmware": "G1"},
    }
    heartbeats = [
        {"gateway_id": gateway_id, "health_check_date": 6} for gateway_id in "AB"
    ]
    source = write_snapshot(
        tmp_path / "in", gateways=[gateway], gateway_heartbeats=heartbeats
    )
    output = f"{tmp_path}/out"
    with stopping("changes"):
        gateway_registry_upsert(spark, source, output)
    for expected in (
        {"A": "updated", "B": "inserted"},
        {"A": "unchanged", "B": "unchanged"},
    ):
        changes_df = gateway_registry_upsert(spark, source, output).select(
            "gateway_id", "change"
        )
        assert dict(changes_df.collect()) == expected
        registry_df = (
            get_registry_table(spark, output)
            .read()
            .select("gateway_id", "facility_id", "config.firmware")
        )
        assert_same_rows(registry_df.collect(), [("A", None, "G1"), ("B", None, None)])


def test_history_merge_handles_overlapping_out_of_order_and_interrupted_loads(
    spark, awkward, tmp_path, stopping
):
    reports_df = read_table(spark, awkward, "endpoint_summaries")
    output = str(tmp_path)
    merge_into_history(reports_df.filter("summary_id >= 500"), output)
    with stopping("daily_history/reports"):
        merge_into_history(reports_df.filter("summary_id % 2 = 0"), output)
    merge_into_history(reports_df.filter("summary_id % 2 = 0"), output)
    merge_into_history(reports_df.filter("summary_id < 600"), output)
    history_df = get_history_table(spark, output).read()
    assert_matches_sql(
        history_df.drop("report"),
        awkward,
        load_expected_sql("daily_summary_compaction"),
    )
    assert history_df.join(reports_df, ["summary_id", "report"], "left_anti").isEmpty()
