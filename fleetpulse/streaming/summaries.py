"""Streaming jobs that incrementally update the latest sensor summaries and the fleet report."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.reports import (
    READING_COLUMNS,
    READING_FIELDS,
    latest_daily,
    with_rounding,
)
from fleetpulse.plans.report.health import (
    REPORT_TABLES,
    build_report,
    with_readings_and_version,
)
from fleetpulse.plans.report.layout import get_report_schema
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.schemas import create_empty_df, source_schema
from fleetpulse.sources.scratch import resolve_output_folder
from fleetpulse.sources.snapshot import read_tables
from fleetpulse.sources.stored import KeyedTable, bucket
from fleetpulse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream


def get_latest_summary_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that :func:`stream_latest_summary` maintains under ``output``."""
    schema = """sensor string, summary_id bigint, reported_at timestamp_ntz, gateway_id string,
        firmware string, hardware string, temperature double"""
    return KeyedTable(spark, f"{output}/latest_summaries", schema, ["sensor"])


def stream_latest_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each sensor's most recently received daily report, so that readers can avoid a history scan."""
    table = get_latest_summary_table(spark, resolve_output_folder(spark, output))
    reports = read_stream(spark, source, "endpoint_summaries", pace)
    summaries = latest_daily(
        reports, "gateway_id", "firmware", "hardware", "temperature"
    )
    run_stream(
        summaries,
        lambda batch, step: table.upsert(batch, step=step),
        table.folder,
        pace,
    )
    return table.read()


def get_live_report_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that :func:`stream_fleet_report` maintains under ``output``, bucketed by sensor."""
    return KeyedTable(
        spark,
        f"{output}/live_fleet_report",
        get_report_schema(),
        ["position_id"],
        bucket("uuid"),
    )


def stream_fleet_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the stored fleet health report as sensor reports arrive.

    The first run stores every live position without readings. After that, a sensor's new summary
    updates only the readings and version of its positions. The other tables are treated as static.
    """
    table = get_live_report_table(spark, resolve_output_folder(spark, output))
    if not table.current():
        tables = read_tables(
            spark,
            source,
            *(name for name in REPORT_TABLES if name != "endpoint_summaries"),
        )
        tables["endpoint_summaries"] = create_empty_df(
            spark, source_schema("endpoint_summaries")
        )
        table.replace(build_report(tables, settings))

    def process_batch(batch: DataFrame, step: str) -> None:
        summaries = batch.withColumnRenamed("sensor", "uuid")
        updated = (
            table.read(table.parts_of(summaries))
            .drop(*READING_COLUMNS)
            .transform(join_summary, summaries, "uuid", "inner")
            .transform(with_readings_and_version, settings)
            .transform(with_rounding)
        )
        table.upsert(updated, step=step)

    reports = read_stream(spark, source, "endpoint_summaries", pace)
    run_stream(
        latest_daily(reports, *READING_FIELDS), process_batch, table.folder, pace
    )
    return table.read()
