"""Streaming ingestion of raw reports into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.classification import first_matching_label
from fleetpulse.functions.times import to_local_date
from fleetpulse.operators.reports import (
    READING_COLUMNS,
    READINGS_SCHEMA,
    parse_typed_reports,
)
from fleetpulse.session import run_concurrently
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.scratch import resolve_output_folder
from fleetpulse.sources.stored import DailyTable
from fleetpulse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

# Required columns, each mapped to the quarantine reason recorded when it is null.
REQUIRED_FIELDS = {
    "sensor": "no_id",
    "report_type": "no_type",
    "reported_at": "no_time",
}

_IDENTITY_SCHEMA = (
    "summary_id bigint, reported_at timestamp_ntz, report_day date, sensor string"
)


def get_accepted_table(spark: SparkSession, output: str) -> DailyTable:
    """Return the table of valid, typed reports under ``output``."""
    schema = f"{_IDENTITY_SCHEMA}, report_type string, {READINGS_SCHEMA}"
    return DailyTable(
        spark, f"{output}/ingest/accepted", schema, ["summary_id"], "report_day"
    )


def get_quarantine_table(spark: SparkSession, output: str) -> DailyTable:
    """Return the table of invalid reports and their raw payloads under ``output``."""
    schema = f"{_IDENTITY_SCHEMA}, reason string, report string"
    return DailyTable(
        spark, f"{output}/ingest/quarantined", schema, ["summary_id"], "report_day"
    )


def stream_summary_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each report exactly once into the accepted or quarantine table, partitioned by local date.

    Returns daily summary statistics for both tables.
    """
    output = resolve_output_folder(spark, output)
    tables = {
        "accepted": get_accepted_table(spark, output),
        "quarantined": get_quarantine_table(spark, output),
    }
    reason = first_matching_label(
        (F.col(column).isNull(), label) for column, label in REQUIRED_FIELDS.items()
    )
    reports_df = parse_typed_reports(
        read_stream(spark, source, "endpoint_summaries", pace), settings
    ).select(
        "summary_id",
        *REQUIRED_FIELDS,
        *READING_COLUMNS,
        to_local_date(F.col("reported_at"), settings).alias("report_day"),
        reason.alias("reason"),
        F.when(reason.isNull(), "accepted").otherwise("quarantined").alias("outcome"),
        F.when(reason.isNotNull(), F.col("report")).alias("report"),
    )

    def process_batch(batch_df: DataFrame, step: str) -> None:
        def append_reports(outcome: str) -> None:
            tables[outcome].append_new(
                batch_df.filter(F.col("outcome") == outcome), step
            )

        run_concurrently(spark, append_reports, tables)

    run_stream(reports_df, process_batch, f"{output}/ingest", pace)
    accepted_df, quarantined_df = (
        table.read().select(
            F.lit(outcome).alias("outcome"), "report_day", "sensor", "summary_id"
        )
        for outcome, table in tables.items()
    )
    return (
        accepted_df.union(quarantined_df)
        .groupBy("outcome", "report_day")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("sensor").alias("sensors"),
            F.max("summary_id").alias("max_summary_id"),
        )
    )
