"""Fault duration and recurrence metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import truncating_div
from fleetpulse.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    micros_between,
    timestamp_literal,
)
from fleetpulse.operators.intervals import merge_intervals
from fleetpulse.operators.joins import with_name
from fleetpulse.operators.percentiles import percentile, rank_distinct_values
from fleetpulse.operators.sequences import ORDINAL_COLUMN, RunningAggregate, Sequences
from fleetpulse.operators.tickets import (
    TICKET_TABLES,
    get_ticket_diagnoses,
    get_valid_tickets,
    exclude_soft_deleted,
)
from fleetpulse.settings import DAY, DEFAULTS, HOUR, MICROSECOND, Settings
from fleetpulse.sources.snapshot import read_tables


def occurrence_resolution_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarize ticket resolution time in hours by asset type and diagnosis, with exact percentiles."""
    tables = read_tables(spark, source, *TICKET_TABLES, "assets", "lookups")
    assets = with_name(
        exclude_soft_deleted(tables["assets"]),
        tables["lookups"],
        "asset_type",
        "asset_type",
    )
    closed_tickets = (
        get_valid_tickets(tables)
        .filter("closed_at >= created_at")
        .withColumn(
            "hours",
            micros_between(F.col("created_at"), F.col("closed_at")) / MICROS_PER_HOUR,
        )
        .join(assets, "asset_id")
        .join(get_ticket_diagnoses(tables), "occurrence_id")
    )
    hours = F.col("hours")
    ticket_count = F.col("weight")
    return (
        rank_distinct_values(closed_tickets, ["asset_type", "diagnostic"], "hours")
        .groupBy("asset_type", "diagnostic")
        .agg(
            F.sum(ticket_count).alias("tickets"),
            (F.sum(hours * ticket_count) / F.sum(ticket_count)).alias("mean_hours"),
            percentile("hours", 0.5).alias("median_hours"),
            percentile("hours", 0.9).alias("p90_hours"),
            F.sum(F.when(hours > 5 * DAY / HOUR, ticket_count).otherwise(0)).alias(
                "over_five_days"
            ),
        )
    )


def repeat_faults(
    spark: SparkSession, source: str, warranty: timedelta = 30 * DAY
) -> DataFrame:
    """Find diagnoses that recur on the same asset within ``warranty`` of the previous ticket closing.

    ``repeat_number`` is the number of consecutive recurrences so far.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_id": F.lag("occurrence_id").over(window),
            "gap": micros_between(F.lag("closed_at").over(window), F.col("created_at")),
        }

    tables = read_tables(spark, source, *TICKET_TABLES)
    diagnosed_tickets = get_valid_tickets(tables).join(
        get_ticket_diagnoses(tables), "occurrence_id"
    )
    is_repeat = F.coalesce(
        F.col("gap").between(0, warranty // MICROSECOND), F.lit(False)
    )
    return (
        Sequences.by_order(
            diagnosed_tickets,
            ["asset_id", "diagnostic"],
            ["created_at", "occurrence_id"],
        )
        .nearby(build_lag_columns, before=1)
        .running(
            original=RunningAggregate(F.max, F.when(~is_repeat, F.col(ORDINAL_COLUMN)))
        )
        .rows.filter(is_repeat)
        .select(
            "occurrence_id",
            "diagnostic",
            "asset_id",
            "previous_id",
            truncating_div(F.col("gap"), 1_000_000).alias("gap_seconds"),
            (F.col(ORDINAL_COLUMN) - F.col("original")).alias("repeat_number"),
        )
    )


def asset_fault_time(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each asset's total time with an open fault and its mean time between faults.

    Overlapping or adjacent tickets are merged into one episode to avoid double counting.
    """
    intervals = get_valid_tickets(read_tables(spark, source, "occurrences")).select(
        "asset_id",
        epoch_micros(F.col("created_at")).alias("start"),
        epoch_micros(
            F.least(F.col("closed_at"), timestamp_literal(settings.as_of))
        ).alias("end"),
        F.lit(1).alias("tickets"),
    )
    duration = F.col("end") - F.col("start")
    fault_free_duration = F.max("end") - F.min("start") - F.sum(duration)
    return (
        merge_intervals(intervals.filter(duration > 0), "asset_id", sums=["tickets"])
        .groupBy("asset_id")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.count("*").alias("episodes"),
            (F.sum(duration) / MICROS_PER_HOUR).alias("fault_hours"),
            (F.max(duration) / MICROS_PER_HOUR).alias("longest_hours"),
            F.try_divide(fault_free_duration / MICROS_PER_HOUR, F.count("*") - 1).alias(
                "mean_hours_between"
            ),
        )
    )
