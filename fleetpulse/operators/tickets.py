"""Fault tickets, called occurrences in the source, and their diagnoses."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.times import (
    to_local_time,
    format_to_second,
    timestamp_literal,
)
from fleetpulse.operators.joins import filter_by_lookup_name
from fleetpulse.settings import DAY, Settings
from fleetpulse.sources.snapshot import Tables

TICKET_TABLES = ("occurrences", "occurrence_diagnostics")


def exclude_soft_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and drop the ``deleted_at`` column."""
    return df.filter("deleted_at IS NULL").drop("deleted_at")


def get_valid_tickets(tables: Tables) -> DataFrame:
    """Return non-deleted tickets that have an asset and a creation time."""
    return exclude_soft_deleted(tables["occurrences"]).filter(
        "asset_id IS NOT NULL AND created_at IS NOT NULL"
    )


def get_ticket_diagnoses(tables: Tables) -> DataFrame:
    """Return each ticket's distinct, non-deleted diagnostic texts."""
    return (
        exclude_soft_deleted(tables["occurrence_diagnostics"])
        .filter("diagnostic IS NOT NULL")
        .distinct()
    )


def get_overdue_faults(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``(asset_id, created_local, diagnostic)`` for tracked faults open past the age threshold.

    Tickets created for the same asset within the same second are deduplicated into one fault.
    """
    cutoff = (
        datetime.combine(settings.as_of.date(), time()) - settings.fault_age_days * DAY
    )
    overdue_tickets_df = get_valid_tickets(tables).filter(
        F.col("closed_at").isNull() & (F.col("created_at") <= timestamp_literal(cutoff))
    )
    tracked_diagnoses_df = get_ticket_diagnoses(tables).filter(
        F.col("diagnostic") == settings.fault_diagnostic
    )
    assets_df = filter_by_lookup_name(
        exclude_soft_deleted(tables["assets"]),
        tables["lookups"],
        "asset_type",
        settings.fault_asset_type,
    )
    created_local = format_to_second(to_local_time(F.col("created_at"), settings))
    return (
        overdue_tickets_df.join(assets_df, "asset_id", "left_semi")
        .join(tracked_diagnoses_df, "occurrence_id")
        .select("asset_id", created_local.alias("created_local"), "diagnostic")
        .distinct()
    )
