"""Open fault tickets and the ticket backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.times import to_local_date
from fleetpulse.operators.hierarchy import get_live_fleet
from fleetpulse.operators.joins import salted_left_join
from fleetpulse.operators.tickets import (
    TICKET_TABLES,
    get_overdue_faults,
    get_valid_tickets,
    exclude_soft_deleted,
)
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.snapshot import read_tables


def aged_occurrences(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return street-light faults open for at least five days; ``settings`` can select another fault type."""
    return get_overdue_faults(
        read_tables(spark, source, *TICKET_TABLES, "assets", "lookups"), settings
    )


def sensor_occurrences(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join each live position to the overdue faults of its asset."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES, *TICKET_TABLES, "lookups")
    return salted_left_join(
        get_live_fleet(tables, settings),
        get_overdue_faults(tables, settings),
        "asset_id",
    ).select("position_id", "asset_id", "created_local", "diagnostic")


def occurrence_backlog(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count tickets opened and closed per facility and local date, with the end-of-day backlog."""
    tables = read_tables(spark, source, "occurrences", "assets")
    # The window runs over daily aggregates, so partition size does not depend on ticket volume.
    cumulative_window = Window.partitionBy("facility_id").orderBy("activity_day")
    return (
        get_valid_tickets(tables)
        .filter("closed_at IS NULL OR closed_at >= created_at")
        .join(
            exclude_soft_deleted(tables["assets"]).filter("facility_id IS NOT NULL"),
            "asset_id",
        )
        .selectExpr(
            "facility_id",
            "stack(2, created_at, true, closed_at, false) AS (moment, opens)",
        )
        .filter("moment IS NOT NULL")
        .groupBy(
            "facility_id",
            to_local_date(F.col("moment"), settings).alias("activity_day"),
        )
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
        )
    )
