"""Sensor reporting activity: gaps, active sensor counts and excessive traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.times import to_local_date
from fleetpulse.operators.hierarchy import get_sensor_facility_pairs
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.reports import IS_DAILY, with_fields
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.scratch import materialize_with_metrics
from fleetpulse.sources.snapshot import read_table, read_tables

_DAYS_PER_WEEK = 7


def reporting_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ranges of local days on which a sensor sent no daily report, including ongoing gaps.

    The current day is incomplete, so it never counts as missed, but a report on that day ends a gap.
    """
    today = (settings.as_of + settings.utc_offset).date()
    reports = with_fields(
        read_table(spark, source, "endpoint_summaries"), "sensor", "report_type"
    )
    daily_reports = reports.filter(IS_DAILY).filter(
        to_local_date(F.col("reported_at"), settings) <= today
    )
    gap_end = F.coalesce("next_day", F.lit(today))
    return (
        _get_reporting_days(daily_reports, settings)
        .select(
            "sensor",
            F.date_add("report_day", 1).alias("first_day"),
            F.date_sub(gap_end, 1).alias("last_day"),
            (F.datediff(gap_end, "report_day") - 1).cast("long").alias("missed_days"),
            F.col("next_day").isNotNull().alias("recovered"),
        )
        .filter("missed_days > 0")
    )


def approx_active_sensors(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each company's distinct active sensors per day and over the trailing seven days.

    An estimate would suffice, but exact counts cost no more than sketches here. Each reporting day emits
    a +1 delta, and a -1 at the sensor's next reporting day or after a week, whichever comes first. The
    weekly count is the running sum of these deltas.
    """
    tables = read_tables(
        spark, source, "endpoint_summaries", "boards", "assets", "facilities"
    )
    sensor_companies = (
        get_sensor_facility_pairs(tables)
        .join(tables["facilities"].filter("tenant_id IS NOT NULL"), "facility_id")
        .selectExpr("sensor", "tenant_id AS company_id")
        .distinct()
    )
    reporting_days = _get_reporting_days(
        with_fields(tables["endpoint_summaries"], "sensor"), settings
    )
    counted_until = F.least(F.date_add("report_day", _DAYS_PER_WEEK), F.col("next_day"))
    company_window = Window.partitionBy("company_id").orderBy("report_day")
    return (
        join_summary(
            sensor_companies,
            reporting_days.withColumn("counted_until", counted_until),
            "sensor",
            "inner",
        )
        .selectExpr(
            "company_id",
            "stack(2, report_day, 1, counted_until, -1) AS (report_day, change)",
        )
        .groupBy("company_id", "report_day")
        .agg(
            F.count_if(F.col("change") > 0).alias("active_1d"),
            F.sum("change").alias("change"),
        )
        .select(
            "company_id",
            "report_day",
            "active_1d",
            F.sum("change").over(company_window).alias("active_7d"),
        )
        .filter("active_1d > 0")
    )


def chatty_sensors(
    spark: SparkSession, source: str, min_share: float = 0.0025
) -> DataFrame:
    """Return sensors that send at least ``min_share`` of all rows. Duplicates count, as they add traffic."""
    reports = with_fields(read_table(spark, source, "endpoint_summaries"), "sensor")
    row_counts, metrics = materialize_with_metrics(
        reports.filter("sensor IS NOT NULL")
        .groupBy("sensor")
        .agg(F.count("*").alias("estimated_rows")),
        total=F.sum("estimated_rows"),
    )
    total_rows = metrics["total"] or 0
    heavy_hitters = row_counts.filter(F.col("estimated_rows") >= min_share * total_rows)
    return heavy_hitters.withColumn("total_rows", F.lit(total_rows).cast("long"))


def _get_reporting_days(reports: DataFrame, settings: Settings) -> DataFrame:
    """Return each sensor's distinct local reporting days, with the following one as ``next_day``."""
    # The window runs after deduplication to one row per day, so high-volume sensors cause no skew.
    sensor_window = Window.partitionBy("sensor").orderBy("report_day")
    return (
        reports.filter("sensor IS NOT NULL AND reported_at IS NOT NULL")
        .select(
            "sensor", to_local_date(F.col("reported_at"), settings).alias("report_day")
        )
        .distinct()
        .withColumn("next_day", F.lead("report_day").over(sensor_window))
    )
