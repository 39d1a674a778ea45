"""Analyses of sensor readings: spikes, trends and quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.functions.times import days_between, to_local_date, timestamp_literal
from fleetpulse.operators.reports import (
    get_daily_series,
    order_by_report_time,
    with_fields,
    with_rounding,
)
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.snapshot import read_table

# An odd number, so that the median is one of the readings.
BASELINE_REPORTS = 7

# Readings that problem rules set thresholds on, mapped from column name to JSON key.
RULE_READINGS = {
    "temperature": "temperature",
    "consumption": "batteryConsumption",
    "initial_voltage": "initialBatteryVoltage",
    "dbm": "lastCollectRSSI",
}
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def temperature_spikes(
    spark: SparkSession, source: str, degrees: float = 10
) -> DataFrame:
    """Return daily temperatures at least ``degrees`` away from the median of the sensor's previous seven.

    The median is robust to outliers, so one spike neither masks nor triggers the next.
    """

    def collect_recent_temperatures(window: WindowSpec) -> dict[str, Column]:
        lags = (
            F.lag("temperature", offset + 1).over(window)
            for offset in range(BASELINE_REPORTS)
        )
        return {"recent": F.array(*lags)}

    series = with_rounding(
        get_daily_series(read_table(spark, source, "endpoint_summaries"), "temperature")
    )
    return (
        order_by_report_time(series)
        .nearby(collect_recent_temperatures, before=BASELINE_REPORTS)
        .rows.filter(F.col("recent")[BASELINE_REPORTS - 1].isNotNull())
        .withColumn("baseline", F.sort_array("recent")[BASELINE_REPORTS // 2])
        .filter(F.abs(F.col("temperature") - F.col("baseline")) >= degrees)
        .select("summary_id", "sensor", "reported_at", "temperature", "baseline")
    )


def signal_trend(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    min_days: int = 7,
    max_slope: float = -0.3,
) -> DataFrame:
    """Return sensors whose RSSI has a least-squares slope below ``max_slope`` dBm per day.

    ``fitted_rssi`` is the value of the regression line at ``as_of``.
    """
    reported_at = F.col("reported_at")
    # Time is measured relative to as_of, so the intercept is the fitted value.
    return (
        get_daily_series(read_table(spark, source, "endpoint_summaries"), "dbm")
        .withColumn(
            "elapsed", days_between(timestamp_literal(settings.as_of), reported_at)
        )
        .groupBy("sensor")
        .agg(
            F.count("*").alias("reports"),
            F.avg("dbm").alias("mean_rssi"),
            F.regr_slope("dbm", "elapsed").alias("slope_per_day"),
            F.regr_intercept("dbm", "elapsed").alias("fitted_rssi"),
            F.count_distinct(to_local_date(reported_at, settings)).alias("days"),
        )
        .filter((F.col("days") >= min_days) & (F.col("slope_per_day") < max_slope))
        .drop("days")
    )


def approx_reading_quantiles(
    spark: SparkSession, source: str, rank_error: float = 0.001
) -> DataFrame:
    """Return approximate quantiles of each reading per hardware version, as a basis for rule thresholds.

    Quantiles come from mergeable sketches, with a relative rank error of at most ``rank_error``.
    """
    reports = read_table(spark, source, "endpoint_summaries")
    reading_stats = (
        F.struct(
            F.lit(json_key).alias("reading"),
            F.count(column).alias("value_count"),
            F.percentile_approx(
                column, list(QUANTILES.values()), round(1 / rank_error)
            ).alias("quantiles"),
        )
        for column, json_key in RULE_READINGS.items()
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        with_fields(reports, "report_type", "hardware", *RULE_READINGS)
        .filter("report_type = 'DAILY'")
        .select("summary_id", "hardware", *RULE_READINGS)
        .distinct()
        .groupBy("hardware")
        .agg(F.array(*reading_stats).alias("readings"))
        .select("hardware", F.inline("readings"))
        .filter("value_count > 0")
        .select("hardware", "reading", "value_count", *quantile_columns)
    )
