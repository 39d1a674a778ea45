"""Firmware over time, per sensor and across the fleet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.functions.text import format_firmware_name
from fleetpulse.functions.times import to_local_date
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.reports import (
    IS_DAILY,
    order_by_report_time,
    build_sensor_sequences,
    select_valid_daily_reports,
    with_fields,
)
from fleetpulse.operators.sequences import ORDINAL_COLUMN, RunningAggregate, Sequences
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.scratch import materialize
from fleetpulse.sources.snapshot import read_table

_PERIODS_PER_BLOCK = 2**16


def firmware_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each sensor's firmware history as contiguous validity periods; ``is_return`` flags a rollback."""

    def flag_period_boundaries(window: WindowSpec) -> dict[str, Column]:
        firmware = F.col("firmware")
        return {
            "opens": ~firmware.eqNullSafe(F.lag(firmware).over(window)),
            "closes": ~firmware.eqNullSafe(F.lead(firmware).over(window)),
            "next_at": F.lead("reported_at").over(window),
        }

    # Only the first and last report of each period are needed.
    boundaries = (
        build_sensor_sequences(
            read_table(spark, source, "endpoint_summaries"), "firmware"
        )
        .nearby(flag_period_boundaries, before=1, after=1)
        .only("opens OR closes")
    )
    first_occurrences = (
        boundaries.rows.groupBy("sensor", "firmware")
        .agg(F.min(ORDINAL_COLUMN).alias("debut"))
        .select("debut")
    )
    return (
        boundaries.running(
            period=RunningAggregate(F.sum, F.col("opens").cast("long")),
            last=RunningAggregate(
                F.min,
                F.when(F.col("closes"), F.struct(ORDINAL_COLUMN, "next_at")),
                backward=True,
            ),
        )
        .rows.filter("opens")
        .join(first_occurrences, F.col(ORDINAL_COLUMN) == F.col("debut"), "left")
        .select(
            "sensor",
            "period",
            "firmware",
            F.col("reported_at").alias("valid_from"),
            F.col("last.next_at").alias("valid_to"),
            (F.col("last")[ORDINAL_COLUMN] - F.col(ORDINAL_COLUMN) + 1).alias(
                "reports"
            ),
            F.col("debut").isNull().alias("is_return"),
        )
    )


def firmware_adoption(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily firmware adoption, counting each sensor under its most recently reported firmware.

    Counts are running sums of firmware transitions, which avoids forward-filling every sensor to every day.
    """
    # Both windows run over one row per day, regardless of how often a sensor reports.
    sensor_window = Window.partitionBy("sensor").orderBy("report_day")
    daily_deltas = materialize(
        select_valid_daily_reports(
            read_table(spark, source, "endpoint_summaries"), "firmware"
        )
        .groupBy(
            "sensor", to_local_date(F.col("reported_at"), settings).alias("report_day")
        )
        .agg(
            F.max_by("firmware", F.struct("reported_at", "summary_id")).alias(
                "firmware"
            )
        )
        .withColumn("adopted", format_firmware_name(F.col("firmware"), settings.labels))
        .withColumn("abandoned", F.lag("adopted").over(sensor_window))
        .selectExpr(
            "report_day", "stack(2, adopted, 1, abandoned, -1) AS (firmware, change)"
        )
        .filter("firmware IS NOT NULL")
        .groupBy("report_day", "firmware")
        .agg(F.sum("change").alias("change"))
    )
    calendar = daily_deltas.agg(F.collect_set("report_day")).scalar()
    firmware_window = Window.partitionBy("firmware").orderBy("report_day")
    since, until = F.col("report_day"), F.col("until")
    days_in_range = F.filter(
        "calendar", lambda day: (day >= since) & (until.isNull() | (day < until))
    )
    counts = (
        daily_deltas.withColumns(
            {
                "sensors": F.sum("change").over(firmware_window),
                "until": F.lead("report_day").over(firmware_window),
            }
        )
        .filter("sensors > 0")
        .withColumn("calendar", calendar)
        .select(F.explode(days_in_range).alias("report_day"), "firmware", "sensors")
    )
    totals = counts.groupBy("report_day").agg(F.sum("sensors").alias("total"))
    return join_summary(counts, totals, "report_day").selectExpr(
        "report_day", "firmware", "sensors", "sensors / total AS share"
    )


def firmware_drain_change(spark: SparkSession, source: str) -> DataFrame:
    """Compare the mean battery drain of the same sensors before and after each firmware transition.

    Each contiguous period of a sensor on one firmware is compared with the previous period, so a
    rollback is a separate transition. ``changes`` counts transitions with a drain value on both sides.
    Pairing by sensor controls for site and duty cycle. ``t_statistic`` is the paired t-test statistic,
    and is null unless there are at least two distinct drain differences.
    """

    def flag_period_start(window: WindowSpec) -> dict[str, Column]:
        return {"opens": ~F.col("firmware").eqNullSafe(F.lag("firmware").over(window))}

    def get_previous_period(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_firmware": F.lag("firmware").over(window),
            "before": F.lag("drain").over(window),
        }

    reports = read_table(spark, source, "endpoint_summaries")
    series = (
        with_fields(reports, "sensor", "report_type", "firmware", "consumption")
        .filter(f"{IS_DAILY} AND reported_at IS NOT NULL AND firmware IS NOT NULL")
        .select("summary_id", "reported_at", "sensor", "firmware", "consumption")
        .distinct()
    )
    drain_by_period = (
        order_by_report_time(series)
        .nearby(flag_period_start, before=1)
        .running(period=RunningAggregate(F.sum, F.col("opens").cast("long")))
        .rows.groupBy("sensor", "period", "firmware")
        .agg(F.avg("consumption").alias("drain"))
    )
    drain_delta = F.col("drain") - F.col("before")
    # Ignore a standard deviation that is only floating-point noise, as it would inflate the t-statistic.
    delta_stddev = F.when(F.stddev(drain_delta) > 1e-12, F.stddev(drain_delta))
    return (
        Sequences(drain_by_period, ["sensor"], "period", _PERIODS_PER_BLOCK)
        .nearby(get_previous_period, before=1)
        .rows.filter(drain_delta.isNotNull())
        .groupBy("from_firmware", F.col("firmware").alias("to_firmware"))
        .agg(
            F.count("*").alias("changes"),
            F.avg("before").alias("drain_before"),
            F.avg("drain").alias("drain_after"),
            (F.avg(drain_delta) * F.sqrt(F.count("*")) / delta_stddev).alias(
                "t_statistic"
            ),
        )
    )
