"""Sliding-window aggregates of report volume and signal strength per facility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import to_local_date
from fleetpulse.operators.hierarchy import get_sensor_facility_pairs
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.reports import IS_DAILY, with_fields
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.scratch import materialize, resolve_output_folder
from fleetpulse.sources.snapshot import read_tables
from fleetpulse.sources.stored import DailyTable, KeyedTable
from fleetpulse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

WINDOW_DAYS = 3
WEAK_SIGNAL_DBM = -90

_WINDOW_KEY = ["facility_id", "window_start"]
_SUM_COLUMNS = ("reports", "weak_reports", "dbm_count", "dbm_sum")


def get_facility_signal_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the totals per facility and window that :func:`stream_facility_signal` maintains under ``output``."""
    schema = """facility_id bigint, window_start date, reports bigint, weak_reports bigint,
        dbm_count bigint, dbm_sum double"""
    return KeyedTable(
        spark,
        f"{output}/facility_signal/windows",
        schema,
        _WINDOW_KEY,
        F.col("window_start"),
    )


def stream_facility_signal(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count daily reports and average their signal strength per facility, over three-day sliding windows.

    A window starts at every local midnight. A late report is added to all three windows that contain
    it, however old they are.
    """
    output = resolve_output_folder(spark, output)
    window_table = get_facility_signal_table(spark, output)
    schema = "summary_id bigint, sensor string, dbm double, report_day date"
    report_table = DailyTable(
        spark, f"{output}/facility_signal/reports", schema, ["summary_id"], "report_day"
    )
    sensor_facilities = get_sensor_facility_pairs(
        read_tables(spark, source, "boards", "assets")
    ).distinct()
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]

    def process_batch(batch: DataFrame, step: str) -> None:
        daily_totals = (
            report_table.append_new(batch, step)
            .groupBy("sensor", "report_day")
            .agg(
                F.count("*").alias("reports"),
                F.count_if(F.col("dbm") < WEAK_SIGNAL_DBM).alias("weak_reports"),
                F.count("dbm").alias("dbm_count"),
                F.sum("dbm").alias("dbm_sum"),
            )
        )
        window_starts = F.sequence(
            F.date_sub("report_day", WINDOW_DAYS - 1), "report_day"
        )
        batch_totals = materialize(
            join_summary(daily_totals, sensor_facilities, "sensor", "inner")
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(_WINDOW_KEY)
            .agg(*sum_exprs)
        )
        stored_totals = window_table.read(window_table.parts_of(batch_totals)).join(
            batch_totals, _WINDOW_KEY, "left_semi"
        )
        window_table.upsert(
            batch_totals.unionByName(stored_totals)
            .groupBy(_WINDOW_KEY)
            .agg(*sum_exprs),
            step=step,
        )

    reports = (
        with_fields(
            read_stream(spark, source, "endpoint_summaries", pace),
            "sensor",
            "report_type",
            "dbm",
        )
        .filter(f"{IS_DAILY} AND reported_at IS NOT NULL")
        .select(
            "summary_id",
            "sensor",
            "dbm",
            to_local_date(F.col("reported_at"), settings).alias("report_day"),
        )
    )
    run_stream(reports, process_batch, f"{output}/facility_signal", pace)
    return window_table.read().selectExpr(
        *_WINDOW_KEY,
        "reports",
        "try_divide(dbm_sum, dbm_count) AS mean_rssi",
        "weak_reports",
    )
