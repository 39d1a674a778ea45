"""Streaming alerts for sustained sensor overheating."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.reports import (
    order_by_report_time,
    select_valid_daily_reports,
)
from fleetpulse.operators.sequences import ORDINAL_COLUMN, RunningAggregate
from fleetpulse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    measure,
    resolve_output_folder,
)
from fleetpulse.sources.stored import DailyTable, KeyedTable
from fleetpulse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

OVERHEAT_THRESHOLD = 60
MIN_REPORTS_TO_ALERT = 3

_ALERT_SCHEMA = """sensor string, first_summary_id bigint, raised_at timestamp_ntz, cleared_at timestamp_ntz,
    reports bigint, peak_temperature double"""

# Type of the key that orders a sensor's reports.
_SORT_KEY_TYPE = "struct<reported_at: timestamp_ntz, summary_id: bigint>"


def get_alert_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that :func:`stream_overheat_alerts` maintains under ``output``."""
    return _get_table_by_cleared_day(
        spark, f"{output}/overheating/alerts", _ALERT_SCHEMA
    )


def stream_overheat_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert on a sensor's third consecutive hot report, and clear it on the next cool one.

    A late report can create, extend, split or retract an alert, so every run of hot reports is
    stored, however short. Each micro-batch recomputes a sensor's runs from the earliest one it can
    affect. Hot readings are rare and stored separately, since they are the only readings needed
    from before a batch's earliest day.
    """
    output = resolve_output_folder(spark, output)
    folder = f"{output}/overheating"
    alert_table = get_alert_table(spark, output)
    run_table = _get_table_by_cleared_day(
        spark,
        f"{folder}/runs",
        f"{_ALERT_SCHEMA}, start {_SORT_KEY_TYPE}, stop {_SORT_KEY_TYPE}",
    )
    schema = "sensor string, reported_at timestamp_ntz, summary_id bigint, temperature double, day date"
    hot_table = DailyTable(spark, f"{folder}/hot", schema, ["summary_id"], "day")
    cool_table = DailyTable(spark, f"{folder}/cool", schema, ["summary_id"], "day")
    is_hot = F.col("temperature") > OVERHEAT_THRESHOLD

    def process_batch(batch: DataFrame, step: str) -> None:
        new_readings = hot_table.append_new(batch.filter(is_hot), step).union(
            cool_table.append_new(batch.filter(~is_hot), step)
        )
        min_batch_day = measure(batch, day=F.min("day"))["day"]
        stored_runs = run_table.read_since(min_batch_day)
        recompute_points, metrics = materialize_with_metrics(
            _find_recompute_points(new_readings, stored_runs),
            first_day=F.min("since.reported_at").cast("date"),
        )
        if metrics["first_day"] is None:
            return
        readings = (
            hot_table.read_since(metrics["first_day"])
            .union(cool_table.read_since(min_batch_day))
            .join(recompute_points, "sensor")
        )
        recomputed_runs = materialize(
            find_overheat_runs(
                readings.filter(_sort_key() >= F.col("since")).drop("since")
            )
        )
        stale_runs = stored_runs.join(recompute_points, "sensor").filter(
            "start >= since"
        )
        # Commit the runs last, so that a retry after a partial failure finds the same stale runs.
        alert_table.upsert(
            recomputed_runs.filter(F.col("reports") >= MIN_REPORTS_TO_ALERT),
            replacing=stale_runs,
            step=step,
        )
        run_table.upsert(recomputed_runs, replacing=stale_runs, step=step)

    reports = select_valid_daily_reports(
        read_stream(spark, source, "endpoint_summaries", pace), "temperature"
    )
    run_stream(
        reports.withColumn("day", F.col("reported_at").cast("date")),
        process_batch,
        folder,
        pace,
    )
    return alert_table.read()


def find_overheat_runs(readings: DataFrame) -> DataFrame:
    """Return the maximal runs of consecutive hot reports in deduplicated ``readings``.

    ``start`` is the sort key of a run's first report, and ``stop`` that of the next cool report.
    """

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "follows_hot": F.lag("hot", default=False).over(window),
            "stop": F.lead(F.when(~F.col("hot"), _sort_key())).over(window),
            "alert_at": F.lead("reported_at", MIN_REPORTS_TO_ALERT - 1).over(window),
        }

    is_run_start = ~F.col("follows_hot")
    report_count = F.count("*")
    return (
        order_by_report_time(
            readings.withColumn("hot", F.col("temperature") > OVERHEAT_THRESHOLD)
        )
        .nearby(build_lag_lead_columns, before=1, after=MIN_REPORTS_TO_ALERT - 1)
        .only("hot")
        .running(
            run=RunningAggregate(F.max, F.when(is_run_start, F.col(ORDINAL_COLUMN)))
        )
        .rows.groupBy("sensor", "run")
        .agg(
            F.min_by("summary_id", ORDINAL_COLUMN).alias("first_summary_id"),
            F.when(
                report_count >= MIN_REPORTS_TO_ALERT,
                F.min_by("alert_at", ORDINAL_COLUMN),
            ).alias("raised_at"),
            F.max("stop.reported_at").alias("cleared_at"),
            report_count.alias("reports"),
            F.max("temperature").alias("peak_temperature"),
            F.min(_sort_key()).alias("start"),
            F.max("stop").alias("stop"),
        )
        .drop("run")
    )


def _get_table_by_cleared_day(
    spark: SparkSession, folder: str, schema: str
) -> KeyedTable:
    """Return a table partitioned by cleared date, so a batch can skip runs cleared before its earliest day."""
    return KeyedTable(
        spark, folder, schema, ["first_summary_id"], F.col("cleared_at").cast("date")
    )


def _find_recompute_points(
    new_readings: DataFrame, stored_runs: DataFrame
) -> DataFrame:
    """Return the sort key ``since`` from which each affected sensor's runs must be recomputed.

    This is the earlier of the sensor's first new hot report and the start of any run that had not
    ended before its first new report. Most sensors have neither and are omitted.
    """
    first_new_keys = new_readings.groupBy("sensor").agg(
        F.min(_sort_key()).alias("arrival")
    )
    affected_runs = join_summary(stored_runs, first_new_keys, "sensor", "inner").filter(
        "stop IS NULL OR stop > arrival"
    )
    new_hot_keys = new_readings.filter(
        F.col("temperature") > OVERHEAT_THRESHOLD
    ).select("sensor", _sort_key().alias("start"))
    return (
        new_hot_keys.union(affected_runs.select("sensor", "start"))
        .groupBy("sensor")
        .agg(F.min("start").alias("since"))
    )


def _sort_key() -> Column:
    return F.struct("reported_at", "summary_id")
