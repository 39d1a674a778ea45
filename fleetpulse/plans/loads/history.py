"""Daily report history, deduplicated to one report per sensor and day."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import to_local_date
from fleetpulse.operators.reports import IS_DAILY, with_fields
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.scratch import (
    materialize_with_metrics,
    resolve_output_folder,
    scratch_space,
)
from fleetpulse.sources.snapshot import read_table
from fleetpulse.sources.stored import DailyTable

_SENSOR_DAY_KEY = ["sensor", "report_day"]


def get_history_table(spark: SparkSession, output: str) -> DailyTable:
    """Return the table of deduplicated reports under ``output``, including their raw text."""
    schema = """sensor string, report_day date, summary_id bigint, reported_at timestamp_ntz,
        reports bigint, report string"""
    return DailyTable(
        spark, f"{output}/daily_history/reports", schema, _SENSOR_DAY_KEY, "report_day"
    )


def daily_summary_compaction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    loads: int = 2,
) -> DataFrame:
    """Merge a snapshot's daily reports into the history table and return the history without raw text.

    Reports are split into ``loads`` batches covering equal ranges of ``summary_id``. Each batch is
    committed separately, which bounds the scratch space needed for a long backfill.
    """
    output = resolve_output_folder(spark, output)
    reports = read_table(spark, source, "endpoint_summaries")
    min_id, max_id = reports.agg(F.min("summary_id"), F.max("summary_id")).first()
    if min_id is not None:
        boundaries = sorted(
            {min_id + (max_id - min_id + 1) * i // loads for i in range(loads + 1)}
        )
        for start, end in pairwise(boundaries):
            merge_into_history(
                reports.filter(F.col("summary_id").between(start, end - 1)),
                output,
                settings,
            )
    return get_history_table(spark, output).read().drop("report")


def merge_into_history(
    batch: DataFrame, output: str, settings: Settings = DEFAULTS
) -> None:
    """Upsert a batch of raw reports into the history, overwriting only the affected days.

    Keeps the last report to arrive for each sensor and day, along with the distinct report count.
    The count is recomputed from a table of seen report ids, so the merge is idempotent: batches may
    overlap, arrive in any order, or be retried after an interruption.
    """
    spark = batch.sparkSession
    history = get_history_table(spark, output)
    seen_ids = DailyTable(
        spark,
        f"{output}/daily_history/seen",
        "summary_id bigint, sensor string, report_day date",
        ["summary_id"],
        "report_day",
    )
    daily_reports = (
        with_fields(batch.filter("reported_at IS NOT NULL"), "sensor", "report_type")
        .filter(IS_DAILY)
        .withColumn("report_day", to_local_date(F.col("reported_at"), settings))
        .drop("report_type")
    )
    with scratch_space(spark):
        daily_reports, metrics = materialize_with_metrics(
            daily_reports, days=F.collect_set("report_day")
        )
        seen_ids.append_new(daily_reports)
        counts = (
            seen_ids.read(metrics["days"])
            .groupBy(_SENSOR_DAY_KEY)
            .agg(F.count("*").alias("reports"))
        )
        latest_reports = (
            daily_reports.unionByName(history.read(metrics["days"]).drop("reports"))
            .groupBy(_SENSOR_DAY_KEY)
            .agg(
                F.max_by(
                    F.struct("summary_id", "reported_at", "report"), "summary_id"
                ).alias("kept")
            )
            .select(*_SENSOR_DAY_KEY, "kept.*")
        )
        history.replace_days(latest_reports.join(counts, _SENSOR_DAY_KEY))
