"""Streaming job that matches reports to the heartbeats of the gateway that relayed them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import epoch_micros, from_millis, timestamp_literal
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.reports import with_fields
from fleetpulse.operators.sequences import Sequences
from fleetpulse.settings import DAY, DEFAULTS, MILLISECOND, Settings
from fleetpulse.sources.scratch import materialize_with_metrics, resolve_output_folder
from fleetpulse.sources.stored import DailyTable, KeyedTable
from fleetpulse.streaming.gateways import (
    parse_dated_heartbeats,
    get_heartbeat_log_table,
)
from fleetpulse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

# Low enough that a block stays small even if it has a row for every half-millisecond tick.
_TIMEOUTS_PER_BLOCK = 2


def get_match_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that :func:`stream_report_heartbeat_match` maintains under ``output``."""
    schema = """summary_id bigint, gateway_id string, reported_at timestamp_ntz, beats bigint,
        last_beat_at timestamp_ntz"""
    day = F.col("reported_at").cast("date")
    return KeyedTable(spark, f"{output}/relays/matches", schema, ["summary_id"], day)


def stream_report_heartbeat_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """For each report, count its gateway's heartbeats in the preceding timeout window.

    A count of zero means that the gateway appeared offline while it was relaying data. The heartbeat
    feed has one day of history, so reports before the end of its first full timeout are excluded.

    Spark's stream-stream outer join requires a watermark and would drop late rows. Instead, both
    streams are appended to tables, and each micro-batch evaluates its own reports plus the stored
    reports that its heartbeats can affect.
    """
    output = resolve_output_folder(spark, output)
    folder = f"{output}/relays"
    match_table = get_match_table(spark, output)
    heartbeat_table = get_heartbeat_log_table(spark, f"{folder}/beats")
    schema = "summary_id bigint, gateway_id string, reported_at timestamp_ntz, day date"
    report_table = DailyTable(spark, f"{folder}/reports", schema, ["summary_id"], "day")
    timeout_ms = settings.gateway_timeout // MILLISECOND
    day_offsets = [days * DAY for days in range(settings.gateway_timeout.days + 2)]

    def process_batch(batch: DataFrame, step: str) -> None:
        new_heartbeats = heartbeat_table.append_new(
            batch.filter("heartbeat_ms IS NOT NULL"), step
        )
        new_reports = report_table.append_new(
            batch.filter("summary_id IS NOT NULL"), step
        )
        candidate_reports = report_table.read(
            {
                day + offset
                for day in heartbeat_table.days_of(new_heartbeats)
                for offset in day_offsets
            }
        )
        affected_reports, metrics = materialize_with_metrics(
            new_reports.unionByName(
                _filter_to_heartbeat_span(candidate_reports, new_heartbeats, timeout_ms)
            ).distinct(),
            days=F.collect_set("day"),
        )
        candidate_heartbeats = heartbeat_table.read(
            {day - offset for day in metrics["days"] for offset in day_offsets}
        )
        match_table.upsert(
            with_recent_heartbeats(affected_reports, candidate_heartbeats, timeout_ms),
            step=step,
        )

    min_reported_at = timestamp_literal(settings.as_of - DAY + settings.gateway_timeout)
    events = (
        read_stream(spark, source, "endpoint_summaries", pace)
        .filter(F.col("reported_at") >= min_reported_at)
        .transform(with_fields, "gateway_id")
        .filter("gateway_id IS NOT NULL")
        .select(
            "summary_id",
            "gateway_id",
            "reported_at",
            F.col("reported_at").cast("date").alias("day"),
        )
        .unionByName(
            parse_dated_heartbeats(
                read_stream(spark, source, "gateway_heartbeats", pace)
            ),
            allowMissingColumns=True,
        )
    )
    run_stream(events, process_batch, folder, pace)
    return match_table.read()


def with_recent_heartbeats(
    reports: DataFrame, heartbeats: DataFrame, timeout_ms: int
) -> DataFrame:
    """Add ``beats``, the distinct heartbeat count in each report's timeout window, and ``last_beat_at``.

    Reports and heartbeats are unioned into one timeline to avoid a range join. Its ticks are
    half-milliseconds: even for an exact millisecond, and odd for any time in between. This loses
    nothing, since heartbeats only have millisecond precision.
    """
    micros = epoch_micros(F.col("reported_at"))
    reports = reports.withColumn(
        "tick", floor_div(micros, 1000) - floor_div(-micros, 1000)
    )
    timeout_ticks = 2 * timeout_ms
    timeline = (
        heartbeats.withColumn("tick", 2 * F.col("heartbeat_ms"))
        .unionByName(reports, allowMissingColumns=True)
        .groupBy("gateway_id", "tick")
        .agg(
            F.max("heartbeat_ms").alias("heartbeat_ms"),
            F.count("summary_id").alias("reports"),
        )
    )

    def build_heartbeat_columns(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        expired_window = window.rangeBetween(
            Window.unboundedPreceding, -timeout_ticks - 1
        )
        return {
            "beats": F.count("heartbeat_ms").over(cumulative_window)
            - F.count("heartbeat_ms").over(expired_window),
            "last_beat": F.max("heartbeat_ms").over(cumulative_window),
        }

    last_beat_at = F.when(F.col("beats") > 0, from_millis(F.col("last_beat")))
    heartbeat_counts = (
        Sequences(timeline, ["gateway_id"], "tick", _TIMEOUTS_PER_BLOCK * timeout_ticks)
        .nearby(build_heartbeat_columns, before=timeout_ticks)
        .rows.filter("reports > 0")
        .select("gateway_id", "tick", "beats", last_beat_at.alias("last_beat_at"))
    )
    return reports.join(heartbeat_counts, ["gateway_id", "tick"])


def _filter_to_heartbeat_span(
    reports: DataFrame, heartbeats: DataFrame, timeout_ms: int
) -> DataFrame:
    """Return the reports between their gateway's first heartbeat and its last one plus the timeout."""
    spans = heartbeats.groupBy("gateway_id").agg(
        from_millis(F.min("heartbeat_ms")).alias("span_start"),
        from_millis(F.max("heartbeat_ms") + timeout_ms).alias("span_end"),
    )
    return (
        join_summary(reports, spans, "gateway_id", "inner")
        .filter("reported_at BETWEEN span_start AND span_end")
        .drop("span_start", "span_end")
    )
