"""Streaming jobs that track gateway status and sessions from the heartbeat feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import from_millis
from fleetpulse.operators.gateways import (
    parse_heartbeats,
    get_latest_heartbeats,
    get_valid_heartbeats,
    with_connection_status,
)
from fleetpulse.operators.intervals import merge_intervals
from fleetpulse.operators.joins import join_summary
from fleetpulse.settings import DAY, DEFAULTS, MILLISECOND, Settings
from fleetpulse.sources.scratch import resolve_output_folder
from fleetpulse.sources.stored import DailyTable, KeyedTable
from fleetpulse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

# A session of valid heartbeats always spans fewer than 2 ** _SESSION_LEVELS days.
_SESSION_LEVELS = 20


def get_gateway_status_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that :func:`stream_gateway_status` maintains under ``output``."""
    schema = """gateway_id string, facility_id bigint, last_heartbeat_at timestamp_ntz, connected string,
        heartbeat_ms bigint"""
    return KeyedTable(spark, f"{output}/gateway_status", schema, ["gateway_id"])


def stream_gateway_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each gateway's latest heartbeat, facility and connection status into the status table.

    An offline gateway sends no events, so each run first re-evaluates the stored statuses against its
    own ``as_of``.
    """
    table = get_gateway_status_table(spark, resolve_output_folder(spark, output))
    if table.current():
        refreshed_df = with_connection_status(
            table.read().withColumnRenamed("connected", "was"), settings
        )
        table.upsert(refreshed_df.filter("connected <> was"))

    def process_batch(batch_df: DataFrame, step: str) -> None:
        table.upsert(with_connection_status(batch_df, settings), step=step)

    heartbeats_df = parse_heartbeats(
        read_stream(spark, source, "gateway_heartbeats", pace)
    )
    run_stream(
        get_latest_heartbeats(heartbeats_df.filter("gateway_id IS NOT NULL")),
        process_batch,
        table.folder,
        pace,
    )
    return table.read().drop("heartbeat_ms")


def get_session_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that :func:`stream_gateway_sessions` maintains, with times in epoch milliseconds.

    A session that crosses fewer than ``2 ** level`` midnights is partitioned by the window of that many
    days in which it starts. Sessions open on a given day therefore fall in two partitions per level.
    """
    schema = "gateway_id string, start bigint, end bigint, beats bigint"
    start_day = _epoch_day(F.col("start"))
    level = F.length(F.bin(_epoch_day(F.col("end")) - start_day))
    path = f"{output}/gateway_sessions/sessions"
    return KeyedTable(
        spark,
        path,
        schema,
        ["gateway_id", "start"],
        _session_partition(start_day, level),
    )


def stream_gateway_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize heartbeats into continuous online periods. Many short sessions indicate a flapping gateway.

    New heartbeats are merged with nearby stored sessions rather than with the full heartbeat history.
    A late heartbeat that bridges two sessions merges them.
    """
    output = resolve_output_folder(spark, output)
    session_table = get_session_table(spark, output)
    heartbeat_log = get_heartbeat_log_table(spark, f"{output}/gateway_sessions/beats")
    timeout_ms = settings.gateway_timeout // MILLISECOND

    def process_batch(batch_df: DataFrame, step: str) -> None:
        new_df = heartbeat_log.append_new(batch_df, step).selectExpr(
            "gateway_id", "heartbeat_ms AS start", "heartbeat_ms AS end", "1 AS beats"
        )
        earliest_df = new_df.groupBy("gateway_id").agg(F.min("start").alias("earliest"))
        candidates_df = (
            join_summary(
                session_table.read(_get_candidate_partitions(new_df, timeout_ms)),
                earliest_df,
                "gateway_id",
                "inner",
            )
            .filter(F.col("end") + timeout_ms >= F.col("earliest"))
            .drop("earliest")
        )
        merged_df = merge_intervals(
            new_df.unionByName(candidates_df), "gateway_id", timeout_ms, sums=["beats"]
        )
        session_table.upsert(merged_df, replacing=candidates_df, step=step)

    heartbeats_df = parse_dated_heartbeats(
        read_stream(spark, source, "gateway_heartbeats", pace)
    )
    run_stream(heartbeats_df, process_batch, f"{output}/gateway_sessions", pace)
    return session_table.read().select(
        "gateway_id",
        from_millis(F.col("start")).alias("first_beat_at"),
        from_millis(F.col("end")).alias("last_beat_at"),
        "beats",
    )


def parse_dated_heartbeats(feed_df: DataFrame) -> DataFrame:
    """Return the feed's valid heartbeats in the schema of :func:`get_heartbeat_log_table`."""
    day = from_millis(F.col("heartbeat_ms")).cast("date")
    return get_valid_heartbeats(feed_df).select(
        "gateway_id", "heartbeat_ms", day.alias("day")
    )


def get_heartbeat_log_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of deduplicated heartbeats, partitioned by UTC date."""
    schema = "gateway_id string, heartbeat_ms bigint, day date"
    return DailyTable(spark, path, schema, ["gateway_id", "heartbeat_ms"], "day")


def _epoch_day(millis: Column) -> Column:
    return floor_div(millis, DAY // MILLISECOND)


def _session_partition(day: Column, level: Column) -> Column:
    return F.floor(day / F.pow(2, level)) * _SESSION_LEVELS + level


def _get_candidate_partitions(heartbeats_df: DataFrame, timeout_ms: int) -> list[int]:
    """Return the partitions that may contain a session within ``timeout_ms`` of a heartbeat's ``start``."""
    days = F.sequence(
        _epoch_day(F.col("start") - timeout_ms), _epoch_day(F.col("start") + timeout_ms)
    )
    partition_col = _session_partition(F.col("day"), F.col("level"))
    partitions_df = (
        heartbeats_df.select(F.explode(days).alias("day"))
        .distinct()
        .withColumn("level", F.explode(F.lit(list(range(1, _SESSION_LEVELS)))))
        .select(F.explode(F.array(partition_col, partition_col - _SESSION_LEVELS)))
    )
    return [row[0] for row in partitions_df.distinct().collect()]
