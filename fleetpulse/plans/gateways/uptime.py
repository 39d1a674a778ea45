"""Uptime over the last day, computed from the heartbeat feed.

A gateway counts as online for one gateway timeout after each heartbeat. Heartbeats within a time
bucket of that length cannot leave a gap, so only each bucket's first and last are kept: about fifty
rows per gateway or facility, regardless of heartbeat frequency.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import clamp, floor_div
from fleetpulse.functions.times import from_millis, to_millis
from fleetpulse.operators.gateways import parse_heartbeats, get_valid_heartbeats
from fleetpulse.settings import DAY, DEFAULTS, MILLISECOND, Settings
from fleetpulse.sources.snapshot import read_table


def gateway_availability(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: timedelta = DAY,
) -> DataFrame:
    """Compute each gateway's availability and longest downtime over the ``period`` ending at ``as_of``."""
    start_ms = to_millis(settings.as_of - period)
    end_ms = to_millis(settings.as_of)
    timeout_ms = settings.gateway_timeout // MILLISECOND
    # Clamp out-of-range heartbeats instead of filtering them, so their gateways stay in the output.
    heartbeats = get_valid_heartbeats(
        read_table(spark, source, "gateway_heartbeats")
    ).withColumn(
        "heartbeat_ms", clamp(F.col("heartbeat_ms"), start_ms - timeout_ms, end_ms)
    )
    gap_after_ms = F.greatest(
        F.coalesce("next_beat", F.lit(end_ms)) - F.col("last_beat") - timeout_ms,
        F.lit(0),
    )
    initial_gap_ms = F.greatest(F.min("first_beat") - start_ms, F.lit(0))
    online_ms = end_ms - start_ms - initial_gap_ms - F.sum(gap_after_ms)
    return (
        _bucket_heartbeats(heartbeats, "gateway_id", timeout_ms)
        .groupBy("gateway_id")
        .agg(
            online_ms.alias("online_ms"),
            (online_ms / (end_ms - start_ms)).alias("availability"),
            F.greatest(initial_gap_ms, F.max(gap_after_ms)).alias("longest_offline_ms"),
        )
    )


def facility_blackouts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: timedelta = DAY,
) -> DataFrame:
    """Find intervals when all of a facility's gateways were offline, indicating a power or network outage.

    Times are UTC. ``ended_at`` is null for an ongoing blackout.
    """
    start_ms = to_millis(settings.as_of - period)
    end_ms = to_millis(settings.as_of)
    timeout_ms = settings.gateway_timeout // MILLISECOND
    heartbeats = parse_heartbeats(
        read_table(spark, source, "gateway_heartbeats")
    ).filter(
        F.col("health_check_date").between(start_ms, end_ms)
        & F.col("facility_id").isNotNull()
    )
    blackout_start_ms = F.col("last_beat") + timeout_ms
    return (
        _bucket_heartbeats(heartbeats, "facility_id", timeout_ms)
        .select(
            "facility_id",
            from_millis(blackout_start_ms).alias("started_at"),
            from_millis(F.col("next_beat")).alias("ended_at"),
            (F.coalesce("next_beat", F.lit(end_ms)) - blackout_start_ms).alias(
                "duration_ms"
            ),
        )
        .filter("duration_ms > 0")
    )


def _bucket_heartbeats(heartbeats: DataFrame, key: str, bucket_ms: int) -> DataFrame:
    """Return the first, last and next heartbeat time for each key and non-empty time bucket."""
    return (
        heartbeats.groupBy(
            key, floor_div(F.col("heartbeat_ms"), bucket_ms).alias("slot")
        )
        .agg(
            F.min("heartbeat_ms").alias("first_beat"),
            F.max("heartbeat_ms").alias("last_beat"),
        )
        .withColumn(
            "next_beat",
            F.lead("first_beat").over(Window.partitionBy(key).orderBy("slot")),
        )
    )
