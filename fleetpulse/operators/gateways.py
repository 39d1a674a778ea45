"""Parse the gateway registry and its heartbeat feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import read_id
from fleetpulse.functions.text import strip_nonprintable, format_yes_no
from fleetpulse.functions.times import (
    epoch_minute_to_local_time,
    millis_to_epoch_minute,
    null_if_millis_out_of_range,
)
from fleetpulse.settings import Settings


def parse_heartbeats(df: DataFrame) -> DataFrame:
    """Parse ``facility_id`` as an integer and add ``heartbeat_ms``. Invalid values become null."""
    return df.withColumns(
        {
            "facility_id": read_id(F.col("facility_id")),
            "heartbeat_ms": null_if_millis_out_of_range(F.col("health_check_date")),
        }
    )


def get_valid_heartbeats(feed: DataFrame) -> DataFrame:
    """Apply :func:`parse_heartbeats` and keep the rows that have both a gateway ID and a timestamp."""
    return parse_heartbeats(feed).filter(
        "gateway_id IS NOT NULL AND heartbeat_ms IS NOT NULL"
    )


def normalize_registry(gateways: DataFrame) -> DataFrame:
    """Apply :func:`parse_heartbeats` to the registry and clean copy-pasted IDs to match what devices send."""
    return parse_heartbeats(gateways).withColumn(
        "gateway_id", strip_nonprintable(F.col("gateway_id"))
    )


def is_online(heartbeat_ms: Column, settings: Settings) -> Column:
    """Return whether the heartbeat is recent enough to count as online, or null if it is missing."""
    return millis_to_epoch_minute(heartbeat_ms) >= settings.first_online_minute


def get_latest_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Return the latest heartbeat per gateway, breaking ties by latest arrival. Also supports streaming input."""
    return (
        heartbeats.groupBy("gateway_id")
        .agg(
            F.max(F.struct("heartbeat_ms", "received_at", "facility_id")).alias(
                "newest"
            )
        )
        .select("gateway_id", "newest.facility_id", "newest.heartbeat_ms")
    )


def with_connection_status(heartbeats: DataFrame, settings: Settings) -> DataFrame:
    """Add the gateway dashboard columns ``last_heartbeat_at`` (local time) and ``connected``."""
    heartbeat_ms = F.col("heartbeat_ms")
    return heartbeats.withColumns(
        {
            "last_heartbeat_at": epoch_minute_to_local_time(
                millis_to_epoch_minute(heartbeat_ms), settings
            ),
            "connected": format_yes_no(
                is_online(heartbeat_ms, settings), settings.labels
            ),
        }
    )
