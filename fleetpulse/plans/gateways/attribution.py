"""Attribution of silent sensors to gateway outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import (
    epoch_minute_to_local_time,
    millis_to_epoch_minute,
)
from fleetpulse.operators.gateways import is_online, normalize_registry
from fleetpulse.operators.hierarchy import get_live_fleet, with_connectivity
from fleetpulse.operators.intervals import merge_intervals
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.outages import (
    build_outage_attributed_fleet,
    build_outage_timeline,
    get_registry_outages,
    get_stopped_positions,
)
from fleetpulse.operators.problems import blame_gateway, without_problems
from fleetpulse.operators.reports import with_summary
from fleetpulse.operators.sequences import RunningAggregate
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.scratch import materialize
from fleetpulse.sources.snapshot import read_tables


def gateway_outage_attribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Determine, for each live position, whether it is silent due to a gateway outage at its facility.

    Sensors roam between a facility's gateways, so all of them are considered, not just the last one used.
    """
    return (
        build_outage_attributed_fleet(
            read_tables(spark, source, *HIERARCHY_TABLES, "gateways"), settings
        )
        .transform(with_connectivity, settings)
        .transform(without_problems, settings.labels)
        .transform(blame_gateway, settings.labels)
        .select("position_id", "facility_id", "last_signal_at", "connected", "problem")
    )


def nearest_gateway_outage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each sensor that stopped reporting to the gateway outage at its facility that is nearest in time.

    ``gap_minutes`` is negative if the gateway stopped first. Ties resolve to the earlier outage.
    """
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "gateways")
    fleet = get_live_fleet(tables, settings)
    stopped_positions = materialize(
        get_stopped_positions(fleet).select("position_id", "facility_id", "minute")
    )
    outage = F.when(F.col("outage") == 1, F.struct("minute", "gateway_id"))
    minute = F.col("minute")
    prev_outage = F.col("earlier")
    next_outage = F.col("later")
    is_next_closer = prev_outage.isNull() | (
        next_outage["minute"] - minute < minute - prev_outage["minute"]
    )
    nearest_outages = (
        build_outage_timeline(
            stopped_positions, get_registry_outages(tables, settings), settings
        )
        .running(
            earlier=RunningAggregate(F.max, outage),
            later=RunningAggregate(F.min, outage, backward=True),
        )
        .rows.filter("stopped > 0")
        .select(
            "facility_id",
            "minute",
            F.when(is_next_closer, next_outage).otherwise(prev_outage).alias("nearest"),
        )
    )
    return join_summary(
        stopped_positions, nearest_outages, ["facility_id", "minute"]
    ).select(
        "position_id",
        "nearest.gateway_id",
        epoch_minute_to_local_time(F.col("nearest.minute"), settings).alias(
            "outage_at"
        ),
        (F.col("nearest.minute") - minute).alias("gap_minutes"),
    )


def own_gateway_diagnosis(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each silent position by the status of the gateway that relayed its summary, at any facility.

    Only ``stopped_together`` indicates a gateway failure. ``online`` and ``stopped_apart`` indicate a
    sensor failure, and the other verdicts identify which data is missing.
    """
    tables = read_tables(
        spark, source, *HIERARCHY_TABLES, "endpoint_summaries", "gateways"
    )
    gateways = (
        normalize_registry(tables["gateways"])
        .groupBy("gateway_id")
        .agg(F.max("heartbeat_ms").alias("heartbeat_ms"), F.count("*").alias("items"))
    )
    heartbeat_ms = F.col("heartbeat_ms")
    gap_minutes = F.abs(millis_to_epoch_minute(heartbeat_ms) - F.col("signal_minute"))
    verdict = (
        F.when(F.col("gateway_id").isNull(), "no_gateway")
        .when(F.col("items").isNull(), "unregistered")
        .when(heartbeat_ms.isNull(), "no_heartbeat")
        .when(is_online(heartbeat_ms, settings), "online")
        .when(gap_minutes <= settings.outage_window_minutes, "stopped_together")
        .otherwise("stopped_apart")
    )
    return (
        get_live_fleet(tables, settings)
        .filter("silent")
        .transform(with_summary, tables["endpoint_summaries"], "gateway_id")
        .transform(join_summary, gateways, "gateway_id")
        .select("position_id", "gateway_id", verdict.alias("verdict"))
    )


def mass_silence_episodes(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    gap_minutes: int = 60,
    min_positions: int = 3,
) -> DataFrame:
    """Find groups of sensors at the same facility that stopped reporting in quick succession.

    Sensors rarely fail together, so an episode not attributed to an outage suggests another common cause,
    such as a machine shutdown or a gateway missing from the registry.
    """
    fleet = build_outage_attributed_fleet(
        read_tables(spark, source, *HIERARCHY_TABLES, "gateways"), settings
    )
    stop_events = get_stopped_positions(fleet).selectExpr(
        "facility_id",
        "minute AS start",
        "minute AS end",
        "1 AS positions",
        "int(explained) AS explained",
    )
    return (
        merge_intervals(
            stop_events, "facility_id", gap_minutes, sums=["positions", "explained"]
        )
        .filter(F.col("positions") >= min_positions)
        .select(
            "facility_id",
            epoch_minute_to_local_time(F.col("start"), settings).alias(
                "first_signal_at"
            ),
            epoch_minute_to_local_time(F.col("end"), settings).alias("last_signal_at"),
            "positions",
            "explained",
        )
    )
