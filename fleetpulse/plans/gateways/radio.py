"""Radio network topology and signal quality, derived from sensor reports."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import read_number
from fleetpulse.operators.components import connected_components
from fleetpulse.operators.gateways import is_online, normalize_registry
from fleetpulse.operators.hierarchy import get_live_fleet
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.percentiles import percentile, rank_distinct_values
from fleetpulse.operators.reports import (
    latest_daily,
    build_sensor_sequences,
    with_fields,
)
from fleetpulse.settings import DAY, DEFAULTS, MINUTE, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.scratch import materialize
from fleetpulse.sources.snapshot import read_table, read_tables


def gateway_load(spark: SparkSession, source: str) -> DataFrame:
    """Compute each gateway's current sensor count, daily acquisitions and RSSI statistics.

    A sensor is attributed to the gateway that relayed its latest daily report, whether or not the
    sensor is on a board.
    """
    reports = read_table(spark, source, "endpoint_summaries")
    latest_reports = latest_daily(reports, "gateway_id", "acquisition_interval", "dbm")
    interval = read_number(F.col("acquisition_interval"))
    acquisitions_per_day = F.when(interval > 0, (DAY / MINUTE) / interval).otherwise(
        0.0
    )
    return (
        rank_distinct_values(
            latest_reports.filter("gateway_id IS NOT NULL"),
            ["gateway_id"],
            "dbm",
            F.count("*").alias("sensors"),
            F.sum(acquisitions_per_day).alias("per_day"),
        )
        .groupBy("gateway_id")
        .agg(
            F.sum("sensors").alias("sensors"),
            F.sum("per_day").alias("acquisitions_per_day"),
            percentile("dbm", 0.5).alias("median_rssi"),
            F.min("dbm").alias("worst_rssi"),
        )
    )


def gateway_handovers(spark: SparkSession, source: str) -> DataFrame:
    """Count sensor handovers between gateways, and those that are immediately reversed (``bounces``).

    A high bounce count indicates sensors located where neither gateway has a clearly stronger signal.
    """

    def adjacent_gateway_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_gateway": F.lag("gateway_id").over(window),
            "next_gateway": F.lead("gateway_id").over(window),
        }

    return (
        build_sensor_sequences(
            read_table(spark, source, "endpoint_summaries"), "gateway_id"
        )
        .nearby(adjacent_gateway_columns, before=1, after=1)
        .rows.filter("from_gateway <> gateway_id")
        .groupBy("from_gateway", F.col("gateway_id").alias("to_gateway"))
        .agg(
            F.count("*").alias("handovers"),
            F.count_distinct("sensor").alias("sensors"),
            F.count_if(F.col("next_gateway") == F.col("from_gateway")).alias("bounces"),
            F.max("reported_at").alias("last_handover_at"),
        )
    )


def radio_zones(spark: SparkSession, source: str) -> DataFrame:
    """Group gateways into zones, the connected components formed by shared sensors.

    Each zone is identified by its smallest gateway id. A gateway that is alone in its zone has no
    observed failover.
    """
    pairs = materialize(
        _get_sensor_gateway_pairs(read_table(spark, source, "endpoint_summaries"))
    )
    # Linking a sensor's gateways to one representative yields the same components as linking all pairs.
    home_gateways = pairs.groupBy("sensor").agg(F.min("gateway_id").alias("home"))
    edges = materialize(
        join_summary(pairs, home_gateways, "sensor")
        .groupBy("gateway_id", "home")
        .count()
    )
    components = connected_components(edges.selectExpr("gateway_id AS a", "home AS b"))
    home_sensor_count = F.when(F.col("gateway_id") == F.col("home"), F.col("count"))
    gateways = materialize(
        edges.groupBy("gateway_id")
        .agg(F.sum(home_sensor_count).alias("sensors"))
        .join(components.withColumnRenamed("node", "gateway_id"), "gateway_id", "left")
        .withColumn("component", F.coalesce("component", "gateway_id"))
    )
    zones = gateways.groupBy("component").agg(
        F.min("gateway_id").alias("zone"),
        F.count("*").alias("zone_gateways"),
        F.sum("sensors").alias("zone_sensors"),
    )
    return join_summary(gateways, zones, "component").drop("component", "sensors")


def gateway_failure_exposure(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the impact of losing each online gateway, to decide where to add redundancy.

    ``reachable`` counts the connected positions whose sensor has reported through the gateway.
    ``stranded`` counts the subset that has not used any other gateway that is currently online.
    """
    tables = read_tables(
        spark, source, *HIERARCHY_TABLES, "endpoint_summaries", "gateways"
    )
    online_gateways = normalize_registry(tables["gateways"]).filter(
        is_online(F.col("heartbeat_ms"), settings)
    )
    online_pairs = materialize(
        _get_sensor_gateway_pairs(tables["endpoint_summaries"]).transform(
            join_summary,
            online_gateways.select("gateway_id").distinct(),
            "gateway_id",
            "left_semi",
        )
    )
    position_counts = (
        get_live_fleet(tables, settings).filter("NOT silent").groupBy("sensor").count()
    )
    sensor_stats = (
        online_pairs.groupBy("sensor")
        .agg(F.count("*").alias("routes"))
        .join(position_counts, "sensor")
    )
    return (
        join_summary(online_pairs, sensor_stats, "sensor", "inner")
        .groupBy("gateway_id")
        .agg(
            F.sum("count").alias("reachable"),
            F.sum(F.when(F.col("routes") == 1, F.col("count")).otherwise(0)).alias(
                "stranded"
            ),
        )
        .withColumn("stranded_share", F.col("stranded") / F.col("reachable"))
    )


def _get_sensor_gateway_pairs(reports: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(sensor, gateway_id)`` pairs across all report types."""
    return (
        with_fields(reports, "sensor", "gateway_id")
        .select("sensor", "gateway_id")
        .dropna()
        .distinct()
    )
