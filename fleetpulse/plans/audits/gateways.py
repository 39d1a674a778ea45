"""Audit the gateway registry and heartbeat feed against each other and against sensor reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import from_millis, micros_between
from fleetpulse.operators.gateways import (
    parse_heartbeats,
    is_online,
    normalize_registry,
)
from fleetpulse.operators.hierarchy import get_live_fleet
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.percentiles import percentile, rank_distinct_values
from fleetpulse.operators.reports import TEXT_FIELDS, with_summary
from fleetpulse.settings import DAY, DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.snapshot import read_table, read_tables


def gateway_flag_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per live position and gateway flag on which its summary and the registry disagree.

    A summary states whether its gateway is at the sensor's facility and whether it is connected. The
    report displays both flags as sent. Gateways missing from the registry cannot be checked.
    """
    tables = read_tables(
        spark, source, *HIERARCHY_TABLES, "endpoint_summaries", "gateways"
    )
    registry_df = normalize_registry(tables["gateways"])
    online_status_df = registry_df.groupBy("gateway_id").agg(
        is_online(F.max("heartbeat_ms"), settings).alias("online")
    )
    on_site_df = (
        registry_df.select("gateway_id", "facility_id")
        .distinct()
        .withColumn("on_site", F.lit(True))
    )

    def build_flag_check(field: str, registry_col: str) -> Column:
        reported_value = F.when(
            F.col(field).isin("true", "false"), F.col(field) == "true"
        )
        return F.struct(
            F.lit(TEXT_FIELDS[field]).alias("flag"),
            reported_value.alias("claimed"),
            F.coalesce(registry_col, F.lit(False)).alias("registered"),
        )

    checks = F.array(
        build_flag_check("gateway_on_facility", "on_site"),
        build_flag_check("gateway_online", "online"),
    )
    fields = ("gateway_id", "gateway_on_facility", "gateway_online")
    return (
        with_summary(
            get_live_fleet(tables, settings), tables["endpoint_summaries"], *fields
        )
        .transform(join_summary, online_status_df, "gateway_id", "inner")
        .transform(join_summary, on_site_df, ["gateway_id", "facility_id"])
        .select("position_id", "gateway_id", F.inline(checks))
        .filter("claimed <> registered")
        .select("position_id", "flag", "gateway_id", "claimed")
    )


def misplaced_gateways(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    min_sensors: int = 2,
) -> DataFrame:
    """Return registered gateways with no registry item at the facility where most of their sensors are.

    Outages are attributed by facility, so such a gateway's failure would be misattributed to its sensors.
    For the gateway in its summary, a sensor casts one vote for each facility where it has a live position.
    ``likely_facility_id`` requires at least ``min_sensors`` votes and a strict majority.
    ``registered_facility_id`` comes from the latest registry item, and is null for a gateway in stock.
    """
    tables = read_tables(
        spark, source, *HIERARCHY_TABLES, "endpoint_summaries", "gateways"
    )
    registry_df = normalize_registry(tables["gateways"])
    gateway_facilities_df = registry_df.select("gateway_id", "facility_id").distinct()
    latest_facility_df = registry_df.groupBy("gateway_id").agg(
        F.max(F.struct("heartbeat_ms", "facility_id"))["facility_id"].alias(
            "registered_facility_id"
        )
    )
    return (
        with_summary(
            get_live_fleet(tables, settings), tables["endpoint_summaries"], "gateway_id"
        )
        .groupBy("gateway_id", "facility_id")
        .agg(F.count_distinct("sensor").alias("votes"))
        .groupBy("gateway_id")
        .agg(
            F.max_by("facility_id", "votes").alias("facility_id"),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("all_votes"),
        )
        .filter(
            (F.col("votes") >= min_sensors) & (2 * F.col("votes") > F.col("all_votes"))
        )
        .join(latest_facility_df, "gateway_id")
        .join(gateway_facilities_df, ["gateway_id", "facility_id"], "left_anti")
        .withColumnRenamed("facility_id", "likely_facility_id")
        .select(
            "gateway_id",
            "registered_facility_id",
            "likely_facility_id",
            "votes",
            "all_votes",
        )
    )


def heartbeat_feed_quality(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each gateway's unusable, duplicate and late heartbeats, and compute delay percentiles.

    A row is ``unusable`` if its timestamp is malformed or more than a day from its arrival time, for example
    due to a wrong unit or an unset clock. Delay is measured to the first arrival of each distinct usable
    heartbeat. A heartbeat is ``late`` if its delay exceeds the gateway timeout, making it stale on arrival.
    """
    delay_seconds = (
        micros_between(from_millis(F.col("heartbeat_ms")), F.col("received_at"))
        / 1_000_000
    )
    is_usable = F.abs(delay_seconds) <= DAY.total_seconds()
    heartbeats_df = (
        parse_heartbeats(read_table(spark, source, "gateway_heartbeats"))
        .filter("gateway_id IS NOT NULL")
        .groupBy("gateway_id", F.when(is_usable, F.col("heartbeat_ms")).alias("beat"))
        .agg(
            F.count("*").alias("sent"),
            F.min(F.when(is_usable, delay_seconds)).alias("delay"),
        )
    )
    unusable_count = F.sum(F.when(F.col("delay").isNull(), F.col("sent")).otherwise(0))
    is_late = F.col("delay") > settings.gateway_timeout.total_seconds()
    return (
        rank_distinct_values(
            heartbeats_df, ["gateway_id"], "delay", F.sum("sent").alias("sent")
        )
        .groupBy("gateway_id")
        .agg(
            F.sum("weight").alias("beats"),
            unusable_count.alias("unusable"),
            (F.sum("sent") - F.sum("weight") - unusable_count).alias("repeated"),
            F.sum(F.when(is_late, F.col("weight")).otherwise(0)).alias("late"),
            percentile("delay", 0.5).alias("median_delay_seconds"),
            percentile("delay", 0.95).alias("p95_delay_seconds"),
        )
    )
