"""Gateway status, outages and coverage, derived from the gateway registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import epoch_minute_to_local_time, format_to_minute
from fleetpulse.operators.gateways import (
    is_online,
    normalize_registry,
    with_connection_status,
)
from fleetpulse.operators.hierarchy import get_live_fleet
from fleetpulse.operators.outages import get_registry_outages
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.snapshot import read_table, read_tables

_SEPARATOR = ", "


def gateway_status(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every registry item with its normalized gateway and facility ids and its connection status."""
    items = with_connection_status(
        normalize_registry(read_table(spark, source, "gateways")), settings
    )
    return items.select("gateway_id", "facility_id", "last_heartbeat_at", "connected")


def gateway_outages(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the last heartbeat times of each facility's offline gateways, in local time.

    Times are not deduplicated: gateways that went offline in the same minute each get an entry.
    """
    return (
        get_registry_outages(read_tables(spark, source, "gateways"), settings)
        .groupBy("facility_id", "minute")
        .count()
        .groupBy("facility_id")
        .agg(_format_minute_list(F.col("count"), settings).alias("outage_times"))
    )


def facility_outage_lists(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the facilities that have silent sensors, with their distinct gateway outage times."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "gateways")
    outage_times = (
        get_registry_outages(tables, settings)
        .select("facility_id", "minute")
        .distinct()
        .groupBy("facility_id")
        .agg(_format_minute_list(F.lit(1), settings).alias("outage_times"))
    )
    return (
        get_live_fleet(tables, settings)
        .groupBy("facility_id")
        .agg(
            F.count_if("silent").alias("silent"),
            F.count_if(~F.col("silent")).alias("connected"),
        )
        .filter("silent > 0")
        .join(outage_times, "facility_id", "left")
        .fillna({"outage_times": ""})
    )


def facility_gateway_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare position and gateway counts per facility to find uncovered sites and idle gateways."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "gateways")
    position_counts = (
        get_live_fleet(tables, settings)
        .groupBy("facility_id")
        .agg(F.count("*").alias("positions"))
    )
    gateway_counts = (
        normalize_registry(tables["gateways"])
        .filter("gateway_id IS NOT NULL AND facility_id IS NOT NULL")
        .groupBy("facility_id", "gateway_id")
        .agg(is_online(F.max("heartbeat_ms"), settings).alias("online"))
        .groupBy("facility_id")
        .agg(
            F.count("*").alias("gateways"),
            F.count_if("online").alias("online_gateways"),
        )
    )
    online_count = F.col("online_gateways")
    state = (
        F.when(F.col("positions") == 0, "no_sensors")
        .when(F.col("gateways") == 0, "no_gateway")
        .when(online_count == 0, "all_offline")
        .when(online_count < F.col("gateways"), "partly_offline")
        .otherwise("all_online")
    )
    return (
        position_counts.join(gateway_counts, "facility_id", "full")
        .fillna(0)
        .withColumns(
            {
                "state": state,
                "positions_per_gateway": F.try_divide("positions", online_count),
            }
        )
    )


def _format_minute_list(repeat_count: Column, settings: Settings) -> Column:
    """Aggregate distinct ``minute`` rows into a sorted, delimited string, each listed ``repeat_count`` times.

    The collected array is bounded by the number of distinct minutes, regardless of how many gateways
    a facility has.
    """

    def format_outage(outage: Column) -> Column:
        text = format_to_minute(epoch_minute_to_local_time(outage["minute"], settings))
        return F.concat(
            text,
            F.repeat(
                F.concat(F.lit(_SEPARATOR), text), outage["copies"].cast("int") - 1
            ),
        )

    sorted_outages = F.sort_array(
        F.collect_list(F.struct("minute", repeat_count.alias("copies")))
    )
    return F.array_join(F.transform(sorted_outages, format_outage), _SEPARATOR)
