"""Attribute silent sensors to gateway outages at their facility.

An outage explains a silent sensor if both stopped within the outage window of each other. The data is
heavily skewed: one street-light network can hold a large share of all sensors and gateways. This module
therefore never cross-joins a facility's sensors with its gateways or collects either into one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import millis_to_epoch_minute
from fleetpulse.operators.gateways import is_online, normalize_registry
from fleetpulse.operators.hierarchy import get_live_fleet
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.sequences import Sequences
from fleetpulse.settings import Settings
from fleetpulse.sources.snapshot import Tables

# Large enough that only a small share of a block's rows is replicated to adjacent blocks.
_WINDOWS_PER_BLOCK = 16


def extract_outages(registry_df: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(facility_id, minute, gateway_id)`` for offline registry items with a facility and a time."""
    heartbeat = F.col("heartbeat_ms")
    return registry_df.filter(
        F.col("facility_id").isNotNull() & ~is_online(heartbeat, settings)
    ).select(
        "facility_id", millis_to_epoch_minute(heartbeat).alias("minute"), "gateway_id"
    )


def get_registry_outages(tables: Tables, settings: Settings) -> DataFrame:
    """Apply :func:`extract_outages` to a snapshot's gateway registry."""
    return extract_outages(normalize_registry(tables["gateways"]), settings)


def with_explained(
    fleet: DataFrame,
    known_outages: DataFrame,
    settings: Settings,
    on: Sequence[str] = ("facility_id",),
) -> DataFrame:
    """Add ``explained``: whether the position is silent and an outage with the same ``on`` keys explains it.

    Time is bucketed into slots one outage window long. If any outage is within the window of a signal,
    then so is either the last outage up to the end of the signal's slot or the first one after it.
    Keeping only those two per slot turns the range join into a many-to-one equi-join.
    """
    window_minutes = settings.outage_window_minutes
    outage_minute = F.col("minute")
    signal_minute = F.col("signal_minute")
    outage_slot = floor_div(outage_minute, window_minutes)
    nearest_outages_df = (
        known_outages.withColumn(
            "slot", F.explode(F.sequence(outage_slot - 1, outage_slot + 1))
        )
        .groupBy(*on, "slot")
        .agg(
            F.max(F.when(outage_slot <= F.col("slot"), outage_minute)).alias(
                "last_outage"
            ),
            F.min(F.when(outage_slot > F.col("slot"), outage_minute)).alias(
                "next_outage"
            ),
        )
    )
    in_window = (signal_minute - F.col("last_outage") <= window_minutes) | (
        F.col("next_outage") - signal_minute <= window_minutes
    )
    # Salt the join key of connected positions: they need no match and would skew the latest slots.
    slot = F.coalesce(
        F.when(F.col("silent"), floor_div(signal_minute, window_minutes)),
        F.xxhash64("position_id"),
    )
    return (
        join_summary(fleet.withColumn("slot", slot), nearest_outages_df, [*on, "slot"])
        .withColumn("explained", F.coalesce(F.col("silent") & in_window, F.lit(False)))
        .drop("slot", "last_outage", "next_outage")
    )


def build_outage_attributed_fleet(tables: Tables, settings: Settings) -> DataFrame:
    """Apply :func:`with_explained` to a snapshot's live fleet, using the outages in its registry."""
    return with_explained(
        get_live_fleet(tables, settings),
        get_registry_outages(tables, settings),
        settings,
    )


def get_stopped_positions(fleet: DataFrame) -> DataFrame:
    """Return silent positions that previously had a signal, with the ``minute`` in which they stopped."""
    return fleet.filter("silent AND signal_minute IS NOT NULL").withColumnRenamed(
        "signal_minute", "minute"
    )


def build_outage_timeline(
    stopped_df: DataFrame, known_outages: DataFrame, settings: Settings
) -> Sequences:
    """Build a timeline with one row per facility and minute in which sensors or gateways stopped.

    ``stopped`` counts the stopped positions, and ``outage`` is 1 if any gateway stopped, else 0.
    ``gateways`` counts the distinct ids of those gateways, and ``gateway_id`` is the smallest.
    """
    timeline_df = (
        stopped_df.select("facility_id", "minute", "position_id")
        .unionByName(known_outages, allowMissingColumns=True)
        .groupBy("facility_id", "minute")
        .agg(
            F.count("position_id").alias("stopped"),
            F.max(F.col("position_id").isNull().cast("int")).alias("outage"),
            F.count_distinct("gateway_id").alias("gateways"),
            F.min("gateway_id").alias("gateway_id"),
        )
    )
    return Sequences(
        timeline_df,
        ["facility_id"],
        "minute",
        _WINDOWS_PER_BLOCK * settings.outage_window_minutes,
    )


def sum_over_outage_window(
    value: Column | str, window_spec: WindowSpec, settings: Settings
) -> Column:
    """Sum ``value`` over the outage window around each row of a timeline ordered by minute."""
    # Subtract two cumulative sums: Spark recomputes a sliding frame for every row, but not a growing one.
    window_minutes = settings.outage_window_minutes
    sum_through_end, sum_before_start = (
        F.coalesce(
            F.sum(value).over(
                window_spec.rangeBetween(Window.unboundedPreceding, upper_bound)
            ),
            F.lit(0),
        )
        for upper_bound in (window_minutes, -window_minutes - 1)
    )
    return sum_through_end - sum_before_start
