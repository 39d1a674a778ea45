"""Gateway outage impact analysis and repair prioritization.

Gateways at the same facility that went offline in the same minute count as one outage.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import epoch_minute_to_local_time
from fleetpulse.operators.hierarchy import get_live_fleet
from fleetpulse.operators.outages import (
    build_outage_timeline,
    get_registry_outages,
    get_stopped_positions,
    sum_over_outage_window,
)
from fleetpulse.operators.sequences import Sequences
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.snapshot import read_tables


def gateway_outage_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the silent positions each outage explains, and those that no other outage explains."""

    def sole_impact_columns(minute_window: WindowSpec) -> dict[str, Column]:
        single_cause_stopped = F.when(F.col("causes") == 1, F.col("stopped"))
        return {
            "solely_explained": sum_over_outage_window(
                single_cause_stopped, minute_window, settings
            )
        }

    padding_minutes = 2 * settings.outage_window_minutes
    return (
        _load_outage_timeline(spark, source, settings)
        .nearby(
            lambda window: _reach(window, settings),
            sole_impact_columns,
            before=padding_minutes,
            after=padding_minutes,
        )
        .rows.filter("outage = 1")
        .select(
            "facility_id",
            epoch_minute_to_local_time(F.col("minute"), settings).alias("outage_at"),
            "gateways",
            "explained",
            "solely_explained",
        )
    )


def gateway_repair_order(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, repairs: int = 5
) -> DataFrame:
    """Rank the outages to repair first at each facility using greedy maximum coverage.

    Each step selects the outage that explains the most uncovered positions, breaking ties by
    earliest time. A facility's list ends early when no outage covers any additional positions.
    """
    facility_window = Window.partitionBy("facility_id")
    minute_window = facility_window.orderBy("minute")
    minute = F.col("minute")
    chosen_minute = F.col("chosen")
    candidates = _select_candidate_minutes(
        _load_outage_timeline(spark, source, settings), repairs, settings
    )
    candidates = candidates.withColumn(
        "repair", F.lit(None).cast("struct<step: int, gained: bigint>")
    )
    for step in range(1, repairs + 1):
        priority = F.when(F.col("gain") > 0, F.struct("gain", -minute))
        repair = F.struct(F.lit(step).alias("step"), F.col("gain").alias("gained"))
        is_covered = F.abs(minute - chosen_minute) <= settings.outage_window_minutes
        candidates = (
            candidates.withColumn(
                "gain",
                F.col("outage")
                * sum_over_outage_window("stopped", minute_window, settings),
            )
            .withColumn("chosen", F.max_by(minute, priority).over(facility_window))
            .select(
                "facility_id",
                "minute",
                "outage",
                F.when(is_covered, 0).otherwise(F.col("stopped")).alias("stopped"),
                F.when(minute == chosen_minute, repair)
                .otherwise(F.col("repair"))
                .alias("repair"),
            )
        )
    return (
        candidates.filter("repair IS NOT NULL")
        .select(
            "facility_id",
            "repair.step",
            epoch_minute_to_local_time(minute, settings).alias("outage_at"),
            "repair.gained",
        )
        .withColumn("covered", F.sum("gained").over(facility_window.orderBy("step")))
    )


def _load_outage_timeline(
    spark: SparkSession, source: str, settings: Settings
) -> Sequences:
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "gateways")
    stopped_positions = get_stopped_positions(get_live_fleet(tables, settings))
    return build_outage_timeline(
        stopped_positions, get_registry_outages(tables, settings), settings
    )


def _reach(minute_window: WindowSpec, settings: Settings) -> dict[str, Column]:
    """Return columns that count the stopped positions and outages in each minute's outage window."""
    return {
        "explained": sum_over_outage_window("stopped", minute_window, settings),
        "causes": sum_over_outage_window("outage", minute_window, settings),
    }


def _select_candidate_minutes(
    timeline: Sequences, repairs: int, settings: Settings
) -> DataFrame:
    """Prune each facility's timeline to a bounded set of minutes that determines the greedy selection.

    Time is bucketed into spans of two outage windows. A repair lowers the gain of outages in at most
    three spans, so before any step one of the top ``3 * repairs - 2`` spans is unaffected, and its best
    outage outranks every outage outside them. Keeping those spans and their neighbors therefore gives
    exactly the same selection as the full timeline.
    """
    window_minutes = settings.outage_window_minutes
    minutes = (
        timeline.nearby(
            lambda window: _reach(window, settings),
            before=window_minutes,
            after=window_minutes,
        )
        .only("explained > 0 AND causes > 0")
        .rows.withColumn("span", floor_div(F.col("minute"), 2 * window_minutes))
    )
    rank_window = Window.partitionBy("facility_id").orderBy(F.desc("best"), "span")
    candidate_spans = (
        minutes.filter("outage = 1")
        .groupBy("facility_id", "span")
        .agg(F.max("explained").alias("best"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 3 * repairs - 2)
        .select(
            "facility_id",
            F.explode(F.sequence(F.col("span") - 1, F.col("span") + 1)).alias("span"),
        )
    )
    return minutes.join(candidate_spans, ["facility_id", "span"], "left_semi")
