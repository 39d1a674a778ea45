"""Merge intervals into episodes (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import floor_div
from fleetpulse.operators.sequences import RunningAggregate, Sequences


def merge_intervals(
    intervals: DataFrame, key: str, gap: int = 0, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge the intervals of each key that overlap or are at most ``gap`` apart.

    Input and output have the integer columns ``start`` and ``end``, which are equal for a point. The
    columns in ``sums`` are summed over the merged intervals.
    """
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    # Intervals that start in the same bucket always merge, so pre-aggregation does most of the work.
    pre_aggregated = intervals.groupBy(
        key, floor_div(F.col("start"), gap + 1).alias("slot")
    ).agg(*agg_exprs)
    is_episode_start = F.col("reach").isNull() | (F.col("start") > F.col("reach") + gap)
    return (
        Sequences.by_order(pre_aggregated, [key], ["slot"], gapless=False)
        .running(reach=RunningAggregate(F.max, "end", inclusive=False))
        .running(
            episode=RunningAggregate(F.max, F.when(is_episode_start, F.col("start")))
        )
        .rows.groupBy(key, "episode")
        .agg(*agg_exprs)
        .drop("episode")
    )
