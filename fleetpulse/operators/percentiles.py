"""Exact percentiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module keeps the values as rows and ranks them with a distributed running sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.sequences import RunningAggregate, Sequences


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one ranked row per group and distinct ``value_col``, to aggregate with :func:`percentile`.

    ``weight`` counts the rows with that value, and is 0 for null. ``extra_aggs`` are additional aliased
    aggregates to include. Keys may be null.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("weight"), *extra_aggs
    )
    histogram_df = histogram_df.withColumn("_group", F.struct(*keys))
    return (
        Sequences.by_order(histogram_df, ["_group"], [value_col], gapless=False)
        .running(
            _below=RunningAggregate(F.sum, "weight", inclusive=False),
            _from_here=RunningAggregate(F.sum, "weight", backward=True),
        )
        .rows
    )


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate the output of :func:`rank_distinct_values` into a linearly interpolated percentile."""
    count_below = F.col("_below")
    rank = fraction * (count_below + F.col("_from_here") - 1)

    def get_value_at_rank(integer_rank: Column) -> Column:
        return F.max(
            F.when(
                (count_below <= integer_rank)
                & (integer_rank < count_below + F.col("weight")),
                F.col(value_col),
            )
        )

    lower = get_value_at_rank(F.floor(rank))
    upper = get_value_at_rank(F.ceil(rank))
    upper_weight = F.max(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )
