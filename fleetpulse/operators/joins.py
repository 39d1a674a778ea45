"""Skew-aware joins and lookup joins shared across jobs."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNBOUNDED_PARTITIONS = 2**31 - 1

# Hot keys are salted until each salt holds at most half an average partition or this fraction of
# all rows, whichever is larger.
_MIN_KEY_FRACTION = 1e-4


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to an aggregate grouped by the same key.

    Adaptive query execution (AQE) splits a skewed join only if both sides are read directly from a
    shuffle. An aggregate is already partitioned by its key, so it would not be shuffled again and the
    hot key would stay in one task. ``coalesce`` hides that partitioning without merging any partitions.
    """
    return rows.join(summary.coalesce(_UNBOUNDED_PARTITIONS), on, how)


def salted_left_join(
    rows: DataFrame, details: DataFrame, on: str, sample: DataFrame | None = None
) -> DataFrame:
    """Left-join ``rows`` to ``details`` on a key that may be skewed on either side.

    AQE handles skew in ``rows``, but not on the right side of a left join. Hot keys in ``details`` are
    therefore salted, and the matching ``rows`` are replicated for each salt. Passing a ``sample`` of
    ``details`` avoids a full scan to find the hot keys; it affects only partitioning, not the result.
    """
    num_salts = compute_salt_count(details if sample is None else sample, on)
    # Include the partition ID in the hash, since nothing else distinguishes duplicate rows.
    salted_details = details.withColumns(
        {
            "_salt": F.pmod(F.hash("*", F.spark_partition_id()), num_salts),
            "_matched": F.lit(True),
        }
    )
    return (
        rows.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .join(salted_details, [on, "_salt"], "left")
        # Drop unmatched replicas: a salted key always has a match, though not necessarily for every salt.
        .filter(F.col("_matched") | (num_salts == 1))
        .drop("_salt", "_matched")
    )


def compute_salt_count(rows: DataFrame, on: str) -> Column:
    """Return the number of salts for each value of ``on``, which is 1 unless the key is hot in ``rows``."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = _build_salt_count_map(
        rows, on, max(0.5 / num_partitions, _MIN_KEY_FRACTION)
    )
    return F.coalesce(F.try_element_at(salt_counts, F.col(on).cast("string")), F.lit(1))


def _build_salt_count_map(df: DataFrame, on: str, max_fraction: float) -> Column:
    """Map each key with more than ``max_fraction`` of the rows, cast to string, to the number of salts it needs."""
    key_counts = df.groupBy(F.col(on).cast("string").alias("key")).count()
    skew_ratio = F.col("count") / key_counts.agg(F.sum("count")).scalar() / max_fraction
    # Safe to collect: fewer than 1 / max_fraction keys can exceed the threshold.
    hot_keys = key_counts.filter(skew_ratio > 1).select("key", skew_ratio).collect()
    salt_counts = {key: math.ceil(ratio) for key, ratio in hot_keys if key is not None}
    return F.from_json(F.lit(json.dumps(salt_counts)), "map<string, int>")


def get_lookup(lookups: DataFrame, kind: str, name: str) -> DataFrame:
    """Return the lookup table for ``kind``, with the columns ``<kind>_id`` and ``<name>``."""
    return lookups.filter(F.col("kind") == kind).selectExpr(
        f"lookup_id AS {kind}_id", f"name AS {name}"
    )


def with_name(rows: DataFrame, lookups: DataFrame, kind: str, name: str) -> DataFrame:
    """Add the lookup name for ``<kind>_id`` as the column ``<name>``, or null if there is no match."""
    return rows.join(get_lookup(lookups, kind, name), f"{kind}_id", "left")


def filter_by_lookup_name(
    rows: DataFrame, lookups: DataFrame, kind: str, name: str
) -> DataFrame:
    """Keep the rows whose ``<kind>_id`` maps to exactly ``name``. Several IDs may share a name."""
    matching_ids = get_lookup(lookups, kind, "name").filter(F.col("name") == name)
    return rows.join(matching_ids, f"{kind}_id", "left_semi")
