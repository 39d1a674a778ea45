"""Co-occurrence analysis of ticket diagnoses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.tickets import (
    TICKET_TABLES,
    get_ticket_diagnoses,
    exclude_soft_deleted,
)
from fleetpulse.sources.scratch import materialize
from fleetpulse.sources.snapshot import read_tables

_PAIR_COLUMNS = ["diagnostic_a", "diagnostic_b"]


def diagnostic_pairs(
    spark: SparkSession, source: str, min_tickets: int = 3
) -> DataFrame:
    """Find pairs of diagnoses that co-occur on at least ``min_tickets`` tickets.

    ``lift`` is the ratio of observed co-occurrence to that expected by chance; a high value suggests a common cause.
    """
    tables = read_tables(spark, source, *TICKET_TABLES)
    tickets = exclude_soft_deleted(tables["occurrences"])
    diagnoses = materialize(
        get_ticket_diagnoses(tables).join(tickets, "occurrence_id", "left_semi")
    )
    pairs = find_frequent_pairs(diagnoses, min_tickets)
    counts = diagnoses.groupBy("diagnostic").count()
    for side in "ab":
        pairs = join_summary(
            pairs,
            counts.toDF(f"diagnostic_{side}", f"count_{side}"),
            f"diagnostic_{side}",
        )
    ticket_count = diagnoses.agg(F.count_distinct("occurrence_id")).scalar()
    lift = (
        F.col("together").cast("double")
        * ticket_count
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    return pairs.select(
        *_PAIR_COLUMNS, "together", "count_a", "count_b", lift.alias("lift")
    )


def find_frequent_pairs(diagnoses: DataFrame, min_tickets: int) -> DataFrame:
    """Return ``diagnostic`` pairs that share at least ``min_tickets`` tickets, with the count in ``together``.

    A full self-join would blow up on a ticket that a script has filled with free-text diagnoses, so this
    uses prefix filtering: each diagnosis excludes its ``min_tickets - 1`` largest tickets from candidate
    generation. Neither side of a frequent pair excludes their smallest shared ticket, so every such pair
    is still a candidate. The excluded tickets are then checked for those candidates only. Counts are exact.
    """
    ticket_sizes = (
        diagnoses.groupBy("occurrence_id")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    diagnoses_with_size = materialize(
        join_summary(diagnoses, ticket_sizes, "occurrence_id", "inner")
    )
    size_window = Window.partitionBy("diagnostic").orderBy(
        F.desc("size"), "occurrence_id"
    )
    excluded_rows = (
        diagnoses_with_size.withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") < min_tickets)
        .select("occurrence_id", "diagnostic")
    )
    prefix_rows = diagnoses_with_size.join(
        excluded_rows, ["occurrence_id", "diagnostic"], "left_anti"
    )

    def alias_diagnostic(df: DataFrame, column: str) -> DataFrame:
        return df.select("occurrence_id", F.col("diagnostic").alias(column))

    candidates = materialize(
        alias_diagnostic(prefix_rows, "diagnostic_a")
        .join(alias_diagnostic(prefix_rows, "diagnostic_b"), "occurrence_id")
        .filter("diagnostic_a < diagnostic_b")
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("proposed"))
    )
    matches_a, matches_b = (
        candidates.join(alias_diagnostic(excluded_rows, key), key).join(
            alias_diagnostic(diagnoses_with_size, other_key),
            ["occurrence_id", other_key],
        )
        for key, other_key in (_PAIR_COLUMNS, reversed(_PAIR_COLUMNS))
    )
    excluded_counts = (
        matches_a.unionByName(matches_b)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count_distinct("occurrence_id").alias("found"))
    )
    return (
        candidates.join(excluded_counts, _PAIR_COLUMNS, "left")
        .select(
            *_PAIR_COLUMNS,
            (F.col("proposed") + F.zeroifnull("found")).alias("together"),
        )
        .filter(F.col("together") >= min_tickets)
    )
