"""Daily diagnosis history, and a scorecard that evaluates rules by the outcomes of their findings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.times import timestamp_literal
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.problems import (
    Actions,
    Rule,
    validate_actions,
    get_possible_problems,
    with_action,
)
from fleetpulse.operators.tickets import get_valid_tickets
from fleetpulse.plans.report.health import read_report_sources
from fleetpulse.plans.report.layout import get_schema_for_columns
from fleetpulse.plans.report.maintenance import (
    ASSET_RULES,
    house_rules,
    build_sensor_rules,
)
from fleetpulse.plans.report.replay import Cuts, replay_fleet
from fleetpulse.settings import DAY, DEFAULTS, Settings
from fleetpulse.sources.scratch import resolve_output_folder
from fleetpulse.sources.stored import DailyTable


def diagnosis_history(spark: SparkSession, output: str) -> DailyTable:
    """Return the diagnosis history table under ``output``, partitioned by the UTC date of each cutoff."""
    diagnosis_schema = get_schema_for_columns(
        "connected", "problem", "findings", "action", "priority"
    )
    schema = f"cut_at timestamp_ntz, position_id bigint, summary_id bigint, {diagnosis_schema}"
    partition_date = F.col("cut_at").cast("date")
    return DailyTable(
        spark,
        f"{output}/diagnosis_history",
        schema,
        ["cut_at", "position_id"],
        partition_date,
    )


def diagnosis_history_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] | None = None,
    late_rules: Sequence[Rule] = ASSET_RULES,
    actions: Actions | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill daily diagnoses and actions, and return the rows for the backfilled days.

    Each UTC day from ``first_day`` to ``last_day`` (by default, the 21 days up to ``as_of``) is evaluated
    at ``as_of``'s time of day, using the rules and actions of ``maintenance_actions``. A day's rows do not
    depend on which other days are run. A single commit overwrites only the backfilled partitions.
    """
    cutoffs = Cuts.between(first_day, last_day, settings)
    tables = read_report_sources(spark, source, with_rules=True)
    early_rules, late_rules, actions = house_rules(
        settings, early_rules, late_rules, actions
    ).values()
    validate_actions(actions, [*early_rules, *late_rules], settings.labels)
    diagnoses_df = with_action(
        replay_fleet(tables, cutoffs, settings, early_rules, late_rules), actions
    )
    history_table = diagnosis_history(spark, resolve_output_folder(spark, output))
    history_table.replace_days(
        diagnoses_df.withColumnRenamed("as_of", "cut_at"), cutoffs.days
    )
    return history_table.read(cutoffs.days)


def problem_episode_scorecard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] | None = None,
    late_rules: Sequence[Rule] = ASSET_RULES,
    first_day: date | None = None,
    last_day: date | None = None,
    days_ahead: int = 3,
) -> DataFrame:
    """Backtest the report's rules: count how often each problem is raised, cleared and followed by a ticket.

    Uses the same days and rules as ``diagnosis_history_backfill``. An episode is a run of consecutive days
    on which a position has a finding. It counts as ``raised`` only if the position was active the day
    before, and as ``cleared`` if it was also active the day after; ``median_days`` is the median duration
    of cleared episodes. An episode is ``judged`` once ``days_ahead`` days have elapsed since its start,
    and ``ticketed`` if a ticket was opened for its asset in that window. The result has one row for
    every label that the rules or an outage can produce.
    """
    if days_ahead < 1:
        raise ValueError("days_ahead must be at least 1")
    cutoffs = Cuts.between(first_day, last_day, settings)
    tables = read_report_sources(spark, source, with_rules=True)
    early_rules = build_sensor_rules(settings) if early_rules is None else early_rules
    ticket_cutoff = cutoffs.reaching("created_at")
    upcoming_tickets_df = (
        cutoffs.repeat(
            get_valid_tickets(tables), ticket_cutoff - days_ahead, ticket_cutoff
        )
        .selectExpr("asset_id", "cut", "true AS has_ticket")
        .distinct()
    )
    is_lookahead_complete = cutoffs.time(F.col("cut")) <= timestamp_literal(
        settings.as_of - days_ahead * DAY
    )
    scores_df = (
        _extract_episodes(
            replay_fleet(tables, cutoffs, settings, early_rules, late_rules)
        )
        .transform(join_summary, upcoming_tickets_df, ["asset_id", "cut"])
        .groupBy("finding")
        .agg(
            F.count("*").alias("raised"),
            F.count_if("is_first").alias("positions"),
            F.count_if("is_cleared").alias("cleared"),
            # Spark's exact median keeps a count per distinct value, so the number of cutoffs bounds its memory.
            F.median(F.when(F.col("is_cleared"), F.col("days"))).alias("median_days"),
            F.count_if(is_lookahead_complete).alias("judged"),
            F.count_if(is_lookahead_complete & F.col("has_ticket")).alias("ticketed"),
        )
    )
    labels = sorted(get_possible_problems([*early_rules, *late_rules], settings.labels))
    return (
        spark.range(1)
        .select(F.explode(F.lit(labels)).alias("finding"))
        .join(scores_df, "finding", "left")
        .fillna(0, ["raised", "positions", "cleared", "judged", "ticketed"])
        .withColumn("ticket_share", F.try_divide("ticketed", "judged"))
    )


def _extract_episodes(replayed_df: DataFrame) -> DataFrame:
    """Return episodes with an observed start (``cut``). ``is_first`` marks the first per position and finding."""
    position_window = Window.partitionBy("position_id").orderBy("cut")
    finding_window = Window.partitionBy("position_id", "finding").orderBy("cut")
    return (
        replayed_df.select(
            "position_id",
            "asset_id",
            "cut",
            "findings",
            # A position is active for a single contiguous range of cutoffs, so adjacent rows are adjacent days.
            F.lag("cut").over(position_window).isNotNull().alias("preceded"),
            F.lead("cut").over(position_window).isNotNull().alias("followed"),
        )
        .withColumn("finding", F.explode("findings"))
        .withColumn("episode", F.col("cut") - F.row_number().over(finding_window))
        .groupBy("position_id", "asset_id", "finding", "episode")
        .agg(
            F.min("cut").alias("cut"),
            F.count("*").alias("days"),
            F.bool_and("preceded").alias("is_raised"),
            F.bool_and("followed").alias("is_cleared"),
        )
        .filter("is_raised")
        .withColumn("is_first", F.row_number().over(finding_window) == 1)
    )
