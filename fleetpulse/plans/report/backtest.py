"""Backtest problem rules against historical data before adding them to the report."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.times import (
    epoch_minute,
    to_local_date,
    epoch_minute_to_local_time,
)
from fleetpulse.operators.hierarchy import get_sensor_asset_pairs
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.problems import (
    Rule,
    RuleError,
    get_referenced_columns,
    with_clock,
)
from fleetpulse.operators.reports import (
    IS_DAILY,
    get_required_fields,
    with_fields,
    with_readings,
    with_unread_fields,
)
from fleetpulse.operators.tickets import get_valid_tickets
from fleetpulse.settings import DAY, DEFAULTS, Settings
from fleetpulse.sources.snapshot import Tables, read_tables

EXAMPLE_RULES = (
    Rule("temperature > 60", "demo_hot"),
    Rule("consumption > 0.1", "demo_drain"),
    Rule("rssi < -90", "demo_signal"),
)

OUTCOMES = ("silence", "ticket")


def rule_backtest(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    rules: Sequence[Rule] = EXAMPLE_RULES,
    days_ahead: int = 3,
) -> DataFrame:
    """Replay rules over the daily reports and score how well each label predicts silences and tickets.

    A case is a sensor and a local day on which it reported, counted only once the next ``days_ahead``
    days have elapsed. Its outcome is ``silence`` if the sensor sent no daily report in that window,
    and ``ticket`` if a ticket was opened in it for an asset linked to the sensor's serial. A label
    flags a case if any of its rules matches any of that day's reports. Precision is the fraction of
    flagged cases with the outcome; recall is the fraction of cases with the outcome that were flagged.

    Each report is evaluated as of its own timestamp, so its sensor is never silent, and conditions see
    the same readings as the health report's early rules. For rules that need data from outside the
    report, such as battery voltage or silence, use ``problem_episode_scorecard``.
    """
    if not rules:
        raise RuleError("a backtest needs at least one rule")
    if days_ahead < 1:
        raise ValueError("days_ahead must be at least 1")
    tables = read_tables(spark, source, "endpoint_summaries", "boards", "occurrences")
    flag_columns = {
        label: f"flag_{i}"
        for i, label in enumerate(dict.fromkeys(rule.label for rule in rules))
    }
    reports_df = _flag_reports(
        tables["endpoint_summaries"], rules, flag_columns, settings
    )
    today = (settings.as_of + settings.utc_offset).date()
    # Rows are aggregated by day first, so window size is bounded regardless of a sensor's report volume.
    lookahead_window = (
        Window.partitionBy("sensor")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1, days_ahead)
    )
    cases_df = (
        reports_df.unionByName(
            _get_ticket_days(tables, settings), allowMissingColumns=True
        )
        .groupBy("sensor", "day")
        .agg(
            *(
                F.bool_or(name).alias(name)
                for name in ("reported", "opened", *flag_columns.values())
            )
        )
        .select(
            "*",
            (F.count_if("reported").over(lookahead_window) == 0).alias("silence"),
            (F.count_if("opened").over(lookahead_window) > 0).alias("ticket"),
        )
        .filter(F.col("reported") & (F.col("day") < today - days_ahead * DAY))
    )
    scores = F.array(
        *(
            _rule_outcome_counts(label, flag_column, outcome)
            for label, flag_column in flag_columns.items()
            for outcome in OUTCOMES
        )
    )
    metrics = {
        "precision": F.try_divide("hits", "flagged"),
        "recall": F.try_divide("hits", "positives"),
    }
    return (
        cases_df.agg(scores.alias("scores"))
        .select(F.inline("scores"))
        .withColumns(metrics)
    )


def _flag_reports(
    history_df: DataFrame,
    rules: Sequence[Rule],
    flag_columns: dict[str, str],
    settings: Settings,
) -> DataFrame:
    """Return each daily report's sensor and day, plus one flag per label, named by ``flag_columns``."""
    connectivity_columns = {
        "silent": F.lit(False),
        "connected": F.lit(settings.labels.yes),
        "last_signal_at": epoch_minute_to_local_time(
            epoch_minute(F.col("reported_at")), settings
        ),
    }

    def build_rule_inputs(*fields: str) -> DataFrame:
        return (
            with_fields(
                history_df.filter("reported_at IS NOT NULL"),
                "sensor",
                "report_type",
                *fields,
            )
            .filter(IS_DAILY)
            .transform(with_unread_fields)
            .transform(with_readings, settings)
            .transform(with_clock, F.col("reported_at"))
            .withColumns(connectivity_columns)
        )

    # Parsing dominates the cost, so parse only the fields that the rule conditions need.
    return build_rule_inputs(
        *get_required_fields(get_referenced_columns(build_rule_inputs(), rules))
    ).select(
        "sensor",
        to_local_date(F.col("reported_at"), settings).alias("day"),
        F.lit(True).alias("reported"),
        *(
            reduce(or_, (rule.fires for rule in rules if rule.label == label)).alias(
                flag_column
            )
            for label, flag_column in flag_columns.items()
        ),
    )


def _get_ticket_days(tables: Tables, settings: Settings) -> DataFrame:
    """Return, per sensor, the local days on which a ticket was opened for one of its assets."""
    day = to_local_date(F.col("created_at"), settings).alias("day")
    asset_days_df = get_valid_tickets(tables).select("asset_id", day).distinct()
    sensor_days_df = join_summary(
        get_sensor_asset_pairs(tables), asset_days_df, "asset_id", "inner"
    )
    return sensor_days_df.selectExpr("sensor", "day", "true AS opened")


def _rule_outcome_counts(label: str, flag_column: str, outcome: str) -> Column:
    return F.struct(
        F.lit(label).alias("rule"),
        F.lit(outcome).alias("outcome"),
        F.count("*").alias("cases"),
        F.count_if(flag_column).alias("flagged"),
        F.count_if(outcome).alias("positives"),
        F.count_if(F.col(flag_column) & F.col(outcome)).alias("hits"),
    )
