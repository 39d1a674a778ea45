"""The fleet health report: one row per active measuring position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.classification import classify_sensor_version
from fleetpulse.functions.times import timestamp_literal
from fleetpulse.operators import hierarchy
from fleetpulse.operators.joins import salted_left_join, join_summary
from fleetpulse.operators.outages import get_registry_outages, with_explained
from fleetpulse.operators.problems import (
    PROBLEM_SLOTS,
    Actions,
    Rule,
    blame_gateway,
    validate_actions,
    validate_rules,
    push_problems,
    with_action,
    with_clock,
    with_findings,
    without_problems,
)
from fleetpulse.operators.reports import (
    IS_DAILY,
    READING_FIELDS,
    get_latest_per_sensor,
    latest_daily,
    with_fields,
    with_readings,
    with_rounding,
)
from fleetpulse.operators.tickets import TICKET_TABLES, get_overdue_faults
from fleetpulse.plans.report.layout import (
    ACTION_COLUMNS,
    REPORT_COLUMNS,
    get_report_table,
)
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.scratch import resolve_output_folder
from fleetpulse.sources.snapshot import Tables, read_tables

INVENTORY_TABLES = (*HIERARCHY_TABLES, "app_users", "lookups", "endpoint_summaries")
REPORT_TABLES = (*INVENTORY_TABLES, "gateways")

# Optional table that avoids scanning the history: each sensor's summary with its ``READING_FIELDS``.
SUMMARIES_TABLE = "sensor_summaries"

# Fraction of reports to sample; enough to detect the high-volume sensors that skew the join.
_SKEW_SAMPLE_FRACTION = 0.01


def fleet_health_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] = (),
    late_rules: Sequence[Rule] = (),
    actions: Actions | None = None,
) -> DataFrame:
    """Build the fleet health report, publish it under ``output`` and return the stored rows.

    Each row holds a sensor's location, type, latest readings, installer and connectivity and, if the
    sensor is silent, whether a gateway outage explains it. The previous report is replaced
    atomically once the new one is complete. See :func:`assess_fleet` for how rules are applied.
    With ``actions``, four extra columns give the recommended action for the most urgent problem.
    """
    tables = read_report_sources(
        spark, source, with_rules=bool(early_rules or late_rules)
    )
    report_table = get_report_table(
        spark, resolve_output_folder(spark, output), bool(actions)
    )
    report_table.replace(
        build_report(tables, settings, early_rules, late_rules, actions)
    )
    return report_table.read()


def sensor_inventory(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per active position and daily report: the history underlying the health report.

    A position with no daily reports appears once, with the health report's default readings.
    """
    tables = read_tables(spark, source, *INVENTORY_TABLES)
    history_df = tables["endpoint_summaries"]
    reports_df = with_fields(history_df, "sensor", "report_type", *READING_FIELDS)
    daily_df = reports_df.filter(IS_DAILY).select(
        "sensor", "summary_id", *READING_FIELDS
    )
    sample_df = with_fields(
        history_df.sample(_SKEW_SAMPLE_FRACTION, seed=0), "sensor", "report_type"
    ).filter(IS_DAILY)
    columns = [name for name in REPORT_COLUMNS if name not in (*PROBLEM_SLOTS, "link")]
    return (
        salted_left_join(
            build_installed_fleet(tables, settings), daily_df, "sensor", sample_df
        )
        .transform(for_display, tables["lookups"], settings)
        .transform(with_rounding)
        .select(*columns, "summary_id")
    )


def read_report_sources(spark: SparkSession, source: str, with_rules: bool) -> Tables:
    """Read the report's source tables. The ticket tables are needed only when rules are applied."""
    return read_tables(
        spark, source, *REPORT_TABLES, *(TICKET_TABLES if with_rules else ())
    )


def build_report(
    tables: Tables,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] = (),
    late_rules: Sequence[Rule] = (),
    actions: Actions | None = None,
) -> DataFrame:
    """Build the report DataFrame without writing it."""
    assessed_df = assess_fleet(tables, settings, early_rules, late_rules)
    if actions:
        return with_action(assessed_df, actions).select(
            *REPORT_COLUMNS, *ACTION_COLUMNS
        )
    return assessed_df.select(*REPORT_COLUMNS)


def diagnose_fleet(
    tables: Tables,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] = (),
    late_rules: Sequence[Rule] = (),
    actions: Actions | None = None,
) -> DataFrame:
    """Return the report with all ``findings`` and the action columns (null if no action applies).

    Raises ``RuleError`` if a rule or action is invalid.
    """
    validate_actions(actions or {}, [*early_rules, *late_rules], settings.labels)
    return (
        assess_fleet(tables, settings, early_rules, late_rules)
        .transform(with_findings)
        .transform(with_action, actions or {})
        .select(*REPORT_COLUMNS, "findings", *ACTION_COLUMNS)
    )


def assess_fleet(
    tables: Tables,
    settings: Settings,
    early_rules: Sequence[Rule],
    late_rules: Sequence[Rule],
) -> DataFrame:
    """Apply the rules to the fleet and return both the report columns and the intermediate columns.

    ``early_rules`` are evaluated on unrounded values, and a gateway outage overwrites their top problem.
    ``late_rules`` run afterwards, on the rounded display values. Besides the report columns, rules
    can reference ``silent``, ``explained``, ``measure_label``, ``summary_id``, ``reported_at``,
    ``forecast_ms``, ``as_of`` and ``as_of_ms``. If ``tables`` includes tickets, ``aged_fault_since`` is
    the local creation time of the asset's oldest overdue fault, or null.
    """
    summaries_df = tables.get(SUMMARIES_TABLE) or latest_daily(
        tables["endpoint_summaries"], *READING_FIELDS
    )
    return apply_rules(
        _build_rule_inputs(tables, summaries_df, settings),
        settings,
        early_rules,
        late_rules,
    )


def validate_report_rules(
    tables: Tables, settings: Settings, rules: Sequence[Rule]
) -> None:
    """Raise ``RuleError`` for any rule :func:`assess_fleet` would reject, without scanning the reports."""
    if rules:
        parsed_df = with_fields(tables["endpoint_summaries"], "sensor", *READING_FIELDS)
        fleet = _build_rule_inputs(
            tables, get_latest_per_sensor(parsed_df, *READING_FIELDS), settings
        )
        validate_rules(without_problems(fleet, settings.labels), rules)


def apply_rules(
    fleet: DataFrame,
    settings: Settings,
    early_rules: Sequence[Rule],
    late_rules: Sequence[Rule],
) -> DataFrame:
    """Populate the problem slots by applying early rules, rounding, outage attribution, then late rules."""
    return (
        without_problems(fleet, settings.labels)
        .transform(push_problems, early_rules, settings.labels)
        .transform(with_rounding)
        .transform(blame_gateway, settings.labels)
        .transform(push_problems, late_rules, settings.labels)
    )


def with_readings_and_version(positions: DataFrame, settings: Settings) -> DataFrame:
    """Add the unrounded readings and sensor version derived from the report joined to each position."""
    version = classify_sensor_version(
        F.col("sensor_type"), F.col("hardware"), F.col("firmware"), settings
    )
    return with_readings(positions, settings).withColumn("version", version)


def build_installed_fleet(tables: Tables, settings: Settings) -> DataFrame:
    """Return the active positions enriched with sensor type, portfolio and installer."""
    # Notes can be long, so clean them once per company rather than once per position.
    companies_df = hierarchy.with_portfolio_columns(tables["companies"], settings)
    fleet = hierarchy.get_fleet_with_sensor_type(
        {**tables, "companies": companies_df}, settings
    )
    return hierarchy.with_installer(
        fleet, hierarchy.get_users_with_representative(tables), settings
    )


def for_display(fleet: DataFrame, lookups: DataFrame, settings: Settings) -> DataFrame:
    """Add display names, labels and links. These widen the rows, so prefer calling after the last shuffle."""
    return (
        hierarchy.with_location_details(fleet, lookups, settings)
        .transform(hierarchy.with_connectivity, settings)
        .transform(with_readings_and_version, settings)
    )


def _build_rule_inputs(
    tables: Tables, summaries_df: DataFrame, settings: Settings
) -> DataFrame:
    fleet = (
        build_installed_fleet(tables, settings)
        .transform(with_explained, get_registry_outages(tables, settings), settings)
        .transform(join_summary, summaries_df, "sensor")
        .transform(for_display, tables["lookups"], settings)
        .transform(with_clock, timestamp_literal(settings.as_of))
    )
    if "occurrences" in tables:
        oldest_fault_at = F.min("created_local").alias("aged_fault_since")
        fleet = join_summary(
            fleet,
            get_overdue_faults(tables, settings)
            .groupBy("asset_id")
            .agg(oldest_fault_at),
            "asset_id",
        )
    return fleet
