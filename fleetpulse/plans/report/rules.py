"""Apply user-defined problem rules to the fleet.

The example rules illustrate the format and serve as defaults; their labels start with ``demo_``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.times import timestamp_literal
from fleetpulse.operators.hierarchy import get_live_fleet, with_connectivity
from fleetpulse.operators.problems import (
    PROBLEM_SLOTS,
    Rule,
    push_problems,
    with_clock,
    without_problems,
)
from fleetpulse.operators.reports import READING_FIELDS, with_readings, with_summary
from fleetpulse.plans.report.health import fleet_health_report
from fleetpulse.settings import DEFAULTS, Labels, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.snapshot import read_tables

EXAMPLE_RULES = (
    Rule("silent", Labels.disconnected),
    Rule("voltage < 3.0", "demo_battery"),
    Rule("consumption > 0.1", "demo_battery"),
    Rule("temperature > 60", "demo_hot"),
    Rule("rssi < -90", "demo_signal"),
    Rule("firmware_missing", "demo_firmware"),
    Rule("lifetime_days < 5", "demo_new"),
)

EXAMPLE_EARLY_RULES = (
    Rule("silent", Labels.disconnected),
    Rule("voltage < 3.0", "demo_battery"),
    Rule("temperature > 60", "demo_hot"),
    Rule("aged_fault_since IS NOT NULL", "demo_light"),
)

EXAMPLE_LATE_RULES = (
    Rule("consumption > 0.1", "demo_drain"),
    Rule("rssi < -90", "demo_signal"),
)


def problem_stack(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    rules: Sequence[Rule] = EXAMPLE_RULES,
) -> DataFrame:
    """Return each live position's four latest problems, to preview ``rules`` before publishing.

    Conditions can reference the position's location, its connectivity and its summary's unrounded readings.
    """
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "endpoint_summaries")
    return (
        get_live_fleet(tables, settings)
        .transform(with_connectivity, settings)
        .transform(with_summary, tables["endpoint_summaries"], *READING_FIELDS)
        .transform(with_readings, settings)
        .transform(with_clock, timestamp_literal(settings.as_of))
        .transform(without_problems, settings.labels)
        .transform(push_problems, rules, settings.labels)
        .select("position_id", *PROBLEM_SLOTS)
    )


def fleet_report_with_rules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] = EXAMPLE_EARLY_RULES,
    late_rules: Sequence[Rule] = EXAMPLE_LATE_RULES,
) -> DataFrame:
    """Publish the full report with rules applied before and after outage attribution; return its problems."""
    report = fleet_health_report(
        spark, source, output, settings, early_rules, late_rules
    )
    return report.select("position_id", *PROBLEM_SLOTS)
