"""A report table that includes diagnoses, and a change log of raised and cleared problems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import timestamp_literal
from fleetpulse.operators.problems import Actions, Rule, validate_actions
from fleetpulse.plans.report.health import diagnose_fleet, read_report_sources
from fleetpulse.plans.report.layout import REPORT_COLUMNS, get_schema_for_columns
from fleetpulse.plans.report.publish import apply_changes, find_changes
from fleetpulse.plans.report.summary_store import with_stored_summaries
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.stored import KeyedTable

_LOG_SCHEMA = """
    since_version int, as_of timestamp_ntz, position_id bigint, finding string, change string,
    old_action string, new_action string"""


def get_diagnosed_report_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the report table under ``output`` that includes each position's findings, action and priority."""
    schema = get_schema_for_columns(*REPORT_COLUMNS, "findings", "action", "priority")
    return KeyedTable(spark, f"{output}/diagnosed_report", schema, ["position_id"])


def problem_log(spark: SparkSession, output: str) -> KeyedTable:
    """Return the problem log table, partitioned by the report version that each refresh started from."""
    key_columns = ["since_version", "position_id", "finding"]
    return KeyedTable(
        spark,
        f"{output}/problem_log",
        _LOG_SCHEMA,
        key_columns,
        divided_by="since_version",
    )


def refresh_diagnoses(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] = (),
    late_rules: Sequence[Rule] = (),
    actions: Actions | None = None,
    reparse: bool = False,
) -> DataFrame:
    """Refresh the diagnosed report under ``output`` and log the changes to its findings.

    Returns this refresh's log entries. A finding is ``raised`` if it is new, ``cleared`` if it no longer
    applies, and ``retired`` if its position was deleted. A finding that only moves between problem
    slots, or out of them, is not logged. The first run logs every finding as raised.

    The log is committed before the report. If a run fails between the two commits, the retry starts
    from the same version and overwrites that run's entries, so none are lost or duplicated.

    As in ``refresh_fleet_report``, only new reports are parsed, unless ``reparse`` is set.
    """
    rules = [*early_rules, *late_rules]
    validate_actions(actions or {}, rules, settings.labels)
    tables = read_report_sources(spark, source, with_rules=bool(rules))
    tables = with_stored_summaries(tables, output, settings, rules, reparse)
    report_df = diagnose_fleet(tables, settings, early_rules, late_rules, actions)
    report_table = get_diagnosed_report_table(spark, output)
    log_table = problem_log(spark, output)
    since_version = max(
        (version.number for version in report_table.current()), default=0
    )
    changes_df = find_changes(report_table, report_df, "findings", "action")
    entries_df = _explode_changed_findings(changes_df)
    log_table.upsert(
        entries_df.withColumns(
            {
                "since_version": F.lit(since_version),
                "as_of": timestamp_literal(settings.as_of),
            }
        ),
        replacing=log_table.read([since_version]),
    )
    apply_changes(report_table, changes_df)
    return entries_df


def _explode_changed_findings(changes_df: DataFrame) -> DataFrame:
    """Return one row for each finding that was added to or removed from a position."""
    old_findings, new_findings = (
        F.coalesce(name, F.array()) for name in ("old_findings", "new_findings")
    )
    change_type = (
        F.when(F.array_contains(new_findings, F.col("finding")), "raised")
        .when(F.col("change") == "deleted", "retired")
        .otherwise("cleared")
    )
    return (
        changes_df.filter("change <> 'unchanged'")
        .withColumn(
            "finding",
            F.explode(
                F.concat(
                    F.array_except(new_findings, old_findings),
                    F.array_except(old_findings, new_findings),
                )
            ),
        )
        .select(
            "position_id",
            "finding",
            change_type.alias("change"),
            "old_action",
            "new_action",
        )
    )
