"""Export the report for BI tools and incrementally refresh the report table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.operators.problems import Actions, Rule, validate_actions
from fleetpulse.plans.report.health import (
    build_report,
    diagnose_fleet,
    read_report_sources,
)
from fleetpulse.plans.report.layout import (
    HEADERS,
    REPORT_COLUMNS,
    get_report_table,
    get_schema_for_columns,
)
from fleetpulse.plans.report.summary_store import with_stored_summaries
from fleetpulse.session import run_concurrently
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.csv_files import read_csv, write_csv
from fleetpulse.sources.files import list_paths, write_text_atomically, read_text
from fleetpulse.sources.scratch import materialize, resolve_output_folder
from fleetpulse.sources.snapshot import fingerprint
from fleetpulse.sources.stored import KeyedTable, VersionedFolder

ACTION_REPORT_COLUMNS = (*REPORT_COLUMNS, "action", "priority")
EXTRACT_MANIFEST_FILE = "current.txt"


class ExtractError(RuntimeError):
    """Raised when the data read back from an extract does not match the data written."""


def get_extract_folder(spark: SparkSession, output: str) -> VersionedFolder:
    """Return the versioned folder of published extracts. Each version has ``csv`` and ``table`` subfolders."""
    return VersionedFolder(spark, f"{output}/bi_extract")


def bi_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] = (),
    late_rules: Sequence[Rule] = (),
    actions: Actions | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Publish the report as CSV files with the dashboard headers, and as a typed Parquet table.

    The new extract replaces the previous one only after its files are read back with a matching row
    count and checksum. They are then listed in ``<output>/bi_extract/_current.json``. Rules and
    actions work as in ``fleet_health_report``. Returns the rows as read from the CSV files.
    An ``incremental`` run stores the summaries under ``output`` and parses only new reports.
    """
    tables = read_report_sources(
        spark, source, with_rules=bool(early_rules or late_rules)
    )
    output = resolve_output_folder(spark, output)
    if incremental:
        tables = with_stored_summaries(
            tables, output, settings, [*early_rules, *late_rules]
        )
    report = build_report(tables, settings, early_rules, late_rules, actions)
    with get_extract_folder(spark, output).new_version() as version:
        return _write_extract(report, version.path)


def publish_action_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] = (),
    late_rules: Sequence[Rule] = (),
    actions: Actions | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Publish each position's diagnosis and action as CSV files, with a fixed-path manifest for BI tools.

    The manifest, ``<output>/action_report/current.txt``, lists the current CSV files, one per line and
    relative to its folder. It is replaced atomically after the new files pass read-back validation, so
    a failed run leaves the previous version in place. The headers are the same with or without rules.
    An invalid rule or action raises ``RuleError`` before anything is written.
    An ``incremental`` run stores the summaries under ``output`` and parses only new reports.
    """
    rules = [*early_rules, *late_rules]
    output = resolve_output_folder(spark, output)
    tables = read_report_sources(spark, source, with_rules=bool(rules))
    if incremental:
        validate_actions(actions or {}, rules, settings.labels)
        tables = with_stored_summaries(tables, output, settings, rules)
    report = diagnose_fleet(tables, settings, early_rules, late_rules, actions)
    versioned_folder = VersionedFolder(spark, f"{output}/action_report")
    with versioned_folder.new_version() as version:
        _write_extract(report.select(*ACTION_REPORT_COLUMNS), version.path)
    csv_paths = list_paths(spark, f"{version.path}/csv/*.csv")
    manifest = "".join(
        path.removeprefix(f"{versioned_folder.folder}/") + "\n" for path in csv_paths
    )
    write_text_atomically(
        spark, f"{versioned_folder.folder}/{EXTRACT_MANIFEST_FILE}", manifest
    )
    return read_action_report(spark, output)


def read_action_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the current action report under ``output`` using only the manifest, as a BI tool would."""
    folder = f"{output}/action_report"
    csv_paths = [
        f"{folder}/{line}"
        for line in read_text(spark, f"{folder}/{EXTRACT_MANIFEST_FILE}").splitlines()
    ]
    schema = StructType.fromDDL(get_schema_for_columns(*ACTION_REPORT_COLUMNS))
    return read_csv(spark, csv_paths, schema, [HEADERS[name] for name in schema.names])


def refresh_fleet_report(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] = (),
    late_rules: Sequence[Rule] = (),
    actions: Actions | None = None,
    reparse: bool = False,
) -> DataFrame:
    """Incrementally refresh the report table under ``output`` from a snapshot and return the changes.

    The result matches a full run, but only reports received since the last refresh are parsed. Set
    ``reparse`` to parse all of them if some were corrected in place. Rules and actions are not
    stored with the report, so pass them on every run.
    """
    tables = read_report_sources(
        spark, source, with_rules=bool(early_rules or late_rules)
    )
    tables = with_stored_summaries(
        tables, output, settings, [*early_rules, *late_rules], reparse
    )
    report_table = get_report_table(spark, output, bool(actions))
    changes_df = merge_report(
        report_table, build_report(tables, settings, early_rules, late_rules, actions)
    )
    # External tools cannot merge change sets on read, so compact the table back into plain files.
    report_table.compact()
    return changes_df


def merge_report(target_table: KeyedTable, report: DataFrame) -> DataFrame:
    """Sync ``target_table`` to ``report`` in a single commit, writing only the changed positions.

    Returns every position from either side with its ``change`` (inserted, updated, deleted or
    unchanged) and its old and new firmware, so that firmware rollouts can be tracked.
    """
    changes_df = find_changes(target_table, report, "firmware")
    apply_changes(target_table, changes_df)
    return changes_df.drop("row")


def find_changes(
    target_table: KeyedTable, report: DataFrame, *tracked_columns: str
) -> DataFrame:
    """Diff ``report`` against ``target_table`` by position.

    Returns each position's ``change``, the ``old_`` and ``new_`` values of ``tracked_columns``, and its
    new ``row``. The result is materialized, and ``row`` is non-null only for inserts and updates.
    """
    old_row, new_row = F.col("old"), F.col("new")
    change_type = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "deleted")
        .when(old_row == new_row, "unchanged")
        .otherwise("updated")
    )
    row_struct = F.struct(*target_table.columns)
    upsert_row = F.when(~old_row.eqNullSafe(new_row), new_row)
    tracked_values = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in tracked_columns
        for side in ("old", "new")
    )
    return materialize(
        target_table.read()
        .select("position_id", row_struct.alias("old"))
        .join(
            report.select("position_id", row_struct.alias("new")), "position_id", "full"
        )
        .select(
            "position_id",
            change_type.alias("change"),
            *tracked_values,
            upsert_row.alias("row"),
        )
    )


def apply_changes(target_table: KeyedTable, changes_df: DataFrame) -> None:
    """Commit the inserts, updates and deletes returned by :func:`find_changes`."""
    target_table.upsert(
        changes_df.filter("row IS NOT NULL").select("row.*"),
        replacing=changes_df.filter("change = 'deleted'"),
    )


def _write_extract(report: DataFrame, folder: str) -> DataFrame:
    """Write ``report`` to the ``table`` and ``csv`` subfolders, verify they match and return the CSV rows."""
    spark = report.sparkSession
    headers = [HEADERS[name] for name in report.columns]
    report.write.parquet(f"{folder}/table")
    parquet_df = spark.read.schema(report.schema).parquet(f"{folder}/table")
    write_csv(parquet_df, f"{folder}/csv", headers)
    csv_df = read_csv(spark, f"{folder}/csv", report.schema, headers)
    parquet_fingerprint, csv_fingerprint = run_concurrently(
        spark, fingerprint, [parquet_df, csv_df]
    )
    if parquet_fingerprint != csv_fingerprint:
        raise ExtractError(
            f"wrote {parquet_fingerprint} but read back {csv_fingerprint} from {folder}"
        )
    return csv_df
