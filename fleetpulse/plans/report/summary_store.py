"""Persist each sensor's summary between refreshes so that only new reports are parsed.

Ids increase in arrival order, so new reports are selected with a high-water mark filter that is pushed
down to the scan. The mark alone would miss a report committed late with a lower id, and would retain a
summary whose report has expired. It is therefore backed by a bitmap of all seen ids, stored as ``ledger``.
Diffing the bitmap against a snapshot reads only the id column and yields the exact ids added and removed.
Late-arriving reports are then fetched individually, so one does not force a reparse of all later reports.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.problems import Rule
from fleetpulse.operators.reports import (
    READING_FIELDS,
    get_latest_per_sensor,
    latest_daily,
)
from fleetpulse.operators.row_addresses import ROW_ADDRESS_COLUMN, Addressed
from fleetpulse.plans.report.health import SUMMARIES_TABLE, validate_report_rules
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.scratch import materialize_with_metrics, measure
from fleetpulse.sources.snapshot import Tables
from fleetpulse.sources.stored import VersionedFolder

_WORD_INDEX_SQL = "shiftright(summary_id, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(summary_id & 63))"


class SummaryStore(VersionedFolder):
    """Versioned summaries under ``output``. Each version includes its id bitmap, so the two stay consistent.

    Reports are assumed to be immutable per id. After correcting reports in place, call :meth:`rebuild`.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/{SUMMARIES_TABLE}")

    def rebuild(self, reports: DataFrame) -> DataFrame:
        """Recompute, store and return the summaries of all ``reports``, ignoring any stored state."""
        return self._commit(
            _select_latest_summaries(reports), _build_id_bitmap(reports)
        )

    def refresh(self, reports: DataFrame) -> DataFrame:
        """Produce the same result as :meth:`rebuild` incrementally, parsing only what may have changed."""
        if not self.current():
            return self.rebuild(reports)
        summaries = self._read("summaries")
        bitmap = self._read("ledger")
        diff, metrics = materialize_with_metrics(
            _diff_bitmap(bitmap, reports),
            first_added=F.min(F.when(F.col("added") != 0, F.struct("word", "added"))),
            any_gone=F.bool_or(F.col("gone") != 0),
        )
        candidate_dfs = []
        if metrics["first_added"]:
            candidate_dfs += _get_added_reports(
                reports,
                diff,
                min(_ids(*metrics["first_added"])),
                _get_high_water_mark(summaries),
            )
        if metrics["any_gone"]:
            is_removed = _is_in_bitmap("gone")
            max_removed_id = measure(
                summaries.join(diff, is_removed, "left_semi"), id=F.max("summary_id")
            )["id"]
            summaries = summaries.join(diff, is_removed, "left_anti")
            # A sensor whose summary was removed falls back to an older report. The oldest reports expire
            # first, so few remain to be scanned.
            if max_removed_id is not None:
                candidate_dfs.append(
                    reports.filter(F.col("summary_id") < max_removed_id)
                )
        if candidate_dfs:
            summaries = get_latest_per_sensor(
                summaries.unionByName(_select_latest_summaries(*candidate_dfs)),
                *READING_FIELDS,
            )
        return (
            self._commit(summaries, _apply_bitmap_diff(bitmap, diff))
            if any(metrics.values())
            else summaries
        )

    def _commit(self, summaries: DataFrame, bitmap: DataFrame) -> DataFrame:
        with self.new_version() as version:
            summaries.write.parquet(f"{version.path}/summaries")
            bitmap.write.parquet(f"{version.path}/ledger")
        return self._read("summaries")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.current()[-1].path}/{table}")


def with_stored_summaries(
    tables: Tables,
    output: str,
    settings: Settings = DEFAULTS,
    rules: Sequence[Rule] = (),
    reparse: bool = False,
) -> Tables:
    """Refresh the summaries under ``output`` and add them to the snapshot's tables.

    Jobs that run sequentially on the same ``output`` share the summaries, so only the first parses a day's
    reports. ``rules`` are validated first, so that an invalid rule leaves ``output`` untouched.
    """
    validate_report_rules(tables, settings, rules)
    reports = tables["endpoint_summaries"]
    store = SummaryStore(reports.sparkSession, output)
    return {
        **tables,
        SUMMARIES_TABLE: store.rebuild(reports) if reparse else store.refresh(reports),
    }


def _select_latest_summaries(*report_dfs: DataFrame) -> DataFrame:
    """Return each sensor's latest summary from the union of ``report_dfs``, which may overlap."""
    addressed_dfs = (Addressed.of(df, count_blocks=False).rows for df in report_dfs)
    return latest_daily(reduce(DataFrame.unionByName, addressed_dfs), *READING_FIELDS)


def _build_id_bitmap(reports: DataFrame) -> DataFrame:
    return reports.groupBy(F.expr(_WORD_INDEX_SQL).alias("word")).agg(
        F.expr(f"bit_or({_BIT_MASK_SQL}) AS ids")
    )


def _ids(word_index: int, bits: int) -> list[int]:
    return [64 * word_index + bit for bit in range(64) if bits >> bit & 1]


def _is_in_bitmap(bits_column: str) -> Column:
    return F.expr(f"{_WORD_INDEX_SQL} = word AND {bits_column} & {_BIT_MASK_SQL} <> 0")


def _get_high_water_mark(summaries: DataFrame) -> int | None:
    """Return the highest summary id. No previously seen report above it is a sensor's daily report."""
    return measure(summaries, id=F.max("summary_id"))["id"]


def _get_added_reports(
    reports: DataFrame, diff: DataFrame, min_added_id: int, mark: int | None
) -> list[DataFrame]:
    """Return the added reports from ``min_added_id`` on: those above the high-water ``mark``, plus late arrivals."""
    if mark is None or min_added_id > mark:
        return [reports.filter(F.col("summary_id") >= min_added_id)]
    # Join only ids and row addresses to the bitmap diff, to avoid shuffling the report text.
    below_mark = Addressed.of(
        reports.filter(F.col("summary_id").between(min_added_id, mark)),
        count_blocks=False,
    )
    late_addresses = below_mark.rows.select("summary_id", ROW_ADDRESS_COLUMN).join(
        diff, _is_in_bitmap("added"), "left_semi"
    )
    return [
        below_mark.at(late_addresses).drop(ROW_ADDRESS_COLUMN),
        reports.filter(F.col("summary_id") > mark),
    ]


def _diff_bitmap(bitmap: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the words in which the ids of ``reports`` differ from ``bitmap``, with ``added`` and ``gone`` bitmasks."""
    return (
        bitmap.selectExpr("word", "ids AS old", "0L AS new")
        .unionByName(
            reports.selectExpr(
                f"{_WORD_INDEX_SQL} AS word", "0L AS old", f"{_BIT_MASK_SQL} AS new"
            )
        )
        .groupBy("word")
        .agg(F.bit_or("old").alias("old"), F.bit_or("new").alias("new"))
        .filter("old <> new")
        .selectExpr("word", "new & ~old AS added", "old & ~new AS gone")
    )


def _apply_bitmap_diff(bitmap: DataFrame, diff: DataFrame) -> DataFrame:
    """Return ``bitmap`` with the bits of added and removed ids flipped."""
    changed_bits = diff.selectExpr("word", "added | gone AS ids")
    return (
        bitmap.unionByName(changed_bits)
        .groupBy("word")
        .agg(F.bit_xor("ids").alias("ids"))
        .filter("ids <> 0")
    )
