"""Recompute the report's diagnoses for past days from a single snapshot.

A *cutoff* is a past timestamp at the snapshot's time of day; the ``cut`` column holds its index. Later
activations, reports, deletions and ticket closures are ignored. Names, links and the gateway registry
have no history.

All cutoffs share one query plan, which joins the hierarchy and parses each report once. Every input is
reduced to the range of cutoffs for which it is valid. Positions are joined to their faults and summaries
before being exploded to one row per cutoff. Rules are applied by the same code as in the report.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import (
    MICROS_PER_DAY,
    to_local_time,
    micros_between,
    format_to_second,
    timestamp_literal,
)
from fleetpulse.operators.hierarchy import get_activated_positions, with_signal
from fleetpulse.operators.joins import (
    join_summary,
    compute_salt_count,
    filter_by_lookup_name,
)
from fleetpulse.operators.outages import get_registry_outages, with_explained
from fleetpulse.operators.problems import (
    Rule,
    get_referenced_columns,
    with_clock,
    with_findings,
    without_problems,
)
from fleetpulse.operators.reports import (
    IS_DAILY,
    get_required_fields,
    with_fields,
    with_unread_fields,
)
from fleetpulse.plans.report.health import (
    apply_rules,
    for_display,
    build_installed_fleet,
)
from fleetpulse.settings import DAY, MINUTE, Settings
from fleetpulse.sources.snapshot import Tables

# Typical retention of reports in a snapshot, in days.
HISTORY_DAYS = 21


@dataclass(frozen=True)
class Cuts:
    """A series of ``count`` daily UTC cutoff timestamps, indexed from 0."""

    first: datetime
    count: int

    @classmethod
    def between(
        cls, first_day: date | None, last_day: date | None, settings: Settings
    ) -> "Cuts":
        """Create cutoffs for an inclusive UTC date range, by default the ``HISTORY_DAYS`` up to ``as_of``."""
        last_day = last_day or settings.as_of.date()
        first_day = first_day or last_day - (HISTORY_DAYS - 1) * DAY
        if not first_day <= last_day <= settings.as_of.date():
            raise ValueError("the days must be in order, and not after as_of")
        return cls(
            datetime.combine(first_day, settings.as_of.time()),
            (last_day - first_day).days + 1,
        )

    @property
    def last(self) -> datetime:
        return self.first + (self.count - 1) * DAY

    @property
    def days(self) -> list[date]:
        return [self.first.date() + index * DAY for index in range(self.count)]

    def time(self, index: Column) -> Column:
        """Return the timestamp of the cutoff at ``index``."""
        return F.timestamp_add("DAY", index, timestamp_literal(self.first))

    def reaching(self, timestamp: Column | str) -> Column:
        """Return the index of the first cutoff at or after ``timestamp``, which may be out of range."""
        timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
        return -floor_div(
            micros_between(timestamp, timestamp_literal(self.first)), MICROS_PER_DAY
        )

    def repeat(
        self, df: DataFrame, since: Column | str, until: Column | str | None = None
    ) -> DataFrame:
        """Explode each row to one row per ``cut`` in ``[since, until)``. A null bound is unbounded."""
        start = F.greatest(since, F.lit(0))
        end = F.lit(self.count) if until is None else F.least(until, F.lit(self.count))
        return df.withColumn(
            "cut", F.explode(F.when(start < end, F.sequence(start, end - 1)))
        )


def replay_fleet(
    tables: Tables,
    cuts: Cuts,
    settings: Settings,
    early_rules: Sequence[Rule],
    late_rules: Sequence[Rule],
) -> DataFrame:
    """Return one row per ``cut`` and live position, with the problems and ``findings`` of that day's report.

    Rules can use the same columns as in the report. Only a position's last signal is stored, so if that
    is after a cutoff, the time of its latest daily report as of the cutoff is used instead. In that case
    the position gets one extra day before it counts as silent, and its voltage is null.

    Readings that no rule references are not parsed, so they appear as missing in the result.
    """
    faults = _get_overdue_faults_by_cutoff(tables, cuts, settings)
    fleet = join_summary(
        _build_fleet_by_cutoff(tables, cuts, settings), faults, "asset_id"
    )
    outages = _get_outages_by_cutoff(tables, cuts, settings)
    # The join reuses the partitioning of the summaries' window, so Spark cannot split a skewed serial
    # shared by many positions. Salt the join key instead, counting deleted positions too.
    all_positions = tables["positions"].withColumn("deleted_at", F.lit(None))
    salt_count = compute_salt_count(
        get_activated_positions({**tables, "positions": all_positions}, settings),
        "sensor",
    )

    def build_rule_inputs(*fields: str) -> DataFrame:
        summaries = _build_summaries_by_cutoff(
            tables["endpoint_summaries"], cuts, fields, salt_count
        )
        return (
            fleet.withColumn("salt", F.pmod(F.hash("position_id"), salt_count))
            .join(summaries, ["sensor", "salt"], "left")
            .drop("salt")
            .transform(_explode_cutoffs, cuts)
            .transform(with_clock, cuts.time(F.col("cut")))
            .transform(_with_signal_at_cutoff, cuts, settings)
            .transform(with_explained, outages, settings, ["facility_id", "cut"])
            .transform(with_unread_fields)
            .transform(for_display, tables["lookups"], settings)
        )

    used_columns = get_referenced_columns(
        without_problems(build_rule_inputs(), settings.labels),
        [*early_rules, *late_rules],
    )
    return with_findings(
        apply_rules(
            build_rule_inputs(*get_required_fields(used_columns)),
            settings,
            early_rules,
            late_rules,
        )
    )


def _build_fleet_by_cutoff(tables: Tables, cuts: Cuts, settings: Settings) -> DataFrame:
    """Return positions with their cutoff range, from board activation (``live_at_cut``) to deletion (``gone_at_cut``)."""
    positions = tables["positions"].withColumns(
        {
            "gone_at_cut": cuts.reaching("deleted_at"),
            "deleted_at": F.when(
                F.col("deleted_at") <= timestamp_literal(cuts.first),
                F.col("deleted_at"),
            ),
        }
    )
    fleet = build_installed_fleet({**tables, "positions": positions}, settings)
    return fleet.withColumn("live_at_cut", cuts.reaching("updated_at"))


def _build_summaries_by_cutoff(
    reports: DataFrame, cuts: Cuts, fields: Sequence[str], salt_count: Column
) -> DataFrame:
    """Return each sensor's latest summary (``last``) for every cutoff range ``[since, until)``.

    ``heard_at`` is the sensor's latest daily report time so far, and ``is_first`` flags its earliest range.
    Each range is replicated ``salt_count`` times, once per ``salt`` value.
    """
    eligible_reports = reports.filter(
        F.col("reported_at").isNull()
        | (F.col("reported_at") <= timestamp_literal(cuts.last))
    )
    # Aggregate by day first, so window partitions are bounded by the number of days, not by report volume.
    sensor_window = Window.partitionBy("sensor", "salt").orderBy("since")
    return (
        with_fields(eligible_reports, "sensor", "report_type", *fields)
        .filter(IS_DAILY)
        .groupBy(
            "sensor", F.greatest(cuts.reaching("reported_at"), F.lit(0)).alias("since")
        )
        .agg(
            F.max_by(
                F.struct("summary_id", "reported_at", *fields), "summary_id"
            ).alias("last"),
            F.max("reported_at").alias("heard_at"),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
        .withColumns(
            {
                "last": F.max_by("last", "last.summary_id").over(sensor_window),
                "heard_at": F.max("heard_at").over(sensor_window),
                "until": F.lead("since").over(sensor_window),
                "is_first": F.lag("since").over(sensor_window).isNull(),
            }
        )
    )


def _explode_cutoffs(runs: DataFrame, cuts: Cuts) -> DataFrame:
    """Explode positions joined to their summary ranges into one row per cutoff at which they were live."""
    # The first range also covers earlier cutoffs, at which the sensor had no summary yet.
    since = F.greatest("live_at_cut", F.when(~F.col("is_first"), F.col("since")))
    summary_columns = {
        name: F.when(F.col("cut") >= F.col("since"), F.col(name))
        for name in ("last", "heard_at")
    }
    return (
        cuts.repeat(runs, since, F.least("gone_at_cut", "until"))
        .withColumns(
            {
                **summary_columns,
                "aged_fault_since": F.try_element_at("aged_faults", "cut"),
            }
        )
        .select("*", "last.*")
        .drop(
            "live_at_cut",
            "gone_at_cut",
            "since",
            "until",
            "is_first",
            "last",
            "aged_faults",
        )
    )


def _with_signal_at_cutoff(
    fleet: DataFrame, cuts: Cuts, settings: Settings
) -> DataFrame:
    """Add signal status from the last signal, falling back to daily reports if it is after the cutoff."""
    point_in_time_columns = {
        "later": F.expr("(last_acquisition_date > as_of) IS TRUE"),
        "last_acquisition_date": F.expr(
            "if(last_acquisition_date > as_of, heard_at, last_acquisition_date)"
        ),
        "battery_voltage": F.expr(
            "if(last_acquisition_date > as_of, NULL, battery_voltage)"
        ),
    }
    offset_minutes = (F.col("cut") - F.col("later").cast("int")) * (DAY // MINUTE)
    last_silent_minute = (
        replace(settings, as_of=cuts.first).last_silent_minute + offset_minutes
    )
    return with_signal(
        fleet.withColumns(point_in_time_columns), last_silent_minute
    ).drop("later", "heard_at")


def _get_outages_by_cutoff(tables: Tables, cuts: Cuts, settings: Settings) -> DataFrame:
    """Return one row per registry item and cutoff at which its last heartbeat was stale."""
    minutes_until_stale = (
        F.col("minute") - replace(settings, as_of=cuts.first).first_online_minute
    )
    outages = get_registry_outages(tables, replace(settings, as_of=cuts.last))
    return cuts.repeat(outages, floor_div(minutes_until_stale, DAY // MINUTE) + 1)


def _get_overdue_faults_by_cutoff(
    tables: Tables, cuts: Cuts, settings: Settings
) -> DataFrame:
    """Return ``aged_faults`` per asset: a map from each cutoff with overdue faults to ``aged_fault_since``."""
    assets = filter_by_lookup_name(
        tables["assets"], tables["lookups"], "asset_type", settings.fault_asset_type
    )
    fault_diagnostics = tables["occurrence_diagnostics"].filter(
        F.col("diagnostic") == settings.fault_diagnostic
    )
    diagnoses = fault_diagnostics.selectExpr(
        "occurrence_id", "deleted_at AS diagnosis_deleted_at"
    ).distinct()
    overdue_cutoffs = Cuts(
        datetime.combine(cuts.first, time()) - settings.fault_age_days * DAY, cuts.count
    )
    ended_at = F.least(
        "closed_at", "deleted_at", "asset_deleted_at", "diagnosis_deleted_at"
    )
    return (
        tables["occurrences"]
        .filter("created_at IS NOT NULL")
        .join(
            assets.selectExpr("asset_id", "deleted_at AS asset_deleted_at"), "asset_id"
        )
        .join(diagnoses, "occurrence_id")
        .transform(
            cuts.repeat, overdue_cutoffs.reaching("created_at"), cuts.reaching(ended_at)
        )
        .groupBy("asset_id", "cut")
        .agg(
            format_to_second(to_local_time(F.min("created_at"), settings)).alias(
                "aged_fault_since"
            )
        )
        .groupBy("asset_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("cut", "aged_fault_since"))
            ).alias("aged_faults")
        )
    )
