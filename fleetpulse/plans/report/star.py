"""The report as a star schema for BI tools: a narrow fact table and dimensions with stable surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.problems import Rule
from fleetpulse.operators.sequences import ORDINAL_COLUMN, Sequences
from fleetpulse.plans.report.health import build_report, read_report_sources
from fleetpulse.plans.report.layout import REPORT_COLUMNS, get_schema_for_columns
from fleetpulse.plans.report.summary_store import with_stored_summaries
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.scratch import materialize, resolve_output_folder
from fleetpulse.sources.stored import KeyedTable

# The report columns that make up each dimension's attributes.
DIMENSIONS = {
    "place": (
        "asset_id",
        "asset",
        "asset_type",
        "sector",
        "facility_id",
        "facility",
        "company_id",
        "company",
        "company_note",
        "portfolio",
        "representative",
    ),
    "model": ("sensor_type", "version", "hardware", "firmware", "batch", "retrofit"),
    "installer": ("activated_by", "user_representative", "user_profile", "deployed_by"),
}
FACT_COLUMNS = tuple(
    name
    for name in REPORT_COLUMNS
    if all(name not in attributes for attributes in DIMENSIONS.values())
)


def load_star_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] = (),
    late_rules: Sequence[Rule] = (),
    incremental: bool = False,
) -> DataFrame:
    """Load the health report into the star schema under ``output`` and read it back.

    New places, models and installers are inserted into their dimensions, and the fact table is
    overwritten. The result has the report columns, each position's three surrogate keys, and the 1-based
    number of the load that inserted each member. Rules work as in ``fleet_health_report``.
    An ``incremental`` run persists the summaries under ``output`` and parses only unprocessed reports.
    """
    tables = read_report_sources(
        spark, source, with_rules=bool(early_rules or late_rules)
    )
    output = resolve_output_folder(spark, output)
    if incremental:
        tables = with_stored_summaries(
            tables, output, settings, [*early_rules, *late_rules]
        )
    star_schema = StarSchema(spark, output)
    star_schema.load(build_report(tables, settings, early_rules, late_rules))
    return star_schema.read()


class Dimension(KeyedTable):
    """A dimension table with one member per distinct attribute combination ever loaded. Matching is null-safe.

    Surrogate keys are sequential from 1, so they are small enough for tools that store numbers as doubles.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.attributes = DIMENSIONS[name]
        self.key_column = f"{name}_key"
        self.load_column = f"{name}_load"
        schema = f"{self.key_column} bigint, {self.load_column} int, {get_schema_for_columns(*self.attributes)}"
        super().__init__(spark, f"{folder}/{name}", schema, [self.key_column])

    def extend(self, df: DataFrame, load_number: int) -> None:
        """Insert the attribute combinations in ``df`` that are not in the dimension yet."""
        existing = self.read()
        member = F.struct(*self.attributes).alias("member")
        new_members = (
            df.select(member)
            .distinct()
            .join(existing.select(member), "member", "left_anti")
        )
        numbered = Sequences.by_order(new_members, [], ["member"]).rows
        if self.current() and numbered.isEmpty():
            return
        max_key = existing.agg(F.coalesce(F.max(self.key_column), F.lit(0))).scalar()
        # Rewrite the table as one full version, so the manifest lists files the BI tool can read directly.
        self.replace(
            existing.union(
                numbered.select(
                    max_key + 1 + F.col(ORDINAL_COLUMN), F.lit(load_number), "member.*"
                )
            )
        )

    def keyed(self, df: DataFrame) -> DataFrame:
        """Replace this dimension's attribute columns in ``df`` with the surrogate key."""
        member = F.struct(*self.attributes).alias("member")
        key_lookup = self.read().select(member, self.key_column)
        return (
            df.select("*", member)
            .drop(*self.attributes)
            .join(key_lookup, "member")
            .drop("member")
        )


class StarSchema:
    """The tables ``facts``, ``place``, ``model`` and ``installer`` under ``<output>/star_model``."""

    def __init__(self, spark: SparkSession, output: str):
        folder = f"{output}/star_model"
        self.dimensions = [Dimension(spark, folder, name) for name in DIMENSIONS]
        schema = "".join(
            f"{dim.key_column} bigint, " for dim in self.dimensions
        ) + get_schema_for_columns(*FACT_COLUMNS)
        self.facts = KeyedTable(spark, f"{folder}/facts", schema, ["position_id"])

    def load(self, report: DataFrame) -> None:
        """Insert the report's new dimension members, then overwrite the fact table.

        Members are never deleted, so referential integrity holds even if a load is interrupted. A load is
        complete once its facts are committed; a retry reuses the load number and the members already inserted.
        """
        load_number = 1 + max(
            (int(version.step) for version in self.facts.current()), default=0
        )
        facts = report = materialize(report)
        for dimension in self.dimensions:
            dimension.extend(report, load_number)
            facts = dimension.keyed(facts)
        self.facts.replace(facts, step=str(load_number))

    def read(self) -> DataFrame:
        """Join the facts to their dimensions; return the report columns, surrogate keys and load numbers."""
        # Resolve the fact version first, so a concurrent load cannot leave facts without dimension members.
        df = self.facts.read()
        for dimension in self.dimensions:
            df = df.join(dimension.read(), dimension.key_column)
        key_columns, load_columns = zip(
            *((dim.key_column, dim.load_column) for dim in self.dimensions)
        )
        return df.select(*REPORT_COLUMNS, *key_columns, *load_columns)
