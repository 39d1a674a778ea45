"""Referential integrity audits."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.classification import first_matching_label
from fleetpulse.operators.gateways import parse_heartbeats
from fleetpulse.sources.schemas import HIERARCHY_TABLES, get_id_column
from fleetpulse.sources.snapshot import read_tables

# Maps each table's foreign key columns to the table or lookup kind they reference.
FOREIGN_KEYS = {
    "positions": {
        "board_id": "boards",
        "sys_sensor_type_id": "lookups.sys_sensor_type",
    },
    "boards": {
        "asset_id": "assets",
        "updated_by": "app_users",
        "sys_board_type_id": "lookups.sys_board_type",
    },
    "assets": {
        "facility_id": "facilities",
        "sys_asset_type_id": "lookups.sys_asset_type",
        "asset_type_id": "lookups.asset_type",
        "facility_sector_id": "lookups.facility_sector",
    },
    "facilities": {"tenant_id": "companies"},
    "companies": {"representative_id": "lookups.representative"},
    "app_users": {"representative_id": "lookups.representative"},
    "occurrences": {"asset_id": "assets"},
    "occurrence_diagnostics": {"occurrence_id": "occurrences"},
    "gateways": {"facility_id": "facilities"},
}

# Reasons for excluding a position from the live fleet. The first match takes precedence.
EXCLUSIONS = {
    "deleted": "position.deleted_at IS NOT NULL",
    "hidden": "position.visible IS NOT TRUE",
    "no_board": "board.board_id IS NULL",
    "no_activator": "board.activator_id IS NULL",
    "no_asset": "asset.asset_id IS NULL",
    "no_facility": "facility.facility_id IS NULL",
    "no_company": "company.company_id IS NULL",
    "metrics_skipped": "company.skip_metrics IS NOT FALSE",
}


def position_exclusion_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return each position excluded from the report, with the reason and its company if known."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES)
    reason = first_matching_label(
        (F.expr(condition), name) for name, condition in EXCLUSIONS.items()
    )
    return (
        tables["positions"]
        .alias("position")
        .join(
            tables["boards"].alias("board"),
            F.expr("board.board_id = position.board_id"),
            "left",
        )
        .join(
            tables["assets"].alias("asset"),
            F.expr("asset.asset_id = board.asset_id"),
            "left",
        )
        .join(
            tables["facilities"].alias("facility"),
            F.expr("facility.facility_id = asset.facility_id"),
            "left",
        )
        .join(
            tables["companies"].alias("company"),
            F.expr("company.company_id = facility.tenant_id"),
            "left",
        )
        .select("position_id", reason.alias("reason"), "company_id")
        .filter("reason IS NOT NULL")
    )


def broken_link_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned values for every foreign key used in the report's joins.

    Key values are aggregated before the join, so a hot key contributes only one row.
    """
    tables = read_tables(spark, source, *FOREIGN_KEYS, "lookups")
    tables["gateways"] = parse_heartbeats(tables["gateways"])

    def build_fk_struct(table: str, column: str, value: Column) -> Column:
        return F.struct(
            F.lit(f"{table}.{column}").alias("link"),
            F.lit(FOREIGN_KEYS[table][column]).alias("target"),
            value.alias("id"),
        )

    fk_references = [
        tables[table].select(
            F.inline(
                F.array(
                    *(
                        build_fk_struct(table, column, F.col(column))
                        for column in columns
                    )
                )
            ),
            F.lit(1).alias("uses"),
        )
        for table, columns in FOREIGN_KEYS.items()
    ]
    # Add a zero-count row per foreign key so that empty tables still appear in the output.
    placeholders = F.array(
        *(
            build_fk_struct(table, column, F.lit(None))
            for table in FOREIGN_KEYS
            for column in FOREIGN_KEYS[table]
        )
    )
    fk_references.append(spark.range(1).select(F.inline(placeholders), F.lit(0)))

    parent_tables = sorted(
        {target for columns in FOREIGN_KEYS.values() for target in columns.values()}
        & set(FOREIGN_KEYS)
    )
    parent_keys = [
        tables["lookups"].selectExpr(
            "concat('lookups.', kind) AS target", "lookup_id AS id"
        )
    ]
    parent_keys += [
        tables[table].select(F.lit(table), get_id_column(table))
        for table in parent_tables
    ]

    is_orphaned = F.col("id").isNotNull() & F.col("found").isNull()
    return (
        reduce(DataFrame.union, fk_references)
        .groupBy("link", "target", "id")
        .agg(F.sum("uses").alias("uses"))
        .join(
            reduce(DataFrame.union, parent_keys).withColumn("found", F.lit(True)),
            ["target", "id"],
            "left",
        )
        .groupBy("link")
        .agg(
            F.sum("uses").alias("row_count"),
            F.sum(F.when(F.col("id").isNull(), F.col("uses"))).alias("null_links"),
            F.sum(F.when(is_orphaned, F.col("uses")).otherwise(0)).alias(
                "broken_links"
            ),
            F.count_if(is_orphaned).alias("missing_ids"),
        )
    )
