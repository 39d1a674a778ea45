"""Narrow views of the report, each returning a subset of its columns and reading only the sources it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.classification import classify_sensor_version
from fleetpulse.operators import hierarchy
from fleetpulse.operators.reports import (
    READING_COLUMNS,
    parse_typed_reports,
    with_rounding,
    with_summary,
)
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.snapshot import Tables, read_table, read_tables


def live_positions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each live position with its asset, facility, company, QR code and link."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "lookups")
    fleet = hierarchy.get_live_fleet(tables, settings)
    return hierarchy.with_location_details(fleet, tables["lookups"], settings).select(
        "position_id",
        "point",
        "uuid",
        "qr_code",
        "acquisition_count",
        "asset_id",
        "asset",
        "asset_type",
        "sector",
        "facility_id",
        "facility",
        "company_id",
        "company",
        "representative",
        "link",
    )


def sensor_connectivity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each live position's connection status, lifetime and battery voltage."""
    return (
        hierarchy.get_live_fleet(
            read_tables(spark, source, *HIERARCHY_TABLES), settings
        )
        .transform(hierarchy.with_connectivity, settings)
        .select(
            "position_id",
            "activated_at",
            "last_signal_at",
            "connected",
            "lifetime_days",
            "voltage",
        )
        .transform(with_rounding)
    )


def sensor_models(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each live position's sensor type and, for vibration sensors, the hardware generation."""
    tables = read_tables(
        spark, source, *HIERARCHY_TABLES, "lookups", "endpoint_summaries"
    )
    return build_fleet_with_versions(tables, settings).select(
        "position_id", "sensor_type", "version"
    )


def sensor_deployment(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return who activated each live sensor, classified as customer, manufacturer or representative."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "app_users", "lookups")
    return (
        hierarchy.get_live_fleet(tables, settings)
        .transform(
            hierarchy.with_installer,
            hierarchy.get_users_with_representative(tables),
            settings,
        )
        .select(
            "position_id",
            "activated_by",
            "user_profile",
            "user_representative",
            "deployed_by",
        )
    )


def summary_readings(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated sensor reports of all types as typed, cleaned and rounded readings."""
    # Deduplicate after parsing, when the rows no longer include the raw text.
    return (
        parse_typed_reports(read_table(spark, source, "endpoint_summaries"), settings)
        .select("summary_id", "sensor", "report_type", *READING_COLUMNS)
        .distinct()
    )


def company_portfolios(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each company's free-text note into its account portfolio and a cleaned note."""
    companies = read_table(spark, source, "companies")
    return hierarchy.with_portfolio_columns(companies, settings).select(
        "company_id", "portfolio", "company_note"
    )


def build_fleet_with_versions(tables: Tables, settings: Settings) -> DataFrame:
    """Return the live fleet with ``sensor_type`` and ``version``, reading only two fields of the reports."""
    version = classify_sensor_version(
        F.col("sensor_type"), F.col("hardware"), F.col("firmware"), settings
    )
    return (
        hierarchy.get_fleet_with_sensor_type(tables, settings)
        .transform(with_summary, tables["endpoint_summaries"], "hardware", "firmware")
        .withColumn("version", version)
    )
