"""Fleet connectivity metrics and monitoring coverage gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.classification import first_matching_label
from fleetpulse.functions.times import epoch_minute_to_local_time
from fleetpulse.operators import hierarchy
from fleetpulse.operators.joins import with_name
from fleetpulse.operators.outages import build_outage_attributed_fleet
from fleetpulse.operators.tickets import exclude_soft_deleted
from fleetpulse.plans.report.views import build_fleet_with_versions
from fleetpulse.settings import DAY, DEFAULTS, EPOCH, MINUTE, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.snapshot import read_tables

# Buckets for the time since the last signal, each mapped to its exclusive upper bound.
SILENCE_BUCKETS = {"under_1d": DAY, "under_7d": 7 * DAY, "under_30d": 30 * DAY}


def fleet_health_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up connected, outage-affected and other silent positions at facility, company and fleet level."""
    level = (
        F.when(F.grouping_id() == 0, "facility")
        .when(F.grouping_id() == 1, "company")
        .otherwise("fleet")
    )
    counts = {
        "positions": F.count("*"),
        "connected": F.count_if(~F.col("silent")),
        "gateway_offline": F.count_if("explained"),
        "unexplained": F.count_if(F.col("silent") & ~F.col("explained")),
    }
    return (
        build_outage_attributed_fleet(
            read_tables(spark, source, *HIERARCHY_TABLES, "gateways"), settings
        )
        .rollup("company_id", "facility_id")
        .agg(
            level.alias("level"), *(count.alias(name) for name, count in counts.items())
        )
        .select("level", "company_id", "facility_id", *counts)
        .withColumn("connected_share", F.col("connected") / F.col("positions"))
    )


def portfolio_scorecard(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fleet size and silent share per account portfolio and representative, plus the portfolio-wide share."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "lookups")
    tables["companies"] = hierarchy.with_portfolio_columns(
        tables["companies"], settings
    )
    portfolio_window = Window.partitionBy("portfolio")
    return (
        hierarchy.count_positions_by_company(
            tables, settings, positions=F.lit(True), silent=F.col("silent")
        )
        .groupBy("portfolio", "representative_id")
        .agg(
            F.count("*").alias("companies"),
            F.sum("facilities").alias("facilities"),
            F.sum("positions").alias("positions"),
            F.sum("silent").alias("silent"),
        )
        .transform(with_name, tables["lookups"], "representative", "representative")
        .select(
            "portfolio",
            "representative_id",
            "representative",
            "companies",
            "facilities",
            "positions",
            "silent",
            (F.col("silent") / F.col("positions")).alias("silent_share"),
            (
                F.sum("silent").over(portfolio_window)
                / F.sum("positions").over(portfolio_window)
            ).alias("portfolio_silent_share"),
        )
    )


def sensor_model_cube(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of fleet counts over sensor type, version and deploying party.

    ``summed`` is the grouping ID, with one bit per rolled-up dimension (4, 2 and 1), to tell subtotals from nulls.
    """
    tables = read_tables(
        spark, source, *HIERARCHY_TABLES, "app_users", "lookups", "endpoint_summaries"
    )
    dimensions = ("sensor_type", "version", "deployed_by")
    return (
        build_fleet_with_versions(tables, settings)
        .transform(hierarchy.with_installer, tables["app_users"], settings)
        # Pre-aggregate by company, since the cube expands each input row into eight.
        .groupBy(*dimensions, "company_id")
        .agg(F.count("*").alias("positions"), F.count_if("silent").alias("silent"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("summed"),
            F.sum("positions").alias("positions"),
            F.sum("silent").alias("silent"),
            F.count_distinct("company_id").alias("companies"),
        )
        .select("summed", *dimensions, "positions", "silent", "companies")
    )


def silence_age_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket each company's positions by last signal age to separate recent from long-term disconnections."""
    signal_minute = F.col("signal_minute")
    age_bucket = first_matching_label(
        [
            (signal_minute.isNull(), "never"),
            (~F.col("silent"), "connected"),
            *(
                (signal_minute > (settings.as_of - max_age - EPOCH) // MINUTE, name)
                for name, max_age in SILENCE_BUCKETS.items()
            ),
        ],
        otherwise="older",
    )
    bucket_conditions = {
        name: age_bucket == name
        for name in ("connected", *SILENCE_BUCKETS, "older", "never")
    }
    counts = hierarchy.count_positions_by_company(
        read_tables(spark, source, *HIERARCHY_TABLES), settings, **bucket_conditions
    )
    return counts.select("company_id", "company", *bucket_conditions)


def worst_facilities(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS, visits: int = 5
) -> DataFrame:
    """Return each representative's top ``visits`` facilities by silent sensors not attributed to an outage."""
    # Spark pushes the row_number limit into each map task, so a large group is never shuffled in full.
    rank_window = Window.partitionBy("representative_id").orderBy(
        F.desc("unexplained"), "facility_id"
    )
    return (
        build_outage_attributed_fleet(
            read_tables(spark, source, *HIERARCHY_TABLES, "gateways"), settings
        )
        .groupBy("representative_id", "facility_id", "facility", "company_id")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.col("silent") & ~F.col("explained")).alias("unexplained"),
        )
        .filter("unexplained > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= visits)
        .select(
            "representative_id",
            "place",
            "facility_id",
            "facility",
            "company_id",
            "positions",
            "unexplained",
        )
    )


def blind_assets(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find assets with no working sensor, because all their sensors are silent or none was installed."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "occurrences")
    sensor_stats = (
        hierarchy.get_activated_positions(tables, settings)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("positions"),
            F.bool_and("silent").alias("all_silent"),
            F.max("signal_minute").alias("signal_minute"),
        )
    )
    open_fault_counts = (
        exclude_soft_deleted(tables["occurrences"])
        .filter("closed_at IS NULL")
        .groupBy("asset_id")
        .agg(F.count("*").alias("open_faults"))
    )
    return (
        exclude_soft_deleted(tables["assets"])
        .join(sensor_stats, "asset_id", "left")
        .filter("all_silent IS NOT FALSE")
        .join(open_fault_counts, "asset_id", "left")
        .transform(hierarchy.in_reported_company, tables)
        .select(
            "asset_id",
            "facility_id",
            F.when(F.col("all_silent"), "all_silent")
            .otherwise("unmonitored")
            .alias("state"),
            F.zeroifnull("positions").alias("positions"),
            epoch_minute_to_local_time(F.col("signal_minute"), settings).alias(
                "last_signal_at"
            ),
            F.zeroifnull("open_faults").alias("open_faults"),
        )
    )
