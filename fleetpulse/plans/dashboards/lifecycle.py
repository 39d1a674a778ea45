"""Sensor lifecycle metrics: production batches, installation, survival and batteries.

Window functions here run over one row per month or day, so the date range bounds their partition size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import read_number
from fleetpulse.functions.times import from_millis, to_local_month, to_millis
from fleetpulse.operators.hierarchy import get_live_fleet, with_installer
from fleetpulse.operators.percentiles import percentile, rank_distinct_values
from fleetpulse.operators.reports import with_summary
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.snapshot import read_tables


def battery_replacement_plan(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the battery replacements due per facility and month, based on the sensors' own forecasts.

    Each board has one battery regardless of its position count. Overdue batteries count toward the current month.
    """
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "endpoint_summaries")
    as_of_ms = to_millis(settings.as_of)
    forecast_ms = F.col("forecast_ms")
    due_month = to_local_month(
        from_millis(F.greatest(forecast_ms, F.lit(as_of_ms))), settings
    )
    cumulative_window = Window.partitionBy("facility_id").orderBy("due_month")
    return (
        get_live_fleet(tables, settings)
        .select("board_id", "sensor", "facility_id")
        .distinct()
        .transform(with_summary, tables["endpoint_summaries"], "forecast_ms")
        .filter(forecast_ms > 0)
        .groupBy("facility_id", due_month.alias("due_month"))
        .agg(
            F.count("*").alias("boards"),
            F.count_if(forecast_ms < as_of_ms).alias("overdue"),
        )
        .withColumn("boards_to_date", F.sum("boards").over(cumulative_window))
    )


def batch_quality(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the silent share and median battery consumption of each production batch.

    ``lift`` is the batch's silent share divided by the overall share; well above 1 indicates a bad batch.
    """
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "endpoint_summaries")
    fleet = with_summary(
        get_live_fleet(tables, settings),
        tables["endpoint_summaries"],
        "batch",
        "consumption",
    )
    ranked_consumption = rank_distinct_values(
        fleet.filter("batch IS NOT NULL"),
        ["batch"],
        "consumption",
        F.count("*").alias("positions"),
        F.count_if("silent").alias("silent"),
    )
    silent_share = F.col("silent") / F.col("positions")
    overall_share = ranked_consumption.agg(
        F.sum("silent") / F.sum("positions")
    ).scalar()
    return (
        ranked_consumption.groupBy("batch")
        .agg(
            F.sum("positions").alias("positions"),
            F.sum("silent").alias("silent"),
            percentile("consumption", 0.5).alias("median_consumption"),
        )
        .select(
            "batch",
            "positions",
            "silent",
            silent_share.alias("silent_share"),
            F.try_divide(silent_share, overall_share).alias("lift"),
            "median_consumption",
        )
    )


def installer_scorecard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    early_days: int = 30,
) -> DataFrame:
    """Compute each installer's share of sensors that never reported or went silent within ``early_days``."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "app_users")
    counts = {
        "positions": F.count("*"),
        "facilities": F.count_distinct("facility_id"),
        "never_reported": F.count_if(F.col("signal_minute").isNull()),
        "early_failures": F.count_if(
            F.col("silent") & (F.col("lifetime_days") < early_days)
        ),
    }
    return (
        get_live_fleet(tables, settings)
        .groupBy(F.col("updated_by").alias("user_id"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(tables["app_users"], "user_id")
        .select("user_id", F.col("profile").alias("user_profile"), *counts)
        .withColumn(
            "failure_share", F.expr("(never_reported + early_failures) / positions")
        )
    )


def activation_cohorts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the installed base and connected share by deploying party and activation month."""
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "app_users")
    cumulative_window = Window.partitionBy("deployed_by").orderBy("cohort")
    return (
        get_live_fleet(tables, settings)
        .filter("updated_at IS NOT NULL")
        .transform(with_installer, tables["app_users"], settings)
        .groupBy(
            "deployed_by", to_local_month(F.col("updated_at"), settings).alias("cohort")
        )
        .agg(
            F.count("*").alias("positions"),
            F.count_if(~F.col("silent")).alias("connected"),
        )
        .withColumn("connected_share", F.col("connected") / F.col("positions"))
        .withColumn("installed_base", F.sum("positions").over(cumulative_window))
    )


def sensor_survival(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve for each hardware version.

    Silent sensors count as failures at ``lifetime_days``. Sensors that still report are right-censored.
    """
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "endpoint_summaries")
    hardware_window = Window.partitionBy("hardware")
    return (
        get_live_fleet(tables, settings)
        .filter("lifetime_days IS NOT NULL")
        .transform(with_summary, tables["endpoint_summaries"], "hardware")
        .groupBy("hardware", "lifetime_days")
        .agg(F.count("*").alias("positions"), F.count_if("silent").alias("failures"))
        .withColumn(
            "at_risk",
            F.sum("positions").over(hardware_window.orderBy(F.desc("lifetime_days"))),
        )
        .filter("failures > 0")
        .select(
            "hardware",
            "lifetime_days",
            "at_risk",
            "failures",
            F.expr("1 - failures / at_risk").alias("survival"),
        )
        .withColumn(
            "survival",
            F.product("survival").over(hardware_window.orderBy("lifetime_days")),
        )
    )


def acquisition_yield(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    poor_below: float = 0.75,
) -> DataFrame:
    """Compute the ratio of received to expected measurements for each facility.

    One measurement is expected per acquisition interval (taken from the summary) between a position's
    activation and its last signal. Positions active for less than a day are excluded. Received counts
    are capped at the expected count so that one position's surplus cannot offset another's losses.
    A low yield indicates radio packet loss even when every sensor counts as connected.
    """
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "endpoint_summaries")
    interval = read_number(F.col("acquisition_interval"))
    capped_count = F.least("acquisition_count", "owed")
    return (
        get_live_fleet(tables, settings)
        .filter("lifetime_days >= 1 AND acquisition_count >= 0")
        .transform(with_summary, tables["endpoint_summaries"], "acquisition_interval")
        .filter(interval > 0)
        .withColumn(
            "owed", (F.col("signal_minute") - F.col("activated_minute")) / interval
        )
        .groupBy("company_id", "facility_id")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(capped_count < poor_below * F.col("owed")).alias(
                "poor_positions"
            ),
            F.sum("owed").alias("owed"),
            (F.sum(capped_count) / F.sum("owed")).alias("yield_share"),
        )
    )
