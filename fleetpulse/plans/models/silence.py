"""Predict which sensors are about to stop reporting."""

from datetime import datetime, time

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import days_between, from_millis, timestamp_literal
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.outages import build_outage_attributed_fleet
from fleetpulse.operators.reports import IS_DAILY, with_fields
from fleetpulse.plans.models.features import with_features
from fleetpulse.settings import DAY, DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.scratch import materialize_with_metrics
from fleetpulse.sources.snapshot import read_tables

HORIZON_DAYS = 7

_NUMERIC_FEATURES = (
    "signal",
    "signal_slope",
    "drain",
    "warmth",
    "days_reported",
    "days_quiet",
    "log_battery_days",
)
_BATCH_HASH_BUCKETS = 4096

# Precision of the Gaussian prior on each coefficient. Prevents overfitting to small sensor batches.
_PRIOR_PRECISION = 5.0


def silence_risk_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each position's risk of going silent in the past week, using only earlier reports.

    Includes positions that reported in the week before the cutoff and are not explained by an
    outage. The model is a logistic regression. 20% of boards are ``held_out`` for evaluation.
    """
    tables = read_tables(
        spark, source, *HIERARCHY_TABLES, "gateways", "endpoint_summaries"
    )
    cutoff = datetime.combine(settings.as_of.date(), time()) - HORIZON_DAYS * DAY
    positions, training_counts = materialize_with_metrics(
        build_outage_attributed_fleet(tables, settings)
        .filter("NOT explained")
        .selectExpr(
            "position_id",
            "sensor",
            "silent AS fell_silent",
            "board_id % 5 = 0 AS held_out",
        )
        .transform(
            join_summary,
            build_sensor_features(tables["endpoint_summaries"], cutoff),
            "sensor",
            "inner",
        ),
        examples=F.expr("count_if(NOT held_out)"),
        silent=F.expr("count_if(NOT held_out AND fell_silent)"),
    )
    risk = F.lit((training_counts["silent"] + 1) / (training_counts["examples"] + 2))
    if 0 < training_counts["silent"] < training_counts["examples"]:
        positions = positions.withColumn("label", F.col("fell_silent").cast("double"))
        positions = with_features(
            positions, "NOT held_out", _NUMERIC_FEATURES, ["batch"], _BATCH_HASH_BUCKETS
        )
        reg_param = _PRIOR_PRECISION / training_counts["examples"]
        classifier = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
        )
        positions = classifier.fit(positions.filter("NOT held_out")).transform(
            positions
        )
        risk = vector_to_array(F.col("probability"))[1]
    return positions.select(
        "position_id", "fell_silent", "held_out", risk.alias("risk")
    )


def build_sensor_features(reports: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features from daily reports before ``cutoff`` for sensors that sent one in the preceding week."""
    fields = (
        "sensor",
        "report_type",
        "batch",
        "dbm",
        "consumption",
        "temperature",
        "forecast_ms",
    )
    is_recent = F.col("reported_at") >= timestamp_literal(cutoff - HORIZON_DAYS * DAY)
    forecast = F.when(
        is_recent & (F.col("forecast_ms") > 0), from_millis(F.col("forecast_ms"))
    )
    battery_days = days_between(timestamp_literal(cutoff), F.min(forecast))
    day_bit = F.when(is_recent, F.expr("shiftleft(1, int(ceil(age)))"))
    summary_id_with_batch = F.when(F.col("batch").isNotNull(), F.col("summary_id"))
    return (
        with_fields(
            reports.filter(F.col("reported_at") < timestamp_literal(cutoff)), *fields
        )
        .filter(IS_DAILY)
        .withColumn(
            "age", days_between(F.col("reported_at"), timestamp_literal(cutoff))
        )
        .groupBy("sensor")
        .agg(
            F.avg(F.when(is_recent, F.col("dbm"))).alias("signal"),
            F.regr_slope("dbm", -F.col("age")).alias("signal_slope"),
            F.avg(F.when(is_recent, F.col("consumption"))).alias("drain"),
            F.avg(F.when(is_recent, F.col("temperature"))).alias("warmth"),
            F.bit_count(F.bit_or(day_bit)).cast("double").alias("days_reported"),
            F.min("age").alias("days_quiet"),
            F.log1p(F.when(battery_days < 0, 0.0).otherwise(battery_days)).alias(
                "log_battery_days"
            ),
            F.max_by("batch", summary_id_with_batch).alias("batch"),
        )
        .filter("days_reported > 0")
    )
