"""Predict remaining battery life for sensors that do not report their own forecast."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import read_number
from fleetpulse.functions.times import days_between, from_millis
from fleetpulse.operators.reports import latest_daily
from fleetpulse.plans.models.features import with_features
from fleetpulse.sources.scratch import materialize_with_metrics
from fleetpulse.sources.snapshot import read_table

# No battery lasts more than twenty years, so a longer forecast is a firmware error.
MAX_DAYS = 7300.0

_TRAINING_FILTER = "days_left IS NOT NULL AND NOT held_out"

# Proxies for sensor age, which reports do not include.
_CATEGORICAL_FEATURES = ("batch", "hardware")
_CATEGORY_HASH_BUCKETS = 512


def battery_life_model(spark: SparkSession, source: str) -> DataFrame:
    """Train on sensors that report a battery forecast and predict the remaining days for all sensors.

    Fits a linear regression to the square root of the remaining days, which stabilizes error variance
    across short and long lifetimes. 20% of sensors are ``held_out`` for evaluation. If there are no
    training examples, every prediction is 0.
    """
    numeric_features = {
        "log_drain": F.log("consumption"),
        "drain": F.col("consumption"),
        "charge": F.col("initial_voltage"),
        "warmth": F.col("temperature"),
        "log_interval": F.log(read_number(F.col("acquisition_interval"))),
    }
    fields = (
        "consumption",
        "initial_voltage",
        "temperature",
        "acquisition_interval",
        "forecast_ms",
    )
    days_left = days_between(F.col("reported_at"), from_millis(F.col("forecast_ms")))
    sensors, metrics = materialize_with_metrics(
        latest_daily(
            read_table(spark, source, "endpoint_summaries"),
            *fields,
            *_CATEGORICAL_FEATURES,
        ).select(
            "sensor",
            F.when((days_left > 0) & (days_left <= MAX_DAYS), days_left).alias(
                "days_left"
            ),
            (F.col("summary_id") % 5 == 0).alias("held_out"),
            *(feature.alias(name) for name, feature in numeric_features.items()),
            *_CATEGORICAL_FEATURES,
        ),
        examples=F.count_if(F.expr(_TRAINING_FILTER)),
    )
    predicted_days = F.lit(0.0)
    if metrics["examples"]:
        sensors = sensors.withColumn("label", F.sqrt("days_left"))
        sensors = with_features(
            sensors,
            _TRAINING_FILTER,
            list(numeric_features),
            _CATEGORICAL_FEATURES,
            _CATEGORY_HASH_BUCKETS,
        )
        # Light L2 regularization keeps the normal equations solvable when features are collinear.
        model = LinearRegression(solver="normal", regParam=0.05).fit(
            sensors.filter(_TRAINING_FILTER)
        )
        sensors = model.transform(sensors)
        predicted_days = F.least(
            F.greatest(F.col("prediction"), F.lit(0.0)) ** 2, F.lit(MAX_DAYS)
        )
    return sensors.select(
        "sensor", "days_left", "held_out", predicted_days.alias("predicted_days")
    )
