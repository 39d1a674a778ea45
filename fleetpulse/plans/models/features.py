"""Feature scaling and encoding for sensor readings."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import clamp
from fleetpulse.operators.reports import latest_daily
from fleetpulse.sources.scratch import materialize_with_metrics

# The width of a normal distribution from its 1st to its 99th percentile, in standard deviations.
_NORMAL_P01_P99_RANGE = 4.65


def with_features(
    df: DataFrame,
    training_filter: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Add a ``features`` vector of scaled ``numeric_cols`` and one-hot encoded ``categorical_cols``.

    Categories are hashed into ``num_buckets`` buckets so that model size does not grow with the fleet.
    """
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="categories",
        numFeatures=num_buckets,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "categories"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(robust_scale(df, training_filter, numeric_cols))
    )


def robust_scale(
    df: DataFrame, training_filter: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Center and scale ``feature_cols`` using statistics from the rows matching ``training_filter``.

    Sensors occasionally send extreme values, so each feature is first clipped to its 1st and 99th
    percentiles. Missing values are imputed with the median, and a feature with no spread becomes 0.
    """
    quantile_exprs = (
        F.percentile_approx(name, [0.01, 0.5, 0.99]).alias(name)
        for name in feature_cols
    )
    scaled_cols = {}
    for name, quantiles in (
        df.filter(training_filter).agg(*quantile_exprs).first().asDict().items()
    ):
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        score = F.try_divide(
            clamp(F.col(name), low, high) - median,
            F.lit((high - low) / _NORMAL_P01_P99_RANGE),
        )
        scaled_cols[name] = F.coalesce(F.nanvl(score, F.lit(0.0)), F.lit(0.0))
    return df.withColumns(scaled_cols)


def standardize_summaries(
    reports: DataFrame, reading_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the sensors whose latest daily report has all ``reading_cols``, and their count.

    Adds ``scores``, an array of the readings as z-scores (mean 0, population variance 1). A constant
    reading has a z-score of 0.
    """
    sensors, metrics = materialize_with_metrics(
        latest_daily(reports, *reading_cols).dropna(subset=list(reading_cols)),
        sensors=F.count("*"),
        **{name: F.max(F.abs(name)) for name in reading_cols},
    )
    # Divide by the maximum absolute value first so that squaring an extreme value does not overflow.
    scaled_values = [F.col(name) / (metrics[name] or 1.0) for name in reading_cols]
    moments = sensors.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in scaled_values)
    ).first()
    z_scores = (
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(scaled_values, moments)
    )
    return sensors.withColumn("scores", F.array(*z_scores)), metrics["sensors"]
