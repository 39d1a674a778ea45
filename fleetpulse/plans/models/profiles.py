"""Clustering and outlier detection on each sensor's latest readings."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.plans.models.features import standardize_summaries
from fleetpulse.sources.snapshot import read_table

PROFILE_READINGS = ("temperature", "consumption", "dbm")
OUTLIER_READINGS = ("temperature", "consumption", "initial_voltage", "dbm")

# 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def sensor_profile_clusters(
    spark: SparkSession, source: str, profiles: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster sensors into operating profiles using k-means on temperature, battery consumption and RSSI."""
    sensors, _ = standardize_summaries(
        read_table(spark, source, "endpoint_summaries"), PROFILE_READINGS
    )
    sample_points = sorted(
        row.scores for row in sensors.select("scores").distinct().take(profiles + 1)
    )
    if len(sample_points) > profiles:
        points = sensors.withColumn("features", array_to_vector(F.col("scores")))
        kmeans = KMeans(
            k=profiles, predictionCol="cluster", seed=seed, maxIter=40, tol=0.01
        )
        sensors = kmeans.fit(points).transform(points)
    else:
        # With no more distinct points than clusters, assign each point to its own cluster.
        cluster_id = (
            F.array_position(
                F.lit(sample_points).cast("array<array<double>>"), F.col("scores")
            )
            - 1
        )
        sensors = sensors.withColumn("cluster", cluster_id.cast("int"))
    return sensors.selectExpr(
        "sensor", "temperature", "consumption", "dbm AS rssi", "cluster"
    )


def reading_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Score each sensor's readings by their squared Mahalanobis distance from the mean.

    This detects multivariate outliers, where no single reading is extreme. Scores are null if the
    fleet is too small or too uniform for the covariance matrix to be invertible.
    """
    sensors, sensor_count = standardize_summaries(
        read_table(spark, source, "endpoint_summaries"), OUTLIER_READINGS
    )
    z_scores = [F.col("scores")[i] for i in range(len(OUTLIER_READINGS))]
    squared_distance = F.lit(None).cast("double")
    if sensor_count > len(z_scores):
        covariance_rows = (
            F.array(*(F.covar_samp(x, y) for y in z_scores)) for x in z_scores
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.array(sensors.agg(*covariance_rows).first())
        )
        if eigenvalues.min() > _SINGULARITY_TOLERANCE:
            whitening_matrix = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
            whitened = (
                sum(weight * score for weight, score in zip(row, z_scores))
                for row in whitening_matrix
            )
            squared_distance = sum(component**2 for component in whitened)
    return sensors.select(
        "sensor", "summary_id", squared_distance.alias("score")
    ).withColumn("is_outlier", F.col("score") > OUTLIER_THRESHOLD)
