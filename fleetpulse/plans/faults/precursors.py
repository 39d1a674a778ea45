"""Sensor readings that precede fault tickets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.hierarchy import get_sensor_asset_pairs
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.reports import select_valid_daily_reports
from fleetpulse.operators.sequences import RunningAggregate, Sequences
from fleetpulse.operators.tickets import get_valid_tickets
from fleetpulse.settings import HOUR
from fleetpulse.sources.scratch import materialize
from fleetpulse.sources.snapshot import read_tables


def reading_before_fault(
    spark: SparkSession, source: str, lookback: timedelta = 72 * HOUR
) -> DataFrame:
    """Return each ticket with the last temperature that its asset's sensors reported before it was opened.

    The reading is null if there was none within ``lookback``. This is an as-of join: tickets and
    readings are unioned into a timeline, and each ticket gets the latest reading at or before its timestamp.
    """
    tables = read_tables(spark, source, "occurrences", "boards", "endpoint_summaries")
    tickets = get_valid_tickets(tables).selectExpr(
        "occurrence_id", "asset_id", "created_at AS moment"
    )
    readings = select_valid_daily_reports(tables["endpoint_summaries"], "temperature")
    readings = materialize(readings.withColumnRenamed("reported_at", "moment"))
    timelines = _build_event_timelines(
        tickets, readings, get_sensor_asset_pairs(tables), lookback
    )
    reading = F.struct("moment", "summary_id", "sensor", "temperature")
    # Readings have a null occurrence_id, so they sort before tickets with the same timestamp.
    matches = (
        Sequences.by_order(
            timelines,
            ["venue"],
            ["moment", "occurrence_id", "summary_id"],
            gapless=False,
        )
        .running(
            latest=RunningAggregate(
                F.max, F.when(F.col("occurrence_id").isNull(), reading)
            )
        )
        .rows.filter("occurrence_id IS NOT NULL")
        .filter(F.col("moment") - F.col("latest.moment") <= lookback)
        .groupBy("occurrence_id")
        .agg(F.max("latest").alias("latest"))
    )
    return tickets.join(matches, "occurrence_id", "left").selectExpr(
        "occurrence_id",
        "asset_id",
        "latest.summary_id",
        "latest.sensor",
        "latest.moment AS reported_at",
        "latest.temperature",
    )


def _build_event_timelines(
    tickets: DataFrame,
    readings: DataFrame,
    sensor_asset_pairs: DataFrame,
    lookback: timedelta,
) -> DataFrame:
    """Union tickets and readings under a shared partition key, ``venue``, which is a sensor or an asset.

    Sensors and assets are many-to-many, so always replicating the same side can cause a row explosion
    when both keys are hot. Each sensor-asset pair replicates whichever side has fewer rows instead.
    Readings outside the overall lookback range of a partition's tickets are filtered out.
    """
    time_range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    ticket_stats = tickets.groupBy("asset_id").agg(
        F.count("*").alias("tickets"),
        F.min("moment").alias("first"),
        F.max("moment").alias("last"),
    )
    reading_counts = readings.groupBy("sensor").agg(F.count("*").alias("readings"))
    partition_key = F.expr(
        "if(tickets <= readings, concat(sensor, ' (sensor)'), concat(asset_id, ' (asset)'))"
    )
    partition_mapping = materialize(
        join_summary(sensor_asset_pairs.distinct(), ticket_stats, "asset_id", "inner")
        .transform(join_summary, reading_counts, "sensor", "inner")
        .withColumn("venue", partition_key)
    )
    reading_events = (
        readings.join(
            partition_mapping.groupBy("sensor", "venue").agg(*time_range_aggs), "sensor"
        )
        .filter(F.col("moment").between(F.col("first") - lookback, F.col("last")))
        .drop("first", "last")
        .distinct()
    )
    ticket_events = tickets.join(
        partition_mapping.select("asset_id", "venue").distinct(), "asset_id"
    )
    return ticket_events.unionByName(reading_events, allowMissingColumns=True)
