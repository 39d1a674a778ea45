"""Audits of the serial numbers that link boards to their reports and QR code stickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.text import normalize_serial, qr_code
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.reports import with_fields
from fleetpulse.sources.snapshot import read_tables


def qr_code_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find QR codes shared by multiple boards, which could lead staff to service the wrong one.

    ``serials = 1`` means the same serial was registered more than once. ``same_facility`` flags the
    high-risk case where at least two of the boards are at the same facility.
    """
    tables = read_tables(spark, source, "boards", "assets")
    return (
        tables["boards"]
        .filter("activator_id IS NOT NULL")
        .join(tables["assets"], "asset_id", "left")
        .groupBy(qr_code(F.col("activator_id")).alias("qr_code"))
        .agg(
            F.count("*").alias("boards"),
            F.count_distinct("activator_id").alias("serials"),
            F.min("board_id").alias("first_board_id"),
            (F.count("facility_id") > F.count_distinct("facility_id")).alias(
                "same_facility"
            ),
        )
        .filter("boards > 1")
    )


def unregistered_sensors(spark: SparkSession, source: str) -> DataFrame:
    """Find sensors that send reports but match no board, with the gateway that relayed their latest report.

    ``likely_board_id`` is a board whose serial matches when case and surrounding spaces are ignored.
    """
    tables = read_tables(spark, source, "endpoint_summaries", "boards")
    boards = (
        tables["boards"]
        .filter("activator_id IS NOT NULL")
        .withColumnRenamed("activator_id", "sensor")
    )
    reports = with_fields(tables["endpoint_summaries"], "sensor", "gateway_id").filter(
        "sensor IS NOT NULL"
    )
    normalized_serial = normalize_serial(F.col("sensor")).alias("serial")
    unmatched_sensors = (
        join_summary(reports, boards.select("sensor").distinct(), "sensor", "left_anti")
        .groupBy("sensor")
        .agg(
            F.count_distinct("summary_id").alias("reports"),
            F.max("reported_at").alias("last_reported_at"),
            F.max_by("gateway_id", "summary_id").alias("gateway_id"),
        )
    )
    candidate_boards = boards.groupBy(normalized_serial).agg(
        F.min("board_id").alias("likely_board_id")
    )
    return (
        unmatched_sensors.select("*", normalized_serial)
        .join(candidate_boards, "serial", "left")
        .drop("serial")
    )
