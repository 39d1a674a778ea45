"""Data quality audits for the sensors' JSON reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.documents import (
    bind_once,
    infer_json_field_types,
    parse_json_fields,
    blank_json_values,
)
from fleetpulse.functions.times import MICROS_PER_HOUR, micros_between
from fleetpulse.operators.reports import IS_DAILY, TYPED_FIELDS, with_fields
from fleetpulse.operators.sequences import RunningAggregate, Sequences
from fleetpulse.sources.scratch import materialize, resolve_output_folder
from fleetpulse.sources.snapshot import read_table
from fleetpulse.sources.stored import VersionedFolder


def get_validation_folder(spark: SparkSession, output: str) -> VersionedFolder:
    """Return the folder of validation runs, each with ``outcome=accepted`` and ``outcome=quarantined`` partitions."""
    return VersionedFolder(spark, f"{output}/validated_reports")


def summary_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated reports to accepted and quarantined partitions, and return the validation errors.

    The checks catch problems that would otherwise silently drop a reading: malformed JSON, a missing
    sensor ID, type or timestamp, or a field that is present but cannot be parsed. Both partitions keep
    the raw text and are written in a single pass and a single commit.
    """
    validated = (
        read_table(spark, source, "endpoint_summaries")
        .distinct()
        .withColumn(
            "faults", get_validation_errors(F.col("report"), F.col("reported_at"))
        )
        .withColumn(
            "outcome",
            F.when(F.size("faults") == 0, "accepted").otherwise("quarantined"),
        )
    )
    with get_validation_folder(
        spark, resolve_output_folder(spark, output)
    ).new_version() as version:
        validated.write.partitionBy("outcome").parquet(version.path)
    stored = spark.read.schema(validated.schema).parquet(version.path)
    return stored.filter("outcome = 'quarantined'").select(
        "summary_id", F.inline("faults")
    )


def get_validation_errors(report: Column, reported_at: Column) -> Column:
    """Return an array of ``(fault, bad_value)`` structs, which is empty for a valid report."""
    parsers = dict(TYPED_FIELDS.values())

    def build_error(name: str, bad_value: Column | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("fault"),
            F.lit(bad_value).cast("string").alias("bad_value"),
        )

    def validate(parsed: Column) -> Column:
        checks = [
            F.when(parsed["id"].isNull(), build_error("no_id")),
            F.when(parsed["type"].isNull(), build_error("no_type")),
            F.when(reported_at.isNull(), build_error("no_time")),
        ]
        for key, parse in parsers.items():
            is_malformed = parsed[key].isNotNull() & parse(parsed[key]).isNull()
            checks.append(
                F.when(
                    is_malformed,
                    build_error(
                        key, parse_json_fields(report, [key], verbatim=[key])[key]
                    ),
                )
            )
        field_errors = F.array_compact(F.array(checks))
        return F.when(parsed.isNull(), F.array(build_error("unreadable"))).otherwise(
            field_errors
        )

    return bind_once(parse_json_fields(report, ["id", "type", *parsers]), validate)


def summary_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the top-level report fields by JSON type, with first-seen and last-seen timestamps.

    Reports have no enforced schema, so this exposes schema drift such as firmware that adds a field or
    starts sending numbers as strings. ``share`` is relative to all distinct reports that are JSON objects.
    """
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # There are few distinct JSON structures, so aggregate by structure before exploding the fields.
    structure_counts = materialize(
        read_table(spark, source, "endpoint_summaries")
        .withColumn("report", blank_json_values(F.col("report")))
        .distinct()
        .groupBy("report")
        .agg(
            F.count("*").alias("reports"),
            F.min("reported_at").alias("first_seen"),
            F.max("reported_at").alias("last_seen"),
        )
        .withColumn("members", infer_json_field_types(F.col("report")))
    ).filter("members IS NOT NULL")
    share = F.col("reports") / structure_counts.agg(F.sum("reports")).scalar()
    return (
        structure_counts.select(
            F.inline("members"), "reports", "first_seen", "last_seen"
        )
        .groupBy("field", "json_type")
        .agg(F.sum("reports").alias("reports"), *time_range_aggs)
        .select(
            "field",
            "json_type",
            "reports",
            share.alias("share"),
            "first_seen",
            "last_seen",
        )
    )


def report_delivery_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate, resent and out-of-order reports per gateway.

    A report is identified by its payload and timestamp. ``repeated`` counts duplicate rows, and ``resent``
    counts redeliveries under a new ID. A daily report is ``overtaken`` if its last delivery arrived after
    a newer daily report from the same sensor, and therefore displaced a more recent summary.
    ``worst_lag_hours`` is the largest such lag, or null for a gateway without daily reports.
    """
    reports = read_table(spark, source, "endpoint_summaries").filter(
        "reported_at IS NOT NULL"
    )
    deliveries = (
        with_fields(reports, "sensor", "report_type", "gateway_id")
        .filter("sensor IS NOT NULL")
        # Group by a hash of the payload, which is a tenth of the size.
        .withColumn("digest", F.unhex(F.sha2("report", 256)))
        .groupBy("sensor", "report_type", "gateway_id", "reported_at", "digest")
        .agg(
            F.max("summary_id").alias("last_id"),
            F.count("*").alias("rows"),
            F.count_distinct("summary_id").alias("ids"),
        )
        .drop("digest")
    )
    daily_reported_at = F.when(F.expr(IS_DAILY), F.col("reported_at"))
    lag_hours = micros_between(daily_reported_at, F.col("newest")) / MICROS_PER_HOUR
    return (
        Sequences.by_order(deliveries, ["sensor"], ["last_id"], gapless=False)
        .running(newest=RunningAggregate(F.max, daily_reported_at))
        .rows.filter("gateway_id IS NOT NULL")
        .groupBy("gateway_id")
        .agg(
            F.count("*").alias("reports"),
            F.sum(F.col("rows") - F.col("ids")).alias("repeated"),
            F.sum(F.col("ids") - 1).alias("resent"),
            F.count_if(lag_hours > 0).alias("overtaken"),
            F.max(lag_hours).alias("worst_lag_hours"),
        )
    )
