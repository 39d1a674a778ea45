"""Streaming job that attributes silent sensors to gateway outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.gateways import get_valid_heartbeats, normalize_registry
from fleetpulse.operators.hierarchy import get_live_fleet
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.outages import extract_outages, with_explained
from fleetpulse.operators.problems import blame_gateway, without_problems
from fleetpulse.settings import DEFAULTS, Settings
from fleetpulse.sources.schemas import HIERARCHY_TABLES
from fleetpulse.sources.scratch import materialize, resolve_output_folder
from fleetpulse.sources.snapshot import read_tables
from fleetpulse.sources.stored import KeyedTable, bucket
from fleetpulse.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream


def get_diagnosis_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that :func:`stream_outage_attribution` maintains under ``output``."""
    schema = (
        "position_id bigint, facility_id bigint, problem string, signal_minute bigint"
    )
    folder = f"{output}/outage_attribution/diagnoses"
    return KeyedTable(spark, folder, schema, ["position_id"], bucket("facility_id"))


def stream_outage_attribution(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the diagnosis of every silent position as heartbeats arrive.

    The registry lags behind the heartbeat feed, so an active gateway can appear offline. A newer
    heartbeat retracts that outage or shifts its time. Each run first diagnoses the snapshot's silent
    positions using the stored heartbeats. Each micro-batch then recomputes only the facilities
    whose gateways appear in it, and upserts only the diagnoses that changed.
    """
    output = resolve_output_folder(spark, output)
    folder = f"{output}/outage_attribution"
    diagnosis_table = get_diagnosis_table(spark, output)
    schema = "gateway_id string, heard_ms bigint"
    heartbeat_table = KeyedTable(
        spark, f"{folder}/heartbeats", schema, ["gateway_id"], bucket("gateway_id")
    )
    tables = read_tables(spark, source, *HIERARCHY_TABLES, "gateways")
    registry = normalize_registry(tables["gateways"])

    def diagnose(positions: DataFrame, gateways: DataFrame) -> DataFrame:
        current = join_summary(
            gateways,
            heartbeat_table.read(heartbeat_table.parts_of(gateways)),
            "gateway_id",
        ).withColumn("heartbeat_ms", F.greatest("heartbeat_ms", "heard_ms"))
        return (
            with_explained(
                positions.withColumn("silent", F.lit(True)),
                extract_outages(current, settings),
                settings,
            )
            .transform(without_problems, settings.labels)
            .transform(blame_gateway, settings.labels)
        )

    def process_batch(latest_heartbeats: DataFrame, step: str) -> None:
        heartbeat_table.upsert(latest_heartbeats, step=step)
        facilities = (
            join_summary(registry, latest_heartbeats, "gateway_id", "left_semi")
            .select("facility_id")
            .distinct()
        )
        facilities = materialize(facilities)
        affected_diagnoses, gateways = (
            join_summary(df, facilities, "facility_id", "left_semi")
            for df in (
                diagnosis_table.read(diagnosis_table.parts_of(facilities)),
                registry,
            )
        )
        changed = diagnose(
            affected_diagnoses.withColumnRenamed("problem", "was"), gateways
        ).filter("problem <> was")
        diagnosis_table.upsert(changed, step=step)

    diagnosis_table.replace(
        diagnose(get_live_fleet(tables, settings).filter("silent"), registry)
    )
    heartbeats = get_valid_heartbeats(
        read_stream(spark, source, "gateway_heartbeats", pace)
    )
    run_stream(
        heartbeats.groupBy("gateway_id").agg(F.max("heartbeat_ms").alias("heard_ms")),
        process_batch,
        folder,
        pace,
    )
    return diagnosis_table.read().drop("signal_minute")
