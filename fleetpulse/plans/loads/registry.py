"""Load the gateway registry and upsert the heartbeat feed into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.functions.times import from_millis
from fleetpulse.operators.gateways import (
    get_latest_heartbeats,
    get_valid_heartbeats,
    normalize_registry,
)
from fleetpulse.operators.nested import iter_schema_leaves, flatten, profile_attributes
from fleetpulse.operators.schemaless import (
    flatten_to_columns,
    explode_leaves,
    infer_leaf_types,
)
from fleetpulse.session import derive_session
from fleetpulse.sources.schemas import source_schema
from fleetpulse.sources.scratch import materialize, resolve_output_folder
from fleetpulse.sources.snapshot import read_tables
from fleetpulse.sources.stored import KeyedTable, VersionedFolder


def get_attribute_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of leaf attributes that :func:`store_gateway_attributes` writes under ``output``."""
    schema = """item_id bigint, gateway_id string, attribute string, path array<string>, json_type string,
        value string"""
    return KeyedTable(
        spark, f"{output}/gateway_attributes", schema, ["item_id", "path"]
    )


def get_registry_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the registry table under ``output``, which has one row per gateway."""
    config_type = source_schema("gateways")["config"].dataType.simpleString()
    schema = f"gateway_id string, facility_id bigint, heartbeat_at timestamp_ntz, config {config_type}"
    return KeyedTable(spark, f"{output}/gateway_registry", schema, ["gateway_id"])


def gateway_registry_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the heartbeat feed into the registry table and return each gateway's change type.

    The first run initializes the table with the latest item per gateway from the snapshot's registry.
    """
    tables = read_tables(spark, source, "gateways", "gateway_heartbeats")
    registry = get_registry_table(spark, resolve_output_folder(spark, output))
    if not registry.current():
        registry.replace(_get_latest_items(tables["gateways"]))
    return merge_heartbeats(registry, tables["gateway_heartbeats"])


def merge_heartbeats(registry: KeyedTable, heartbeats: DataFrame) -> DataFrame:
    """Upsert each gateway's latest heartbeat and its facility, unless the stored heartbeat is as recent.

    The feed has no configuration data, so existing rows retain their ``config``.
    """
    latest_heartbeats = get_latest_heartbeats(get_valid_heartbeats(heartbeats)).select(
        "gateway_id",
        F.col("facility_id").alias("fed_facility_id"),
        from_millis(F.col("heartbeat_ms")).alias("fed_at"),
    )
    is_newer = F.coalesce(
        F.col("fed_at") > F.col("heartbeat_at"), F.col("fed_at").isNotNull()
    )
    change_type = (
        F.when(F.col("known").isNull(), "inserted")
        .when(is_newer, "updated")
        .otherwise("unchanged")
    )
    merged = materialize(
        registry.read()
        .withColumn("known", F.lit(True))
        .join(latest_heartbeats, "gateway_id", "full")
        .select(
            "gateway_id",
            F.when(is_newer, F.col("fed_facility_id"))
            .otherwise(F.col("facility_id"))
            .alias("facility_id"),
            F.greatest("heartbeat_at", "fed_at").alias("heartbeat_at"),
            "config",
            change_type.alias("change"),
        )
    )
    registry.upsert(merged.filter("change <> 'unchanged'"))
    return merged.drop("config")


def _store_items(items: DataFrame, output: str) -> DataFrame:
    with VersionedFolder(
        items.sparkSession, f"{output}/gateway_items"
    ).new_version() as version:
        items.write.parquet(version.path)
    return items.sparkSession.read.schema(items.schema).parquet(version.path)


def _get_latest_items(gateways: DataFrame) -> DataFrame:
    return (
        normalize_registry(gateways)
        .filter("gateway_id IS NOT NULL")
        .groupBy("gateway_id")
        .agg(F.max(F.struct("heartbeat_ms", "facility_id", "config")).alias("item"))
        .select(
            "gateway_id",
            "item.*",
            from_millis(F.col("item.heartbeat_ms")).alias("heartbeat_at"),
        )
    )
