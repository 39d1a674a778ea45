"""Read a snapshot: a directory with one Parquet file or directory per table, ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import run_concurrently
from fleetpulse.sources.buckets import Buckets
from fleetpulse.sources.schemas import validate_schema, source_schema

Tables = Mapping[str, DataFrame]

# Tables that may be bucketed by ``board_id``, the join key of the hierarchy's largest join.
BUCKETED_TABLES = ("positions", "boards")


def get_table_path(snapshot_dir: str, table: str) -> str:
    """Return the path of a table within a snapshot."""
    return f"{snapshot_dir}/{table}.parquet"


def read_table(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, after validating the files against it."""
    path = get_table_path(snapshot_dir, table)
    validate_schema(table, spark.read.parquet(path).schema)
    if table in BUCKETED_TABLES and (bucket_spec := Buckets.of(spark, path)):
        return bucket_spec.read(spark, path, source_schema(table))
    return spark.read.schema(source_schema(table)).parquet(path)


def read_tables(
    spark: SparkSession, snapshot_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read several tables concurrently and return them keyed by name."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda table: read_table(spark, snapshot_dir, table), tables
            ),
        )
    )


def fingerprint(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(28, 0)"
    )
    return rows.agg(
        F.count("*").alias("rows"), F.sum(row_hash).alias("checksum")
    ).first()
