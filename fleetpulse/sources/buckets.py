"""Parquet tables bucketed and sorted by a join key, so they can be joined without a shuffle.

Spark reads bucketing metadata only from a catalog. Snapshots must not depend on one, so the bucket spec is
stored in a sidecar file and the table is registered only while it is written or a read is planned. The
catalog table is external, so dropping it does not delete any files.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.sources.files import exists, qualify_path, read_text, write_bytes

LAYOUT_FILE = "_buckets.json"

# Each bucket is processed by a single task, so cap its row count at this multiple of the average.
_MAX_BUCKET_SIZE_RATIO = 2


class Buckets(NamedTuple):
    """A bucket spec: the column to hash and the number of buckets."""

    key: str
    number: int

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Buckets | None":
        """Load the bucket spec of the table at ``path``, or return None if it is not bucketed."""
        spec_path = f"{path}/{LAYOUT_FILE}"
        return (
            cls(**json.loads(read_text(spark, spec_path)))
            if exists(spark, spec_path)
            else None
        )

    def suit(self, df: DataFrame) -> bool:
        """Return whether ``df`` fills the buckets evenly. Skewed keys need a shuffle, which can split them."""
        sizes = dict(
            df.groupBy(F.pmod(F.hash(self.key), self.number)).count().collect()
        ).values()
        return max(sizes, default=0) * self.number <= _MAX_BUCKET_SIZE_RATIO * sum(
            sizes
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory, with one sorted file per bucket."""
        spark, (key, num_buckets) = df.sparkSession, self
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        with _temporary_catalog_table(spark) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=qualify_path(spark, path)
            )
        write_bytes(spark, f"{path}/{LAYOUT_FILE}", json.dumps(self._asdict()).encode())

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read ``path`` as a bucketed table with this spec."""
        if self.key not in schema.names:
            raise ValueError(f"{path} is bucketed by an unknown column")
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({self.key})"
                f" SORTED BY ({self.key}) INTO {self.number:d} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"fleetpulse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
