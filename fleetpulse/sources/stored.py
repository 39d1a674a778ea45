"""Versioned Parquet tables with atomic, crash-safe updates.

Spark's overwrite mode deletes the old files before the new ones are complete. Instead, each write goes
to a new subdirectory, ``version=<number>-<kind>[-<step>]``, which becomes visible once it contains a
``_COMMITTED`` marker. Readers see either the old or the new state, and data is never overwritten or deleted.

A ``full`` version replaces all earlier versions, a ``parts`` version replaces the partitions it contains,
and any other kind is incremental. The ``_current.json`` manifest tracks the active versions, so readers
do not have to list the history. When the table consists of a single full version, the manifest also
lists its ``files`` for tools that are not version-aware.

A ``step`` is an idempotency key for a write, such as a micro-batch. Repeating the last step is a no-op,
which makes replays safe. Each table supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.sources.files import (
    create_marker,
    exists,
    list_paths,
    write_text_atomically,
    qualify_path,
    read_text,
)
from fleetpulse.sources.schemas import create_empty_df

COMMIT_MARKER = "_COMMITTED"
MANIFEST_FILE = "_current.json"

# Partition values are dates or integers. The null partition's name sorts after every date.
PartitionValue = date | int | str | None
_NULL_PARTITION = "none"


class Version(NamedTuple):
    path: str
    number: int
    kind: str
    step: str | None = None

    @classmethod
    def at(cls, path: str) -> "Version":
        number, *rest = path.rpartition("version=")[2].split("-", 2)
        return cls(path, int(number), *rest)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


@dataclass
class _Manifest:
    """Metadata for a table's current state. Paths are relative to the table directory.

    Attributes:
        files: The data files, if they can be read without merging versions.
        versions: The active versions, oldest first, each mapped to its active directories.
        last_step: The last version committed by a step.
        attempt: The last version started; it may have been committed since.
    """

    files: list[str] | None = None
    versions: dict[str, list[str]] = field(default_factory=dict)
    last_step: str | None = None
    attempt: str | None = None


def get_latest_version_paths(spark: SparkSession, output: str) -> set[str]:
    """Return the path of the latest committed version of each table under ``output``."""
    manifest_paths = list_paths(spark, f"{output}/{{*,*/*}}/{MANIFEST_FILE}")
    folders = (
        manifest_path.removesuffix(f"/{MANIFEST_FILE}")
        for manifest_path in manifest_paths
    )
    return {
        version.path
        for folder in folders
        for version in VersionedFolder(spark, folder).current()[-1:]
    }


def bucket(key: str, buckets: int = 16) -> Column:
    """Return an expression that hash-partitions a table by ``key``."""
    return F.pmod(F.xxhash64(key), buckets)


class VersionedFolder:
    """A directory whose contents are published atomically, one version at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = list_paths(self.spark, f"{self.folder}/version=*/{COMMIT_MARKER}")
        return [
            Version.at(marker.removesuffix(f"/{COMMIT_MARKER}")) for marker in markers
        ]

    def current(self) -> list[Version]:
        """Return the versions that make up the current state, oldest first."""
        return [self._version(name) for name in self._manifest().versions]

    def superseded(self) -> list[str]:
        """Return the paths of superseded or aborted versions, which a retention policy may expire."""
        manifest = self._manifest()
        retained = {*manifest.versions, manifest.last_step}
        latest = max(manifest.versions, default="")
        all_versions = map(self._version, self._find("version=*"))
        return [
            version.path
            for version in all_versions
            if version.name < latest and version.name not in retained
        ]

    def committed(self, step: str | None) -> Version | None:
        """Return the version written by ``step`` if it is the last committed step, otherwise None."""
        name = step and self._manifest().last_step
        return (
            self._version(name) if name and self._version(name).step == step else None
        )

    @contextmanager
    def new_version(
        self, kind: str = "full", step: str | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block succeeds."""
        manifest = self._manifest()
        number = self._version(manifest.attempt).number + 1 if manifest.attempt else 1
        manifest.attempt = f"version={number:08d}-{kind}" + (f"-{step}" if step else "")
        self._publish(manifest)
        version = self._version(manifest.attempt)
        yield version
        create_marker(self.spark, f"{version.path}/{COMMIT_MARKER}")
        self._include(manifest, version)
        self._publish(manifest)

    def _version(self, name: str) -> Version:
        return Version.at(f"{self.folder}/{name}")

    def _publish(self, manifest: _Manifest) -> None:
        write_text_atomically(
            self.spark,
            f"{self.folder}/{MANIFEST_FILE}",
            json.dumps(asdict(manifest), indent=1),
        )

    def _manifest(self) -> _Manifest:
        try:
            manifest = _Manifest(
                **json.loads(read_text(self.spark, f"{self.folder}/{MANIFEST_FILE}"))
            )
            pending_versions = (
                []
                if manifest.attempt in manifest.versions
                else [self._version(manifest.attempt)]
            )
        except Py4JJavaError:
            # Either the table is new, or the file system is midway through a non-atomic manifest replacement.
            manifest, pending_versions = _Manifest(), map(
                self._version, self._find("version=*")
            )
        for version in pending_versions:
            manifest.attempt = version.name
            if exists(self.spark, f"{version.path}/{COMMIT_MARKER}"):
                self._include(manifest, version)
        return manifest

    def _include(self, manifest: _Manifest, version: Version) -> None:
        new_dirs = self._folders_of(version)
        replaced = (
            set(map(_parse_partition_value, new_dirs))
            if version.kind == "parts"
            else set()
        )
        previous = {} if version.kind == "full" else manifest.versions
        retained = {
            name: [
                path for path in dirs if _parse_partition_value(path) not in replaced
            ]
            for name, dirs in previous.items()
        }
        manifest.versions = {name: dirs for name, dirs in retained.items() if dirs} | {
            version.name: new_dirs
        }
        manifest.files = (
            self._find(f"{version.name}/{{part-*,*/part-*}}")
            if version.kind == "full"
            else None
        )
        if version.step:
            manifest.last_step = version.name

    def _folders_of(self, version: Version) -> list[str]:
        return [version.name]

    def _find(self, pattern: str) -> list[str]:
        prefix = f"{self.folder}/"
        return [
            path.removeprefix(prefix)
            for path in list_paths(self.spark, prefix + pattern)
        ]


class _PartitionedTable(VersionedFolder):
    """A versioned table whose partitions can be read and compacted independently.

    ``divided_by`` is the partition column or expression: a low-cardinality date or integer derived
    from the row. If it is omitted, the table has a single partition.
    """

    # Compact a partition once readers would have to merge it with this many change sets.
    max_change_sets = 16

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        divided_by: Column | str | None = None,
    ):
        super().__init__(spark, folder)
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names
        self.key = list(key)
        self._is_divided = divided_by is not None
        partition_col = (
            F.col(divided_by) if isinstance(divided_by, str) else F.lit(divided_by)
        )
        self._part = F.coalesce(
            partition_col.cast("string"), F.lit(_NULL_PARTITION)
        ).alias("_part")

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``. The result is bounded by the partition count."""
        return [row[0] for row in rows.select(self._part).distinct().collect()]

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all). Empty if nothing has been committed."""
        selected = {
            _NULL_PARTITION if partition is None else str(partition)
            for partition in partitions or ()
        }
        return self._rows(
            [
                path
                for path in self._folders()
                if partitions is None or _parse_partition_value(path) in selected
            ]
        )

    def read_since(self, first_day: date) -> DataFrame:
        """Read a date-partitioned table from ``first_day`` onwards, including the null partition."""
        return self._rows(
            [
                path
                for path in self._folders()
                if _parse_partition_value(path) >= first_day.isoformat()
            ]
        )

    def _rows(self, dirs: Sequence[str]) -> DataFrame:
        return self._scan(dirs, self.schema)

    def _folders(self) -> list[str]:
        return [path for dirs in self._manifest().versions.values() for path in dirs]

    def _crowded_parts(self) -> list[str]:
        counts = Counter(map(_parse_partition_value, self._folders()))
        return [
            partition
            for partition, count in counts.items()
            if count > self.max_change_sets
        ]

    def _folders_of(self, version: Version) -> list[str]:
        return (
            self._find(f"{version.name}/part=*") if self._is_divided else [version.name]
        )

    def _scan(self, dirs: Sequence[str], schema: StructType) -> DataFrame:
        if not dirs:
            return create_empty_df(self.spark, schema)
        # Disable partition discovery so Spark does not infer columns from directory names.
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.folder}/{path}" for path in dirs))

    def _replace_parts(
        self, rows: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        with self.new_version("parts") as version:
            self._write(rows, version)
            # An empty partition still needs a directory in order to supersede its earlier versions.
            for partition in partitions:
                create_marker(self.spark, f"{version.path}/part={partition}/_COMPACTED")

    def _write(self, rows: DataFrame, version: Version) -> None:
        writer = rows.write
        if self._is_divided:
            # Tombstones contain only the key, so change sets carry a precomputed partition value.
            partition_col = F.col("_part") if version.kind == "changes" else self._part
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            writer = (
                rows.withColumn("part", partition_col)
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        writer.parquet(version.path)


class KeyedTable(_PartitionedTable):
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows."""

    def replace(self, rows: DataFrame, step: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        with self.new_version("full", step) as version:
            self._write(rows.select(self.columns), version)

    def upsert(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        step: str | None = None,
    ) -> None:
        """Delete the rows in ``replacing``, and insert or update ``rows``.

        If a row moves to another partition, ``replacing`` must include its previous values.
        """
        if self.committed(step):
            return
        if not self.current():
            self.replace(rows, step)
            return
        changes_df = rows.select(
            *self.columns, self._part, F.lit(False).alias("_deleted")
        )
        if replacing is not None:
            tombstones_df = replacing.select(
                *self.key, self._part, F.lit(True).alias("_deleted")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        with self.new_version("changes", step) as version:
            # Within a version, a key's new row takes precedence over its tombstone.
            sequence_number = 2 * version.number - F.col("_deleted").cast("long")
            self._write(changes_df.withColumn("_order", sequence_number), version)
        if partitions_to_compact := self._crowded_parts():
            self.compact(partitions_to_compact if self._is_divided else None)

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Merge change sets into the base data of ``partitions``, or of the whole table."""
        if partitions is None:
            self.replace(self.read())
            return
        self._replace_parts(self.read(partitions), partitions)

    def _rows(self, dirs: Sequence[str]) -> DataFrame:
        change_dirs = [
            path
            for path in dirs
            if self._version(path.partition("/")[0]).kind == "changes"
        ]
        base_df = self._scan(sorted({*dirs} - {*change_dirs}), self.schema)
        if not change_dirs:
            return base_df
        merge_keys = [*self.key, "_part"]
        metadata_schema = StructType.fromDDL(
            "_part string, _deleted boolean, _order long"
        )
        change_schema = StructType([*self.schema, *metadata_schema])
        latest_df = (
            self._scan(change_dirs, change_schema)
            .groupBy(merge_keys)
            .agg(
                F.max_by(F.struct(*self.columns, "_deleted"), "_order").alias("change")
            )
        )
        unchanged_df = (
            base_df.select("*", self._part)
            .join(latest_df, merge_keys, "left_anti")
            .select(self.columns)
        )
        return unchanged_df.unionByName(
            latest_df.select("change.*").filter(~F.col("_deleted")).drop("_deleted")
        )


class DailyTable(_PartitionedTable):
    """A date-partitioned table in which a write affects only the partitions it has rows for."""

    def days_of(self, rows: DataFrame) -> list[date | None]:
        """Return the distinct partition dates in ``rows``."""
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in self.parts_of(rows)
        ]

    def replace_days(self, rows: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and clear any other partitions in ``days``."""
        self._replace_parts(rows.select(self.columns), days)

    def append_new(self, rows: DataFrame, step: str | None = None) -> DataFrame:
        """Append and return the rows with new keys. Replaying ``step`` returns the same rows.

        Rows with the same key must be identical, so deduplication only checks a row's own partition.
        """
        version = self.committed(step)
        if not version:
            if partitions_to_compact := self._crowded_parts():
                self.compact(partitions_to_compact)
            new_df = rows.select(self.columns).distinct()
            if self.current():
                # Stored partitions are much larger than a batch. Semi-joining first avoids
                # shuffling them when the batch is small.
                duplicates_df = self.read(self.parts_of(rows)).join(
                    new_df, self.key, "left_semi"
                )
                new_df = new_df.join(duplicates_df, self.key, "left_anti")
            with self.new_version("append", step) as version:
                self._write(new_df.select(self.columns), version)
        return self._rows(self._folders_of(version))

    def compact(self, days: Collection[PartitionValue]) -> None:
        """Compact the small files appended to the ``days`` partitions."""
        self.replace_days(self.read(days))


def _parse_partition_value(folder: str) -> str:
    """Return the value after ``version=.../<column>=``, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]
