"""Helpers for reading a corpus, building row keys, and materializing intermediate tables."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.joins import join_summary
from fleetpulse.sources.scratch import materialize
from fleetpulse.sources.snapshot import get_table_path

# Ids may be null or non-unique, so results are joined back on both the id and a hash of the text.
ROW_KEY = ["row_id", "row_digest"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session reference count of in-progress writes that have temporarily enabled shuffle cleanup.
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = Lock()


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(get_table_path(folder, table))


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions, which are never null."""
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return [row_id.alias("row_id"), F.xxhash64(text_or_empty()).alias("row_digest")]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest the row in a ``doc`` struct to avoid name collisions with working columns."""
    return docs.select(*row_key_columns(), F.struct("*").alias("doc"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each row's ``doc_id`` to ``results`` on ``ROW_KEY``. Unmatched rows get nulls."""
    return join_summary(
        docs.select("doc_id", *row_key_columns()), results, ROW_KEY
    ).drop(*ROW_KEY)


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder, and let Spark clean up the upstream shuffle files.

    Those files are never read again, and would otherwise accumulate to several times the corpus size.
    """
    with _shuffle_file_cleanup(rows.sparkSession):
        return materialize(rows)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The setting is session-wide, so the last concurrent write restores it."""
    with _active_writes_lock:
        is_overridden = (
            spark in _active_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true"
        )
        if is_overridden:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
