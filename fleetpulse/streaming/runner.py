"""Helpers for reading source tables as streams and writing micro-batches to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.schemas import source_schema
from fleetpulse.sources.scratch import materialize, scratch_space
from fleetpulse.sources.snapshot import get_table_path


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as "5 minutes"; the query runs until
            stopped. If unset, the job processes the available files and returns.
        files_per_batch: Maximum number of files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, folder: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Read a source table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(source_schema(table))
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # By default, Spark skips files over a week older than the newest, such as those restored from backup.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob, which can also match a single file; a plain path must be a directory.
    parent, _, name = get_table_path(folder, table).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    trigger_config: Pace,
) -> None:
    """Call ``process_batch(batch, step)`` for every non-empty micro-batch, checkpointing under ``folder``.

    On restart, Spark replays the unfinished batch with the same ``step``. Stored tables skip steps
    that they have already committed, so each row takes effect exactly once.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(stream.sparkSession):
            # Materialize once: each action on the raw batch would reparse it and update the state store again.
            # Its session may also have adaptive query execution disabled, which the joins need for skewed keys.
            batch_df = materialize(batch, reader=stream.sparkSession)
            if not batch_df.isEmpty():
                process_batch(batch_df, f"batch{batch_id}")

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
