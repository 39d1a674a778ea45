"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from fleetpulse.sources.files import resolve_hadoop_path

_current_scratch_dir: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a temporary path for callers that only need the returned DataFrame."""
    return output or new_temp_folder(spark, "output")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store everything materialized inside the block in a new directory, and delete it on exit."""
    scratch_dir = new_temp_folder(spark, "scratch")
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    token = _current_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _current_scratch_dir.reset(token)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to truncate their lineage, and read them back in ``reader`` or their own session.

    Parquet is preferable to ``checkpoint()`` here: downstream steps benefit from column pruning,
    and joins are planned from the actual size rather than from a compounding estimate.
    """
    return _write(rows, _new_scratch_path(reader or rows.sparkSession), reader)


def materialize_sequentially(
    first_df: DataFrame, other_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Return the union of the DataFrames, materialized one at a time so their broadcasts never overlap."""
    path = _new_scratch_path(first_df.sparkSession)
    for index, df in enumerate(chain([first_df], other_dfs)):
        df.write.parquet(f"{path}/{index}")
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        path, recursiveFileLookup=True
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, deleting each checkpoint once the next is written."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state``. The previous state is deleted and can no longer be read."""
        path = _new_scratch_path(state.sparkSession)
        checkpointed_df = _write(state, path)
        if self._path:
            fs, previous_path = resolve_hadoop_path(state.sparkSession, self._path)
            fs.delete(previous_path, True)
        self._path = path
        return checkpointed_df


def measure(rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute the named aggregates over ``rows``, which should already be materialized."""
    # An Observation would avoid this extra scan, but in Spark 4.1 it makes the session unserializable,
    # which prevents fitted MLlib models from being applied in that session.
    return (
        rows.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .first()
        .asDict()
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregates over all rows."""
    materialized_df = materialize(rows)
    return materialized_df, measure(materialized_df, **aggregates)


def _new_scratch_path(spark: SparkSession) -> str:
    scratch_dir = _current_scratch_dir.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_temp_folder(spark, "scratch")
    )


def _write(rows: DataFrame, path: str, reader: SparkSession | None = None) -> DataFrame:
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
