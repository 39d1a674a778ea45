"""Helpers for running Python on executors with size-limited Arrow input and output batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetpulse.llm.corpus import text_or_empty
from fleetpulse.sources.files import qualify_path, write_bytes
from fleetpulse.sources.scratch import new_temp_folder

Rows = Iterable[tuple]

_BATCH_ROWS = 20_000
_BATCH_VALUES = 2**22
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers through shared storage, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if (
        package_dir.is_dir()
    ):  # Otherwise it was imported from an archive that Spark has already distributed.
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = qualify_path(spark, new_temp_folder(spark, "library") + ".zip")
        write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def apply_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF that returns one ``return_type`` value per row."""
    _prepare_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        _use_system_memory_pool()
        return pa.array(func(*arrays), arrow_type)

    return apply(*columns)


def apply_text_udf(
    spark: SparkSession, func: Callable[[str], Any], return_type: str
) -> Column:
    """Apply ``func`` to each row's ``text`` and return a column of type ``return_type``."""

    def process_batch(texts: pa.Array) -> list:
        return [func(text.as_py().decode(errors="replace")) for text in texts]

    return apply_arrow_udf(
        spark, process_batch, return_type, text_or_empty().cast("binary")
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Rows], Rows],
    schema: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Stream each partition through ``func`` as tuples. Array values are passed as NumPy arrays, never null."""
    _prepare_session(df.sparkSession)
    arrow_schema = pa.schema(list(to_arrow_type(DataType.fromDDL(schema))))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_system_memory_pool()
        rows = chain.from_iterable(
            zip(*map(_iter_column_values, batch.columns)) for batch in batches
        )
        for chunk in _chunks(func(rows), arrow_schema, batch_rows):
            columns = [
                pa.array(column, field.type)
                for column, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def _prepare_session(spark: SparkSession) -> None:
    ship_library(spark)
    # By default a batch of texts takes tens of megabytes, with several copies held off-heap.
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_VALUES)


def _use_system_memory_pool() -> None:
    """Let Arrow reuse memory freed by NumPy. With separate allocators, a worker retains the peak usage of both."""
    pa.set_memory_pool(pa.system_memory_pool())


def _iter_column_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type):
        flat_values = column.values.to_numpy(zero_copy_only=False)
        return (
            flat_values[start:end]
            for start, end in pairwise(column.offsets.to_numpy().tolist())
        )
    if pa.types.is_primitive(column.type) and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    return (value.as_py() for value in column)


def _chunks(rows: Rows, schema: pa.Schema, batch_rows: int) -> Iterator[list[tuple]]:
    variable_length_indices = [
        i for i, field in enumerate(schema) if not pa.types.is_primitive(field.type)
    ]
    chunk, num_values = [], 0
    for row in rows:
        chunk.append(row)
        for i in variable_length_indices:
            num_values += len(row[i])
        if len(chunk) == batch_rows or num_values >= _BATCH_VALUES:
            yield chunk
            chunk, num_values = [], 0
    if chunk:
        yield chunk
