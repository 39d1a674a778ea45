"""Read and write RFC 4180 CSV files with lossless round-tripping of values."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Without this option, the writer drops NUL characters from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    # An explicit separator prevents line breaks inside values from being normalised.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable, so cap their size.
_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, headers: Sequence[str]) -> None:
    """Write ``df`` as CSV with the given ``headers`` and second-precision timestamps.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    df.toDF(*headers).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    headers: Sequence[str],
) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on mismatched headers or malformed values."""
    csv_schema = StructType(
        [StructField(header, field.dataType) for header, field in zip(headers, schema)]
    )
    # Spark reads both empty fields and nullValue as null, so use a sentinel that matches no real value.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
    }
    return (
        spark.read.schema(csv_schema)
        .options(**options, mode="FAILFAST")
        .csv(paths)
        .toDF(*schema.names)
    )
