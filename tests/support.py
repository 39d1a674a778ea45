"""Helpers for building small snapshots and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpulse.settings import DEFAULTS, MINUTE
from fleetpulse.sources.schemas import SOURCE_SCHEMAS, source_schema


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file for a source table. Columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(source_schema(table))), path
    )


def write_snapshot(snapshot_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a snapshot and return its path. Omitted tables are written as empty tables."""
    for table in SOURCE_SCHEMAS:
        write_table(
            snapshot_dir / f"{table}.parquet" / "part-0.parquet",
            table,
            tables.get(table, ()),
        )
    return str(snapshot_dir)


def make_single_sensor_tables(
    report: Mapping | None = None, **position_overrides: object
) -> dict[str, list[dict]]:
    """Build the tables for a healthy fleet with one position, plus a daily report if ``report`` has fields."""
    as_of = DEFAULTS.as_of
    healthy_position = {
        "position_id": 1,
        "board_id": 1,
        "visible": True,
        "last_acquisition_date": as_of,
    }
    report_json = json.dumps({"id": "S1", "type": "DAILY", **(report or {})})
    return {
        "companies": [{"company_id": 1, "skip_metrics": False}],
        "facilities": [{"facility_id": 1, "tenant_id": 1}],
        "assets": [{"asset_id": 1, "facility_id": 1}],
        "boards": [{"board_id": 1, "asset_id": 1, "activator_id": "S1"}],
        "positions": [{**healthy_position, **position_overrides}],
        "endpoint_summaries": (
            [{"summary_id": 1, "reported_at": as_of, "report": report_json}]
            if report
            else []
        ),
    }


def make_daily_reports(fields: Iterable[Mapping]) -> list[dict]:
    """Build ``endpoint_summaries`` rows with the given JSON fields, timestamped one minute apart."""
    return [
        {
            "summary_id": i,
            "reported_at": DEFAULTS.as_of + i * MINUTE,
            "report": json.dumps({"type": "DAILY", **report}),
        }
        for i, report in enumerate(fields)
    ]


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a snapshot's tables."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            path = Path(source, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(
                str(file_pattern), hive_partitioning=False
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, source: str, sql: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = result_df.toArrow()
    expected = run_sql(source, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_iter_row_tuples(actual), _iter_row_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _iter_row_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
