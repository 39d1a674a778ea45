"""Source table schemas and schema validation. All timestamps are in UTC."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructType

# The first column of each table is its ID column.
SOURCE_SCHEMAS = {
    "positions": """
        position_id bigint, name string, board_id bigint, sys_sensor_type_id bigint,
        count_acquisitions bigint, last_acquisition_date timestamp_ntz, battery_voltage double,
        details string, visible boolean, deleted_at timestamp_ntz""",
    "boards": """
        board_id bigint, asset_id bigint, activator_id string, updated_at timestamp_ntz,
        updated_by bigint, sys_board_type_id bigint""",
    "assets": """
        asset_id bigint, name string, facility_id bigint, sys_asset_type_id bigint,
        asset_type_id bigint, facility_sector_id bigint, deleted_at timestamp_ntz""",
    "facilities": "facility_id bigint, name string, tenant_id bigint",
    "companies": """
        company_id bigint, name string, complement string, representative_id bigint,
        skip_metrics boolean""",
    "app_users": "user_id bigint, name string, profile string, representative_id bigint",
    "lookups": "lookup_id bigint, kind string, name string",
    "endpoint_summaries": "summary_id bigint, reported_at timestamp_ntz, report string",
    "occurrences": """
        occurrence_id bigint, asset_id bigint, created_at timestamp_ntz, closed_at timestamp_ntz,
        deleted_at timestamp_ntz""",
    "occurrence_diagnostics": "occurrence_id bigint, diagnostic string, deleted_at timestamp_ntz",
    "gateways": """
        gateway_id string, facility_id string, health_check_date bigint,
        config struct<
            firmware: string, net: struct<mode: string, signal: bigint>, channels: array<bigint>
        >""",
    "gateway_heartbeats": """
        gateway_id string, facility_id string, health_check_date bigint, received_at timestamp_ntz""",
}

# The fleet hierarchy, from measuring position up to company.
HIERARCHY_TABLES = ("positions", "boards", "assets", "facilities", "companies")

# Tables from the application database; the gateway tables come from a document store.
RELATIONAL_TABLES = (
    *HIERARCHY_TABLES,
    "app_users",
    "lookups",
    "endpoint_summaries",
    "occurrences",
    "occurrence_diagnostics",
)

# (actual, expected) type pairs that Spark can read without data loss.
_LOSSLESS_CASTS = {
    ("int", "bigint"),
    ("smallint", "bigint"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}


class SchemaError(ValueError):
    """Raised when a source table has a missing column or an incompatible column type."""


@cache
def source_schema(table: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(SOURCE_SCHEMAS[table])


def get_id_column(table: str) -> str:
    """Return the name of a source table's ID column."""
    return source_schema(table).names[0]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return spark.range(1).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise a :class:`SchemaError` listing every missing or mistyped column.

    Spark would read a missing column as all nulls, which can silently produce an empty report.
    Extra columns are allowed.
    """
    mismatches = _find_schema_mismatches(table, actual_schema, source_schema(table))
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_schema_mismatches(
    path: str, actual: DataType | None, expected: DataType
) -> list[str]:
    if actual is None:
        return [f"{path} is missing"]
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in _find_schema_mismatches(
                f"{path}.{field.name}", actual_types.get(field.name), field.dataType
            )
        ]
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_schema_mismatches(
            f"{path}[]", actual.elementType, expected.elementType
        )
    actual_name = actual.simpleString()
    expected_name = expected.simpleString()
    if (
        actual_name == expected_name
        or (actual_name, expected_name) in _LOSSLESS_CASTS
        or isinstance(actual, NullType)
    ):
        return []
    return [f"{path} is {actual_name}, expected {expected_name}"]
