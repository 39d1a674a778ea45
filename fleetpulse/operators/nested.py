"""Flatten nested documents and profile the resulting columns."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField, StructType


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path. Arrays and maps are left as is."""
    paths = [path for path, _ in iter_schema_leaves(df.schema)]
    names = [separator.join(path) for path in paths]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"several attributes would flatten to: {', '.join(duplicate_names)}"
        )
    return df.select(
        *(
            F.col(".".join(map(_quote_identifier, path))).alias(name)
            for path, name in zip(paths, names)
        )
    )


def iter_schema_leaves(schema: StructType) -> Iterator[tuple[tuple[str, ...], str]]:
    """Yield the path and data type of every leaf field, in schema order."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, *path), dtype)
                for path, dtype in iter_schema_leaves(field.dataType)
            )
        else:
            yield (field.name,), field.dataType.simpleString()


def profile_attributes(df: DataFrame) -> DataFrame:
    """Return the JSON type and exact value counts for each flattened column that has a non-null value.

    Columns are unpivoted to rows before counting, because one distinct count per column would
    replicate every input row for each column.
    """
    attributes = F.lit(df.columns)[F.col("place")].alias("attribute")
    json_types = F.lit([_json_type(field) for field in df.schema])[
        F.col("place")
    ].alias("json_type")
    return (
        df.select(
            F.posexplode(F.array(*map(_cast_to_string, df.schema))).alias(
                "place", "value"
            )
        )
        .filter("value IS NOT NULL")
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(F.sum("count").alias("items"), F.count("*").alias("distinct_values"))
        .select(attributes, json_types, "items", "distinct_values")
        .withColumn("share", F.col("items") / df.agg(F.count("*")).scalar())
    )


def _json_type(field: StructField) -> str:
    return (
        "number"
        if isinstance(field.dataType, NumericType)
        else field.dataType.typeName()
    )


def _cast_to_string(field: StructField) -> Column:
    value = F.col(_quote_identifier(field.name))
    # Serialize arrays as JSON, since a cast would give the same string for ["a, b"] and ["a", "b"].
    return (
        F.to_json(value)
        if isinstance(field.dataType, ArrayType)
        else value.cast("string")
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
