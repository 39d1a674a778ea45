"""Flatten documents that have no common schema.

Inferring a single schema would lose data: it merges names that differ only in case, and cannot represent a
path that is a leaf in one item and an object in another. Instead, each item is a variant, traversed separately.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "_"

# Above this limit a wide table is impractical, and the attributes are better stored as rows.
MAX_COLUMNS = 10_000

_NODES_TYPE = "array<struct<path: array<string>, value: variant>>"
_SCALAR_TYPES = {"BIGINT": "bigint", "BOOLEAN": "boolean", "DOUBLE": "double"}

# Maps each leaf path to its column type.
LeafTypes = Mapping[tuple[str, ...], str]


def leaves(item: Column) -> Column:
    """Return every leaf of an object, at any depth, as an array of ``(path, value)`` structs.

    Arrays and nulls count as leaves, while an empty object yields none. The traversal is breadth-first
    within each row, so it needs a single pass and no shuffle.
    """

    def get_members(node: Column) -> Column:
        return F.try_variant_get(node["value"], "$", "map<string, variant>")

    def get_children(node: Column) -> Column:
        def build_child(member: Column) -> Column:
            return F.struct(
                F.array_append(node["path"], member["key"]), member["value"]
            )

        return F.coalesce(
            F.transform(F.map_entries(get_members(node)), build_child).cast(
                _NODES_TYPE
            ),
            F.array(),
        )

    def is_leaf(node: Column) -> Column:
        return get_members(node).isNull()

    def expand_level(state: Column, _: Column) -> Column:
        leaf_nodes, frontier = state[0], state[1]
        next_state = F.array(
            F.concat(leaf_nodes, F.filter(frontier, is_leaf)),
            F.flatten(F.transform(frontier, get_children)),
        )
        return F.when(F.size(frontier) > 0, next_state).otherwise(state)

    # The number of opening braces is an upper bound on the nesting depth.
    levels = F.sequence(F.lit(0), F.regexp_count(item.cast("string"), F.lit(r"\{")))
    initial_state = F.array(
        F.array().cast(_NODES_TYPE),
        F.array(F.struct(F.array(), item)).cast(_NODES_TYPE),
    )
    return F.aggregate(levels, initial_state, expand_level)[0]


def explode_leaves(items_df: DataFrame) -> DataFrame:
    """Explode ``item`` into one row per leaf, with ``attribute``, ``path``, ``json_type`` and ``value``.

    ``attribute`` is the path joined with ``SEPARATOR``. String values are unescaped, and other values are
    serialized as compact JSON. Null leaves are dropped.
    """
    variant_type = F.schema_of_variant("value")
    json_type = (
        F.when(variant_type.isin("STRING", "BOOLEAN"), F.lower(variant_type))
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    passthrough_cols = [name for name in items_df.columns if name != "item"]
    leaves_df = items_df.select(
        *passthrough_cols, F.inline(leaves(F.col("item")))
    ).filter("string(value) IS NOT NULL")
    return leaves_df.select(
        *passthrough_cols,
        F.array_join("path", SEPARATOR).alias("attribute"),
        "path",
        json_type.alias("json_type"),
        F.col("value").cast("string"),
    )


def infer_leaf_types(items_df: DataFrame) -> LeafTypes:
    """Infer a column type that fits all values of each path that is a leaf in any ``item``.

    Mixed types fall back to string, including for array elements.
    """
    leaves_df = items_df.select(F.inline(leaves(F.col("item"))))
    variant_types = (
        leaves_df.groupBy("path")
        .agg(F.schema_of_variant_agg("value"))
        .take(MAX_COLUMNS + 1)
    )
    if len(variant_types) > MAX_COLUMNS:
        raise ValueError(
            f"the items have more than {MAX_COLUMNS} attributes; store them as rows instead"
        )
    return {
        tuple(path): _column_type(variant_type)
        for path, variant_type in sorted(variant_types)
    }


def flatten_to_columns(items_df: DataFrame, leaf_types: LeafTypes) -> DataFrame:
    """Flatten each ``item`` into one row with a column per path in ``leaf_types``, null where missing.

    Raises ``ValueError`` if two paths flatten to the same column name, such as ``a_b`` and ``a.b``.
    """
    paths_by_name = {}
    for path in leaf_types:
        if paths_by_name.setdefault(SEPARATOR.join(path), path) != path:
            raise ValueError(
                f"several attributes would flatten to: {SEPARATOR.join(path)}"
            )
    # The generator prevents Spark from inlining the traversal into every output column.
    leaf_map_df = items_df.select(
        F.explode(F.array(F.map_from_entries(leaves(F.col("item"))))).alias("found")
    )
    return leaf_map_df.select(
        *(
            F.col("found")[F.lit(list(path))].cast(leaf_types[path]).alias(name)
            for name, path in paths_by_name.items()
        )
    )


def _column_type(variant_type: str) -> str:
    if variant_type.startswith("ARRAY<"):
        return f"array<{_column_type(variant_type.removeprefix('ARRAY<').removesuffix('>'))}>"
    if variant_type.startswith("DECIMAL"):
        return "decimal(38, 0)" if variant_type.endswith(",0)") else "double"
    return _SCALAR_TYPES.get(variant_type, "string")
