"""Merkle manifest of a corpus: one root digest covering all rows, and a short inclusion proof per row.

Each row is hashed to a *leaf*. Each source has a tree over its leaves, ordered by ``doc_id``, in which a
parent is the hash of the concatenated digests of ``arity`` consecutive nodes (possibly fewer at the end of
a level). The root of a source's tree is its *subroot*, and a *top tree* over the subroots gives the corpus
*root*. Digests are hex-encoded SHA-256.

The trees are persistent (Driscoll, Sarnak, Sleator and Tarjan, 1989). Editing a row creates a *version* by
path copying: its ancestors are copied, and all other nodes are shared with the original.

No task has to load a whole tree. Trees are partitioned into aligned *blocks* a few levels high, whose roots
are the input nodes of the next *tier* of blocks. Digests are computed bottom-up, tier by tier. Each block is
then joined with its ancestor path to the corpus root, so versions are computed in the partition that holds
their leaf, without shuffling them all to the root.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import truncating_div
from fleetpulse.llm.corpus import store
from fleetpulse.llm.tasks import Rows, map_rows
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.sequences import ORDINAL_COLUMN, Sequences

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Per-source trees are numbered from 0, so this id cannot collide with them.
_TOP_TREE_ID = -1
_NODE_KEY = ["tree", "tier", "position"]
_BLOCK_SCHEMA = (
    "tree long, tier int, block long, height int, digests array<string>, top string"
)
_PATH_SCHEMA = "tree long, tier int, position long, above array<struct<place: int, run: array<string>>>"
_VERSION_SCHEMA = """
    doc_id long, leaf string, subroot string, root string, proof array<struct<left: string, right: string>>,
    copies array<string>, version_root string"""
# Keep batches small, as a row with its proof takes several kilobytes.
_PROOFS_PER_BATCH = 1000


class Node(NamedTuple):
    """An immutable Merkle tree node. ``children`` is empty for leaves and omitted for nodes in other blocks."""

    digest: str
    children: tuple["Node", ...] = ()

    @classmethod
    def over(cls, children: Iterable["Node"]) -> "Node":
        """Create the parent node of ``children``."""
        children = tuple(children)
        return cls(sha256(_concat_digests(children).encode()).hexdigest(), children)


# A node's ancestors, bottom-up, each paired with the index of the child that leads to the node.
Path = list[tuple[Node, int]]


def copy_path(path: Path, leaf: str) -> list[Node]:
    """Copy ``path`` with its leaf replaced by ``leaf``, and return the new nodes from leaf to root."""
    copies = [Node(leaf)]
    for (_, children), child_idx in path:
        copies.append(
            Node.over((*children[:child_idx], copies[-1], *children[child_idx + 1 :]))
        )
    return copies


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and of levels per block. Only ``arity`` affects digests."""

    arity: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs two children or more, and a block one level or more"
            )

    @property
    def block_width(self) -> int:
        return self.arity**self.block_levels

    def height(self, num_leaves: Column) -> Column:
        """Return the number of levels above the leaves in a tree with ``num_leaves`` leaves."""
        powers = [self.arity**level for level in range(63) if self.arity**level < 2**63]
        return F.size(F.filter(F.lit(powers), lambda power: power < num_leaves))

    def grow(self, digests: Sequence[str], height: int) -> Node:
        """Build a block and return its root. ``height`` is the number of tree levels above ``digests``."""
        nodes = list(map(Node, digests))
        for _ in range(min(height, self.block_levels)):
            nodes = [
                Node.over(nodes[i : i + self.arity])
                for i in range(0, len(nodes), self.arity)
            ]
        return nodes[0]

    def path(self, block_root: Node, height: int, position: int) -> Path:
        """Return the ancestors, up to ``block_root``, of the node at ``position`` within its level."""
        path, node = [], block_root
        for level in reversed(range(min(height, self.block_levels))):
            child_idx = position // self.arity**level % self.arity
            path.append((node, child_idx))
            node = node.children[child_idx]
        return path[::-1]


def leaf_digest(**overrides: Column) -> Column:
    """Compute a row's leaf digest, optionally overriding some of the ``LEAF_FIELDS``.

    Each field is encoded as its UTF-8 byte length, a colon and its text, or as ``-`` if it is null.
    """
    values = (overrides.get(name, F.col(name)).cast("string") for name in LEAF_FIELDS)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from ``leaf`` and its inclusion proof. No other data is needed to verify a row."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. To reuse a manifest, write both DataFrames and pass them back in.

    Attributes:
        leaves: One row per document, with its ``doc_id``, ``leaf``, source ``tree`` and ``position`` in that tree.
        blocks: One row per block of leaves, with their ``digests``, the block root (``top``) and its
            ancestor path (``above``).
    """

    leaves: DataFrame
    blocks: DataFrame
    shape: TreeShape = TreeShape()

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and the inclusion ``proof`` for each row.

        A proof has one step per level from the leaf to the root. Each step holds the concatenated
        digests of the ``left`` and ``right`` siblings of the node on the row's path.
        """
        unedited = self.leaves.withColumn("edited", F.lit(None).cast("string"))
        return self._versions(unedited).drop("copies", "version_root")

    def versions(self, edits: DataFrame) -> DataFrame:
        """Return the :meth:`proofs`, each with the tree version produced by editing only that row.

        ``edits`` has each row's :func:`leaf_digest` before (``leaf``) and after (``edited``) the edit.
        ``copies`` lists the digests of a version's new nodes, from its leaf to its ``version_root``.
        A row with no edit or a no-op edit has no copies and keeps the original root. A row with several
        distinct edits appears once per edit, and edits of unknown leaves are ignored.
        """
        changed = edits.filter("leaf <> edited").select("leaf", "edited").distinct()
        return self._versions(join_summary(self.leaves, changed, "leaf"))

    def _versions(self, leaves: DataFrame) -> DataFrame:
        # Block rows have a null position, so each sorts before its leaves.
        rows = (
            leaves.withColumn(
                "block", truncating_div(F.col("position"), self.shape.block_width)
            )
            .drop("leaf")
            .unionByName(self.blocks, allowMissingColumns=True)
            .repartition("tree", "block")
            .sortWithinPartitions("tree", "block", "position")
            .select("position", "doc_id", "edited", "height", "digests", "above")
        )
        return map_rows(
            rows,
            partial(_build_versions, self.shape),
            _VERSION_SCHEMA,
            _PROOFS_PER_BATCH,
        )


def build_manifest(docs: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
    """Build the Merkle manifest of ``docs``, which must have the ``LEAF_FIELDS`` columns.

    Sources are ordered by their UTF-8 bytes, and null is a separate source that sorts first. Within a
    source, null ids sort first, rows with the same id are ordered by leaf digest, and each duplicate row
    gets its own leaf. Null and empty texts hash differently, and long texts are not truncated. Other
    columns are ignored. A source's only leaf is also its subroot, and empty input gives no rows and no root.
    """
    source_key = F.coalesce(
        F.concat(F.lit(" "), F.col("source").cast("string")), F.lit("")
    ).cast("binary")
    hashed = store(
        docs.select(
            source_key.alias("source"),
            F.col("doc_id").cast("long"),
            leaf_digest().alias("leaf"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    ordered = Sequences.by_order(hashed, ["source"], ["doc_id", "leaf", "serial"]).rows
    source_stats = ordered.groupBy("source").agg(
        F.min(ORDINAL_COLUMN).alias("first"), shape.height(F.count("*")).alias("height")
    )
    sources = Sequences.by_order(source_stats, [], ["source"]).rows.withColumnRenamed(
        ORDINAL_COLUMN, "tree"
    )
    max_height, top_tree_height = sources.agg(
        F.zeroifnull(F.max("height")), shape.height(F.count("*"))
    ).first()
    leaves = store(
        join_summary(ordered, sources, "source", "inner").selectExpr(
            "doc_id", "leaf", "tree", f"{ORDINAL_COLUMN} - first AS position", "height"
        )
    )

    tiers = _build_tiers(leaves.withColumnRenamed("leaf", "digest"), max_height, shape)
    subroots = (
        reduce(DataFrame.union, tiers)
        .filter(F.col("height") <= shape.block_levels)
        .selectExpr("tree AS position", "top AS digest")
        .withColumns({"tree": F.lit(_TOP_TREE_ID), "height": F.lit(top_tree_height)})
    )
    leaf_tier, *upper_tiers = *tiers, *_build_tiers(subroots, top_tree_height, shape)
    paths = docs.sparkSession.range(0).select(
        F.inline(F.array().cast(f"array<struct<{_PATH_SCHEMA}>>"))
    )
    for blocks in reversed(upper_tiers):
        child_paths = map_rows(
            _with_ancestor_path(blocks, paths, shape),
            partial(_compute_paths, shape),
            _PATH_SCHEMA,
            _PROOFS_PER_BATCH,
        )
        paths = paths.union(store(child_paths))
    return Manifest(
        leaves.drop("height"), _with_ancestor_path(leaf_tier, paths, shape), shape
    )


def _build_tiers(
    nodes: DataFrame, max_height: int, shape: TreeShape
) -> list[DataFrame]:
    """Build one DataFrame of blocks per tier, bottom-up, from each tree's ``digest`` at each ``position``."""
    tiers = []
    for tier in range(max(max_height - 1, 0) // shape.block_levels + 1):
        block = truncating_div(F.col("position"), shape.block_width).alias("block")
        ordered_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
            "digest"
        ].alias("digests")
        grouped = nodes.groupBy("tree", F.lit(tier).alias("tier"), block, "height").agg(
            ordered_digests
        )
        tiers.append(
            store(
                map_rows(
                    grouped,
                    partial(_compute_block_roots, shape),
                    _BLOCK_SCHEMA,
                    batch_rows=100,
                )
            )
        )
        non_root_blocks = (
            tiers[-1]
            .withColumn("height", F.col("height") - shape.block_levels)
            .filter("height > 0")
        )
        nodes = non_root_blocks.selectExpr(
            "tree", "block AS position", "top AS digest", "height"
        )
    return tiers


def _with_ancestor_path(
    blocks: DataFrame, paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add the ancestor path of each block's root, looked up in the next tier, or in the top tree for a subroot."""
    next_tier_key = F.struct(
        "tree", (F.col("tier") + 1).alias("tier"), F.col("block").alias("position")
    )
    top_tree_key = F.struct(
        F.lit(_TOP_TREE_ID).alias("tree"),
        F.lit(0).alias("tier"),
        F.col("tree").alias("position"),
    )
    node_key = F.when(F.col("height") > shape.block_levels, next_tier_key).otherwise(
        top_tree_key
    )
    paths_by_node = paths.select(F.struct(*_NODE_KEY).alias("node"), "above")
    return (
        blocks.withColumn("node", node_key)
        .join(paths_by_node, "node", "left")
        .drop("node")
    )


def _compute_block_roots(shape: TreeShape, blocks: Rows) -> Rows:
    for *block_key, height, digests in blocks:
        yield *block_key, height, digests, shape.grow(digests, height).digest


def _compute_paths(shape: TreeShape, blocks: Rows) -> Rows:
    for tree, tier, block, height, digests, _, ancestors in blocks:
        block_root = shape.grow(digests, height)
        ancestor_path = _parse_path(ancestors)
        for position in range(
            block * shape.block_width, block * shape.block_width + len(digests)
        ):
            path = shape.path(block_root, height, position) + ancestor_path
            yield tree, tier, position, [
                (i, [child.digest for child in node.children]) for node, i in path
            ]


def _parse_path(steps: Iterable[Mapping]) -> Path:
    return [(Node.over(map(Node, step["run"])), int(step["place"])) for step in steps]


def _build_versions(shape: TreeShape, rows: Rows) -> Rows:
    for position, doc_id, edited_leaf, *block in rows:
        if position is None:
            height, digests, ancestors = block
            block_root = shape.grow(digests, height)
            ancestor_path = _parse_path(ancestors)
            continue
        path = shape.path(block_root, height, position) + ancestor_path
        path_digests = [
            digests[position % shape.block_width],
            *(node.digest for node, _ in path),
        ]
        proof = [
            (_concat_digests(children[:i]), _concat_digests(children[i + 1 :]))
            for (_, children), i in path
        ]
        copies = (
            [node.digest for node in copy_path(path, edited_leaf)]
            if edited_leaf
            else []
        )
        yield doc_id, path_digests[0], path_digests[height], path_digests[
            -1
        ], proof, copies, (copies or path_digests)[-1]


def _concat_digests(nodes: Sequence[Node]) -> str:
    return "".join([node.digest for node in nodes])
