"""Near-duplicate clustering using LSH over DartMinHash signatures, with exact verification.

Each text is a bag of lowercased word shingles weighted by frequency. Two texts share an *edge* if their
weighted Jaccard similarity reaches a threshold, and a cluster is a connected component of that graph.
Texts whose signatures match in a band share a *bucket*. Buckets are never self-joined into all pairs,
because a skewed bucket may hold a third of the corpus. Instead:

1. Compare each text with the *leader* of each of its buckets, the member with the most bucket collisions.
   Among edited copies the leader is the original, so this step finds nearly all clusters.
2. In buckets that still span several components, prune texts with too much shingle weight that occurs in
   no other component. This removes heavily edited texts and texts that only share boilerplate.
3. Compare the remaining texts exactly, in bounded-size tiles that emit only edges that merge components.

No match within a bucket is missed. With the default bands, the probability that a matching pair shares no
bucket is 3 in a million exactly at the threshold, and below 1e-12 at similarity 0.9.

Rows are selected by row address during the scan, so each distinct text's signature is computed once and
only texts that share a bucket are shuffled.
"""

from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import flag_changes, mix64, shingle_hashes
from fleetpulse.llm.corpus import store, text_or_empty
from fleetpulse.llm.darts import dart_minhash
from fleetpulse.llm.tasks import Rows, map_rows, apply_text_udf
from fleetpulse.operators.components import connected_components
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.row_addresses import ROW_ADDRESS_COLUMN, Addressed

# Texts are keyed by two independent 64-bit hashes.
_TEXT_KEY = ["digest", "second_digest"]
# Fixed per-text overhead used when sizing tiles, which bounds the number of short texts in a tile.
_BYTES_PER_TEXT = 2048
_EDGE_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class NearDedupConfig:
    """Matching thresholds and LSH settings for near-duplicate detection.

    Attributes:
        similarity: Minimum weighted Jaccard similarity for two texts to be near duplicates.
        shingle: Words per shingle. A shorter text is treated as one shingle.
        bands, band_size: Number of LSH bands in a signature, and number of hash values per band.
        tile_bytes: Approximate size of the text in a tile, in bytes.
    """

    similarity: float = 0.8
    shingle: int = 5
    bands: int = 32
    band_size: int = 5
    tile_bytes: int = 2**20

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct shingle hashes in ascending order, and their counts."""
        words = text.lower().encode().split()
        shingles = np.sort(shingle_hashes(words, min(self.shingle, len(words))))
        run_starts = np.flatnonzero(flag_changes(shingles))
        return (
            shingles[run_starts],
            np.append(run_starts[1:], len(shingles)) - run_starts,
        )

    def buckets(self, text: str) -> np.ndarray:
        """Return one LSH bucket hash per band of the text's signature."""
        signature = dart_minhash(*self.bag(text), self.bands * self.band_size)
        return mix64(signature).reshape(self.bands, -1).sum(axis=1).view(np.int64)

    def linked(
        self, overlap: np.ndarray | Column, total_weight: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether two bags meet the similarity threshold, given their overlap and combined weight."""
        return overlap / (total_weight - overlap) >= self.similarity


def cluster_near_duplicates(
    docs: DataFrame, near: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Texts without words, including null texts, form one cluster. Ids may be null or non-unique, other
    columns are ignored, long texts are not truncated, and empty input gives empty output.

    Returns:
        One row per input row, with ``doc_id``, ``class_id`` (the cluster's smallest id, or null if it
        has none), ``class_size`` (its row count) and ``is_duplicate``. The flag is false only for the row
        with the smallest id and its exact duplicates. Ties between texts with that id are broken by hash.
    """
    texts = Addressed.of(docs.select("doc_id", "text"))
    clustered = join_summary(
        texts.rows.select("doc_id", *_text_key_columns()),
        _cluster_distinct_texts(texts, near),
        _TEXT_KEY,
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("class_id")) & F.col("leads")
    return clustered.select(
        "doc_id", "class_id", "class_size", (~is_canonical).alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, near: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with all its columns."""
    wrapped = Addressed.of(docs.select(F.struct("*").alias("doc")))
    texts = replace(
        wrapped, rows=wrapped.rows.select("doc.doc_id", "doc.text", ROW_ADDRESS_COLUMN)
    )
    return wrapped.at(_cluster_distinct_texts(texts, near).filter("leads")).select(
        "doc.*"
    )


def _text_key_columns() -> list[Column]:
    return [
        F.xxhash64(F.lit(seed), text_or_empty()).alias(name)
        for seed, name in enumerate(_TEXT_KEY)
    ]


def _cluster_distinct_texts(docs: Addressed, near: NearDedupConfig) -> DataFrame:
    """Return each distinct text's first row address, its cluster, and whether it is canonical (``leads``)."""
    first_row = F.min(
        F.struct(
            F.isnull("doc_id"),
            F.col("doc_id").cast("long").alias("first_id"),
            ROW_ADDRESS_COLUMN,
        )
    )
    nodes = store(
        docs.rows.groupBy(*_text_key_columns())
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
        .select(*_TEXT_KEY, "first.first_id", f"first.{ROW_ADDRESS_COLUMN}", "copies")
        .withColumn("node", F.monotonically_increasing_id())
    )
    buckets = apply_text_udf(nodes.sparkSession, near.buckets, "array<long>").alias(
        "buckets"
    )
    node_buckets = store(
        docs.at(nodes)
        .select(ROW_ADDRESS_COLUMN, buckets)
        .join(nodes, ROW_ADDRESS_COLUMN)
        .select("node", "buckets")
    )
    candidates = store(_candidates(node_buckets))
    members = store(_pair_with_bucket_leaders(candidates))
    pairs = members.select("node", "leader").distinct()
    candidate_nodes = nodes.join(candidates, "node", "left_semi")
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = store(
        docs.at(candidate_nodes)
        .join(candidate_nodes, ROW_ADDRESS_COLUMN)
        .select("node", text)
    )

    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("leader", "leader_text"), "leader"
    )
    components = store(
        connected_components(
            map_rows(text_pairs, partial(_find_leader_edges, near), _EDGE_SCHEMA)
        )
    )
    labelled = _with_component(nodes, components)
    unresolved = store(
        _filter_multi_component_buckets(_with_component(members, components))
    )
    unresolved = store(
        _filter_multi_component_buckets(
            _filter_by_overlap_bound(unresolved, texts, near)
        )
    )
    if not unresolved.isEmpty():
        merged = connected_components(_find_edges_tiled(unresolved, texts, near)).toDF(
            "component", "merged"
        )
        labelled = join_summary(labelled, store(merged), "component")
        labelled = labelled.withColumn("component", F.coalesce("merged", "component"))

    clusters = labelled.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("node", F.struct(F.isnull("first_id"), "first_id", *_TEXT_KEY)).alias(
            "first_node"
        ),
    )
    return join_summary(labelled, clusters, "component", "inner").selectExpr(
        ROW_ADDRESS_COLUMN,
        *_TEXT_KEY,
        "class_id",
        "class_size",
        "node = first_node AS leads",
    )


def _candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets``. ``centrality`` is the sum of their sizes plus a hash tie-breaker."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    centrality = F.sum("count") + F.pmod(F.xxhash64("node"), 2**20) / 2**20
    return (
        join_summary(
            members,
            members.groupBy("bucket").count().filter("count > 1"),
            "bucket",
            "inner",
        )
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"), centrality.alias("centrality"))
    )


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each non-leader ``node`` of a ``bucket`` with its ``leader`` and the leader's ``centrality``."""
    members = candidates.select(
        F.explode("buckets").alias("bucket"), "node", "centrality"
    )
    leaders = members.groupBy("bucket").agg(*_leader_aggregates("node"))
    return join_summary(members.drop("centrality"), leaders, "bucket", "inner").filter(
        "node <> leader"
    )


def _leader_aggregates(node_col: str) -> list[Column]:
    return [
        F.max_by(node_col, "centrality").alias("leader"),
        F.max("centrality").alias("centrality"),
    ]


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component."""
    return (
        rows.groupBy(key)
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    return join_summary(
        members, _multi_component_keys(members, "bucket"), "bucket", "left_semi"
    )


def _filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Keep the members whose upper bound on similarity to another component meets the threshold.

    The bound assumes that all shingles a member shares with other components occur in a single text,
    whose total weight is at least the minimum in the bucket.
    """
    shingles = store(
        map_rows(
            texts.join(members.select("node", "component").distinct(), "node"),
            partial(_emit_weighted_shingles, near),
            "shingle long, node long, component long, weight long",
        )
    )
    shared, total = F.col("shared"), F.col("total")
    weights = (
        join_summary(shingles, _multi_component_keys(shingles, "shingle"), "shingle")
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("mixed"), F.col("weight"))).alias("shared"),
            F.sum("weight").alias("total"),
        )
    )
    weighted_members = store(
        members.join(weights.filter(near.linked(shared, total + shared)), "node")
    )
    min_weights = weighted_members.groupBy("bucket").agg(
        F.min("total").alias("lightest")
    )
    candidates = join_summary(weighted_members, min_weights, "bucket").filter(
        near.linked(shared, total + F.col("lightest"))
    )
    return store(candidates.select(members.columns))


def _find_edges_tiled(
    members: DataFrame, texts: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Find edges ``(a, b)`` between components that share a bucket, using tiled pairwise comparison.

    Components are grouped by the most central leader of their buckets (the ``home`` column), so even a
    large bucket spans few groups. Each group is split into tiles, and tiles are compared pairwise
    within and between groups that share a bucket. A component too large for one tile gets its own
    group with a negative id, whose tiles need not be compared with each other.
    """
    member_texts = store(
        members.groupBy("node", "component")
        .agg(*_leader_aggregates("leader"))
        .join(texts, "node")
    )
    size_in_tiles = F.sum(F.octet_length("text") + _BYTES_PER_TEXT) / near.tile_bytes
    group_id = F.when(size_in_tiles > 1, -1 - F.col("component")).otherwise(
        F.max_by("leader", "centrality")
    )
    component_groups = member_texts.groupBy("component").agg(
        size_in_tiles.alias("load"), group_id.alias("home")
    )
    tile_counts = component_groups.groupBy("home").agg(
        F.ceil(F.sum("load")).alias("tiles")
    )
    component_groups = store(join_summary(component_groups, tile_counts, "home"))
    bucket_groups = (
        members.join(component_groups, "component")
        .select("bucket", "home", "tiles")
        .distinct()
    )
    group_pairs = (
        bucket_groups.join(
            bucket_groups.toDF("bucket", "other", "other_tiles"), "bucket"
        )
        .filter("home <> other OR home >= 0")
        .select("home", "other", "other_tiles")
        .distinct()
    )
    tile_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "tiles"))
    tile_pair_texts = (
        join_summary(
            member_texts.join(component_groups, "component"),
            group_pairs,
            "home",
            "inner",
        )
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1)))
        .withColumn(
            "meeting",
            F.xxhash64(F.sort_array(F.array(tile_id, F.xxhash64("other", "tile")))),
        )
        .select("meeting", "component", "text")
    )
    partitioned = tile_pair_texts.repartition("meeting").sortWithinPartitions("meeting")
    return map_rows(partitioned, partial(_find_tile_edges, near), _EDGE_SCHEMA)


def _find_leader_edges(near: NearDedupConfig, rows: Rows) -> Rows:
    cached_bag = lru_cache(maxsize=1)(near.bag)
    for leader, node, text, leader_text in rows:
        (shingles, weights), (leader_shingles, leader_weights) = near.bag(
            text
        ), cached_bag(leader_text)
        indices = leader_shingles.searchsorted(shingles, "right") - 1
        overlap = np.minimum(weights, leader_weights[indices])[
            leader_shingles[indices] == shingles
        ].sum()
        if near.linked(overlap, weights.sum() + leader_weights.sum()):
            yield leader, node


def _emit_weighted_shingles(near: NearDedupConfig, rows: Rows) -> Rows:
    for node, text, component in rows:
        shingles, weights = near.bag(text)
        for shingle, weight in zip(shingles.view(np.int64).tolist(), weights.tolist()):
            yield shingle, node, component, weight


def _find_tile_edges(near: NearDedupConfig, rows: Rows) -> Rows:
    for _, tile_pair_rows in groupby(rows, itemgetter(0)):
        labels, bags = zip(
            *((component, near.bag(text)) for _, component, text in tile_pair_rows)
        )
        labels = np.array(labels)
        shingles, weights = map(np.concatenate, zip(*bags))
        offsets = np.cumsum([0, *(len(bag[0]) for bag in bags)])
        totals = np.add.reduceat(weights, offsets[:-1])
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        current_weights = np.zeros(len(unique_shingles), np.int64)
        for i in range(1, len(labels)):
            start, end = offsets[i], offsets[i + 1]
            current_weights[shingle_ids[start:end]] = weights[start:end]
            shared_weights = np.minimum(
                current_weights[shingle_ids[:start]], weights[:start]
            )
            overlaps = np.add.reduceat(shared_weights, offsets[:i])
            current_weights[shingle_ids[start:end]] = 0
            is_similar = near.linked(overlaps, totals[:i] + totals[i])
            for other_label in set(labels[:i][is_similar]) - {labels[i]}:
                yield int(labels[i]), int(other_label)
                labels[labels == other_label] = labels[i]
