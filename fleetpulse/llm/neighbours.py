"""Approximate nearest neighbour search with one HNSW graph per shard and a global top-k merge.

Centroids fitted on a bounded sample partition the vector space into cells, and a query probes only the
nearest cells. Each cell is hash-partitioned into one or more shards to avoid skew from dense clusters.
The index is a regular table with one row of flat arrays per shard, so it can be written once and reused.

Rows are dropped if ``vec_id`` is null, or if ``embedding`` is null, empty, all zeros, or contains a
null or non-finite value. Rows are deduplicated, other columns are ignored, and only vectors with the
same dimensionality are compared.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fleetpulse.llm.arrays import concat_ranges
from fleetpulse.llm.cells import Cells
from fleetpulse.llm.corpus import store
from fleetpulse.llm.small_world import HnswGraph
from fleetpulse.llm.tasks import Rows, map_rows, apply_arrow_udf
from fleetpulse.operators.joins import join_summary


def build_index(
    vectors: DataFrame,
    shard_rows: int = 10_000,
    degree: int = 16,
    beam: int = 100,
    sample_rows: int = 16_384,
    recall: float = 0.99,
) -> DataFrame:
    """Build an index over the valid rows of ``vectors``, with about ``shard_rows`` rows per shard.

    Cells are fitted on at most ``sample_rows`` rows, with at most one cell per 16 sampled rows. The same
    sample is used to estimate how many cells a query must probe to reach the target ``recall``.

    Returns:
        One row per shard: its distinct ``vectors`` and the graph's ``neighbours`` (both flattened), each
        vector's ``ids`` with offsets in ``id_starts``, the row count ``rows``, and the cell's ``centroid``.
    """
    spark = vectors.sparkSession
    valid_df = store(_filter_valid_vectors(vectors))
    cells = spark.sparkContext.broadcast(
        _fit_cells(valid_df, shard_rows, sample_rows, recall)
    )
    assigned_df = store(
        valid_df.withColumn(
            "cell",
            apply_arrow_udf(spark, partial(_assign_cells, cells), "int", "embedding"),
        )
    )
    # The unpartitioned window is safe because the sample size bounds the number of cells.
    cumulative_shards = (
        F.sum("shards").over(Window.orderBy("dimensions", "cell")).cast("int")
    )
    shard_ranges_df = store(
        assigned_df.groupBy("dimensions", "cell")
        .agg(
            F.greatest(F.round(F.count("*") / shard_rows), F.lit(1))
            .cast("int")
            .alias("shards")
        )
        .withColumn("first", cumulative_shards - F.col("shards"))
    )
    num_shards = shard_ranges_df.agg(F.sum("shards")).first()[0] or 1
    sharded_df = join_summary(
        assigned_df, shard_ranges_df, ["dimensions", "cell"], "inner"
    ).selectExpr(
        "first + pmod(hash(vec_id, embedding), shards) AS shard",
        "dimensions",
        "cell",
        "vec_id",
        "embedding",
    )
    return store(
        map_rows(
            sharded_df.repartitionById(num_shards, "shard").sortWithinPartitions(
                "shard", "vec_id"
            ),
            partial(_build_shards, cells, degree, beam),
            f"shard int, dimensions int, degree int, vectors {dict(valid_df.dtypes)['embedding']},"
            " neighbours array<int>, ids array<long>, id_starts array<long>, rows long,"
            " centroid array<double>, probes int",
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 10,
    beam: int = 256,
    block_rows: int = 4096,
) -> DataFrame:
    """Find each query's ``count`` approximate nearest neighbours by Euclidean distance, excluding its own id.

    Queries are routed to the shards of their nearest cells and searched in batches of ``block_rows``. An id
    with several vectors is scored by its closest one. A query with no candidates produces no rows.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in double
        precision. Ties are broken by the smaller id.
    """
    cells_df = index.groupBy("dimensions", "probes", "centroid").agg(
        F.sum("rows"), F.min("shard"), F.count("*")
    )
    routes = defaultdict(list)
    for dimensions, *cell in cells_df.collect():
        routes[dimensions].append(cell)
    num_shards = sum(cell[-1] for cells in routes.values() for cell in cells) or 1
    routed_queries_df = map_rows(
        _filter_valid_vectors(queries),
        partial(
            _route_queries,
            index.sparkSession.sparkContext.broadcast(dict(routes)),
            count,
        ),
        "shard int, query_id long, query array<double>",
    )
    # Sort each shard's graph ahead of its queries so the graph is only sent once.
    graphs_df = index.select(
        "shard", "dimensions", "degree", "vectors", "neighbours", "ids", "id_starts"
    )
    search_input_df = graphs_df.unionByName(
        routed_queries_df, allowMissingColumns=True
    ).repartitionById(num_shards, "shard")
    candidates_df = map_rows(
        search_input_df.sortWithinPartitions("shard", F.isnull("degree")),
        partial(_search_shards, count, beam, block_rows),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates_df.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= count)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        vectors.filter(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .select(F.col("vec_id").cast("long"), embedding.alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
        .distinct()
    )


def _group_by_dimension(
    embeddings: pa.Array,
) -> Mapping[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimensionality to its row mask and the matrix of matching vectors."""
    lengths = embeddings.value_lengths().to_numpy()
    masks = {length: lengths == length for length in np.unique(lengths).tolist()}
    return {
        n: (mask, embeddings.filter(mask).flatten().to_numpy().reshape(-1, n))
        for n, mask in masks.items()
    }


def _fit_cells(
    valid_df: DataFrame, shard_rows: int, sample_rows: int, recall: float
) -> Mapping[int, Cells]:
    """Fit cells for each dimensionality in the sample. Unsampled ones later fall back to a single cell."""
    step = math.ceil(valid_df.count() / sample_rows) or 1
    sample = (
        valid_df.filter(F.xxhash64("vec_id", "embedding") % step == 0)
        .limit(sample_rows)
        .toArrow()
    )
    return {
        dimensions: Cells.fit(
            vectors, math.ceil(len(vectors) * step / shard_rows), recall
        )
        for dimensions, (_, vectors) in _group_by_dimension(
            sample["embedding"].combine_chunks()
        ).items()
    }


def _get_cells_for_dimension(
    cells: Broadcast[Mapping[int, Cells]], dimensions: int
) -> Cells:
    return cells.value.get(dimensions) or Cells(np.zeros((1, dimensions)), probes=1)


def _assign_cells(
    cells: Broadcast[Mapping[int, Cells]], embeddings: pa.Array
) -> np.ndarray:
    cell_ids = np.zeros(len(embeddings), np.int32)
    for dimensions, (mask, vectors) in _group_by_dimension(embeddings).items():
        cell_ids[mask] = _get_cells_for_dimension(cells, dimensions).holding(vectors)
    return cell_ids


def _route_queries(
    routes: Broadcast[Mapping[int, list]], count: int, rows: Rows
) -> Rows:
    route_arrays = {
        length: list(map(np.array, zip(*sorted(cells))))
        for length, cells in routes.value.items()
    }
    for query_id, query, dimensions in rows:
        if dimensions in route_arrays:
            probes, centroids, cell_sizes, first_shards, shard_counts = route_arrays[
                dimensions
            ]
            probed_cells = Cells(centroids, probes[0]).to_visit(
                query, cell_sizes, count
            )
            for shard in concat_ranges(
                first_shards[probed_cells], shard_counts[probed_cells]
            ).tolist():
                yield shard, query_id, query.astype(np.float64)


def _build_shards(
    cells: Broadcast[Mapping[int, Cells]], degree: int, beam: int, rows: Rows
) -> Rows:
    for (shard, dimensions, cell), group in groupby(rows, itemgetter(0, 1, 2)):
        ids, vectors = map(np.array, zip(*(row[3:] for row in group)))
        # Deduplicate vectors into one node so that copies do not fill each other's neighbour lists.
        vectors, node_ids = np.unique(vectors, axis=0, return_inverse=True)
        permutation = np.random.default_rng(shard).permutation(len(vectors))
        vectors = vectors[permutation]
        node_ids = permutation.argsort()[node_ids.ravel()]
        graph = HnswGraph(vectors, degree, beam=beam)
        ids_by_node = ids[node_ids.argsort(kind="stable")], np.concatenate(
            [[0], np.cumsum(np.bincount(node_ids))]
        )
        routing_info = (
            len(ids),
            _get_cells_for_dimension(cells, dimensions).centroids[cell],
            _get_cells_for_dimension(cells, dimensions).probes,
        )
        yield shard, dimensions, degree, vectors.ravel(), graph.neighbours, *ids_by_node, *routing_info


def _search_shards(count: int, beam: int, block_rows: int, rows: Rows) -> Rows:
    for _, group in groupby(rows, itemgetter(0)):
        dimensions, degree, vectors, neighbours, ids, id_starts = next(group)[1:7]
        vectors = vectors.reshape(-1, dimensions)
        graph = HnswGraph(vectors, degree, neighbours)
        # Ids are sorted within a node, so only the first count + 1 can win a tie (one may be the query's id).
        candidate_counts = np.minimum(np.diff(id_starts), count + 1)
        while batch := [row[-2:] for row in islice(group, block_rows)]:
            query_ids, queries = map(np.array, zip(*batch))
            for query_id, query, nodes in zip(
                query_ids.tolist(), queries, graph.search(queries, beam)
            ):
                scores = np.repeat(
                    np.linalg.norm(vectors[nodes] - query, axis=1),
                    candidate_counts[nodes],
                )
                candidate_ids = ids[
                    concat_ranges(id_starts[nodes], candidate_counts[nodes])
                ]
                nearest: dict[int, float] = {}
                for i in np.lexsort((candidate_ids, scores)):
                    if len(nearest) == count:
                        break
                    if candidate_ids[i] != query_id:
                        nearest.setdefault(int(candidate_ids[i]), float(scores[i]))
                yield from ((query_id, *neighbour) for neighbour in nearest.items())
