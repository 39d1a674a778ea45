"""Test approximate nearest-neighbour search against brute force."""

import math
from heapq import nsmallest

import numpy as np
import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.cells import Cells
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.neighbours import build_index, search_index
from fleetpulse.llm.small_world import HnswGraph
from tests.llm.support import rows_match


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<float>, shard string"
    return spark.createDataFrame([(*row, "extra") for row in rows], schema)


def test_narrow_beam_has_high_recall_on_large_shard():
    vectors, query_vectors = np.split(
        np.random.default_rng(1).normal(size=(5100, 24)), [5000]
    )
    graph = HnswGraph(vectors, degree=16)
    actual = HnswGraph(vectors, 16, graph.neighbours).search(query_vectors, beam=40)
    expected = (
        np.linalg.norm(vectors - query, axis=1).argsort()[:10]
        for query in query_vectors
    )
    assert (
        np.mean(
            [np.isin(exact, nodes).mean() for exact, nodes in zip(expected, actual)]
        )
        > 0.95
    )


def test_recall_and_exact_scores_on_sample_corpus(spark, large_sample):
    vectors = {
        row.vec_id: row.embedding
        for row in read_corpus(spark, large_sample, "embeddings").collect()
    }
    actual = queries.nearest_neighbours(spark, large_sample).collect()
    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for vec_id in nsmallest(
            10,
            vectors.keys() - {query_id},
            lambda n: math.dist(vectors[n], vectors[query_id]),
        )
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.95 * len(
        expected
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-13
        )


def make_unclustered_points(count):
    """Generate unclustered points in a random 6-dimensional subspace of a 24-dimensional space."""
    rng = np.random.default_rng(2)
    return (rng.normal(size=(count, 6)) @ rng.normal(size=(6, 24))).astype(np.float32)


def test_recall_when_probing_subset_of_shards(spark):
    points = make_unclustered_points(6000)
    vectors_df = make_embeddings_df(spark, list(enumerate(points.tolist())))
    index_df = build_index(vectors_df, shard_rows=200, sample_rows=2000)
    n_shards, max_probes, n_indexed = index_df.selectExpr(
        "count(*)", "max(probes)", "sum(size(ids))"
    ).first()
    assert n_shards >= 25 and max_probes < n_shards / 2 and n_indexed == 6000
    actual = set(
        search_index(index_df, vectors_df.filter("vec_id < 80"))
        .select("query_id", "vec_id")
        .collect()
    )
    expected = {
        (n, m)
        for n in range(80)
        for m in np.linalg.norm(points - points[n], axis=1).argsort()[1:11]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.97 * len(
        expected
    )


def test_probe_count_grows_sublinearly_with_cell_count():
    coarse_probes, fine_probes = (
        Cells.fit(make_unclustered_points(16_000), n_cells, recall=0.99).probes
        for n_cells in (30, 480)
    )
    assert fine_probes < 4 * coarse_probes


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = make_embeddings_df(
        spark, [(n, [1.0, 1.0 if n % 3 == 0 else n + 9.0]) for n in range(900)]
    )
    index_df = build_index(vectors_df, shard_rows=100)
    result_df = search_index(
        index_df, vectors_df.filter("vec_id IN (3, 600)"), block_rows=1
    )
    expected = {3: [0, *range(6, 33, 3)], 600: range(0, 30, 3)}
    assert rows_match(
        result_df.collect(),
        (
            (query_id, rank, vec_id, 0.0)
            for query_id in expected
            for rank, vec_id in enumerate(expected[query_id], 1)
        ),
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 2.0, 3.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_embeddings_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10)]
    )
    queries_df = vectors_df.union(make_embeddings_df(spark, [(4, [1.0])]))
    assert rows_match(
        search_index(build_index(vectors_df), queries_df).collect(),
        [(1, 1, 2, 5.0), (2, 1, 1, 5.0)],
    )


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).collect() == []
    assert search_index(build_index(single_row_df), empty_df).collect() == []
