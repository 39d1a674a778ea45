"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.darts import dart_minhash
from fleetpulse.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    random_text,
    rows_match,
)


def bag(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force(rows):
    """Return the near-duplicate clusters as lists of rows."""
    bags, labels = [bag(text) for _, text in rows], list(range(len(rows)))
    totals = [counts.total() for counts in bags]
    for a, b in combinations(range(len(rows)), 2):
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if 5 * overlap >= 4 * (totals[a] + totals[b] - overlap):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [row for row, label in zip(rows, labels) if label == cluster_id]
        for cluster_id in set(labels)
    ]


def min_doc_id(members):
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def expected_memberships(rows):
    return [
        (row[0], min_doc_id(members), len(members))
        for members in brute_force(rows)
        for row in members
    ]


def make_near_duplicate_rows():
    rng = random.Random(3)
    base = random_text(1, 200)
    boilerplate = random_text(2, 150)
    chain_words = random_text(3, 500).split()
    texts = [
        replace_words(
            base, *rng.sample(range(200), rng.randint(2, 6)), mark=f"m{n % 9}"
        )
        for n in range(70)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 10)]
    texts += [f"{boilerplate} {random_text(100 + n // 2, 15 + n)}" for n in range(40)]
    # Pairs exactly at and just below the similarity threshold, for both distinct and weighted shingles.
    texts += [
        random_text(4, 84),
        random_text(4, 104),
        random_text(5, 83),
        random_text(5, 104),
        "ho " * 84,
        "HO " * 104,
        "ho " * 20,
    ]
    texts += [
        "Two words",
        "two\nwords",
        "words two",
        replace_words(random_text(9009, 60_000), 5, 59_000),
    ]
    texts += [random_text(6, 30)] * 50
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, random_text(6, 30)),
        (0, replace_words(texts[0], 1)),
    ]


@pytest.mark.parametrize("tile_bytes", [2**20, 12_000])
def test_clusters_match_brute_force(spark, tile_bytes):
    rows = make_near_duplicate_rows()
    actual = cluster_near_duplicates(
        documents(spark, rows), NearDedupConfig(tile_bytes=tile_bytes)
    ).collect()
    assert rows_match((row[:3] for row in actual), expected_memberships(rows))
    canonical_ids = [(min_doc_id(members),) for members in brute_force(rows)]
    assert rows_match(
        (row[:1] for row in actual if not row.is_duplicate), [*canonical_ids, (9005,)]
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        *make_edge_case_rows(),
        (2, random_text(1, 90)),
        (1, replace_words(random_text(1, 90), 40)),
        (None, random_text(1, 90)),
    ]
    docs_df = documents(spark, rows)
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert set(deduped_rows) <= set(docs_df.collect())
    assert rows_match(
        (row[:1] for row in deduped_rows),
        ((min_doc_id(members),) for members in brute_force(rows)),
    )


def test_empty_corpus(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_clusters_match_brute_force_on_sample_corpus(spark, data_dir):
    source = str(data_dir / "sf0.001")
    rows = read_corpus(spark, source).select("doc_id", "text").collect()
    assert rows_match(
        (row[:3] for row in queries.near_dedup(spark, source).collect()),
        expected_memberships(rows),
    )


@pytest.mark.parametrize("elements", [2, 30, 5000])
def test_signature_agreement_estimates_weighted_jaccard_similarity(elements):
    rng = np.random.default_rng(elements)
    element_ids = rng.integers(0, 2**64, elements, np.uint64)
    weights_a, weights_b = rng.uniform(0.5, 4, (2, elements))
    agreement = (
        dart_minhash(element_ids, weights_a, 4000)
        == dart_minhash(element_ids[::-1], weights_b[::-1], 4000)
    ).mean()
    assert agreement == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.03,
    )
