"""Test decontamination against a brute-force comparison of every window with every benchmark item."""

import random
import re
from collections import Counter

import pytest

from fleetpulse.llm import decontamination, queries
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    within_radius,
)
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    random_text,
    has_python_stage,
    rows_match,
)

BENCHMARK_ITEMS = [
    (n, random_text(n, n_words)) for n, n_words in enumerate((5, 14, 40, 49, 60, 120))
]
BENCHMARK_ITEMS += [
    (6, "ha " * 20 + "ho"),
    (7, "far too short"),
    (8, None),
    (None, random_text(9, 30)),
    (10, random_text(2, 37)),
]
BENCHMARK_ITEMS += [
    (11, "far too short indeed"),
    (12, "na ni nu " * 9 + random_text(12, 20)),
]


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def brute_force(text, items):
    shingles_by_size = {size: shingles(split_words(text), size) for size in range(1, 6)}
    matches = set()
    for item_id, item in items:
        size = min(len(split_words(item)), 5) or 1
        doc_shingles, item_counts = shingles_by_size[size], Counter(
            shingles(split_words(item), size)
        )
        if item_counts.keys().isdisjoint(doc_shingles):
            continue
        width = item_counts.total()
        windows = (
            Counter(doc_shingles[i : i + width])
            for i in range(max(len(doc_shingles) - width + 1, 1))
        )
        max_jaccard = max(
            (window & item_counts).total() / (window | item_counts).total()
            for window in windows
        )
        if max_jaccard >= 0.8:
            matches.add((item_id, max_jaccard))
    return frozenset(matches)


def make_contaminated_rows():
    texts = []
    for item in filter(None, (text for _, text in BENCHMARK_ITEMS)):
        words = item.split()
        variants = [
            item,
            ", ".join(words).upper(),
            replace_words(item, 0),
            replace_words(item, 20),
            replace_words(item, 10, 30),
        ]
        variants += [
            " ".join(words[:20] + ["more"] + words[20:]),
            " ".join(words[: len(words) * 6 // 7]),
        ]
        texts += [
            *variants,
            *(
                f"{random_text(50, 30)}\n{variant} {random_text(51, n)}"
                for n, variant in enumerate(variants)
            ),
        ]
    texts += [
        "ha " * 200,
        f"{random_text(52, 3000)} {BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[4][1]} {BENCHMARK_ITEMS[1][1]}",
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, BENCHMARK_ITEMS[2][1]),
        (9006, BENCHMARK_ITEMS[3][1]),
        (0, texts[0]),
    ]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_shingles", [5_000_000, 0])
def test_matches_equal_brute_force(spark, broadcast_shingles):
    rows = make_contaminated_rows()
    config = ContaminationConfig(broadcast_shingles=broadcast_shingles)
    result_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, [*BENCHMARK_ITEMS, (99, BENCHMARK_ITEMS[1][1])]),
        config,
    )
    assert rows_match(
        (
            (doc_id, frozenset(match[:2] for match in matches))
            for doc_id, matches in result_df.collect()
        ),
        ((doc_id, brute_force(text, BENCHMARK_ITEMS)) for doc_id, text in rows),
    )
    assert not has_python_stage(result_df)


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(spark, make_contaminated_rows())
    clean_rows = (
        row for row in docs_df.collect() if not brute_force(row.text, BENCHMARK_ITEMS)
    )
    assert rows_match(
        drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)).collect(),
        clean_rows,
    )


def test_fingerprints_alone_prune_candidates(spark, monkeypatch):
    # All items have the same length and prefix, and documents contain only words from the items,
    # so only the fingerprints can prune candidates.
    items = [(n, f"{random_text(0, 10)} {random_text(n, 90)}") for n in range(1, 101)]
    rows = items + [
        (-n, f"{random_text(n, 50)} {random_text(n + 1, 50)}") for n in range(1, 100)
    ]
    candidates = []

    def within_radius_spy(*args):
        candidates.extend(within_radius(*args).collect())
        return within_radius(*args)

    monkeypatch.setattr(decontamination, "within_radius", within_radius_spy)
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert dict(result_df.select("doc_id", "matches.item_id").collect()) == {
        n: [n] * (n > 0) for n, _ in rows
    }
    assert len(items) <= len(candidates) < 0.02 * len(items) * len(rows)


def test_very_long_item_has_exact_score_and_offset(spark):
    item = random_text(1, 20_000)
    rows = [
        (
            1,
            f"{random_text(2, 500)} {replace_words(item, *range(50, 20_000, 100))} {random_text(3, 500)}",
        )
    ]
    (result,) = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, [(7, item)])
    ).collect()
    assert result.matches == [(7, (19_996 - 1000) / (19_996 + 1000), 500)]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert find_contamination(
        documents(spark, BENCHMARK_ITEMS[:1]), make_benchmark_df(spark, [])
    ).collect() == [(0, [])]


def test_block_lookup_finds_all_fingerprints_within_hamming_radius(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(63), n % 8 + 16))
        for n in range(400)
    ]
    probes_df = spark.createDataFrame(
        [(0, *row) for row in enumerate(fingerprints)],
        "key int, n int, fingerprint long",
    )
    index_df = spark.createDataFrame([(0, centre)], "key int, fingerprint long")
    actual = sorted(
        row.n for row in within_radius(probes_df, index_df, ["key"], 20).collect()
    )
    assert actual == [
        n
        for n, fingerprint in enumerate(fingerprints)
        if (fingerprint ^ centre).bit_count() <= 20
    ]


def test_report_matches_brute_force_on_sample_corpus(spark, sample):
    items = read_corpus(spark, sample, "benchmark").collect()
    expected = {
        row.doc_id: len(brute_force(row.text, items))
        for row in read_corpus(spark, sample).collect()
    }
    assert {
        row.doc_id: row.n_items
        for row in queries.decontamination(spark, sample).collect()
    } == expected
    assert any(expected.values())
