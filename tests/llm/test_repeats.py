"""Test word-level and byte-level substring deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import queries
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.repeats import merge_repeated_spans, with_repeated_windows
from fleetpulse.llm.substring_dedup import (
    ReferenceBlock,
    RelativeParser,
    remove_repeated_words,
)
from fleetpulse.llm.suffix_dedup import (
    SuffixSorter,
    remove_repeated_bytes,
    sort_suffixes,
)
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    random_text,
    rows_match,
)

FRAGMENTS = [b"a", b"\0", b"the quick brown ", b"fox jumps over"]


def brute_force(sequences, window):
    """Yield the length, removed spans and retained units (words or bytes) of each sequence."""
    counts = Counter(
        units[i : i + window]
        for units in sequences
        for i in range(len(units) - window + 1)
    )
    for units in sequences:
        removal_mask = [False] * len(units)
        for i in range(len(units) - window + 1):
            if counts[units[i : i + window]] > 1:
                removal_mask[i : i + window] = [True] * window
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(units)), removal_mask.__getitem__)
            if is_removed
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield len(units), spans, [
            unit for unit, is_removed in zip(units, removal_mask) if not is_removed
        ]


def by_words(rows, window):
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in rows]
    results = zip(rows, brute_force(words, window))
    return [
        (row[0], size, spans, " ".join(retained))
        for row, (size, spans, retained) in results
    ]


def by_bytes(rows, window):
    data = [(text or "").encode() for _, text in rows]
    return [
        (row[0], size, spans, bytes(retained))
        for row, (size, spans, retained) in zip(rows, brute_force(data, window))
    ]


def make_repetitive_rows():
    rng = random.Random(1)
    base = random_text(1, 300)
    passage = random_text(2, 55)
    words = base.split()
    texts = [
        base,
        base.replace(" ", " \n\t"),
        "a " * 400,
        "ab" * 150,
        f"{random_text(3, 40)} x {random_text(3, 40)}",
    ]
    texts += [
        f"{random_text(10 + n, n % 30)} {passage} {random_text(200 + n, n % 7)}"
        for n in range(60)
    ]
    texts += [
        replace_words(base, *rng.sample(range(300), n), mark=f"m{n}")
        for n in range(1, 9)
    ]
    texts += [
        f"{random_text(300 + n, 9)} {' '.join(words[n : 2 * n])} {random_text(400 + n, 9)}"
        for n in range(32, 39)
    ]
    texts += [random_text(500 + n // 2, 50)[: 198 + n // 2] + str(n) for n in range(8)]
    texts += [" ".join(rng.choices("ab", weights=(30, 1), k=200)) for _ in range(10)]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    ("remove", "expected", "window", "anchor_passages"),
    [
        (remove_repeated_words, by_words, 35, 4096),
        (remove_repeated_words, by_words, 35, 3),
        (remove_repeated_words, by_words, 4, 50),
        (remove_repeated_bytes, by_bytes, 200, 4096),
        (remove_repeated_bytes, by_bytes, 200, 3),
        (remove_repeated_bytes, by_bytes, 60, 50),
    ],
)
def test_removal_matches_brute_force(spark, remove, expected, window, anchor_passages):
    rows = make_repetitive_rows()
    cleaned_rows = remove(documents(spark, rows), window, anchor_passages).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), retained)
        for doc_id, size, spans, retained in cleaned_rows
    ]
    assert rows_match(actual, expected(rows, window))


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_corpus(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_noop_matcher_finds_only_exact_duplicate_documents(spark):
    class NoOpMatcher(RelativeParser):
        def sources(self, passages):
            return np.arange(len(super().sources(passages)))

    rows = make_repetitive_rows()
    result_df = with_repeated_windows(
        documents(spark, rows), NoOpMatcher(35), 4096
    ).filter("size(repeated) > 0")
    text_counts = Counter((text or "").encode() for _, text in rows)
    assert {bytes(row.text) for row in result_df.collect()} == {
        text for text in text_counts if text_counts[text] > 1
    }


def test_block_size_is_bounded_when_all_documents_share_a_passage(spark):
    class SizeCheckingMatcher(RelativeParser):
        def sources(self, passages):
            assert sum(map(len, passages)) < 350_000
            return super().sources(passages)

    # The passages for a single anchor total about 700,000 bytes. Each left context occurs in only two documents.
    rows = [
        (
            n,
            f"{random_text(n // 2 + 1, 4)} {random_text(0, 38)} {random_text(n + 5000, 4)}",
        )
        for n in range(3000)
    ]
    actual = with_repeated_windows(
        documents(spark, rows), SizeCheckingMatcher(35), 100
    ).collect()
    assert rows_match(
        (
            (row.doc_id, tuple(merge_repeated_spans(np.array(row.repeated), 46, 35)))
            for row in actual
        ),
        ((doc_id, spans) for doc_id, _, spans, _ in by_words(rows, 35)),
    )


def test_finds_repeat_across_segment_boundary_of_long_text(spark):
    words = random_text(1, 2**18 + 500).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[2**18 - 20 : 2**18 + 60]))]
    spans = dict(
        remove_repeated_words(documents(spark, rows))
        .select("doc_id", "spans")
        .collect()
    )
    assert spans == {1: [(2**18 - 20, 2**18 + 60)], 2: [(0, 80)]}


def test_reports_match_brute_force_on_sample_corpus(spark, data_dir):
    source = str(data_dir / "sf0.001")
    rows = read_corpus(spark, source).select("doc_id", "text").collect()
    assert rows_match(
        queries.substring_dedup(spark, source).collect(),
        (
            (
                doc_id,
                size,
                sum(end - start for start, end in spans),
                hashlib.sha256(retained.encode()).hexdigest(),
            )
            for doc_id, size, spans, retained in by_words(rows, 35)
        ),
    )
    assert rows_match(
        queries.suffix_array_dedup(spark, source).collect(),
        (
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
            for doc_id, size, spans, retained in by_bytes(rows, 200)
        ),
    )


def test_finds_window_spanning_two_short_factors():
    passages = [b"a b c x ", b"y b c d e ", b"a b c d e "]
    starts, sources = ReferenceBlock(passages).factors()
    assert list(zip(starts, sources))[-2:] == [(9, 0), (12, 7)]
    assert RelativeParser(4).sources(passages).tolist() == [0, 1, 2, 3, 2]


@pytest.mark.parametrize("matcher", [RelativeParser(3), SuffixSorter(5)])
@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a ", b"b ", b"the fox "]), min_size=3), min_size=1
    )
)
def test_each_repeated_window_maps_to_an_earlier_occurrence(matcher, word_lists):
    passages = [b"".join(words) for words in word_lists]
    windows = []
    for data, offsets in map(matcher.units, passages):
        windows += [
            data[start:end] for start, end in zip(offsets, offsets[matcher.window :])
        ]
    for idx, source_idx in enumerate(matcher.sources(passages)):
        assert windows[source_idx] == windows[idx]
        assert source_idx < idx if windows[idx] in windows[:idx] else source_idx == idx


@settings(deadline=None, max_examples=150)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=1), min_size=1))
def test_suffix_order_from_dictionary_and_parse_matches_naive_sort(fragment_lists):
    texts = [b"".join(fragments) for fragments in fragment_lists]
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    assert [
        suffixes[i] for i in sort_suffixes(texts, np.arange(len(suffixes)))
    ] == sorted(suffixes)
