"""Tests for token counting and sequence packing, using the ``tokenizers`` library as the reference."""

import math
import random
import struct
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from fleetpulse.llm import queries
from fleetpulse.llm.chunks import ChunkCache
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.cutting_stock import (
    best_fit_decreasing,
    plan_sequences,
    solve_relaxation,
)
from fleetpulse.llm.packing import assemble_sequences, pack_pieces
from fleetpulse.llm.token_counts import ViterbiCounter, count_tokens
from fleetpulse.llm.token_pieces import Encoder, tokenize_into_pieces
from fleetpulse.llm.vocabulary import UnigramVocabulary, resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, rows_match

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,!'<é日😀7_▁\0",
    "  ",
    "s",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
)


@cache
def published_vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )


@cache
def counters(vocabulary):
    """Return the counter under test and a reference function that uses the library's unigram model."""
    min_score = min(score for _, score in vocabulary.pieces)
    fallback_pieces = [
        (piece, min_score)
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = models.Unigram(
        [*fallback_pieces, *vocabulary.pieces], 0, vocabulary.byte_fallback
    )

    def reference_count(text):
        return len(model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0

    return ViterbiCounter(vocabulary), reference_count


@cache
def encoders(name):
    """Return the encoder under test and a reference function that encodes whole texts with the library."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))

    def reference_encode(text):
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    return Encoder(tokenizer.to_str()), reference_encode


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_counts_agree(vocabulary, texts):
    counter, reference_count = counters(vocabulary)
    actual = counter.count((text, text.encode()) for text in texts)
    assert list(actual) == [(text, reference_count(text)) for text in texts]


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*encoders("byte_bpe_50k.json")[1](text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids_to_bytes(ids[start:end])


def assert_tightly_packed(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / capacity) + 1


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aaabb é日c", max_size=20), max_size=8),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    pieces, byte_fallback, texts
):
    assert_counts_agree(UnigramVocabulary(tuple(pieces.items()), byte_fallback), texts)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_counts_match_reference_for_published_vocabulary(texts):
    assert_counts_agree(published_vocabulary(), texts)


def test_counts_match_reference_for_edge_cases_and_sample(spark, sample):
    vocabulary = published_vocabulary()
    rows = read_corpus(spark, sample).collect()
    reference_count = counters(vocabulary)[1]
    actual = count_tokens(documents(spark, make_edge_case_rows()), vocabulary).collect()
    assert rows_match(
        actual,
        ((doc_id, reference_count(text)) for doc_id, text in make_edge_case_rows()),
    )
    actual = queries.token_counts(spark, sample).collect()
    assert rows_match(actual, ((row.doc_id, reference_count(row.text)) for row in rows))
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    encoder, reference_encode = encoders(name)
    actual = encoder.encode((text, text.encode()) for text in texts)
    assert list(actual) == [
        (text, ids_to_bytes(reference_encode(text))) for text in texts
    ]


def test_encoding_matches_reference_for_latin_characters():
    encoder, reference_encode = encoders("byte_bpe_50k.json")
    text = " ".join(
        f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x300)
    )
    assert list(encoder.encode([(1, text.encode())])) == [
        (1, ids_to_bytes(reference_encode(text)))
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_packing_plan_assigns_each_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for configuration, count in plan_sequences(histogram, 40).items():
        assert sum(configuration) <= 40 and count > 0
        assigned_counts.update(
            {
                length: count * per_sequence
                for length, per_sequence in Counter(configuration).items()
            }
        )
    assert assigned_counts == histogram


def test_packing_plan_beats_best_fit_with_few_pieces_per_sequence():
    lengths = random.Random(1).choices(range(110, 230), k=100_000)
    histogram = Counter(lengths)
    lower_bound = sum(lengths) / 512
    assert sum(plan_sequences(histogram, 512).values()) < 1.01 * lower_bound
    assert sum(best_fit_decreasing(histogram, 512, {}).values()) > 1.05 * lower_bound


def test_packed_sequences_round_trip_all_tokens(spark):
    rows = (
        make_edge_case_rows()
        + [(n, "word " * (n % 50)) for n in range(200)]
        + [(1, "same")] * 100
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json"), capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    packed_rows = packed_df.collect()
    sequences = dict(row[:2] for row in assemble_sequences(packed_df).collect())
    assert_tightly_packed(packed_rows, 64)
    unpacked_rows = (
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    )
    assert rows_match(unpacked_rows, expected_pieces(rows, 64))


def test_pieces_with_invalid_length_get_null_placement(spark):
    pieces_df = spark.createDataFrame(
        [(None, "a"), (0, "b"), (9, "c"), (8, "d")], "length int, slot string"
    )
    unassigned_rows = [
        (None, "a", None, None),
        (0, "b", None, None),
        (9, "c", None, None),
    ]
    assert rows_match(
        pack_pieces(pieces_df, capacity=8).collect(), [*unassigned_rows, (8, "d", 0, 0)]
    )
    assert queries.packing_layout(documents(spark, [])).collect() == []


def test_packing_overwrites_existing_placement_columns(spark):
    pieces_df = spark.createDataFrame(
        [(8, "old", "old")], "length int, offset string, sequence_id string"
    )
    assert pack_pieces(pieces_df, capacity=8).first().asDict() == {
        "length": 8,
        "offset": 0,
        "sequence_id": 0,
    }


def test_filter_on_placement_does_not_duplicate_python_udf(spark):
    packed_df = pack_pieces(spark.range(1, 4).toDF("length"), capacity=4).filter(
        "sequence_id IS NOT NULL"
    )
    assert (
        packed_df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")
        == 1
    )


def test_lp_relaxation_assigns_nearly_all_tokens():
    histogram = Counter(random.Random(1).choices(range(1, 257), k=100_000))
    assigned_tokens = sum(
        sum(lengths) * int(count)
        for lengths, count in solve_relaxation(histogram, 256, 0.01).items()
    )
    assert assigned_tokens > 0.97 * sum(histogram.elements())


def test_chunk_cache_respects_byte_limit_and_retains_frequent_entries():
    miss_counts = Counter()
    chunk_cache = ChunkCache(
        lambda chunk: miss_counts.update([chunk]) or chunk.upper(),
        pa.large_binary(),
        limit=3000,
    )
    for n in range(100):
        chunks = [
            b"x" * (n + 1) ** 2,
            *(f"rare{n}-{i}".encode() for i in range(20)),
            b"frequent",
        ]
        results = chunk_cache.results(pa.array(chunks, pa.large_binary()))
        assert results.to_pylist() == [chunk.upper() for chunk in chunks]
        assert chunk_cache._chunks.nbytes + chunk_cache._results.nbytes <= 3000
    assert miss_counts[b"frequent"] == 1


def test_sequence_packing_matches_reference_for_sample(spark, sample):
    packed_rows = queries.sequence_packing(spark, sample).collect()
    expected = expected_pieces(
        read_corpus(spark, sample).select("doc_id", "text").collect(), 2048
    )
    assert rows_match(
        (row[:5] for row in packed_rows),
        ((*piece[:4], zlib.crc32(piece[4])) for piece in expected),
    )
    assert_tightly_packed(packed_rows, 2048)
