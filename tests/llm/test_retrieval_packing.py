"""Test that retrieval-based packing round-trips exactly and selects neighbours like a reference BM25."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.bm25 import compute_corpus_statistics
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.packing import assemble_sequences
from fleetpulse.llm.retrieval_packing import RetrievalPackingConfig, pack_by_retrieval
from fleetpulse.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, random_text, rows_match
from tests.llm.test_tokens import ids_to_bytes, encoders

TOKENIZER = "byte_bpe_50k.json"


def encode_with_eos(text):
    return [*encoders(TOKENIZER)[1](text), 0]


def run_packing(docs_df, **options):
    return pack_by_retrieval(
        docs_df, resolve_tokenizer_path(TOKENIZER), RetrievalPackingConfig(**options)
    )


def group_by_sequence(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


def make_topic_texts(n_topics, docs_per_topic):
    """Generate (doc_id, text) rows that mix common words with words from topic ``doc_id % n_topics``."""
    rng = random.Random(1)
    common_words = random_text(0, 15).split()
    vocabs = [
        common_words + random_text(topic + 1, 12).split() for topic in range(n_topics)
    ]
    return list(
        enumerate(
            " ".join(rng.choices(vocab, k=rng.randint(15, 60)))
            for vocab in vocabs * docs_per_topic
        )
    )


def test_every_token_in_sample_corpus_is_packed_exactly_once(spark, sample):
    pieces = queries.retrieval_packing(spark, sample).collect()
    tokens = {
        row.doc_id: encode_with_eos(row.text)
        for row in read_corpus(spark, sample).collect()
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = tokens[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(ids[piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert 1024 * len(group_by_sequence(pieces, 1024)) < 1.005 * packed_counts.total()


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "<|endoftext|>"),
        *[(2, random_text(2, 40))] * 200,
    ]
    pieces_df = run_packing(documents(spark, rows), capacity=64, shard_bytes=4096)
    sequences, actual = (
        dict(assemble_sequences(pieces_df).select("sequence_id", "ids").collect()),
        [],
    )
    for sequence_id, pieces in group_by_sequence(pieces_df.collect(), 64).items():
        for piece in pieces:
            actual += [] if piece.start else [(piece.doc_id, bytearray())]
            actual[-1][1].extend(
                sequences[sequence_id][
                    4 * piece.offset : 4 * (piece.offset + piece.length)
                ]
            )
    expected = [(doc_id, ids_to_bytes(encode_with_eos(text))) for doc_id, text in rows]
    assert rows_match([(doc_id, bytes(ids)) for doc_id, ids in actual], expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?!")]], ids=len)
def test_empty_corpus_or_documents_without_words(spark, rows):
    pieces = run_packing(documents(spark, rows)).select("doc_id", "ids").collect()
    assert rows_match(
        pieces, [(doc_id, ids_to_bytes(encode_with_eos(text))) for doc_id, text in rows]
    )


def test_selects_highest_scoring_unused_neighbour_in_shard(spark):
    rows = [*make_topic_texts(6, 20), (500, "Ça VA, ça va: 7 x_y"), (501, "va 7\ny")]
    bags = {
        doc_id: Counter(re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()))
        for doc_id, text in rows
    }
    doc_freqs = Counter(word for bag in bags.values() for word in bag)
    avg_doc_length = sum(map(Counter.total, bags.values())) / len(bags)

    def bm25(query, bag):
        return sum(
            math.log(1 + (len(bags) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
            * (
                bag[word]
                * 2.2
                / (bag[word] + 1.2 * (0.25 + 0.75 * bag.total() / avg_doc_length))
            )
            for word in query
        )

    pieces = run_packing(
        documents(spark, rows), capacity=400, shard_bytes=2**14
    ).collect()
    unused = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert len(set(unused.values())) > 1
    for sequence_id, (seed, *neighbours) in group_by_sequence(pieces, 400).items():
        assert seed.score is None
        unused.pop(seed.doc_id, None)
        for piece in neighbours:
            scores = {
                doc_id: bm25(bags[seed.doc_id], bags[doc_id])
                for doc_id in unused
                if unused[doc_id] == sequence_id >> 32
            }
            assert (
                piece.score
                == pytest.approx(scores[piece.doc_id])
                == max(scores.values())
            )
            del unused[piece.doc_id]


def test_packs_same_topic_documents_together_regardless_of_partitioning(spark):
    docs_df = documents(spark, make_topic_texts(40, 50))
    pieces = run_packing(docs_df, capacity=400, shard_bytes=2**14).collect()
    pairs = [
        (seed, piece)
        for seed, *neighbours in group_by_sequence(pieces, 400).values()
        for piece in neighbours
    ]
    # With random sharding, each shard would contain only about one document per topic.
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 30
    assert sum(
        seed.doc_id % 40 == piece.doc_id % 40 for seed, piece in pairs
    ) > 0.55 * len(pairs)
    assert rows_match(
        run_packing(docs_df.repartition(7), capacity=400, shard_bytes=2**14).collect(),
        pieces,
    )


def test_large_duplicate_group_does_not_skew_shards(spark):
    docs_df = documents(
        spark, [(n, random_text(n if n % 3 else 0, 30)) for n in range(3000)]
    )
    first_pieces = run_packing(docs_df, shard_bytes=2**15).filter("start = 0").collect()
    shard_sizes = Counter(piece.sequence_id >> 32 for piece in first_pieces)
    assert max(shard_sizes.values()) < 2.5 * 3000 / len(shard_sizes) < 400


def test_corpus_statistics_include_every_row(spark):
    statistics = compute_corpus_statistics(
        documents(spark, [(1, "a A b"), (1, "a A b"), (None, "b-c"), (2, None)])
    )
    assert (statistics.documents, statistics.words, statistics.size) == (4, 8, 13)
    assert sorted(statistics.frequencies[statistics.frequencies > 0]) == [1, 2, 3]
