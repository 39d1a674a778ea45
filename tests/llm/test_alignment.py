"""Test tokenizer alignment against the tokenizer libraries and a byte-range overlap reference."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetpulse.llm import diagonals, queries
from fleetpulse.llm.alignment import (
    align_tokens,
    count_links,
    score_links,
    with_alignment_groups,
)
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.diagonals import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    align_offsets,
    link_token_indices,
)
from fleetpulse.llm.sentence_pieces import SentencePieceEncoder
from fleetpulse.llm.token_pieces import Encoder
from fleetpulse.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, random_text, rows_match
from tests.llm.test_tokens import TEXTS, ids_to_bytes

EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "a <s> b</s><unk> <0x41>",
    "lower ▁ block",
    "trailing ",
    "   ",
    "\r\n\n\n x",
]


def files():
    return resolve_tokenizer_path("byte_bpe_50k.json"), resolve_tokenizer_path(
        "piece_bpe_32k.model"
    )


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(str(files()[0]))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=str(files()[1]))


@cache
def encoders():
    return Encoder(files()[0].read_text(), special_as_text=True), SentencePieceEncoder(
        files()[1].read_bytes()
    )


def byte_to_token_indices(ends):
    """Return the index of the token that contains each byte."""
    return [
        token_idx
        for token_idx, size in enumerate(np.diff(ends, prepend=0))
        for _ in range(size)
    ]


def reference_links(ends_a, ends_b):
    return sorted(
        set(zip(byte_to_token_indices(ends_a), byte_to_token_indices(ends_b)))
    )


def reference_alignment(text):
    """Return the token IDs from both tokenizers, the links as ID pairs, and the alignment groups."""
    byte_tokenizer, sp_model = libraries()
    encoding_a = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_model.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, sp_model.id_to_piece(ids_b))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return [], [], [], []
    ends_a = list(accumulate(map(len, encoding_a.tokens)))
    ends_b = list(accumulate(map(len, pieces)))
    shared_ends = np.intersect1d(ends_a, ends_b)
    ids_a = encoding_a.ids
    groups = [([], []) for _ in shared_ends]
    for side, (ids, ends) in enumerate([(ids_a, ends_a), (ids_b, ends_b)]):
        for token_id, group_idx in zip(ids, shared_ends.searchsorted(ends)):
            groups[group_idx][side].append(str(token_id))
    return (
        ids_a,
        ids_b,
        [(ids_a[i], ids_b[j]) for i, j in reference_links(ends_a, ends_b)],
        groups,
    )


def reference_report(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links, _ in aligned for link in links)
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for doc_id, ids_a, ids_b, links, groups in aligned:
        serialized = ";".join("|".join(map(",".join, group)) for group in groups)
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        total = sum(map(counts.get, links))
        digest = serialized and sha256(serialized.encode()).hexdigest()
        yield doc_id, len(ids_a), len(ids_b), len(groups), len(
            links
        ), n_best, total, digest


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([A_ENDS, B_ENDS, BOTH_END]),
            st.sampled_from([1, 1, 2, 7, 150]),
        )
    )
)
def test_links_match_overlapping_token_pairs(runs):
    boundaries = np.array(
        [kind for kind, count in [*runs, (BOTH_END, 1)] for _ in range(count)]
    )
    ends_a, ends_b = (
        2 * np.flatnonzero(boundaries & side) + 2 for side in (A_ENDS, B_ENDS)
    )
    steps = align_offsets(ends_a, ends_b)
    links = zip(link_token_indices(steps, A_ENDS), link_token_indices(steps, B_ENDS))
    assert list(links) == reference_links(ends_a, ends_b)


def test_one_to_one_run_is_skipped_in_logarithmic_probes(monkeypatch):
    class ProbeCountingArray(np.ndarray):
        probes = 0

        def take(self, *args, **kwargs):
            ProbeCountingArray.probes += 1
            return np.asarray(self).take(*args, **kwargs)

    ends_a, (positions, shift, stop) = np.arange(1, 100_000), np.array(
        [[0], [0], [99_999]]
    )
    diagonals._skip_runs(
        ends_a.view(ProbeCountingArray),
        np.delete(ends_a, 70_000),
        positions,
        shift,
        stop,
    )
    assert positions.tolist() == [70_000] and ProbeCountingArray.probes == 17


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(texts):
    texts, (byte_tokenizer, sp_model) = [text for text in texts if text], libraries()
    ids_a, ids_b = (
        dict(encoder.encode((text, f" {text}".encode()) for text in texts))
        for encoder in encoders()
    )
    for text in texts:
        assert ids_a[text] == ids_to_bytes(
            byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        )
        assert ids_b[text] == ids_to_bytes(sp_model.encode(text))


def test_report_matches_reference_on_sample_corpus(spark, data_dir):
    source = str(data_dir / "sf0.001")
    rows = read_corpus(spark, source).select("doc_id", "text").collect()
    assert rows_match(
        queries.tokenizer_alignment(spark, source).collect(), reference_report(rows)
    )


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_rows(), *enumerate(EDGE_CASE_TEXTS)], [(1, None)], []],
    ids=len,
)
def test_report_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_match(
        queries.tokenizer_alignment(spark, str(tmp_path)).collect(),
        reference_report(rows),
    )


def test_join_and_broadcast_scores_match_with_counts_from_another_corpus(spark):
    rows = [(0, None), *((n % 5, random_text(n, 90)) for n in range(9))]
    alignments_df = align_tokens(documents(spark, rows), *files())
    counts_df = count_links(alignments_df.filter("doc_id < 3"))
    broadcast_rows, join_rows = (
        score_links(alignments_df, counts_df, limit).collect() for limit in (10**6, 0)
    )
    assert rows_match(join_rows, broadcast_rows) and any(
        0 < row.n_best < row.n_links for row in join_rows
    )


def test_large_vocabulary_uses_32_bit_ids(spark):
    steps = bytes([A_ENDS, BOTH_END, B_ENDS, BOTH_END])
    row = ids_to_bytes([70_000, 5, 6]), np.array([7, 8, 9], "<u2").tobytes(), steps
    alignments_df = spark.createDataFrame(
        [row], "a_ids binary, b_ids binary, steps binary"
    )
    assert with_alignment_groups(alignments_df).first().groups == "70000,5|7;6|8,9"
    assert rows_match(
        count_links(alignments_df).collect(),
        [(a, b, 1, True) for a, b in [(70_000, 7), (5, 7), (6, 8), (6, 9)]],
    )
