"""Token alignment between two tokenizers, for cross-tokenizer distillation.

A is a byte-level tokenizer and B is a SentencePiece model. B prepends a space to the text, so A's input gets
one too. A *link* is an A token and a B token whose byte ranges overlap. Token boundaries shared by both sides
split the tokens into *groups*. Counting links by id pair across a corpus shows which tokens correspond.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.chunks import batch_by_size, concat_bytes
from fleetpulse.llm.corpus import store, text_bytes
from fleetpulse.llm.diagonals import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    align_offsets,
    link_token_indices,
)
from fleetpulse.llm.sentence_pieces import SentencePieceEncoder
from fleetpulse.llm.tasks import Rows, map_rows, apply_arrow_udf
from fleetpulse.llm.token_pieces import Encoder
from fleetpulse.operators.joins import join_summary

_ALIGNMENT_SCHEMA = """
    doc_id long, n_a long, n_b long, n_groups long, n_links long, a_ids binary, b_ids binary, steps binary"""
_ROW_PAIRS_SCHEMA = "serial long, pair array<long>, uses array<long>"
_LINK_COLUMNS = ("a_ids", "b_ids", "steps")

# An id pair is packed into one integer, with the A id shifted left by this many bits.
_PAIR_SHIFT = 32
_PAIRS_PER_FLUSH = 500_000
# Each link needs about 100 bytes of working memory.
_LINKS_PER_BATCH = 2**17
_TEXT_BYTES_PER_BATCH = 2**20
_SEPARATORS = (",", "|", ";")


def align_tokens(
    docs: DataFrame, tokenizer_a: Path | str, tokenizer_b: Path | str
) -> DataFrame:
    """Tokenize each text with a ``tokenizers`` JSON file and a SentencePiece model, and align the tokens.

    Special token strings are treated as plain text. A text has no tokens if it is null or empty, or if
    it does not round-trip through both tokenizers (e.g. U+2581, which B treats as a space). Long texts
    are not truncated, ids may be null or non-unique, duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output. The result is materialized because it is expensive to
    compute and every downstream step reads it.

    Returns:
        One row per input row: ``doc_id``, a unique ``serial``, the counts ``n_a``, ``n_b``, ``n_groups``
        and ``n_links``, and the tokens ``a_ids`` and ``b_ids`` as little-endian uint16, or uint32 for
        larger vocabularies. ``steps`` has one byte per link, in order: 1 if the A token ends at that
        link, 2 if the B token does, and 3 if both do, which ends a group.
    """
    definitions = (
        Path(tokenizer_a).read_text(encoding="utf-8"),
        Path(tokenizer_b).read_bytes(),
    )
    aligned_df = map_rows(
        docs.select("doc_id", text_bytes()),
        partial(_align_partition, *definitions),
        _ALIGNMENT_SCHEMA,
    )
    return store(aligned_df.withColumn("serial", F.monotonically_increasing_id()))


def count_links(alignments: DataFrame) -> DataFrame:
    """Count ``links`` per (``a_id``, ``b_id``), and flag the most frequent pair per B id as ``is_best``.

    All pairs tied for the highest count are flagged. The row count is bounded by the vocabulary sizes.
    """
    partial_counts_df = map_rows(
        alignments.select(*_LINK_COLUMNS),
        _count_pairs,
        "pair array<long>, links array<long>",
    )
    max_links = F.max("links").over(Window.partitionBy("b_id"))
    return store(
        partial_counts_df.select(F.inline(F.arrays_zip("pair", "links")))
        .groupBy("pair")
        .agg(F.sum("links").alias("links"))
        .selectExpr(
            f"pair >> {_PAIR_SHIFT} AS a_id",
            f"pair % {2**_PAIR_SHIFT} AS b_id",
            "links",
        )
        .withColumn("is_best", F.col("links") == max_links)
    )


def score_links(
    alignments: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Add ``n_best`` (a row's links flagged best in ``counts``) and ``count_sum`` (the sum of all its link counts).

    Pairs missing from ``counts`` contribute 0. Up to ``max_broadcast_pairs`` pairs are broadcast, at about
    100 MB per Python worker. Larger tables fall back to a shuffle join, which gives the same result.
    """
    pair_key = F.shiftleft("a_id", _PAIR_SHIFT) + F.col("b_id")
    pairs_df = counts.select(
        pair_key.alias("pair"), F.col("is_best").cast("long"), "links"
    )
    spark = alignments.sparkSession
    if pairs_df.count() <= max_broadcast_pairs:
        table = spark.sparkContext.broadcast(
            pairs_df.toArrow().to_pandas().set_index("pair")
        )
        scores = apply_arrow_udf(
            spark,
            partial(_score_batch, table),
            "n_best long, count_sum long",
            *_LINK_COLUMNS,
        )
        return alignments.withColumn("scores", scores).select(
            *alignments.columns, "scores.*"
        )

    row_pairs_df = map_rows(
        alignments.select("serial", *_LINK_COLUMNS),
        _count_pairs_per_row,
        _ROW_PAIRS_SCHEMA,
    )
    scores = (
        join_summary(
            row_pairs_df.select("serial", F.inline(F.arrays_zip("pair", "uses"))),
            pairs_df,
            "pair",
            "inner",
        )
        .groupBy("serial")
        .agg(
            F.expr("sum(uses * is_best) AS n_best"),
            F.expr("sum(uses * links) AS count_sum"),
        )
    )
    scored_df = alignments.join(scores, "serial", "left").fillna(
        0, ["n_best", "count_sum"]
    )
    return scored_df.select(*alignments.columns, "n_best", "count_sum")


def with_alignment_groups(alignments: DataFrame) -> DataFrame:
    """Add ``groups``: each row's token ids formatted as ``a1,a2|b1;a3|b2,b3``, or empty if it has no tokens."""
    return alignments.withColumn(
        "groups",
        apply_arrow_udf(
            alignments.sparkSession, _format_groups_batch, "string", *_LINK_COLUMNS
        ),
    )


class _AlignmentEncoder:
    """Wraps an encoder with a lookup from token id to token bytes."""

    def __init__(self, encoder: Encoder | SentencePieceEncoder):
        self._encoder = encoder
        token_bytes = encoder.spellings()
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = np.array(list(map(len, token_bytes)))
        self._type = "<u2" if len(token_bytes) <= 2**16 else "<u4"

    def tokens(self, texts: Sequence[bytes]) -> Iterator[np.ndarray | None]:
        """Yield each text's token ids, or None if they do not decode back to the text."""
        for text, encoded in self._encoder.encode(zip(texts, texts)):
            ids = np.frombuffer(encoded, "<u4")
            yield (
                ids.astype(self._type)
                if concat_bytes(self._spellings.take(ids)) == text
                else None
            )

    def ends(self, tokens: Sequence[np.ndarray]) -> np.ndarray:
        """Return each token's end offset in the concatenated texts."""
        return np.cumsum(self._lengths[np.concatenate(tokens)])


@lru_cache(maxsize=1)
def _get_worker_encoders(
    definition_a: str, model_b: bytes
) -> tuple[_AlignmentEncoder, _AlignmentEncoder]:
    return _AlignmentEncoder(
        Encoder(definition_a, special_as_text=True)
    ), _AlignmentEncoder(SentencePieceEncoder(model_b))


def _align_partition(definition_a: str, model_b: bytes, rows: Rows) -> Rows:
    for batch in batch_by_size(rows, _TEXT_BYTES_PER_BATCH):
        encoder_a, encoder_b = _get_worker_encoders(definition_a, model_b)
        texts = [b" " + text for _, text in batch]
        valid_rows = []
        for (doc_id, text), a_ids, b_ids in zip(
            batch, encoder_a.tokens(texts), encoder_b.tokens(texts)
        ):
            if text and a_ids is not None and b_ids is not None:
                valid_rows.append((doc_id, a_ids, b_ids))
            else:
                yield doc_id, 0, 0, 0, 0, b"", b"", b""
        if not valid_rows:
            continue
        # Every text ends on a token boundary on both sides, so the whole batch can be aligned in one call.
        _, tokens_a, tokens_b = zip(*valid_rows)
        steps = align_offsets(encoder_a.ends(tokens_a), encoder_b.ends(tokens_b))
        last_links = np.flatnonzero(steps & A_ENDS)[
            np.cumsum(list(map(len, tokens_a))) - 1
        ]
        for (doc_id, a_ids, b_ids), row_steps in zip(
            valid_rows, np.split(steps, last_links + 1)
        ):
            counts = (
                len(a_ids),
                len(b_ids),
                len(a_ids) + len(b_ids) - len(row_steps),
                len(row_steps),
            )
            yield doc_id, *counts, a_ids.tobytes(), b_ids.tobytes(), row_steps.tobytes()


class _Links(NamedTuple):
    """The concatenated alignments of a batch of rows, with each row's starting link offset in ``bounds``."""

    a: np.ndarray
    b: np.ndarray
    steps: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, a_ids: Sequence[bytes], b_ids: Sequence[bytes], steps: Sequence[bytes]
    ) -> "_Links":
        all_steps = np.frombuffer(b"".join(steps), np.uint8)

        def unpack_ids(rows: Sequence[bytes], side: int) -> np.ndarray:
            data = b"".join(rows)
            is_uint16 = len(data) == 2 * np.count_nonzero(all_steps & side)
            return np.frombuffer(data, "<u2" if is_uint16 else "<u4").astype(np.int64)

        return cls(
            unpack_ids(a_ids, A_ENDS),
            unpack_ids(b_ids, B_ENDS),
            all_steps,
            np.cumsum([0, *map(len, steps)]),
        )

    def pairs(self) -> np.ndarray:
        """Return the packed id pair of each link."""
        a_indices, b_indices = (
            link_token_indices(self.steps, side) for side in (A_ENDS, B_ENDS)
        )
        return self.a[a_indices] << _PAIR_SHIFT | self.b[b_indices]


def _iter_link_batches(rows: Iterable[Sequence[bytes]]) -> Iterator[_Links]:
    for batch in batch_by_size(((row, row[-1]) for row in rows), _LINKS_PER_BATCH):
        yield _Links.of(*zip(*(row for row, _ in batch)))


def _iter_arrow_rows(columns: Sequence[pa.Array]) -> Iterable[Sequence[bytes]]:
    return zip(*(column.to_numpy(zero_copy_only=False) for column in columns))


def _count_pairs(rows: Rows) -> Rows:
    batch_counts = (
        (None, pd.Series(links.pairs()).value_counts(sort=False))
        for links in _iter_link_batches(rows)
    )
    for buffered in batch_by_size(batch_counts, _PAIRS_PER_FLUSH):
        counts = (
            pd.concat([series for _, series in buffered])
            .groupby(level=0, sort=False)
            .sum()
        )
        yield counts.index.to_numpy(), counts.to_numpy()


def _count_pairs_per_row(rows: Rows) -> Rows:
    for serial, a_ids, b_ids, steps in rows:
        yield serial, *np.unique(
            _Links.of([a_ids], [b_ids], [steps]).pairs(), return_counts=True
        )


def _score_batch(
    table: Broadcast[pd.DataFrame], *columns: pa.Array
) -> Iterator[tuple[int, int]]:
    # Missing pairs get index -1, which selects the appended 0.
    lookups = [np.append(table.value[name], 0) for name in ("is_best", "links")]
    for links in _iter_link_batches(_iter_arrow_rows(columns)):
        indices = table.value.index.get_indexer(links.pairs())
        # The cumulative sum may overflow, but the wraparound cancels out in the differences.
        yield from zip(
            *(
                np.diff(np.append(0, np.cumsum(lookup[indices]))[links.bounds])
                for lookup in lookups
            )
        )


def _format_groups_batch(*columns: pa.Array) -> Iterator[bytes]:
    for links in _iter_link_batches(_iter_arrow_rows(columns)):
        yield from _format_groups(links)


def _format_groups(links: _Links) -> list[bytes]:
    codes = np.empty(len(links.a) + len(links.b), np.int64)
    is_last_a, is_last_b = (
        links.steps[(links.steps & side) != 0] == BOTH_END for side in (A_ENDS, B_ENDS)
    )
    offsets_a, offsets_b = (
        np.append(0, np.flatnonzero(is_last) + 1) for is_last in (is_last_a, is_last_b)
    )
    # An A token follows the B tokens of earlier groups; a B token follows the A tokens of earlier groups and its own.
    codes[np.arange(len(links.a)) + np.repeat(offsets_b[:-1], np.diff(offsets_a))] = (
        3 * links.a + is_last_a
    )
    codes[np.arange(len(links.b)) + np.repeat(offsets_a[1:], np.diff(offsets_b))] = (
        3 * links.b + 2 * is_last_b
    )
    id_strings = _build_id_strings((int(codes.max(initial=0)) // 3).bit_length()).take(
        codes
    )
    group_bounds = np.flatnonzero(links.steps == BOTH_END).searchsorted(links.bounds)
    return [
        concat_bytes(id_strings[start:end])[:-1]
        for start, end in pairwise((offsets_a + offsets_b)[group_bounds])
    ]


@lru_cache(maxsize=2)
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of decimal strings for all ids below ``2**bits``, with one entry per id and separator."""
    id_strings = [
        f"{token_id}{separator}"
        for token_id in range(2**bits)
        for separator in _SEPARATORS
    ]
    return pa.array(id_strings, pa.large_binary())
