"""Sharded BM25 retrieval using corpus-wide term statistics (Robertson and Zaragoza, 2009).

A word is a run of ASCII letters (case-insensitive), digits and non-ASCII characters. Words are hashed into
a fixed number of buckets, called *terms*, so the statistics take a few megabytes regardless of corpus size.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import flag_changes, mix64, concat_ranges
from fleetpulse.llm.chunks import batch_by_size
from fleetpulse.llm.corpus import text_bytes
from fleetpulse.llm.tasks import Rows, map_rows

NUM_TERM_BUCKETS = 2**20

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

# Counts are aggregated in slices of this many terms. One extra slice holds the corpus totals.
_SLICE_SIZE = 2**10
_SLICE_SCHEMA = "slice int, counts array<long>"

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()
# The 32-bit FNV prime, used as the base of a polynomial hash.
_HASH_BASE = 16777619
# Small enough for the working arrays to fit in the CPU cache.
_BATCH_BYTES = 2**18


class Postings(NamedTuple):
    """Term frequencies per (term, text) pair, sorted by term, plus the word count of each text."""

    terms: np.ndarray
    texts: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Postings":
        hashed_batches = (
            _hash_words([text for _, text in batch])
            for batch in batch_by_size(enumerate(texts), _BATCH_BYTES)
        )
        terms, lengths = map(np.concatenate, zip(*hashed_batches))
        pairs = np.sort(terms << 32 | np.repeat(np.arange(len(texts)), lengths))
        run_starts = np.flatnonzero(flag_changes(pairs))
        unique_pairs = pairs[run_starts]
        counts = np.diff(run_starts, append=len(pairs))
        return cls(unique_pairs >> 32, unique_pairs & (2**32 - 1), counts, lengths)


@dataclass(frozen=True)
class CorpusStatistics:
    """Document frequency per term, plus the total document, word and byte counts of the corpus."""

    frequencies: np.ndarray
    documents: int
    words: int
    size: int

    def weights(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its text's BM25 score when the query contains its term."""
        length_norm = _K1 * (
            1 - _B + _B * postings.lengths * self.documents / max(self.words, 1)
        )
        saturated_tf = (
            postings.counts
            * (_K1 + 1)
            / (postings.counts + length_norm[postings.texts])
        )
        return self._rarity[postings.terms] * saturated_tf

    @cached_property
    def _rarity(self) -> np.ndarray:
        return np.log((self.documents + 1) / (self.frequencies + 0.5))


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute BM25 statistics over ``docs``. Every row counts as a document, and null text has no words."""
    partial_counts_df = map_rows(
        docs.select(F.lit(0), text_bytes()), _count_terms, _SLICE_SCHEMA
    )
    counts = np.zeros((NUM_TERM_BUCKETS // _SLICE_SIZE + 1, _SLICE_SIZE), np.int64)
    for slice_id, slice_counts in map_rows(
        partial_counts_df.repartition("slice"), _sum_slices, _SLICE_SCHEMA
    ).collect():
        counts[slice_id] = slice_counts
    return CorpusStatistics(counts[:-1].ravel(), *counts[-1, :3].tolist())


class InvertedIndex:
    """Posting lists for one shard's texts, which also serve as the queries."""

    def __init__(self, texts: Sequence[bytes], statistics: CorpusStatistics):
        postings = Postings.of(texts)
        self._texts = postings.texts
        self._weights = statistics.weights(postings)
        self._size = len(texts)
        starts = np.flatnonzero(flag_changes(postings.terms))
        sizes = np.diff(starts, append=len(postings.terms))
        # Skip terms that occur in only one text, since they cannot match any other.
        self._starts = starts[sizes > 1]
        self._sizes = sizes[sizes > 1]
        query_ids = postings.texts[concat_ranges(self._starts, self._sizes)]
        query_list_pairs = np.sort(
            query_ids << 32 | np.repeat(np.arange(len(self._sizes)), self._sizes)
        )
        self._lists = query_list_pairs & (2**32 - 1)
        self._bounds = query_list_pairs.searchsorted(np.arange(len(texts) + 1) << 32)

    def scores(self, query_id: int) -> np.ndarray:
        """Score every other text against the distinct terms of the text at index ``query_id``."""
        list_ids = self._lists[self._bounds[query_id] : self._bounds[query_id + 1]]
        hits = concat_ranges(self._starts[list_ids], self._sizes[list_ids])
        return np.bincount(self._texts[hits], self._weights[hits], self._size)


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the term id of every word in ``texts``, in order, and the word count of each text."""
    codes = np.frombuffer(
        b" ".join([b"", *texts]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    starts = np.flatnonzero((codes[:-1] == 0) & (codes[1:] != 0)) + 1
    powers, inverses = _hash_base_powers(
        (max(len(codes), 2 * _BATCH_BYTES) - 1).bit_length()
    )
    hashes = (
        np.add.reduceat(codes * powers[: len(codes)], starts, dtype=np.uint32)
        * inverses[starts]
    )
    ends = starts.searchsorted(np.cumsum([len(text) + 1 for text in texts]))
    return (mix64(hashes.astype(np.uint64)) % NUM_TERM_BUCKETS).view(np.int64), np.diff(
        ends, prepend=0
    )


@cache
def _hash_base_powers(bits: int) -> list[np.ndarray]:
    """Return ``2**bits`` successive powers of the hash base, and their inverses, modulo ``2**32``."""
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**32))
    return [
        np.cumprod(np.full(2**bits, base, np.uint32), dtype=np.uint32) for base in bases
    ]


def _count_terms(rows: Rows) -> Rows:
    counts = np.zeros(NUM_TERM_BUCKETS + _SLICE_SIZE, np.int64)
    for batch in batch_by_size(rows):
        texts = [text for _, text in batch]
        postings = Postings.of(texts)
        np.add.at(counts, postings.terms, 1)
        counts[NUM_TERM_BUCKETS : NUM_TERM_BUCKETS + 3] += (
            len(texts),
            postings.lengths.sum(),
            sum(map(len, texts)),
        )
    yield from (
        (slice_id, slice_counts)
        for slice_id, slice_counts in enumerate(counts.reshape(-1, _SLICE_SIZE))
        if slice_counts.any()
    )


def _sum_slices(rows: Rows) -> Rows:
    sums = defaultdict(int)
    for slice_id, counts in rows:
        sums[slice_id] = sums[slice_id] + counts
    return sums.items()
