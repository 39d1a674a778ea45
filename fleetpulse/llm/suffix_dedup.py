"""Byte-level substring deduplication using suffix arrays built by prefix-free parsing.

A rolling hash selects *triggers*, and a *phrase* extends from one trigger through the next. No phrase
suffix is then a prefix of another, so text suffixes can be sorted by the remainder of their phrase
and then by the phrases that follow. The first sort key comes from the *dictionary* of distinct
phrases and the second from the *parse*, and both are small for repetitive text. See Boucher et al.,
"Prefix-free parsing for building big BWTs", 2019.

The suffix array of the corpus is built in shards. Each suffix is assigned by the longest phrase in
its leading bytes, so suffixes that share those bytes are adjacent in one shard, and each shard is
highly repetitive. :mod:`fleetpulse.llm.repeats` handles the partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fleetpulse.llm.arrays import GOLDEN_RATIO_64, suffix_lengths, mix64, suffix_ranks
from fleetpulse.llm.repeats import (
    MAX_PASSAGES_PER_ANCHOR,
    merge_repeated_spans,
    with_repeated_windows,
    remove_spans,
)
from fleetpulse.llm.tasks import Rows, map_rows

_TRIGGER_BYTES = 8
_TRIGGER_THRESHOLD = np.uint64(
    2**64 // 16
)  # On average, one position in 16 is a trigger.
_COMPARISON_BATCH_SIZE = 2**14


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, anchor_passages: int = MAX_PASSAGES_PER_ANCHOR
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Matches never cross document boundaries, but may overlap within a document. All occurrences are
    removed, so duplicate rows all lose their text. Nothing is removed from null or empty texts, or
    from texts shorter than a window. IDs may be null or non-unique, other columns are ignored, long
    texts are not truncated, and empty input produces empty output.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as
        byte offsets, end exclusive) and ``kept_bytes``, which is binary because a span boundary may
        fall inside a multi-byte character.
    """
    return map_rows(
        with_repeated_windows(docs, SuffixSorter(window), anchor_passages),
        partial(_remove_repeated_spans, window),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept_bytes binary",
    )


def rolling_hashes(data: bytes) -> np.ndarray:
    """Return the base-256 Karp-Rabin hash of every 8-byte window, passed through a bit mixer."""
    num_hashes = max(len(data) - _TRIGGER_BYTES + 1, 0)
    return mix64(np.ndarray(num_hashes, "<u8", data, strides=(1,)) + GOLDEN_RATIO_64)


def sort_suffixes(texts: Sequence[bytes], positions: np.ndarray) -> np.ndarray:
    """Sort ``positions`` in the concatenated ``texts`` by the suffix starting at each. Texts must be non-empty."""
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    remaining_bytes = suffix_lengths(lengths)
    triggers = np.flatnonzero(rolling_hashes(data) < _TRIGGER_THRESHOLD)
    is_phrase_start = np.zeros(len(data), bool)
    is_phrase_start[triggers[remaining_bytes[triggers] >= _TRIGGER_BYTES]] = True
    is_phrase_start[np.cumsum(lengths) - lengths] = True
    starts = np.flatnonzero(is_phrase_start)
    next_starts = np.append(starts[1:], len(data))
    is_last = next_starts == starts + remaining_bytes[starts]
    ends = np.where(is_last, next_starts, next_starts + _TRIGGER_BYTES)

    dictionary: dict[bytes, int] = {}
    phrases = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    parse = np.array(
        [dictionary.setdefault(phrase, len(dictionary)) for phrase in phrases]
    )
    phrase_lengths = np.array([len(phrase) for phrase in dictionary])
    dictionary_offsets = (np.cumsum(phrase_lengths) - phrase_lengths)[parse]
    dictionary_ranks = suffix_ranks(
        np.frombuffer(b"".join(dictionary), np.uint8), phrase_lengths
    )
    parse_ranks = suffix_ranks(
        dictionary_ranks[dictionary_offsets],
        np.diff(np.flatnonzero(is_last), prepend=-1),
    )
    next_parse_ranks = np.where(is_last, 0, np.roll(parse_ranks, -1) + 1)

    phrase_indices = np.cumsum(is_phrase_start)[positions] - 1
    phrase_suffix_ranks = dictionary_ranks[
        dictionary_offsets[phrase_indices] + positions - starts[phrase_indices]
    ]
    return positions[
        np.argsort(
            phrase_suffix_ranks * (len(parse) + 1) + next_parse_ranks[phrase_indices]
        )
    ]


@dataclass(frozen=True)
class SuffixSorter:
    """A :class:`~fleetpulse.llm.repeats.Matcher` for windows of bytes."""

    window: int

    def units(self, text: bytes) -> tuple[bytes, Sequence[int]]:
        """Return the text unchanged, along with its byte offsets."""
        return text, range(len(text) + 1)

    def symbols(self, data: bytes) -> np.ndarray:
        """Return the value of each byte."""
        return np.frombuffer(data, np.uint8).astype(np.uint64)

    def anchors(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return window positions and anchors: the length and hash of the longest complete phrase, or 0 if none."""
        hashes = rolling_hashes(data)
        triggers = np.flatnonzero(hashes < _TRIGGER_THRESHOLD)
        starts = triggers[:-1]
        ends = triggers[1:] + _TRIGGER_BYTES
        sums = np.cumsum(hashes)[triggers]
        phrase_keys = np.zeros(len(starts) + 1, np.uint64)
        phrase_keys[:-1] = (
            np.minimum(ends - starts, 255).astype(np.uint64) << 56
            | (sums[1:] - sums[:-1]) >> 8
        )

        # The anchor can change only where a phrase leaves or fully enters the sliding window.
        windows = np.sort(np.concatenate([[0], starts + 1, ends - self.window]))
        windows = windows[(windows >= 0) & (windows <= len(data) - self.window)]
        bounds = np.empty((len(windows), 2), np.int64)
        bounds[:, 0] = starts.searchsorted(windows)
        bounds[:, 1] = ends.searchsorted(windows + self.window, "right")
        return windows, np.maximum.reduceat(phrase_keys, bounds.ravel())[::2] * (
            bounds[:, 0] < bounds[:, 1]
        )

    def sources(self, passages: Sequence[bytes]) -> np.ndarray:
        """Return the index of each window's first occurrence. Equal windows are adjacent in the suffix array."""
        is_window = (
            suffix_lengths(np.array([len(passage) for passage in passages]))
            >= self.window
        )
        suffixes = sort_suffixes(passages, np.flatnonzero(is_window))
        windows = sliding_window_view(
            np.frombuffer(b"".join(passages), np.uint8), self.window
        )
        is_group_start = np.ones(len(suffixes), bool)
        for start in range(0, len(suffixes), _COMPARISON_BATCH_SIZE):
            prefixes = windows[suffixes[start : start + _COMPARISON_BATCH_SIZE + 1]]
            is_group_start[start + 1 : start + len(prefixes)] = (
                prefixes[1:] != prefixes[:-1]
            ).any(axis=1)
        indices = np.cumsum(is_window)[suffixes] - 1
        sources = np.empty_like(suffixes)
        sources[indices] = np.minimum.reduceat(indices, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        return sources


def _remove_repeated_spans(window: int, rows: Rows) -> Rows:
    for doc_id, text, repeated_windows in rows:
        spans = merge_repeated_spans(repeated_windows, len(text), window)
        yield doc_id, len(text), spans, remove_spans(text, range(len(text) + 1), spans)
