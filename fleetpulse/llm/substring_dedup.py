"""Word-level substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference. :mod:`fleetpulse.llm.repeats` partitions it into reference
blocks and routes each passage of a document to the block that could match it. The passage is then
factorized greedily: each factor is the longest run of words that occurs earlier in the block. See
Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes", SPIRE 2010.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetpulse.llm.arrays import (
    suffix_lengths,
    shingle_hashes,
    sliding_reduce,
    suffix_ranks,
)
from fleetpulse.llm.repeats import (
    MAX_PASSAGES_PER_ANCHOR,
    merge_repeated_spans,
    with_repeated_windows,
    remove_spans,
)
from fleetpulse.llm.tasks import Rows, map_rows

# Long enough that chance matches are rare, and short enough that many adjacent windows share an anchor.
_ANCHOR_WORDS = 10

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def remove_repeated_words(
    docs: DataFrame, window: int = 35, anchor_passages: int = MAX_PASSAGES_PER_ANCHOR
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document, so duplicate rows all lose their text. Nothing is
    removed from null or empty texts, or from texts shorter than a window. IDs may be null or
    non-unique, other columns are ignored, long texts are not truncated, and empty input produces
    empty output.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``spans`` (the maximal removed ranges as
        word indices, end exclusive) and ``kept_text`` (the remaining words, joined by single spaces).
    """
    parser = RelativeParser(window)
    deduplicated_df = map_rows(
        with_repeated_windows(docs, parser, anchor_passages),
        partial(_remove_repeated_spans, parser),
        "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept_text binary",
    )
    return deduplicated_df.withColumn("kept_text", F.col("kept_text").cast("string"))


class ReferenceBlock:
    """Concatenated passages of words, indexed by a suffix array."""

    def __init__(self, passages: Sequence[bytes]):
        word_ids = (
            pa.array(b"".join(passages).split(), pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        lengths = np.array([passage.count(b" ") for passage in passages])
        self.starts = np.cumsum(lengths) - lengths
        self.left = suffix_lengths(lengths)
        self._candidates = _nearest_earlier_suffixes(
            np.argsort(suffix_ranks(word_ids, lengths))
        )
        self._ahead = sliding_window_view(
            np.pad(word_ids, (0, lengths.max())), lengths.max() + 1
        )

    def longest_match(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source of each position's longest earlier match, or 0 and the position itself."""
        longest = np.zeros(len(positions), np.int64)
        sources = positions
        suffixes = self._ahead[positions]
        for candidates in self._candidates[:, positions]:
            mismatches = suffixes != self._ahead[candidates]
            mismatches[:, -1] = True
            lcp = np.minimum(
                mismatches.argmax(axis=1),
                np.minimum(self.left[positions], self.left[candidates]),
            )
            is_longer = (candidates >= 0) & (lcp > longest)
            longest = np.where(is_longer, lcp, longest)
            sources = np.where(is_longer, candidates, sources)
        return longest, sources

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily factorize all passages in lockstep and return each factor's start and source positions.

        The first occurrence of a word is a single-word factor whose source is itself.
        """
        sources = np.full(len(self.left), -1)
        cursors = self.starts
        while len(cursors):
            lengths, sources[cursors] = self.longest_match(cursors)
            lengths = np.maximum(lengths, 1)
            cursors = (cursors + lengths)[lengths < self.left[cursors]]
        starts = np.flatnonzero(sources >= 0)
        return starts, sources[starts]


@dataclass(frozen=True)
class RelativeParser:
    """A :class:`~fleetpulse.llm.repeats.Matcher` for windows of two or more words."""

    window: int

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a window needs at least two words")

    def units(self, text: bytes) -> tuple[bytes, Sequence[int]]:
        """Return the text with exactly one space after each word, and the byte offsets of the word boundaries."""
        byte_values = np.frombuffer(
            b" " + text.translate(_WHITESPACE_TO_SPACE) + b" ", np.uint8
        )
        in_word = byte_values != ord(" ")
        data = byte_values[1:][in_word[1:] | in_word[:-1]]
        return data.tobytes(), memoryview(
            np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
        )

    def symbols(self, data: bytes) -> np.ndarray:
        """Return the hash of each word."""
        return np.fromiter(map(xxh3_64_intdigest, data.split()), np.uint64)

    def anchors(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's position and anchor, which is its minimum shingle hash."""
        shingle_size = min(_ANCHOR_WORDS, self.window)
        minima = sliding_reduce(
            shingle_hashes(data.split(), shingle_size),
            self.window - shingle_size + 1,
            np.minimum,
        )
        return np.arange(len(minima)), minima

    def sources(self, passages: Sequence[bytes]) -> np.ndarray:
        """Return the index of an earlier occurrence of each window, or its own index if there is none.

        A window inside one factor takes its source from that factor, while a window that crosses one
        factor boundary needs a lookup. A window with an earlier occurrence cannot cross two boundaries,
        because the factor starting at the first would have extended to the end of the window.
        """
        block = ReferenceBlock(passages)
        factor_starts, factor_sources = block.factors()
        windows = np.flatnonzero(block.left >= self.window)
        first, last = (
            factor_starts.searchsorted(windows + offset, "right") - 1
            for offset in (0, self.window - 1)
        )
        sources = np.where(
            first == last, windows + (factor_sources - factor_starts)[first], windows
        )
        needs_lookup = last - first == 1
        match_lengths, match_sources = block.longest_match(windows[needs_lookup])
        sources[needs_lookup] = np.where(
            match_lengths >= self.window, match_sources, windows[needs_lookup]
        )
        return windows.searchsorted(sources)


def _nearest_earlier_suffixes(suffix_array: np.ndarray) -> np.ndarray:
    """Return each position's previous and next smaller value (PSV and NSV) in the suffix array, or -1.

    One of the two is the position's longest earlier match (Crochemore and Ilie, 2008).
    """
    prev_smaller = [-1] * len(suffix_array)
    next_smaller = [-1] * len(suffix_array)
    stack = [-1]
    for position in suffix_array.tolist():
        while stack[-1] > position:
            next_smaller[stack.pop()] = position
        prev_smaller[position] = stack[-1]
        stack.append(position)
    return np.array([prev_smaller, next_smaller])


def _remove_repeated_spans(parser: RelativeParser, rows: Rows) -> Rows:
    for doc_id, text, repeated_windows in rows:
        data, offsets = parser.units(text)
        spans = merge_repeated_spans(repeated_windows, len(offsets) - 1, parser.window)
        yield doc_id, len(offsets) - 1, spans, remove_spans(data, offsets, spans)[:-1]
