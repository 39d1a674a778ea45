"""Find repeated text windows by partitioning a corpus into bounded blocks that co-locate identical windows.

Each window has an *anchor*, a key derived only from its own content, and consecutive windows with the same
anchor form a *passage*. Identical windows therefore belong to passages with the same anchor. Exact duplicate
texts are deduplicated first, and the distinct texts then go through these steps:

1. Count passages per anchor. A passage with a unique anchor and no possible self-overlap cannot match
   anything, so its text is not shuffled.
2. Shuffle the remaining passages into blocks by anchor. A :class:`Matcher` indexes each block and finds
   the repeated windows.
3. Salt skewed anchors across several blocks. Each block emits the first occurrence of each window, and
   these *text ranges* go through the same steps with longer anchors, up to the full window length.

Anchors are only used for partitioning. The matcher always confirms a repeat against the text itself.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import count, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import GOLDEN_RATIO_64, flag_changes, mix64, sliding_reduce
from fleetpulse.llm.corpus import store, text_or_empty
from fleetpulse.llm.tasks import Rows, map_rows
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.row_addresses import ROW_ADDRESS_COLUMN, Addressed

MAX_PASSAGES_PER_ANCHOR = 1024

_BLOCK_BYTES = 2**18
_SEGMENT_WINDOWS = 2**18
# The part of a window not covered by its anchor shrinks by this factor at each level.
_SHINGLE_GROWTH = 16
_ALL_WINDOWS = [0, 2**31 - 1]
_RUN_PATTERN = re.compile(b"\1+")
_WINDOW_RUN_SCHEMA = "file long, place long, first int, windows int"


class Matcher(Protocol):
    """Interface for finding repeated windows of ``window`` units (words or bytes)."""

    window: int

    def units(self, text: bytes) -> tuple[bytes, Sequence[int]]:
        """Return the normalized text and the offsets of its units, followed by the end offset."""

    def symbols(self, data: bytes) -> np.ndarray:
        """Return an unsigned 64-bit integer for each unit."""

    def anchors(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return ascending window indices starting at 0, and the anchor that applies from each to the next."""

    def sources(self, passages: Sequence[bytes]) -> np.ndarray:
        """For each window across all passages, return the index of an earlier identical window, or its own."""


class _Passage(NamedTuple):
    group: int
    crowded: int
    file: int
    place: int
    first: int
    windows: int
    text: bytes


def with_repeated_windows(
    docs: DataFrame, matcher: Matcher, max_passages_per_anchor: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` as bytes, and ``repeated``, the runs of windows that also occur elsewhere.

    ``repeated`` is a flat array of (first window, count) pairs to pass to :func:`merge_repeated_spans`.
    Each block holds at most roughly ``max_passages_per_anchor`` passages with the same anchor.
    """
    texts = Addressed.of(
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    )
    # Deduplicate texts on two independent 64-bit hashes.
    grouped_by_hash = texts.rows.groupBy(
        *(F.xxhash64(F.lit(seed), "text") for seed in range(2))
    )
    counts_df = grouped_by_hash.agg(
        F.min(ROW_ADDRESS_COLUMN).alias(ROW_ADDRESS_COLUMN),
        F.count("*").alias("copies"),
    )
    distinct_df = store(counts_df.select(ROW_ADDRESS_COLUMN, "copies"))

    full_texts_df = texts.at(distinct_df).selectExpr(
        ROW_ADDRESS_COLUMN, f"{ROW_ADDRESS_COLUMN}.*", "0 AS first", "text"
    )
    text_ranges = replace(texts, rows=full_texts_df)
    repeated_dfs = []
    for level in count():
        runs_df = store(
            _match_text_ranges(text_ranges, matcher, level, max_passages_per_anchor)
        )
        repeated_dfs.append(runs_df.filter("repeats"))
        if runs_df.filter("NOT repeats").isEmpty():
            break
        text_ranges = Addressed.of(runs_df.filter("NOT repeats"))

    doc_runs_df = (
        reduce(DataFrame.union, repeated_dfs)
        .groupBy(_row_address())
        .agg(_collect_flattened("first", "windows").alias("runs"))
    )
    unique_docs_df = distinct_df.filter("copies = 1").join(
        doc_runs_df, ROW_ADDRESS_COLUMN, "left"
    )
    repeated = F.when(F.isnull("copies"), F.lit(_ALL_WINDOWS)).otherwise(
        F.coalesce("runs", F.array())
    )
    joined_df = texts.rows.join(unique_docs_df, ROW_ADDRESS_COLUMN, "left")
    return joined_df.select("doc_id", "text", repeated.alias("repeated"))


def merge_repeated_spans(
    repeated: np.ndarray, num_units: int, window: int
) -> list[tuple[int, int]]:
    """Merge runs of repeated windows into maximal spans of unit indices."""
    spans = []
    for first_window, num_windows in (
        sorted(repeated.reshape(-1, 2).tolist()) if num_units >= window else ()
    ):
        end = min(first_window + num_windows + window - 1, num_units)
        if spans and first_window <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((first_window, end))
    return spans


def remove_spans(
    data: bytes, offsets: Sequence[int], spans: list[tuple[int, int]]
) -> bytes:
    """Return ``data`` with the given spans of units removed."""
    padded_spans = [(0, 0), *spans, (len(offsets) - 1, None)]
    return b"".join(
        data[offsets[end] : offsets[start]]
        for (_, end), (start, _) in pairwise(padded_spans)
    )


def _match_text_ranges(
    text_ranges: Addressed, matcher: Matcher, level: int, max_passages_per_anchor: int
) -> DataFrame:
    """Return runs of windows, each either flagged as ``repeats`` or carrying ``text`` for the next level.

    A text range starts at window ``first`` of the document identified by ``file`` and ``place``.
    """
    texts_df = text_ranges.rows.select(f"{ROW_ADDRESS_COLUMN}.*", "text")
    anchors_df = map_rows(
        texts_df,
        partial(_split_passages, matcher, level),
        f"anchor long, periodic boolean, {_WINDOW_RUN_SCHEMA}",
    )
    assignments_df = store(
        _assign_passage_groups(store(anchors_df), max_passages_per_anchor)
    )
    passages_df = map_rows(
        text_ranges.at(assignments_df)
        .join(assignments_df, ROW_ADDRESS_COLUMN)
        .select("file", "place", "first", "text", "tickets"),
        partial(_extract_passages, matcher),
        f"group long, crowded long, {_WINDOW_RUN_SCHEMA}, text binary",
    )
    return map_rows(
        passages_df.repartition("group").sortWithinPartitions("group"),
        partial(_match_blocks, matcher),
        f"repeats boolean, {_WINDOW_RUN_SCHEMA}, text binary",
    )


def _assign_passage_groups(
    passages_df: DataFrame, max_passages_per_anchor: int
) -> DataFrame:
    """Assign a salted group key to each passage with a shared or periodic anchor, collected per text range."""
    candidate_anchors_df = (
        passages_df.groupBy("anchor")
        .agg(F.count("*").alias("uses"), F.bool_or("periodic").alias("any_periodic"))
        .filter("uses > 1 OR any_periodic")
    )
    num_groups = F.ceil(F.col("uses") / max_passages_per_anchor)
    group_key = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("file", "place", "first"), num_groups)
    )
    return (
        join_summary(passages_df, candidate_anchors_df, "anchor", "inner")
        .groupBy(_row_address())
        .agg(
            _collect_flattened(
                group_key, (num_groups > 1).cast("long"), "first", "windows"
            ).alias("tickets")
        )
    )


def _row_address() -> Column:
    return F.struct("file", "place").alias(ROW_ADDRESS_COLUMN)


def _collect_flattened(*cols: Column | str) -> Column:
    return F.flatten(F.collect_list(F.array(*cols)))


def _compute_anchors(
    matcher: Matcher, level: int, data: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matcher's anchors at level 0, and minimum hashes of increasingly long shingles after that."""
    if not level:
        return matcher.anchors(data)
    slack = matcher.window // _SHINGLE_GROWTH**level
    shingle_hashes = sliding_reduce(
        matcher.symbols(data),
        matcher.window - slack,
        lambda a, b: mix64(a * GOLDEN_RATIO_64 + b),
    )
    min_hashes = sliding_reduce(shingle_hashes, slack + 1, np.minimum)
    return np.arange(len(min_hashes)), min_hashes


def _split_passages(matcher: Matcher, level: int, rows: Rows) -> Rows:
    """Split texts into passages of at most ``window`` windows, processing long texts in segments."""
    window = matcher.window
    for file, position, text in rows:
        data, offsets = matcher.units(text)
        total_windows = len(offsets) - window
        for segment_start in range(0, total_windows, _SEGMENT_WINDOWS):
            segment_end = min(segment_start + _SEGMENT_WINDOWS, total_windows)
            starts, anchors = _compute_anchors(
                matcher,
                level,
                data[offsets[segment_start] : offsets[segment_end + window - 1]],
            )
            is_new_anchor = flag_changes(anchors)
            bounds = pairwise(
                [*(starts[is_new_anchor] + segment_start).tolist(), segment_end]
            )
            for anchor, (start, end) in zip(
                anchors[is_new_anchor].view(np.int64).tolist(), bounds
            ):
                for first_window in range(start, end, window):
                    num_windows = min(window, end - first_window)
                    passage = data[
                        offsets[first_window] : offsets[
                            first_window + num_windows + window - 1
                        ]
                    ]
                    # If any two windows are identical, the overlap shared by all windows occurs twice.
                    overlap = data[
                        offsets[first_window + num_windows - 1] : offsets[
                            first_window + window
                        ]
                    ]
                    yield anchor, passage.find(overlap) != passage.rfind(
                        overlap
                    ), file, position, first_window, num_windows


def _extract_passages(matcher: Matcher, rows: Rows) -> Rows:
    for file, position, range_start, text, assignments in rows:
        data, offsets = matcher.units(text)
        for group_key, is_skewed, first_window, num_windows in assignments.reshape(
            -1, 4
        ).tolist():
            passage = data[
                offsets[first_window] : offsets[
                    first_window + num_windows + matcher.window - 1
                ]
            ]
            yield group_key, is_skewed, file, position, range_start + first_window, num_windows, passage


def _batch_into_blocks(rows: Rows) -> Iterator[list[_Passage]]:
    """Batch passages into blocks without splitting a group."""
    block, size = [], 0
    for _, group in groupby(map(_Passage._make, rows), attrgetter("group")):
        for passage in group:
            block.append(passage)
            size += len(passage.text)
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _match_blocks(matcher: Matcher, rows: Rows) -> Rows:
    """Yield runs of windows repeated within a block, and first occurrences that may repeat in other blocks."""
    for block in _batch_into_blocks(rows):
        sources = matcher.sources([passage.text for passage in block])
        is_first = sources == np.arange(len(sources))
        is_repeated, cursor = ~is_first, 0
        is_repeated[sources[is_repeated]] = True
        for _, is_skewed, file, position, first_window, num_windows, text in block:
            for start, end in _find_runs(is_repeated[cursor : cursor + num_windows]):
                yield True, file, position, first_window + start, end - start, b""
            for start, end in (
                _find_runs(is_first[cursor : cursor + num_windows]) if is_skewed else ()
            ):
                offsets = matcher.units(text)[1]
                text_range = text[offsets[start] : offsets[end + matcher.window - 1]]
                yield False, file, position, first_window + start, end - start, text_range
            cursor += num_windows


def _find_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    return [run.span() for run in _RUN_PATTERN.finditer(mask.tobytes())]
