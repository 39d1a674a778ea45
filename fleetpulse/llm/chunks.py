"""Chunk-level caching, so expensive work runs once per distinct word instead of once per occurrence.

A tokenizer processes the text on either side of certain boundaries independently. When split at those
boundaries, a corpus consists mostly of repeats of the same few hundred thousand chunks.
"""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetpulse.llm.tasks import Rows

# Added to each row's text size, which caps the number of short rows in a batch.
ROW_OVERHEAD_BYTES = 48

_BATCH_BYTES = 2**21


class ChunkCache:
    """Least frequently used (LFU) cache of ``func`` results per chunk, capped at ``limit`` bytes.

    Entries are stored in Arrow arrays. A dict would use three times the memory, in small objects
    that a Python worker never releases to the OS.
    """

    def __init__(
        self,
        func: Callable[[bytes], Any],
        result_type: pa.DataType,
        limit: int = 20 * 2**20,
    ):
        self._function, self._limit = func, limit
        self._chunks = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)
        self._uses = np.zeros(0, np.float32)

    def results(self, unique_chunks: pa.LargeBinaryArray) -> pa.Array:
        """Return the result for each of ``unique_chunks``, computing and caching any misses."""
        indices = np.full(len(unique_chunks) + 1, -1)
        # Cached chunks that were not requested map to index -1, the extra last slot.
        indices[pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()] = (
            np.arange(len(self._chunks))
        )
        indices = indices[:-1]
        misses = unique_chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(misses))
        computed = pa.array(
            map(self._function, misses.to_numpy(zero_copy_only=False)),
            self._results.type,
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._results = pa.concat_arrays([self._results, computed])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[indices] += 1
        results = self._results.take(indices)
        while self._chunks.nbytes + self._results.nbytes > self._limit:
            self._forget()
        return results

    def _forget(self) -> None:
        """Evict the least used quarter of the entries and decay the remaining usage counts."""
        retained = np.sort(
            np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
        )
        self._chunks, self._results = self._chunks.take(retained), self._results.take(
            retained
        )
        self._uses = self._uses[retained] * np.float32(0.9)


def map_chunks(
    rows: Rows, find_boundaries: Callable[[np.ndarray], np.ndarray], cache: ChunkCache
) -> Rows:
    """Map (key, text bytes) rows to (key, per-chunk results in text order).

    ``find_boundaries`` takes a text's bytes and returns a mask of the gaps between them where it can be split.
    """
    for batch in batch_by_size(rows):
        keys, texts = zip(*batch)
        codes = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(codes) + 1, bool)
        for start, end in zip(text_bounds[:-1].tolist(), text_bounds[1:].tolist()):
            is_boundary[start + 1 : end] = find_boundaries(codes[start:end])
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        results = cache.results(chunks.dictionary).take(chunks.indices)
        row_bounds = offsets.searchsorted(text_bounds).tolist()
        yield from (
            (key, results[first:end])
            for key, first, end in zip(keys, row_bounds, row_bounds[1:])
        )


def concat_bytes(chunks: pa.LargeBinaryArray) -> bytes:
    """Concatenate the values of a binary array."""
    _, offsets, data = chunks.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [chunks.offset, chunks.offset + len(chunks)]
    ]
    return data[start:end].to_pybytes() if start < end else b""


def batch_by_size(rows: Rows, limit: int = _BATCH_BYTES) -> Iterator[list[tuple]]:
    """Group (key, text bytes) rows into batches, yielding each once it reaches or exceeds ``limit`` bytes."""
    batch, size = [], 0
    for key, text in rows:
        batch.append((key, text))
        size += len(text) + ROW_OVERHEAD_BYTES
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
