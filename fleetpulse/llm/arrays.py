"""Small NumPy building blocks for the work inside a task."""

from collections.abc import Callable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def shingle_hashes(words: Sequence[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words; there must be that many."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        shingles = shingles * GOLDEN_RATIO_64 + hashes[place : place + len(shingles)]
    return mix64(shingles)


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """One value for every run of ``width``, by doubling: ``combine`` joins two runs, which may overlap."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:])
        reach = reach + step
    return values


def flag_changes(values: np.ndarray) -> np.ndarray:
    """Flags of the values that differ from the one before; the first does."""
    flags = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=flags[1:])
    return flags


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``count`` values for each pair, concatenated."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def suffix_lengths(lengths: np.ndarray) -> np.ndarray:
    """For strings of these lengths laid end to end, the length of the suffix at each position."""
    return np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum())


def suffix_ranks(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rank all suffixes of strings laid end to end; a suffix stops at the end of its string.

    Equal suffixes share a rank, so sorting by it gives the suffix array. This is prefix doubling
    that revisits only the suffixes that are still tied.
    """
    size, left = len(symbols), suffix_lengths(lengths)
    bits = (int(symbols.max()) + 1).bit_length()
    depth = 63 // bits
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for place in range(depth):
        keys <<= bits
        keys |= padded[place : place + size]
    keys &= -1 << (bits * np.maximum(depth - left, 0))

    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        opens = flag_changes(keys[order])
        coarse, place = ranks[tied], np.arange(len(tied))
        fine = (
            coarse
            + np.maximum.accumulate(place * opens)
            - np.maximum.accumulate(place * flag_changes(coarse))
        )
        ranks[tied] = fine
        undecided = ~(opens & np.append(opens[1:], True)) & (left[tied] >= depth)
        tied = tied[undecided]
        ahead = np.where(
            left[tied] > depth, ranks.take(tied + depth, mode="clip") + 1, 0
        )
        keys = fine[undecided] * (size + 1) + ahead
        depth *= 2
    return ranks
