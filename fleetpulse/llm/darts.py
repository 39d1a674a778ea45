"""DartMinHash: fast weighted minwise hashing for sparse sets (Christiani, 2020).

Each element has a weight-by-time plane in which a hash function generates Poisson-distributed points
(*darts*), one per unit square on average. A dart hits a set if its weight coordinate is below the
element's weight in that set. Each dart is hashed to one signature coordinate, which keeps the earliest
hit. Two sets agree in a coordinate if the earliest dart of their union is in their intersection, which
happens with probability equal to their weighted Jaccard similarity.

Only the earliest darts are generated: about ``k log k`` for ``k`` coordinates, rather than ``k`` per element.
"""

import math

import numpy as np

from fleetpulse.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges

# CDF of Poisson(1), scaled to the 64-bit hash range. The truncated tail has probability below 1e-10.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(13)]) * 2.0**64
).astype(np.uint64)

# A dart's arrival time is a fixed-point number whose random fractional part also serves as its fingerprint.
_FRACTION_BITS = 44
_NO_DART = np.iinfo(np.uint64).max
_SQUARES_PER_BATCH = 2**18


def dart_minhash(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of length ``size`` for distinct 64-bit ``elements`` whose weights sum to at least 1."""
    widths = np.ceil(weights).astype(np.int64)
    offsets = concat_ranges(0, widths)
    column_hashes = mix64(
        np.repeat(elements, widths) + offsets.view(np.uint64) * GOLDEN_RATIO_64
    )
    residual_weights = np.repeat(weights, widths) - offsets

    signature, start_time = np.full(size, _NO_DART), 0
    duration = math.ceil(size * (math.log(size) + 1) / weights.sum())
    while signature.max() == _NO_DART:
        times = np.arange(start_time, start_time + duration, dtype=np.uint64)
        for start in range(0, len(column_hashes), _SQUARES_PER_BATCH):
            _throw_darts(
                column_hashes[start : start + _SQUARES_PER_BATCH],
                residual_weights[start : start + _SQUARES_PER_BATCH],
                times,
                signature,
            )
        start_time = start_time + duration
        duration = math.ceil(duration / 3)
    return signature


def _throw_darts(
    column_hashes: np.ndarray,
    residual_weights: np.ndarray,
    times: np.ndarray,
    signature: np.ndarray,
) -> None:
    """Generate darts for each (column, time) unit square, and update ``signature`` in place with the earliest hits."""
    square_hashes = mix64(column_hashes[:, None] + times * GOLDEN_RATIO_64).ravel()
    counts = (
        (square_hashes >= _POISSON_THRESHOLDS[:, None])
        .sum(axis=0, dtype=np.uint8)
        .astype(np.int64)
    )
    square_ids = np.repeat(np.arange(len(square_hashes)), counts)
    column_ids = square_ids // len(times)
    darts = mix64(
        square_hashes[square_ids]
        + concat_ranges(1, counts).view(np.uint64) * GOLDEN_RATIO_64
    )
    arrival_times = times[
        square_ids - column_ids * len(times)
    ] << _FRACTION_BITS | mix64(darts) >> (64 - _FRACTION_BITS)
    arrival_times[(darts >> 32) >= residual_weights[column_ids] * 2.0**32] = _NO_DART
    coordinates = (darts & (2**32 - 1)) * len(signature) >> 32
    np.minimum.at(signature, coordinates.view(np.int64), arrival_times)
