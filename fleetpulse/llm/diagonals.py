"""Align two tokenizations of the same bytes by skipping matching runs along the diagonal.

Tokens are represented by their end offsets. Where the tokenizations agree, token ``i`` of A ends at the
same offset as token ``i + shift`` of B, and a galloping search skips to the end of that run. The mismatched
group that follows is scanned token by token until the next shared boundary, which gives a new shift.

A scan can start at any shared boundary, so long inputs are split into lanes that are processed together
with vectorized operations.
"""

import numpy as np

# Bit flags for which token ends in a link, a pair of overlapping tokens.
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

_LANE_TOKENS = 64


def align_offsets(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Return each link's end flag, in order. Both arrays must be strictly increasing and share their last offset."""
    steps = np.zeros(len(ends_a) + len(ends_b), np.uint8)
    pos, shift = _init_lanes(ends_a, ends_b)
    stop = np.append(pos[1:], len(ends_a))
    # Unequal sentinels stop any probe that runs past the end of the arrays.
    ends_a = np.append(ends_a, -1)
    ends_b = np.append(ends_b, -2)
    while len(pos):
        _skip_runs(ends_a, ends_b, pos, shift, stop)
        active = pos < stop
        pos = pos[active]
        shift = shift[active]
        stop = stop[active]
        _resolve_groups(ends_a, ends_b, pos, shift, steps)
    # Links in which both tokens end are not written above, so each leaves two empty slots.
    steps[np.flatnonzero(steps == 0)[::2]] = BOTH_END
    return steps[steps != 0]


def link_token_indices(steps: np.ndarray, side: int) -> np.ndarray:
    """Return each link's token index on the given side, ``A_ENDS`` or ``B_ENDS``."""
    is_token_end = (steps & side) != 0
    return np.cumsum(is_token_end) - is_token_end


def _init_lanes(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's starting index in A and its initial shift."""
    last_a = np.arange(_LANE_TOKENS, len(ends_a), _LANE_TOKENS) - 1
    last_b = ends_b.searchsorted(ends_a[last_a])
    is_aligned = ends_a[last_a] == ends_b[last_b]
    return np.append(0, last_a[is_aligned] + 1), np.append(
        0, (last_b - last_a)[is_aligned]
    )


def _skip_runs(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    pos: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> None:
    """Advance each lane past the tokens that align one-to-one, updating ``pos`` in place."""
    lanes, width = np.arange(len(pos)), 1
    while len(lanes):
        # Compare the whole probe range, as checking only its last offset could miss a two-to-two group.
        probe = pos[lanes] + np.arange(width)[:, None]
        equal = ends_a.take(probe, mode="clip") == ends_b.take(
            probe + shift[lanes], mode="clip"
        )
        all_equal = equal.all(axis=0)
        pos[lanes] += np.where(all_equal, width, equal.argmin(axis=0))
        lanes = lanes[all_equal & (pos[lanes] < stop[lanes])]
        width = 2 * width


def _resolve_groups(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    pos: np.ndarray,
    shift: np.ndarray,
    steps: np.ndarray,
) -> None:
    """Advance each lane through one mismatched group, recording in ``steps`` which token ends first in each link."""
    lanes = np.arange(len(pos))
    a = pos.copy()
    b = pos + shift
    while len(lanes):
        a_first = ends_a[a] < ends_b[b]
        steps[a + b] = np.where(a_first, A_ENDS, B_ENDS)
        a, b = a + a_first, b + ~a_first
        pos[lanes], shift[lanes] = a + 1, b - a
        unaligned = ends_a[a] != ends_b[b]
        lanes = lanes[unaligned]
        a = a[unaligned]
        b = b[unaligned]
