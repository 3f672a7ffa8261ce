"""Banded alignment of two sequences of word hashes."""

from __future__ import annotations

import numpy as np

_LOOKAHEAD_OFFSETS = np.arange(64)


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``max_edits``.

    For each edit count, only the furthest point on each diagonal of the band is kept (Ukkonen, 1985). Runtime
    grows with the length plus the square of the edit count, so long, similar texts are cheap to compare.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return None
    diagonals = np.arange(-max_edits - 1, max_edits + 2)
    ends = np.minimum(len(left), len(right) - diagonals)
    # Pad with different sentinels so that matching stops at the end of either sequence.
    padded_left = np.concatenate(
        [
            left.astype(np.uint64) << np.uint64(1),
            np.full(len(_LOOKAHEAD_OFFSETS), 1, np.uint64),
        ]
    )
    padded_right = np.concatenate(
        [
            right.astype(np.uint64) << np.uint64(1),
            np.full(len(_LOOKAHEAD_OFFSETS), 3, np.uint64),
        ]
    )

    furthest = np.full(len(diagonals), -2)
    furthest[max_edits + 1] = -1
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        low = max(-edits, target_diagonal - remaining_edits, -len(left)) + max_edits + 1
        high = min(edits, target_diagonal + remaining_edits, len(right)) + max_edits + 2
        by_insertion = furthest[low - 1 : high - 1]
        by_deletion = furthest[low + 1 : high + 1] + 1
        positions = np.minimum(
            np.maximum(np.maximum(by_insertion, by_deletion), furthest[low:high] + 1),
            ends[low:high],
        )
        furthest[low:high] = _extend_matches(
            padded_left, padded_right, positions, diagonals[low:high]
        )
        if furthest[target_diagonal + max_edits + 1] == len(left):
            return edits
    return None


def _extend_matches(
    left: np.ndarray, right: np.ndarray, positions: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    active = (left[positions] == right[positions + diagonals]).nonzero()[0]
    while len(active):
        lookahead = positions[active, None] + _LOOKAHEAD_OFFSETS
        match_lengths = np.logical_and.accumulate(
            left[lookahead] == right[lookahead + diagonals[active, None]], axis=1
        ).sum(axis=1)
        positions[active] += match_lengths
        active = active[match_lengths == len(_LOOKAHEAD_OFFSETS)]
    return positions
