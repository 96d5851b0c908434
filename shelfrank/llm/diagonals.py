"""Align two tokenizations of the same bytes by skipping along diagonals.

Start at token i of A and token j of B. While their end offsets match, tokens align one to one at a constant
index shift j - i, and a galloping search with doubling block widths finds the end of the run. The mismatched
group that follows is traversed link by link until the end offsets match again, at a new shift.

The result is a path with one step per link (a pair of overlapping tokens), in order. Each step records
which of its two tokens end there. A group ends where both do.
"""

import numpy as np

from shelfrank.llm.batches import sizes_to_offsets

A_ENDS, B_ENDS = 1, 2
BOTH_END = A_ENDS | B_ENDS

_LANE_TOKENS = 48


def _split_into_lanes(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split at group boundaries into short lanes for vectorization. Return their start i, start j and exclusive end i."""
    a_indices = np.arange(_LANE_TOKENS, len(a_ends) - 1, _LANE_TOKENS)
    b_indices = np.searchsorted(b_ends, a_ends[a_indices])
    is_boundary = a_ends[a_indices] == b_ends[b_indices]
    a_starts = np.append(0, a_indices[is_boundary] + 1)
    b_starts = np.append(0, b_indices[is_boundary] + 1)
    return a_starts, b_starts, np.append(a_starts[1:], len(a_ends))


def _run_lengths(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count each lane's consecutive one-to-one matches starting at (i, j), capped at `max_lengths`.

    Each probe compares its whole block, since the shift can change and change back inside it.
    """
    lengths = (a_ends[i] == b_ends[j]).astype(np.int64)
    active, width = np.flatnonzero(lengths), 2
    while len(active):
        block = lengths[active] + np.arange(width)[:, None]
        is_match = a_ends.take(i[active] + block, mode="clip") == b_ends.take(
            j[active] + block, mode="clip"
        )
        n_matched = np.where(is_match, width, np.arange(width)[:, None]).min(axis=0)
        lengths[active] += n_matched
        active = active[(n_matched == width) & (lengths[active] < max_lengths[active])]
        width = 2 * width
    return np.minimum(lengths, max_lengths)


def _resolve_groups(
    a_ends: np.ndarray, b_ends: np.ndarray, i: np.ndarray, j: np.ndarray
) -> list[tuple]:
    """Advance i and j in place past each lane's mismatched group. Return its inner links as (i, j, whether A ends)."""
    inner_links = []
    lanes = np.arange(len(i))
    a_indices = i.copy()
    b_indices = j.copy()
    gaps = b_ends[b_indices] - a_ends[a_indices]
    while len(lanes):
        a_ends_first = gaps > 0
        inner_links.append((a_indices, b_indices, a_ends_first))
        a_indices = a_indices + a_ends_first
        b_indices = b_indices + ~a_ends_first
        i[lanes], j[lanes] = a_indices + 1, b_indices + 1
        gaps = b_ends[b_indices] - a_ends[a_indices]
        active = np.flatnonzero(gaps)
        lanes = lanes[active]
        a_indices = a_indices[active]
        b_indices = b_indices[active]
        gaps = gaps[active]
    return inner_links


def compute_alignment_path(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Compute the path for two strictly increasing arrays of token end offsets that finish at the same byte."""
    i, j, stops = _split_into_lanes(a_ends, b_ends)
    inner_links = [(i[:0], j[:0], np.zeros(0, bool))]
    while (active := i < stops).any():
        i, j, stops = i[active], j[active], stops[active]
        n_matched = _run_lengths(a_ends, b_ends, i, j, stops - i)
        has_mismatch = i + n_matched < stops
        i = (i + n_matched)[has_mismatch]
        j = (j + n_matched)[has_mismatch]
        stops = stops[has_mismatch]
        inner_links += _resolve_groups(a_ends, b_ends, i, j)

    # All links except inner links end a group. An inner link's path index is i + j minus the number of earlier groups.
    a_indices, b_indices, a_ends_first = map(np.concatenate, zip(*inner_links))
    ends_group = np.ones(len(a_ends), bool)
    ends_group[a_indices[a_ends_first]] = False
    groups_before = sizes_to_offsets(ends_group)
    path = np.full(groups_before[-1] + len(a_indices), BOTH_END, np.uint8)
    path[a_indices + b_indices - groups_before[a_indices]] = np.where(
        a_ends_first, A_ENDS, B_ENDS
    )
    return path


def get_link_token_indices(path: np.ndarray, side: int) -> np.ndarray:
    """Return each link's token index on the given `side` (`A_ENDS` or `B_ENDS`)."""
    return sizes_to_offsets((path & side) > 0)[:-1]
