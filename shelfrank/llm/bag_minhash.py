"""Batched computation of shingle multisets and their BagMinHash signatures (Ertl, 2018).

A shingle's weight is its occurrence count. Every unit of weight has a Poisson process whose points
are assigned to random signature components, and each component keeps its earliest point. The
probability that two texts match in a component is then exactly their weighted Jaccard similarity.

Units are not simulated individually. They are the leaves of a binary tree, and one higher-rate process
runs for each of the subtrees (0, 1], (1, 2], (2, 4], (4, 8], ... that the weight overlaps. Random bits
assign each point to a leaf, and the point is accepted if that leaf lies within the weight. A process
stops once its time exceeds the signature's largest component, usually after one point.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfrank.llm.batches import (
    sizes_to_offsets,
    positions_within_runs,
    find_run_starts,
    mix64,
    split_words,
)

# Times are integer ticks, so a point's time does not depend on how many points are drawn at once.
_TICKS_PER_UNIT = 2.0**40
_MAX_TICK = np.iinfo(np.int64).max
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = 2**32 - 1


class ShingleBags(NamedTuple):
    """Hashed `shingles` for a batch, sorted per text and including duplicates, with per-text offsets in `bounds`."""

    shingles: np.ndarray
    bounds: np.ndarray

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingles, their weights and their bag indices."""
        bag_ids = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        starts = find_run_starts(self.shingles, bag_ids)
        return (
            self.shingles[starts],
            np.diff(starts, append=len(bag_ids)),
            bag_ids[starts],
        )

    def occurrences(self) -> np.ndarray:
        """Return a distinct hash for each occurrence of a shingle, reducing multiset overlap to set overlap."""
        return (
            self.shingles
            + positions_within_runs(self.weighted()[1]).view(np.uint64) * _GOLDEN_GAMMA
        )


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> ShingleBags:
    """Hash every n-gram of `shingle_words` lowercased words. A shorter or empty text yields one shingle."""
    words, word_offsets = split_words(texts, pc.utf8_split_whitespace)
    dict_encoded = words.dictionary_encode()
    vocab = (
        pc.utf8_lower(dict_encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
        dict_encoded.indices.to_numpy()
    ]
    padded = np.insert(hashes, np.repeat(word_offsets[1:], shingle_words), 0)
    rolling_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for step in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_GAMMA + padded[step : step + len(rolling_hashes)]
        )
    sizes = np.maximum(np.diff(word_offsets) - shingle_words + 1, 1)
    starts = word_offsets[:-1] + shingle_words * np.arange(len(sizes))
    bags = ShingleBags(
        mix64(rolling_hashes[np.repeat(starts, sizes) + positions_within_runs(sizes)]),
        sizes_to_offsets(sizes),
    )
    for start, end in zip(bags.bounds, bags.bounds[1:]):
        bags.shingles[start:end].sort()
    return bags


def compute_signatures(bags: ShingleBags, n_components: int) -> np.ndarray:
    """Compute a BagMinHash signature of `n_components` 16-bit values for each bag."""
    shingles, weights, shingle_bag_ids = bags.weighted()
    n_subtrees = np.ceil(np.log2(weights)).astype(np.int64) + 1
    level = positions_within_runs(n_subtrees)
    first_leaf = (1 << level) >> 1
    n_leaves = np.maximum(first_leaf, 1)
    leaf_limit = np.repeat(weights, n_subtrees) - first_leaf
    rng_state = mix64(np.repeat(shingles, n_subtrees) + level.view(np.uint64))
    bag_ids = np.repeat(shingle_bag_ids, n_subtrees)
    time = np.zeros(len(rng_state), np.int64)

    min_times = np.full((len(bags.bounds) - 1, n_components), _MAX_TICK)
    stop_times = min_times.max(axis=1)
    # Expected time for a bag to generate one point per component. Only used to choose how many points to draw.
    interval = n_components * _TICKS_PER_UNIT / np.diff(bags.bounds)
    n_intervals = np.log(n_components)
    while len(rng_state):
        lookahead = np.maximum(
            np.minimum(interval * n_intervals, stop_times)[bag_ids] - time, 0
        )
        n_draws = 1 + (lookahead * n_leaves / _TICKS_PER_UNIT).astype(np.int64)
        process_ids = np.repeat(np.arange(len(rng_state)), n_draws)
        offsets = sizes_to_offsets(n_draws)
        bits = mix64(
            rng_state[process_ids]
            + (positions_within_runs(n_draws) + 1).view(np.uint64) * _GOLDEN_GAMMA
        )
        uniform = ((bits >> np.uint64(32)).view(np.int64) + 0.5) / 2**32
        elapsed = sizes_to_offsets(
            (np.log(uniform) * (-_TICKS_PER_UNIT / n_leaves)[process_ids]).astype(
                np.int64
            )
        )
        points = elapsed[1:] + (time - elapsed[offsets[:-1]])[process_ids]
        scaled = (bits.view(np.int64) & _LOW_32_BITS_MASK) * n_components
        accepted = (
            (scaled & _LOW_32_BITS_MASK) * n_leaves[process_ids] >> 32
        ) < leaf_limit[process_ids]
        np.minimum.at(
            min_times.reshape(-1),
            (bag_ids * n_components)[process_ids] + (scaled >> 32),
            np.where(accepted, points, _MAX_TICK),
        )

        time = points[offsets[1:] - 1]
        stop_times = min_times.max(axis=1)
        n_intervals = n_intervals + 1
        rng_state = rng_state + n_draws.view(np.uint64) * _GOLDEN_GAMMA
        active = np.flatnonzero(time < stop_times[bag_ids])
        rng_state = rng_state[active]
        bag_ids = bag_ids[active]
        time = time[active]
        n_leaves = n_leaves[active]
        leaf_limit = leaf_limit[active]
    return mix64(min_times.view(np.uint64)).astype("<u2")
