"""Pigeonhole filter for similarity joins between sets of similar size.

The token universe is hash-partitioned into segments, which splits each set into subsets. Two similar
sets differ in at most ``h`` tokens. If ``h + 1`` probes are allocated to one set's segments, one or two
per segment, then the other set has either an identical subset in a segment with one probe, or a subset
that differs by at most one token in a segment with two. See Deng, Li, Wen and Feng, "An Efficient
Partition Based Method for Exact Set Similarity Joins" (2015).

Set sizes are grouped into bands by bit length, and each band has its own number of segments. A pair is
matched in the band of its larger set. A set therefore probes only in its own (home) band, but is also
indexed in every band that could contain a larger match.
"""

from functools import cached_property

import numpy as np

from vecgroups.llm.words import (
    GOLDEN_RATIO_64,
    Hashes,
    run_indices,
    positions_in_runs,
    mix64,
)

MIN_SEGMENTS = 32
# Use more segments than probes, so that a set can skip its empty and high-frequency subsets.
SEGMENTS_PER_PROBE = 1.5


class Segments:
    """The non-empty subsets of a batch of sets, for every *placement* (a set paired with a band it is indexed in).

    The tokens of each set in ``sets`` must be in ascending order. ``percent`` is the minimum Jaccard similarity.
    """

    def __init__(self, sets: Hashes, percent: int):
        self.sets, self._percent = sets, percent
        home_bands = _size_band(sets.counts)
        max_match_sizes = sets.counts * 100 // percent
        n_bands = np.where(
            sets.counts > 0, _size_band(max_match_sizes) - home_bands + 1, 0
        )

        self.placed_set = run_indices(n_bands)
        self.at_home = positions_in_runs(n_bands) == 0
        self._sizes = sizes = sets.counts[self.placed_set]
        bands = home_bands[self.placed_set] + positions_in_runs(n_bands)
        self.band_keys = bands.view(np.uint64) * GOLDEN_RATIO_64
        self._largest_partners = np.minimum(
            max_match_sizes[self.placed_set], 2**bands - 1
        )

        n_segments = np.maximum(
            SEGMENTS_PER_PROBE * self._max_distance(2**bands, 2**bands), MIN_SEGMENTS
        )
        set_offsets = (np.cumsum(sets.counts) - sets.counts)[self.placed_set]
        self._tokens = sets.values[
            np.repeat(set_offsets, sizes) + positions_in_runs(sizes)
        ]
        segment_ids = (self._tokens >> 32) * np.repeat(
            n_segments.astype(np.uint64), sizes
        ) >> 32
        subset_ids = run_indices(sizes) << 32 | segment_ids.view(np.int64)
        last_indices = np.flatnonzero(np.diff(subset_ids, append=-1))

        self.placement = subset_ids[last_indices] >> 32
        self.n_tokens = np.diff(last_indices, prepend=-1)
        self._sums = (
            np.diff(np.cumsum(self._tokens)[last_indices], prepend=np.uint64(0))
            + self.band_keys[self.placement]
        )
        self.keys = mix64(self._sums)

    @cached_property
    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """The subset index and resulting key of every single-token deletion that leaves a subset non-empty."""
        subsets = run_indices(self.n_tokens)
        can_delete = self.n_tokens[subsets] > 1
        return subsets[can_delete], mix64(
            self._sums[subsets[can_delete]] - self._tokens[can_delete]
        )

    def may_have_partner(self, is_unique: np.ndarray) -> np.ndarray:
        """Return whether each set may have a match, i.e. has too few unique subsets for its probes in some band."""
        n_unique = np.bincount(
            self.placement[is_unique], minlength=len(self.placed_set)
        )
        is_candidate = n_unique <= self._max_distance(
            self._sizes, self._largest_partners
        )
        return (
            np.bincount(self.placed_set[is_candidate], minlength=len(self.sets.counts))
            > 0
        )

    def allocate(
        self, first_probe_costs: np.ndarray, second_probe_costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily allocate each set's probes to its lowest-cost subsets.

        Returns the number of probes per subset, and a mask of the placements that have too few subsets
        for their probes. A single-token subset never gets a second probe, as that would match every set
        with no tokens in that segment.
        """
        subsets = run_indices(
            np.minimum(self.n_tokens, 2) * self.at_home[self.placement]
        )
        is_second_probe = np.diff(subsets, prepend=-1) == 0
        costs = np.maximum(
            first_probe_costs[subsets], second_probe_costs[subsets] * is_second_probe
        )
        placements = self.placement[subsets]
        subsets_by_cost = subsets[
            np.argsort(placements << 32 | np.minimum(costs, 2**32 - 1), kind="stable")
        ]
        n_available = np.bincount(placements, minlength=len(self.placed_set))
        n_required = self._max_distance(self._sizes, self._sizes) + 1
        allocated = subsets_by_cost[
            positions_in_runs(n_available) < n_required[placements]
        ]
        return np.bincount(allocated, minlength=len(self.keys)), self.at_home & (
            n_available < n_required
        )

    def _max_distance(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of the given sizes."""
        return (100 - self._percent) * (sizes + other_sizes) // (100 + self._percent)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)
