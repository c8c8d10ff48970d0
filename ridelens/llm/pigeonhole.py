"""Signatures for an exact Jaccard join, based on Deng, Li, Wen and Feng's partition-based method (VLDB 2015).

Similar sets differ in at most H tokens. The token universe is hashed into segments, and H + 1 units are allocated
across them. By the pigeonhole principle, two similar sets differ in fewer tokens in some segment than it has
units. A segment with one unit must therefore match exactly, and one with two units may also match after one
token is deleted on either side. The number of segments depends on the set's size band. A set is indexed in its
own band, and also probes the band below for smaller matches.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ridelens.llm.arrays import mix64, sizes_to_offsets, segment_ids, concat_ranges
from ridelens.llm.shingles import ShingleSets

# Extra segments beyond the required H + 1 let a set skip signatures that are frequent due to boilerplate.
EXTRA_SEGMENT_RATIO = 0.25
_MAX_SET_SIZE = 1 << 31


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments. A set has one *role* for each band that it is indexed in or probes."""

    # Per role: the set index, whether it probes the band below, the band, and the offset of its first segment.
    sets: np.ndarray
    visits: np.ndarray
    bands: np.ndarray
    offsets: np.ndarray
    # Per segment: the role index, and the signature and size of its subset.
    roles: np.ndarray
    signatures: np.ndarray
    fill: np.ndarray
    # Per token of each role: the segment index and the token hash.
    segments: np.ndarray
    tokens: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each token, the signature of its segment with that token deleted."""
        return self.signatures[self.segments] - self.tokens


class SizeBands:
    """Set-size bands for a Jaccard threshold. Similar sets fall in the same band or in adjacent bands."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._over, self._under = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        upper_bounds = [0]
        while (lower := upper_bounds[-1] + 1) <= _MAX_SET_SIZE:
            upper_bounds.append(
                min(max(self.largest_partner(lower), lower + lower // 8), _MAX_SET_SIZE)
            )
        self.tops = np.array(upper_bounds)
        required_units = (
            self.max_difference(self.tops, self.largest_partner(self.tops)) + 1
        )
        self.segments = np.array(
            [math.ceil(units * (1 + EXTRA_SEGMENT_RATIO)) for units in required_units]
        )

    def largest_partner(self, size):
        """Return the maximum size of a set that can be similar to one of this size."""
        return size * self._under // self._over

    def smallest_partner(self, size):
        """Return the minimum size of a similar set, which is also the minimum overlap with any similar set."""
        return -(-size * self._over // self._under)

    def max_difference(self, size, other_size):
        """Return the maximum size of the symmetric difference between two similar sets of these sizes."""
        return (
            (size + other_size)
            * (self._under - self._over)
            // (self._under + self._over)
        )

    def similar(self, overlap, size, other_size):
        """Return whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        return overlap * self._under >= (size + other_size - overlap) * self._over

    def band_of(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band in which each set is indexed. Band 0 contains only the empty set."""
        return np.searchsorted(self.tops, sizes)

    def roles_of(self, sizes: np.ndarray) -> np.ndarray:
        """Return two flags per set: whether it is indexed, and whether it needs to probe the band below."""
        prev_band_max = self.tops[np.maximum(self.band_of(sizes) - 1, 0)]
        return np.column_stack(
            [sizes > 0, (sizes > 0) & (sizes <= self.largest_partner(prev_band_max))]
        )

    def partition(self, sets: ShingleSets, roles: np.ndarray) -> SegmentedSets:
        """Segment the sets for their `roles`. A signature sums the tokens and a hash of the band and position."""
        set_indices, is_probe = np.nonzero(roles)
        sizes = sets.sizes[set_indices]
        bands = self.band_of(sizes) - is_probe
        segment_counts = self.segments[bands]
        offsets = sizes_to_offsets(segment_counts)
        role_ids = segment_ids(segment_counts)
        tokens = sets.tokens[
            concat_ranges(sizes_to_offsets(sets.sizes)[set_indices], sizes)
        ]
        positions = (tokens >> 33).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31
        segments = np.repeat(offsets[:-1], sizes) + positions
        signatures = mix64(bands[role_ids] << 32 | concat_ranges(0, segment_counts))
        np.add.at(signatures, segments, tokens)
        token_counts = np.bincount(segments, minlength=len(signatures))
        return SegmentedSets(
            set_indices,
            is_probe.astype(bool),
            bands,
            offsets,
            role_ids,
            signatures,
            token_counts,
            segments,
            tokens,
        )

    def units(
        self, sizes: np.ndarray, segmented: SegmentedSets, larger_too: bool
    ) -> np.ndarray:
        """Return H + 1 for each role, covering matches up to the set's own size, and larger ones if `larger_too`."""
        sizes = sizes[segmented.sets]
        max_sizes = self.largest_partner(sizes) if larger_too else sizes
        return (
            self.max_difference(
                sizes, np.where(segmented.visits, self.tops[segmented.bands], max_sizes)
            )
            + 1
        )


def allocate(
    offsets: np.ndarray,
    units: np.ndarray,
    exact_cost: np.ndarray,
    deletion_cost: np.ndarray,
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 of each role's units to each of its segments, lowest cost first.

    The cost of a segment's first unit is its exact matches, and that of the second is its one-deletion matches.
    """
    costs = np.column_stack([exact_cost, np.maximum(exact_cost, deletion_cost)]).ravel()
    order = np.argsort(
        segment_ids(2 * np.diff(offsets)) << 40 | np.minimum(costs, (1 << 40) - 1),
        kind="stable",
    )
    return np.bincount(
        order[concat_ranges(2 * offsets[:-1], units)] >> 1, minlength=offsets[-1]
    )
