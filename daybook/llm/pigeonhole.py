"""Hamming search planning based on the general pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions and assign thresholds of at least -1 that sum to
``distance - m + 1``. Two fingerprints within ``distance`` bits then differ by at most the threshold
in some partition. This holds for any such assignment, so estimates affect cost, not correctness.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# A partition's value histograms are built over pieces of at most this many bits.
PIECE_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        radii = [
            (distance - partition) // num_partitions
            for partition in range(num_partitions)
        ]
        num_probes = sum(probe_count(width, radius) for radius in radii)
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, min(distance + 1, BITS) + 1), key=estimate_cost)


def probe_count(width: int, radius: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(radius + 1))


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, num_partitions: int
) -> list[list[int]]:
    """Build each partition by greedily adding the unassigned bit most correlated with it.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits set. The resulting partitions are
    only weakly correlated, so a fingerprint with a hot key in one can probe the others instead.
    """
    joint_probs = cooccurrence / total
    marginals = np.diag(joint_probs)
    std = np.sqrt(np.maximum(marginals * (1 - marginals), 1e-12))
    correlation = np.abs(joint_probs - np.outer(marginals, marginals)) / np.outer(
        std, std
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        bits: list[int] = []
        for _ in range(len(unassigned) // remaining_partitions):
            correlation_sums = correlation[np.ix_(unassigned, bits or unassigned)].sum(
                axis=1
            )
            bits.append(unassigned.pop(int(correlation_sums.argmax())))
        partitions.append(bits)
    return partitions


def split_into_pieces(bits: list[int]) -> list[tuple[int, ...]]:
    return [
        tuple(bits[start : start + PIECE_BITS])
        for start in range(0, len(bits), PIECE_BITS)
    ]


def mask_of(bits: list[int] | tuple[int, ...]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def bit_flip_masks(bits: list[int], radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of the given bits set."""
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return np.fromiter(map(mask_of, subsets), np.uint64)


def project(fingerprints: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into a small integer."""
    return sum(
        (fingerprints >> bit & 1) << shift for shift, bit in enumerate(bits)
    ).astype(np.intp)


def counts_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Count the fingerprints at Hamming distance d from each value of a piece, one row per d."""
    counts = np.zeros((distance + 1, len(histogram)), np.float32)
    counts[0] = histogram
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, values ^ (1 << bit)]
    return counts


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and a ``counts_by_distance`` table per piece (a few megabytes in total)."""

    distance: int
    total: int
    partitions: list[list[int]]
    nearby: dict[tuple[int, ...], np.ndarray]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds for each fingerprint, with one row per partition."""
        return optimize_thresholds(
            [self._costs(fingerprints, bits) for bits in self.partitions]
        )

    def _costs(self, fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
        """Estimate the candidate count plus probe cost for each threshold, starting at -1."""
        radii = range(self.distance + 1)
        probs = np.zeros((len(radii), len(fingerprints)))
        probs[0] = 1
        for piece in split_into_pieces(bits):
            piece_probs = (
                self.nearby[piece][:, project(fingerprints, piece)] / self.total
            )
            probs = np.array(
                [(probs[: d + 1] * piece_probs[d::-1]).sum(axis=0) for d in radii]
            )
        probe_counts = np.array(
            [[float(probe_count(len(bits), radius))] for radius in radii]
        )
        costs = self.total * probs.cumsum(axis=0) + PROBE_COST * probe_counts
        return np.vstack([np.zeros(len(fingerprints)), costs])


def optimize_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Allocate thresholds to partitions by dynamic programming, vectorized over fingerprints.

    ``costs[p][u, f]`` is the cost of threshold ``u - 1`` in partition p for fingerprint f. The
    units u across all partitions must sum to the last row index.
    """
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: units + 1] + min_costs[units::-1]
            for units in range(len(partition_costs))
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining_units = np.full(min_costs.shape[1], len(min_costs) - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(
            backpointer[remaining_units, np.arange(len(remaining_units))]
        )
        remaining_units = remaining_units - allocations[-1]
    return np.array([remaining_units, *reversed(allocations)]) - 1
