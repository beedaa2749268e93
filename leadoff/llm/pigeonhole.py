"""Partition the bits of 64-bit fingerprints to find all near-duplicate pairs at minimum cost.

By the pigeonhole principle, if the thresholds of m bit partitions sum to d - m + 1, two
fingerprints within Hamming distance d are within the threshold in at least one partition. A
threshold of -1 skips that partition. Correlated bits are grouped so that partitions differ in
selectivity, and the more selective ones get larger thresholds. See Qin et al., "GPH: Similarity
Search in Hamming Space" (2018).
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

FINGERPRINT_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100


class Partition(NamedTuple):
    bits: list[int]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed_bit_mask(self.bits)

    def flips(self) -> list[int]:
        """Return all XOR masks that flip at most `threshold` of the partition's bits."""
        subsets = (
            itertools.combinations(self.bits, n) for n in range(self.threshold + 1)
        )
        return [_signed_bit_mask(bits) for bits in itertools.chain(*subsets)]


def choose_partitions(
    sample: np.ndarray, num_fingerprints: int, max_distance: int
) -> list[Partition]:
    """Choose the cheapest partitions to probe. The sample affects only cost, not correctness."""
    left, right = np.triu_indices(len(sample), 1)
    pair_xors = (sample[left] ^ sample[right]).view(np.uint64)
    plans = []
    for num_groups in range(1, min(max_distance + 1, FINGERPRINT_BITS) + 1):
        groups = group_bits(sample, num_groups)
        costs = [
            _estimate_costs(bits, pair_xors, num_fingerprints, max_distance)
            for bits in groups
        ]
        cost, thresholds = allocate_thresholds(costs, max_distance)
        plans.append((cost, list(map(Partition, groups, thresholds))))
    return [partition for partition in min(plans)[1] if partition.threshold >= 0]


def group_bits(sample: np.ndarray, num_groups: int) -> list[list[int]]:
    """Build near-equal-sized groups by greedily adding the most correlated unassigned bit."""
    signs = (sample[:, None] >> np.arange(FINGERPRINT_BITS) & 1) * 2.0 - 1
    # Not mean-centred, so near-constant bits also count as similar: they filter as poorly together.
    similarity = np.abs(signs.T @ signs)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            best_idx = (
                similarity[np.ix_(unassigned, group or unassigned)].sum(axis=1).argmax()
            )
            group.append(unassigned.pop(best_idx))
        groups.append(sorted(group))
    return groups


def allocate_thresholds(
    costs: list[list[float]], max_distance: int
) -> tuple[float, list[int]]:
    """Return the minimum cost and its thresholds, given `costs[partition][threshold + 1]`.

    Uses dynamic programming over the partitions and the sum of threshold + 1, which must reach
    max_distance + 1 to guarantee that no pair is missed.
    """
    cheapest = {0: (0.0, [])}
    for partition_costs in costs:
        cheapest = {
            total: min(
                (
                    cost + partition_costs[total - prev_total],
                    [*thresholds, total - prev_total - 1],
                )
                for prev_total, (cost, thresholds) in cheapest.items()
                if prev_total <= total
            )
            for total in range(max_distance + 2)
        }
    return cheapest[max_distance + 1]


def _estimate_costs(
    bits: list[int], pair_xors: np.ndarray, num_fingerprints: int, max_distance: int
) -> list[float]:
    """Estimate the probe and verification cost per fingerprint for each threshold from -1 up."""
    distances = np.bitwise_count(pair_xors & np.uint64(sum(1 << bit for bit in bits)))
    cdf = np.cumsum(np.bincount(distances, minlength=max_distance + 1)) / max(
        len(pair_xors), 1
    )
    costs, num_probes = [0.0], 0
    for threshold in range(max_distance + 1):
        num_probes += math.comb(len(bits), threshold)
        # A sample misses rare matches, so use the match rate of random bits as a lower bound.
        match_rate = max(cdf[threshold], num_probes / 2 ** len(bits))
        costs.append(_PROBE_COST * (num_probes + 1) + num_fingerprints * match_rate)
    return costs


def _signed_bit_mask(bits: list[int] | tuple[int, ...]) -> int:
    """Return the 64-bit two's-complement integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
