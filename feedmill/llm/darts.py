"""Weighted MinHash, based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets".

For each element, hashing generates points ("darts") at unit density on a weight-by-rank plane. A
dart hits a set if its weight is below the set's weight for that element. Each dart maps to one
signature bucket, which keeps its lowest-ranked hit. The probability that two sets match in a
bucket therefore equals their weighted Jaccard similarity.

Only low-rank darts are generated, so a signature of length k costs about k log k operations plus
a few per element, rather than k per element.
"""

import math

import numpy as np

from feedmill.llm import arrays

# Poisson(1) CDF: the probability that a unit area contains at most 0, 1, 2, ... darts.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(16)])


def compute_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Return a `num_sets` x `num_hashes` signature matrix from parallel arrays of set members.

    Elements must be uint64 and weights must be positive. All empty sets get the same signature.
    """
    total_weights = np.bincount(set_ids, weights, num_sets)
    min_ranks = np.full((num_sets, num_hashes), np.inf)
    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    while len(set_ids):
        member_idx, rank, bucket = _generate_darts(
            elements, weights, expected_hits / total_weights[set_ids], num_hashes
        )
        np.minimum.at(
            min_ranks.ravel(), set_ids[member_idx] * num_hashes + bucket, rank
        )
        incomplete = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[incomplete]
        elements = elements[incomplete]
        weights = weights[incomplete]
        expected_hits *= 2
    return arrays.mix64(min_ranks.view(np.uint64))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray, num_hashes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member index, rank and bucket of darts below a member's weight and rank limit."""
    # Region r covers weights from 2**r - 1 to 2**(r + 1) - 1 and is divided into unit areas.
    region_counts = np.ceil(np.log2(weights + 1)).astype(np.int64)
    member_idx = arrays.segment_ids(region_counts)
    region = arrays.concat_ranges(0, region_counts)
    width = 1 << region
    area_counts = np.ceil(rank_limits[member_idx] * width).astype(np.int64)
    region_idx = arrays.segment_ids(area_counts)
    area = arrays.concat_ranges(0, area_counts)
    area_hashes = arrays.derive_hashes(
        arrays.derive_hashes(elements[member_idx], region)[region_idx], area
    )

    dart_counts = np.searchsorted(_POISSON_CDF, _hash_to_uniform(area_hashes))
    area_idx = arrays.segment_ids(dart_counts)
    region_idx = region_idx[area_idx]
    member_idx = member_idx[region_idx]
    width = width[region_idx]
    rank_hashes = arrays.derive_hashes(
        area_hashes[area_idx], arrays.concat_ranges(0, dart_counts)
    )
    weight_hashes = arrays.mix64(rank_hashes)
    rank = (area[area_idx] + _hash_to_uniform(rank_hashes)) / width
    weight = width * (1 + _hash_to_uniform(weight_hashes)) - 1
    hit_idx = np.flatnonzero(
        (rank < rank_limits[member_idx]) & (weight < weights[member_idx])
    )
    return (
        member_idx[hit_idx],
        rank[hit_idx],
        weight_hashes[hit_idx].astype(np.uint32) % num_hashes,
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53
