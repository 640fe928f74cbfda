"""Weight-balanced range partitioning with sampled splitters, using built-in SQL functions.

Only a sample and per-range statistics are collected; both scale with the number of ranges.
"""

import json
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.frames import shuffle_partitions

_MIN_LONG = -(2**63)
_SAMPLES_PER_RANGE, _MOST_RANGES = 16, 1 << 16
# Ranges that exceed this multiple of the target weight are subdivided.
_SKEW_FACTOR = 2


@dataclass(frozen=True)
class Ranges:
    """Contiguous ranges of (major, minor) keys. Each splitter is an inclusive lower bound."""

    splitters: list[tuple[int, int]]
    weights: list[int]
    rows: list[int]

    def index(self, major: Column, minor: Column) -> Column:
        """Return the index of the range that contains the key."""
        return _range_index(self.splitters, major, minor)

    def weights_before(self) -> list[int]:
        """Return the exclusive prefix sums of the range weights."""
        return list(accumulate(self.weights[:-1], initial=0))


def split_ranges(keys: DataFrame, n_ranges: int) -> Ranges:
    """Split `keys` (long columns `major`, `minor`, positive `weight`) into about `n_ranges` ranges.

    The first pass splits only between major keys. Ranges that are still oversized are resampled and
    may then be split within a major key. `keys` is scanned multiple times.
    """
    splitters, weights, row_counts = [], *_measure_ranges(keys, [])
    target_weight = max(weights[0] / n_ranges, 1)
    for minor in (F.lit(_MIN_LONG), F.col("minor")):
        oversized = [weight > _SKEW_FACTOR * target_weight for weight in weights]
        if not any(oversized):
            break
        index = _range_index(splitters, F.col("major"), F.col("minor"))
        sample = _sample_weighted_keys(
            keys.filter(array_literal(oversized, "boolean")[index]),
            minor,
            target_weight,
        )
        splitters = sorted(
            {*splitters, *_choose_splitters(sample, splitters, target_weight)}
        )
        weights, row_counts = _measure_ranges(keys, splitters)
    return Ranges(splitters, weights, row_counts)


def choose_range_count(df: DataFrame, ranges_per_partition: int = 1) -> int:
    """Return a range count proportional to shuffle partitions, capped to keep the sample small."""
    return min(ranges_per_partition * shuffle_partitions(df), _MOST_RANGES)


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that is sent to Spark as a single value regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _measure_ranges(
    keys: DataFrame, splitters: list[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Compute the exact weight and row count of each range."""
    weights = [0] * (len(splitters) + 1)
    row_counts = [0] * (len(splitters) + 1)
    by_range = keys.groupBy(
        _range_index(splitters, F.col("major"), F.col("minor")).alias("range")
    )
    for index, weight, count in by_range.agg(F.sum("weight"), F.count("*")).collect():
        weights[index], row_counts[index] = weight, count
    return weights, row_counts


def _sample_weighted_keys(
    keys: DataFrame, minor: Column, target_weight: float
) -> list[tuple[int, int, float]]:
    """Sample rows in proportion to weight and return sorted keys with their estimated weights."""
    weight_per_sample = target_weight / _SAMPLES_PER_RANGE
    uniform_hash = F.pmod(F.xxhash64("major", "minor"), F.lit(2**40)) / 2**40
    sampled = keys.filter(uniform_hash * weight_per_sample < F.col("weight"))
    estimated_weight = F.sum(F.greatest("weight", F.lit(weight_per_sample)))
    return sorted(
        map(
            tuple,
            sampled.groupBy("major", minor.alias("minor"))
            .agg(estimated_weight)
            .collect(),
        )
    )


def _choose_splitters(
    sample: list[tuple[int, int, float]],
    splitters: list[tuple[int, int]],
    target_weight: float,
) -> list[tuple[int, int]]:
    """Choose a splitter at each sampled key that would push its range over `target_weight`."""
    new_splitters = []
    current_range = None
    running_weight = 0.0
    for major, minor, weight in sample:
        index = bisect_right(splitters, (major, minor))
        if index != current_range:
            current_range, running_weight = index, 0.0
        elif running_weight + weight > target_weight:
            new_splitters.append((major, minor))
            running_weight = 0.0
        running_weight += weight
    return new_splitters


def _range_index(
    splitters: list[tuple[int, int]], major: Column, minor: Column
) -> Column:
    """Count the splitters less than or equal to the key using binary search."""
    majors = array_literal([splitter[0] for splitter in splitters], "bigint")
    minors = array_literal([splitter[1] for splitter in splitters], "bigint")
    strides = [2**bit for bit in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        next_major, next_minor = (
            F.get(bounds, index + stride - 1) for bounds in (majors, minors)
        )
        should_advance = (next_major < major) | (
            (next_major == major) & (next_minor <= minor)
        )
        return F.when(should_advance, index + stride).otherwise(index)

    return F.aggregate(array_literal(strides, "int"), F.lit(0), advance)
