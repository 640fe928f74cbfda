"""Suffix array construction using the difference cover {1, 2} modulo 3 (DC3).

Based on Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction", 2006. Any two
positions can be shifted into the cover by a common offset of at most two, so any two suffixes can
be compared using at most two symbols and the ranks of the sample suffixes.
"""

import numpy as np

from feedmill.llm import arrays


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.zeros(size + 3, np.int64)
    padded[:size] = symbols
    pairs = _combine_keys(padded[:-1], padded[1:])

    # The first half ends with a padded triple, so comparisons never cross into the second half.
    sample = np.concatenate((np.arange(1, size + 1, 3), np.arange(2, size, 3)))
    triples = _combine_keys(pairs[sample], padded[sample + 2])
    order = _fast_argsort(triples)
    is_run_start = arrays.run_start_mask(triples[order])
    if not is_run_start.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = build_suffix_array(triple_ranks)
    sorted_sample = sample[order]
    return _merge(padded, pairs, sorted_sample[sorted_sample < size])


def _merge(
    padded: np.ndarray, pairs: np.ndarray, sorted_sample: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them with the sorted sample suffixes."""
    size = len(padded) - 3
    ranks = np.zeros(size + 3, np.int64)
    ranks[sorted_sample] = np.arange(1, len(sorted_sample) + 1)
    non_sample = 3 * _fast_argsort(
        _combine_keys(padded[:size:3], ranks[1 : size + 1 : 3])
    )

    positions = np.arange(len(non_sample))
    remainders = sorted_sample % 3
    for shift, prefixes in ((1, padded), (2, pairs)):
        starts = np.concatenate(
            (non_sample, np.compress(remainders == shift, sorted_sample))
        )
        keys = _combine_keys(prefixes[starts], ranks[starts + shift])
        positions += np.searchsorted(keys[len(non_sample) :], keys[: len(non_sample)])

    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[np.flatnonzero(merged < 0)] = sorted_sample
    return merged


def _combine_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack each (major, minor) pair into one integer key, preserving lexicographic order."""
    if _max_bit_length(major) + _max_bit_length(minor) > 63:
        major = np.unique(major, return_inverse=True)[1]
    return major << _max_bit_length(minor) | minor


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute `argsort`, using the much faster `sort` when key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if _max_bit_length(keys) + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
