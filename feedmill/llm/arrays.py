"""Vectorized NumPy operations on variable-length segments concatenated into one flat array."""

import numpy as np

# Base for all polynomial hashes, which are computed modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def base_power(exponent: int) -> np.uint64:
    """Return `HASH_BASE` raised to `exponent` modulo 2**64. The exponent may be negative."""
    return np.uint64(pow(HASH_BASE, exponent, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def derive_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive a new hash from each hash and its small integer salt."""
    return mix64(hashes + (salts.astype(np.uint64) + 1) * base_power(1))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Rabin-Karp hash of each sliding window of `width` uint64 values."""
    if width == 1:
        return values
    half_width = width // 2
    num_windows = max(len(values) - width + 1, 0)
    half_hashes = rolling_hashes(values, half_width)
    hashes = half_hashes[:num_windows] * base_power(half_width)
    hashes += half_hashes[half_width : half_width + num_windows]
    if width % 2:
        hashes *= base_power(1)
        hashes += values[width - 1 :]
    return hashes


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
