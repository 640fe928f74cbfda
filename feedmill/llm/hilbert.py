"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve", 2004."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates.

    Coordinates must be less than 2**bits, and the index must fit in 63 bits.
    """
    axes = coords.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError(f"{len(axes)} axes of {bits} bits do not fit in one key")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits now hold the Gray-coded index.
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
