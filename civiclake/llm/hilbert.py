"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row. Requires coordinates < 2**bits and dimensions * bits <= 63."""
    axes = coordinates.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level) & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode each by XOR with the previous decoded bit.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
