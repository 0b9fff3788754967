"""Vectorized Hilbert curve encoding in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index as big-endian bytes. Coordinates must be less than ``2 ** bits``."""
    axes, masks = np.array(coords.T, np.int32, order="C"), [
        1 << bit for bit in range(bits - 1, 0, -1)
    ]
    for mask in masks:
        for axis in axes:
            is_bit_set = axis & mask != 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for mask in masks:
        axes ^= np.where(last_axis & mask != 0, mask - 1, 0)
    interleaved_bits = np.concatenate([axes & mask != 0 for mask in (*masks, 1)])
    return np.ascontiguousarray(np.packbits(interleaved_bits, axis=0).T)
