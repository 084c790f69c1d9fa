"""Transpose integers to and from planes, each holding one byte or one bit of every value."""

from __future__ import annotations

import numpy as np


def to_planes(values: np.ndarray, bit_planes: bool = False) -> np.ndarray:
    """Split little-endian ``values`` into one row of bytes per plane, least significant first."""
    byte_matrix = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    )
    if bit_planes:
        byte_matrix = np.packbits(
            np.unpackbits(byte_matrix, axis=1, bitorder="little"), axis=0
        )
    return np.ascontiguousarray(byte_matrix.T)


def from_planes(
    data: bytes, dtype: np.dtype, count: int, bit_planes: bool = False
) -> np.ndarray:
    """Reconstruct ``count`` values from the concatenated planes in ``data``."""
    n_planes = dtype.itemsize * (8 if bit_planes else 1)
    byte_matrix = np.frombuffer(data, np.uint8).reshape(n_planes, -1).T
    if bit_planes:
        byte_matrix = np.packbits(
            np.unpackbits(byte_matrix, axis=0, count=count), axis=1, bitorder="little"
        )
    return np.array(byte_matrix, order="C").view(dtype).ravel()
