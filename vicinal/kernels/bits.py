"""Hashing, and bit interleaving for keys that are wider than a machine integer."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from vicinal.kernels.batches import to_binary_column, to_matrix


def interleave(
    columns: Sequence[pa.Array], bits: int, hilbert: bool = False
) -> pa.Array:
    """Sum the vector columns and return each sum's Z-order or Hilbert key as big-endian bytes."""
    vectors = sum(to_matrix(column, np.int64) for column in columns)
    padding = np.zeros((len(vectors), -vectors.shape[1] * bits % 8), np.uint8)
    bit_planes = (vectors >> bit & 1 for bit in reversed(range(bits)))
    digits = _hilbert_digits(vectors, bits) if hilbert else bit_planes
    return pack_rows(
        np.hstack([padding, *(digit.astype(np.uint8) for digit in digits)])
    )


def _hilbert_digits(vectors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield each level's digits, one bit row per vector; see :mod:`vicinal.functions.hilbert`."""
    rows = np.arange(len(vectors))
    dims = vectors.shape[1]
    for bit in reversed(range(bits)):
        entry = vectors >> bit & 1
        yield (digit := np.bitwise_xor.accumulate(entry, axis=1))
        axis = (digit[:, ::-1] != digit[:, -1:]).argmax(axis=1)
        entry[:, -1] ^= 1
        entry[rows, dims - 1 - axis] ^= 1 - digit[:, -1]
        rotated_axes = (np.arange(dims) - axis[:, None] - 1) % dims
        vectors = np.take_along_axis(vectors ^ -entry, rotated_axes, axis=1)


def pack_rows(bits: np.ndarray) -> pa.Array:
    """Pack each row of bits into a binary value, most significant bit first."""
    return to_binary_column(np.packbits(bits, axis=1))


def hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit values."""
    # Fibonacci hashing: the multiplier is 2^64 divided by the golden ratio.
    mixed = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)
