"""Z-order (Morton) keys: bit ``i`` of axis ``j`` becomes bit ``i * dims + dims - 1 - j``.

Vectors with close keys tend to be close in space. Two keys are equal if and only if their
vectors are equal.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid, axes, long_array_literal
from vicinal.kernels.bits import interleave

LONG_KEY_BITS = 63
_LOOKUP_BITS = 7


def z_number(vector: Sequence[int]) -> int:
    """Return the Z-order key of a Python vector."""
    dims = len(vector)
    return sum(
        (coord >> bit & 1) << bit * dims + dims - 1 - axis
        for axis, coord in enumerate(vector)
        for bit in range(coord.bit_length())
    )


def z_long(coords: Sequence[Column], bits: int) -> Column:
    """Return the Z-order key as a BIGINT. Assumes each coordinate fits in ``bits`` bits."""
    dims = len(coords)
    _check_key_width(dims, bits)
    chunk_bits = min(bits, _LOOKUP_BITS)
    lookup_table = long_array_literal(
        z_number([0] * (dims - 1) + [value]) for value in range(1 << chunk_bits)
    )
    key_parts = []
    for axis, coord in enumerate(coords):
        for bit_offset in range(0, bits, chunk_bits):
            chunk = (
                F.shiftright(coord, bit_offset)
                .bitwiseAND((1 << chunk_bits) - 1)
                .cast("int")
            )
            key_parts.append(
                F.shiftleft(
                    F.get(lookup_table, chunk), bit_offset * dims + dims - 1 - axis
                )
            )
    return _mark_non_nullable(reduce(lambda key, part: key.bitwiseOR(part), key_parts))


def packed_long(coords: Sequence[Column], bits: int) -> Column:
    """Bit-pack BIGINT coordinates into a single key.

    Much cheaper than :func:`z_long` when the key's sort order does not matter.
    """
    _check_key_width(len(coords), bits)
    return _mark_non_nullable(
        reduce(lambda key, coord: F.shiftleft(key, bits) + coord, coords)
    )


def _check_key_width(dims: int, bits: int) -> None:
    if dims * bits > LONG_KEY_BITS:
        raise ValueError(
            f"{dims} axes of {bits} bits do not fit a {LONG_KEY_BITS}-bit key"
        )


def z_bytes(
    vec: str, grid: Grid, bits: int, shift: str | None = None, hilbert: bool = False
) -> Column:
    """Return the key of ``vec + shift`` as fixed-width big-endian bytes, which sort numerically.

    Uses a UDF because a native expression for a key of hundreds of bits would exceed the JVM's
    method size limit for compilation. If ``hilbert`` is set, returns the Hilbert key instead.
    """
    udf_args = [_require_on_grid(F.col(vec), vec, grid), *([shift] if shift else [])]
    return F.arrow_udf(lambda *arrays: interleave(arrays, bits, hilbert), "binary")(
        *udf_args
    )


def z_key(vec: str, grid: Grid) -> Column:
    """Return the Z-order key of a vector on ``grid``, as BIGINT if it fits, otherwise as binary."""
    if grid.dims * grid.bits > LONG_KEY_BITS:
        return z_bytes(vec, grid, grid.bits)
    return _mark_non_nullable(
        _require_on_grid(z_long(axes(vec, grid.dims), grid.bits), vec, grid)
    )


def _require_on_grid(value: Column, vec: str, grid: Grid) -> Column:
    """Return ``value``, failing at runtime on off-grid vectors, whose keys would silently lose bits."""
    error_message = f"Cannot key a vector off {grid}; see Grid.status, or quantize signed and real values"
    return F.when(grid.contains(vec), value).otherwise(F.raise_error(error_message))


def _mark_non_nullable(key: Column) -> Column:
    """Make the key non-nullable so joins and filters do not recompute it for a null check."""
    return F.coalesce(key, F.lit(-1))
