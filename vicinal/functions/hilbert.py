"""Hilbert curve keys. Consecutive keys always map to adjacent grid cells.

At each level, the curve visits the corners of a hypercube in Gray-code order. Its orientation,
or state, is the reflection and rotation accumulated from the levels above (Hamilton, "Compact
Hilbert Indices", 2006). Each digit of a Z-order key identifies one corner, so a state transition
table can convert a Z-order key to a Hilbert key several levels at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinal.functions.vectors import long_array_literal
from vicinal.functions.zorder import z_number

MAX_TABLE_AXES = 5

_TABLE_BITS = 11


def hilbert_number(vector: Sequence[int], bits: int) -> int:
    """Return the Hilbert key of a Python vector. Unlike a Z-order key, it depends on ``bits``."""
    return _encode_levels(0, z_number(vector), len(vector), bits)[0]


def _encode_levels(
    state: int, z_digits: int, dims: int, levels: int
) -> tuple[int, int]:
    """Convert ``levels`` Z-order digits and return the Hilbert digits and the next state.

    The low ``dims`` bits of a state flag the reflected axes; the remaining bits hold the rotation.
    """
    (rotation, reflection), mask, hilbert_digits = (
        divmod(state, 1 << dims),
        (1 << dims) - 1,
        0,
    )

    def rotate_right(corner: int, shift: int) -> int:
        return ((corner << dims | corner) >> (shift % dims)) & mask

    for level in reversed(range(levels)):
        gray_code = digit = rotate_right(
            ((z_digits >> level * dims) & mask) ^ reflection, rotation
        )
        for shift in range(1, dims):
            digit ^= gray_code >> shift
        hilbert_digits = hilbert_digits << dims | digit
        # The curve crosses this subcube along the axis where the digit's trailing run of bits ends.
        axis = next((bit for bit in range(dims) if ((digit >> bit) ^ digit) & 1), 0)
        entry_corner = gray_code ^ 1 ^ ((~digit & 1) << axis)
        rotation, reflection = (rotation + axis + 1) % dims, reflection ^ rotate_right(
            entry_corner, -rotation
        )
    return hilbert_digits, rotation << dims | reflection


def _build_lookup_table(dims: int, levels: int, state_bits: int) -> list[int]:
    """Build the state transition table, indexed by state and Z-order digits.

    Each entry packs the XOR mask that yields the Hilbert digits, followed by the next state.
    """
    inputs = [
        (state, z_digits)
        for state in range(dims << dims)
        for z_digits in range(1 << dims * levels)
    ]
    transitions = (
        (z_digits, *_encode_levels(state, z_digits, dims, levels))
        for state, z_digits in inputs
    )
    return [
        (hilbert_digits ^ z_digits) << state_bits | state
        for z_digits, hilbert_digits, state in transitions
    ]


def z_to_hilbert(df: DataFrame, key_col: str, dims: int, bits: int) -> DataFrame:
    """Convert the Z-order key in the low ``dims * bits`` bits of a BIGINT column to a Hilbert key."""
    state_bits = ((dims << dims) - 1).bit_length()
    step_size = max((_TABLE_BITS - state_bits) // dims, 1)
    tables = {
        n: long_array_literal(_build_lookup_table(dims, n, state_bits))
        for n in {step_size, bits % step_size}
    }
    state, updated_key = F.lit(0), F.col(key_col)
    for remaining_levels in range(bits, 0, -step_size):
        levels = min(step_size, remaining_levels)
        bit_offset = (remaining_levels - levels) * dims
        width = levels * dims
        index = F.shiftleft(state, width) + F.shiftright(
            key_col, bit_offset
        ).bitwiseAND((1 << width) - 1)
        df = df.withColumns(
            {key_col: updated_key, "_step": F.get(tables[levels], index.cast("int"))}
        )
        state = F.col("_step").bitwiseAND((1 << state_bits) - 1)
        updated_key = F.col(key_col).bitwiseXOR(
            F.shiftleft(F.shiftright("_step", state_bits), bit_offset)
        )
    # explode() blocks predicate pushdown on the key; a pushed filter would double in size per step.
    return df.withColumn(key_col, F.explode(F.array(updated_key))).drop("_step")
