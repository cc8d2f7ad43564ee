"""Shifted Z-order or Hilbert curves that define one sort order per search round.

Nearby vectors can be far apart on a curve when a large cell's boundary separates them. Adding
the same offset to every vector moves the boundaries, so another round can find missed neighbours.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinal.functions.hilbert import MAX_TABLE_AXES, hilbert_number, z_to_hilbert
from vicinal.functions.vectors import Grid, long_array_literal
from vicinal.functions.zorder import LONG_KEY_BITS, z_bytes, z_key, z_number
from vicinal.plans.ordering import number_rows

Shifts = Sequence[Sequence[int]]

DEFAULT_SHIFT_RANGE = 100
_ROUND_BYTES = 2


def random_shifts(
    dims: int,
    n_rounds: int,
    seed: int | None = 42,
    shift_range: int = DEFAULT_SHIFT_RANGE,
) -> list[list[int]]:
    """Generate one shift per round: zeros first, then random values below ``shift_range``.

    If ``n_rounds`` is at most 1, only the zero shift is returned. A seed of None makes the result
    non-deterministic.
    """
    randrange = random.Random(seed).randrange
    return [[0] * dims] + [
        [randrange(shift_range) for _ in range(dims)] for _ in range(1, n_rounds)
    ]


def validate_k(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is negative. Zero is valid and yields no neighbours."""
    if k < 0:
        raise ValueError(f"k must not be negative, but is {k}")


def side_quota(n_side: Column, n_opposite: Column, k: int) -> Column:
    """Return ``k`` plus the opposite side's shortfall, capped at this side's row count."""
    return F.least(n_side, F.greatest(F.lit(k), 2 * k - n_opposite)).cast("int")


@dataclass(frozen=True)
class Curves:
    """Space-filling curves over ``grid``, one per shift. Extra shift elements are ignored.

    Z-order is the default. ``hilbert`` selects the Hilbert curve, which is continuous but whose
    keys are more expensive to compute.
    """

    grid: Grid
    shifts: Shifts
    hilbert: bool = False

    def __post_init__(self) -> None:
        shifts = [
            [int(value) for value in shift[: self.grid.dims]] for shift in self.shifts
        ]
        if not shifts or any(len(s) < self.grid.dims or min(s) < 0 for s in shifts):
            raise ValueError(
                f"Give at least one shift of {self.grid.dims} non-negative integers"
            )
        object.__setattr__(self, "shifts", shifts)

    @classmethod
    def from_dict(cls, data: dict) -> "Curves":
        """Deserialize the output of ``dataclasses.asdict``."""
        return cls(Grid(**data["grid"]), data["shifts"], data.get("hilbert", False))

    @classmethod
    def unshifted(cls, grid: Grid, hilbert: bool = False) -> "Curves":
        """Create a single curve with no shift."""
        return cls(grid, [[0] * grid.dims], hilbert)

    @property
    def n_rounds(self) -> int:
        return len(self.shifts)

    @property
    def shifted_grid(self) -> Grid:
        """The grid that contains every vector after any of the shifts."""
        return Grid(self.grid.dims, self.grid.max_coord + max(map(max, self.shifts)))

    @property
    def _bits(self) -> int:
        """Bits per coordinate, with headroom for the successor of the largest key."""
        return (self.shifted_grid.max_coord + 1).bit_length()

    @property
    def _fits_long(self) -> bool:
        if self.hilbert and self.grid.dims > MAX_TABLE_AXES:
            return False
        return (
            self.grid.dims * self._bits + (self.n_rounds - 1).bit_length()
            <= LONG_KEY_BITS
        )

    def keyed(
        self, df: DataFrame, vec_col: str, rounds: Sequence[int] | None = None
    ) -> DataFrame:
        """Replicate each row once per round, adding ``round_no`` and ``key``.

        The key is the round number followed by the shifted vector's position on the curve, so a
        single sort orders all rounds.
        """
        rounds = range(self.n_rounds) if rounds is None else rounds
        if not self._fits_long:
            prefix = F.unhex(F.lpad(F.hex("round_no"), 2 * _ROUND_BYTES, "0"))
            key = F.concat(
                prefix, z_bytes(vec_col, self.grid, self._bits, "_shift", self.hilbert)
            )
            return (
                _explode_rounds(df, self.shifts, rounds)
                .withColumn("key", key)
                .drop("_shift")
            )

        # Interleave the bits once per row, then apply each shift to every axis's bits in place.
        # Subtract the two's complement, since addition would not carry across the other axes' bits.
        dims, bits = self.grid.dims, self._bits
        masks = [
            z_number([(1 << bits) - 1] + [0] * (dims - 1)) >> axis
            for axis in range(dims)
        ]
        complements = [
            z_number([-x % (1 << bits) for x in shift]) for shift in self.shifts
        ]
        structs = [
            F.struct(F.lit(n), F.lit(complements[n]).cast("long")) for n in rounds
        ]
        key = F.shiftleft(F.col("round_no").cast("long"), dims * bits)
        for mask in masks:
            difference = F.col("_z").bitwiseAND(mask) - F.col("_complement").bitwiseAND(
                mask
            )
            key = key.bitwiseOR(difference.bitwiseAND(mask))
        keyed = (
            df.withColumn("_z", z_key(vec_col, self.grid))
            .select("*", F.inline(F.array(*structs)).alias("round_no", "_complement"))
            .withColumn("key", key)
            .drop("_z", "_complement")
        )
        return z_to_hilbert(keyed, "key", dims, bits) if self.hilbert else keyed

    def shifted(self, vec_col: str, sign: int = 1) -> Column:
        """Add the shift for the row's ``round_no`` to the vector; a ``sign`` of -1 subtracts it."""
        dims = self.grid.dims
        offsets = long_array_literal(
            sign * offset for shift in self.shifts for offset in shift
        )
        start = F.col("round_no") * dims
        return F.array(
            *(F.col(vec_col)[axis] + offsets[start + axis] for axis in range(dims))
        )

    def keys_of(self, vector: Sequence[int]) -> list[int | bytes]:
        """Compute a single vector's key for every round."""
        z_bits = self.grid.dims * self._bits
        keys = []
        for round_no, shift in enumerate(self.shifts):
            shifted = [int(x) + offset for x, offset in zip(vector, shift, strict=True)]
            z = (
                hilbert_number(shifted, self._bits)
                if self.hilbert
                else z_number(shifted)
            )
            binary_key = round_no.to_bytes(_ROUND_BYTES) + z.to_bytes(-(-z_bits // 8))
            keys.append(round_no << z_bits | z if self._fits_long else binary_key)
        return keys

    def z_of(self, key: Column) -> Column:
        """Strip the round prefix from the key."""
        if self._fits_long:
            return key.bitwiseAND((1 << self.grid.dims * self._bits) - 1)
        return F.substr(key, F.lit(_ROUND_BYTES + 1))

    def next_key(self, key: Column) -> Column:
        """Return the immediate successor of ``key`` in sort order."""
        return key + 1 if self._fits_long else F.concat(key, F.lit(b"\0"))


def _explode_rounds(df: DataFrame, shifts: Shifts, rounds: Sequence[int]) -> DataFrame:
    structs = [F.struct(F.lit(n), long_array_literal(shifts[n])) for n in rounds]
    return df.select("*", F.inline(F.array(*structs)).alias("round_no", "_shift"))


def shifted_copies(df: DataFrame, shifts: Shifts, vec_col: str = "vec") -> DataFrame:
    """Replicate each row once per shift, adding ``round_no`` and the ``shifted`` vector."""
    shifted = F.array(
        *(F.col(vec_col)[a] + F.col("_shift")[a] for a in range(len(shifts[0])))
    )
    exploded = _explode_rounds(df, shifts, range(len(shifts)))
    return exploded.withColumn("shifted", shifted).drop("_shift")


def with_z_value(df: DataFrame, grid: Grid, vec_col: str = "vec") -> DataFrame:
    """Add the Z-order key ``z``. A vector outside the grid raises an error."""
    return df.withColumn("z", z_key(vec_col, grid))


def z_sort(points: DataFrame, grid: Grid) -> DataFrame:
    """Sort the points by ``(z, id)``, adding ``z`` and the zero-based position ``z_pos``."""
    return number_rows(with_z_value(points, grid), ["z", "id"], "z_pos").rows
