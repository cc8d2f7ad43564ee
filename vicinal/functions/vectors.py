"""Validation and arithmetic for array columns.

Higher-order functions do not support whole-stage code generation, so per-axis operations are
unrolled whenever the resulting expression is small enough to compile.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from numbers import Integral
from operator import add, sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

MAX_UNROLLED_AXES = 16


@dataclass(frozen=True)
class Grid:
    """A ``dims``-dimensional integer grid with coordinates in ``0..max_coord``."""

    dims: int
    max_coord: int

    def __post_init__(self) -> None:
        if self.dims < 1 or self.max_coord < 0:
            raise ValueError(
                f"{self} needs at least one axis and a non-negative max_coord"
            )

    @property
    def bits(self) -> int:
        """Number of bits per coordinate."""
        return max(self.max_coord.bit_length(), 1)

    def holds(self, vector: Sequence[int]) -> bool:
        """Return whether a Python vector lies on the grid."""
        coord_checks = (
            isinstance(x, Integral) and 0 <= x <= self.max_coord for x in vector
        )
        return len(vector) == self.dims and all(coord_checks)

    def status(self, vec: Column | str = "vec") -> Column:
        """Return ``"ok"`` for a vector on the grid, otherwise its first validation error."""
        return (
            F.when(F.isnull(vec), "null_vector")
            .when(F.size(vec) != self.dims, "wrong_length")
            .when(is_empty_or_has_null(vec), "null_coordinate")
            .when(F.array_min(vec) < 0, "negative")
            .when(F.array_max(vec) > self.max_coord, "too_large")
            .otherwise("ok")
        )

    def contains(self, vec: Column | str = "vec") -> Column:
        """Return whether the vector lies on the grid. The result is never null."""
        in_range = (F.array_min(vec) >= 0) & (F.array_max(vec) <= self.max_coord)
        # array_contains returns null, not false, if the value is absent and the array has a null.
        has_no_nulls = ~F.array_contains(vec, -1)
        return F.coalesce(
            (F.size(vec) == self.dims) & in_range & has_no_nulls, F.lit(False)
        )


def is_empty_or_has_null(vec: Column | str) -> Column:
    """Return whether the vector is null, empty or contains a null. Relies on nulls sorting first."""
    return F.get(F.sort_array(vec), 0).isNull()


def is_finite(value: Column) -> Column:
    """Return whether a number is not null, NaN or infinite. The result is never null."""
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))


def is_real_vector(vec: str, dims: int) -> Column:
    """Return whether the vector is exactly ``dims`` finite numbers. The result is never null."""
    is_complete = (F.size(vec) == dims) & ~is_empty_or_has_null(vec)
    return is_finite(F.array_min(vec)) & is_finite(F.array_max(vec)) & is_complete


def arithmetic_type(*dfs: DataFrame, vec: str = "vec") -> str:
    """Return ``"long"`` for exact arithmetic if all inputs have integer vectors, else ``"double"``."""
    element_types = (df.schema[vec].dataType.elementType for df in dfs)
    return (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )


def axes(vec: str, dims: int, dtype: str = "long") -> list[Column]:
    """Return one column per coordinate, cast to ``dtype``. Missing coordinates are null."""
    return [F.get(vec, axis).cast(dtype) for axis in range(dims)]


def axis_columns(vec: str, dims: int, prefix: str = "x") -> list[Column]:
    """Return the vector's coordinates as columns named ``x0``, ``x1`` and so on."""
    return [F.get(vec, axis).alias(f"{prefix}{axis}") for axis in range(dims)]


def sum_of_squares(terms: Iterable[Column]) -> Column:
    """Sum the squared terms from left to right so that floating-point results are reproducible."""
    return reduce(add, (term * term for term in terms))


def squared_distance(left_col: str, right_col: str, dims: int, dtype: str) -> Column:
    """Return the squared Euclidean distance between two vector columns, summed in axis order."""
    if dims <= MAX_UNROLLED_AXES:
        return sum_of_squares(
            map(sub, axes(left_col, dims, dtype), axes(right_col, dims, dtype))
        )
    differences = F.zip_with(
        left_col, right_col, lambda a, b: a.cast(dtype) - b.cast(dtype)
    )
    return F.aggregate(differences, F.lit(0).cast(dtype), lambda acc, x: acc + x * x)


def raise_on_overflow(cost_col: str, dtype: str) -> Column:
    """Return the cost column, failing at runtime if a task set it to the BIGINT overflow sentinel."""
    if dtype == "double":
        return F.col(cost_col)
    overflow_error = F.raise_error(
        "A distance exceeds 2^63; cast the vectors to doubles"
    )
    return F.when(F.abs(cost_col) == 2**63 - 1, overflow_error).otherwise(
        F.col(cost_col)
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant BIGINT array that remains a single plan node regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
