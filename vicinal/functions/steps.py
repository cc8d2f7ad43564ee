"""Range lookups that map a key to the bucket containing it."""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vicinal.kernels.batches import to_sortable_keys

MAX_INLINE_CUTS = 32


def get_key_literal(keys: np.ndarray, index: int) -> int | bytes:
    """Return ``keys[index]`` as a Python int or bytes value for use in column comparisons."""
    if keys.dtype.kind == "S":
        # Slicing keeps the trailing zero bytes that indexing would strip.
        return keys[index : index + 1].tobytes()
    return int(keys[index])


def step_function(
    key: str, boundaries: np.ndarray, values: np.ndarray, side: Literal["left", "right"]
) -> Column:
    """Return a column equivalent to ``values[np.searchsorted(boundaries, key, side)]``.

    Uses nested CASE WHEN expressions for up to ``MAX_INLINE_CUTS`` boundaries, and an Arrow UDF
    beyond that.
    """
    key_col, values = F.col(key), values.astype(np.int32)

    def lookup_values(keys: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(boundaries, to_sortable_keys(keys), side)]
        )

    def build_case_expr(low: int, high: int) -> Column | int:
        if (values[low : high + 1] == values[low]).all():
            return int(values[low])
        mid = (low + high) // 2
        boundary = get_key_literal(boundaries, mid)
        in_lower_half = key_col <= boundary if side == "left" else key_col < boundary
        return F.when(in_lower_half, build_case_expr(low, mid)).otherwise(
            build_case_expr(mid + 1, high)
        )

    if len(boundaries) > MAX_INLINE_CUTS:
        return F.arrow_udf(lookup_values, "int")(key)
    return F.lit(build_case_expr(0, len(boundaries)))
