"""Conversions between Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    if len(vectors) == 0:
        return np.empty((0, 0), dtype)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(vectors), -1)


def to_exact_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like :func:`to_matrix`, but use a dtype that keeps distances between integer vectors exact.

    Doubles are exact up to 2^53. Larger squared distances need extended precision, whose 64-bit
    significand represents every BIGINT and rounds instead of wrapping beyond that range.
    """
    matrix = to_matrix(vectors)
    if not matrix.size or not pa.types.is_integer(vectors.type.value_type):
        return matrix
    if matrix.shape[1] * (2 * max(-matrix.min(), matrix.max())) ** 2 < 2**53:
        return matrix
    if np.finfo(np.longdouble).nmant < 63:
        raise OverflowError(
            "This platform lacks the precision for distances beyond 2^53"
        )
    return to_matrix(vectors, np.longdouble)


def to_byte_matrix(values: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length binary values to a byte matrix with one row per value."""
    fixed = values.combine_chunks().cast(pa.binary(width := len(values[0].as_py())))
    data = np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    )
    return data.reshape(-1, width)


def to_binary_column(rows: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a binary column with one value per row."""
    data = pa.py_buffer(np.ascontiguousarray(rows))
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, data]
    ).cast("binary")


def to_list_column(
    values: np.ndarray | pa.Array,
    row_indices: np.ndarray,
    n_rows: int,
    null_mask: np.ndarray | None = None,
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if null_mask is None else pa.array(null_mask)
    )


def to_sortable_keys(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert integer or fixed-length binary keys to an array that matches Spark's sort order."""
    if pa.types.is_integer(keys.type):
        return keys.to_numpy()
    if len(keys) == 0:
        return np.empty(0, "S1")
    rows = to_byte_matrix(
        pa.chunked_array([keys]) if isinstance(keys, pa.Array) else keys
    )
    return rows.view(f"S{rows.shape[1]}").ravel()


def to_vector_column(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one vector per row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def with_column(table: pa.Table, name: str, values: np.ndarray | pa.Array) -> pa.Table:
    """Replace the named column, keeping its position, or append it if it does not exist."""
    if name in table.column_names:
        return table.set_column(table.column_names.index(name), name, [values])
    return table.append_column(name, [values])


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup a stream of batches into tables of ``n_rows`` rows; the last may be shorter."""
    pending: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        pending.append(batch)
        size += len(batch)
        while size >= n_rows:
            table = pa.Table.from_batches(pending)
            yield table.slice(0, n_rows)
            pending = table.slice(n_rows).to_batches()
            size = size - n_rows
    if size:
        yield pa.Table.from_batches(pending)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ranges: starts ``[7, 0]`` and sizes ``[2, 3]`` give ``[7, 8, 0, 1, 2]``."""
    return np.arange(sizes.sum()) + np.repeat(starts + sizes - np.cumsum(sizes), sizes)


def index_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based index within its group.

    ``group_ids`` must be small non-negative integers in ascending order.
    """
    return concat_ranges(0, np.bincount(group_ids))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers; faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def split_by_column(table: pa.Table, name: str | None) -> list[pa.Table]:
    """Split a table into runs of consecutive rows with the same value in the named column.

    If ``name`` is None, the whole table is returned as a single run.
    """
    if name is None:
        return [table]
    ends = pc.run_end_encode(table[name].combine_chunks()).run_ends.to_pylist()
    return [
        table.slice(start, end - start)
        for start, end in zip([0, *ends], ends, strict=False)
    ]
