"""Flat NumPy buffers: conversion to and from Arrow string/binary columns, and model persistence."""

import io
from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from vicinal.kernels.batches import concat_ranges
from vicinal.kernels.bits import hash64
from vicinal.sources.folders import Location

SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow-style offsets: the start of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and row offsets of a string or binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column that shares memory with ``data``. Inverse of :func:`unpack_binary`."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def slices(
    batches: Iterable[pa.RecordBatch], col_name: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``SLICE_BYTES`` bytes or elements of a column."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[col_name].type)
            else pc.binary_length
        )
        row_offsets = sizes_to_offsets(
            length_fn(batch[col_name]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(np.diff(row_offsets // SLICE_BYTES, prepend=-1))
        for start, end in zip(
            slice_starts, [*slice_starts[1:], len(batch)], strict=False
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain all memory Arrow allocated.
    pa.default_memory_pool().release_unused()


def lowercase_and_pad(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, pad each with two spaces on both sides, and return the bytes and offsets."""
    padding = pa.scalar("  ", texts.type)
    separator = pa.scalar("", texts.type)
    return unpack_binary(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts), padding, separator)
    )


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & ((data < 9) | (data > 13))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the lowercase UTF-8 bytes that belong to a-z or to non-ASCII characters.

    The punctuation and symbol ranges U+0080 to U+00BF and U+2000 to U+2FFF are excluded.
    """
    mask = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = False
    return mask


def hash_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each run of ``in_word`` bytes, and per-text offsets into the hashes.

    Expects ``data`` and ``offsets`` from :func:`lowercase_and_pad`.
    """
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

    def hash_chunk(start: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        chunk = uint64_windows[start] & masks[np.minimum(n_remaining, 8)]
        return hash64(hash64(hash64(chunk)) + n_remaining.view(np.uint64))

    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunk(starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets),
    )
    return hashes, np.searchsorted(starts, offsets)


class ArrayModel:
    """Base class for persisting dataclasses whose fields are NumPy arrays or tuples of strings."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new ``.npz`` file on any file system accessible to Spark."""
        np.savez_compressed(buffer := io.BytesIO(), **vars(self))
        Location(spark, path).write_bytes(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        arrays = dict(np.load(io.BytesIO(Location(spark, path).read_bytes())))
        string_fields = {
            field: tuple(v.tolist())
            for field, v in arrays.items()
            if v.dtype.kind == "U"
        }
        return cls(**arrays | string_fields)
