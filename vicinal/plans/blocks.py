"""Partition high-dimensional vectors into size-bounded blocks around k-means centroids."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinal.kernels.batches import to_matrix, concat_ranges
from vicinal.kernels.dense import (
    find_candidate_cells,
    nearest_centres,
    fit_kmeans_centres,
)
from vicinal.kernels.matches import hash_vectors
from vicinal.plans.sizing import task_count
from vicinal.sources.models import Model

MAX_CELLS = 4096
MAX_CENTRE_VALUES = 500_000
SAMPLE_ROWS_PER_CELL = 32

_PASSES = 3
_TRIALS = 4
_BLOCKS_PER_BUCKET = 4


def max_cell_count(dims: int) -> int:
    """Return the maximum number of centroids to serialize with a task."""
    return max(min(MAX_CELLS, MAX_CENTRE_VALUES // dims), 1)


@dataclass(frozen=True)
class Blocks(Model):
    """Voronoi cells around ``centres``, each hash-partitioned into its number of ``slices``.

    Each slice is a block. Block ids are consecutive across all cells.
    """

    centres: list[list[float]]
    slices: list[int]

    @classmethod
    def learn(
        cls,
        points: DataFrame,
        shape: tuple[int, int],
        n_cells: int,
        max_block_rows: int,
    ) -> Self:
        """Fit up to ``n_cells`` non-empty cells, with at most about ``max_block_rows`` per block.

        ``shape`` is ``(n_points, dims)``. Only a bounded sample is collected to the driver.
        """
        n_points, dims = shape
        n_cells = max(min(n_cells, max_cell_count(dims)), 1)
        sample_size = min(n_cells * SAMPLE_ROWS_PER_CELL, n_points)
        sample_df = points.where(
            F.pmod(F.xxhash64("id"), F.lit(max(n_points, 1))) < sample_size
        )
        vectors = sample_df.select("vec").toArrow()["vec"]
        sample = to_matrix(vectors) if len(vectors) else np.zeros((1, dims))
        return cls.fit(sample, n_points / max(sample_size, 1), n_cells, max_block_rows)

    @classmethod
    def fit(
        cls, sample: np.ndarray, weight: float, n_cells: int, max_block_rows: int
    ) -> Self:
        """Like :meth:`learn`, on a local sample in which each row represents ``weight`` points."""
        sample = np.unique(sample, axis=0)
        centres = fit_kmeans_centres(sample, n_cells, _PASSES, trials=_TRIALS)
        non_empty_cells, counts = np.unique(
            nearest_centres(sample, centres).point, return_counts=True
        )
        slices = np.ceil(counts * weight / max_block_rows).clip(1)
        return cls(centres[non_empty_cells].tolist(), slices.astype(int).tolist())

    def unsliced(self) -> Self:
        """Return a copy with one block per cell."""
        return replace(self, slices=[1] * len(self.slices))

    @cached_property
    def positions(self) -> np.ndarray:
        """The centroids as a matrix."""
        return np.array(self.centres)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell id and block id of each vector."""
        cell = nearest_centres(vectors, self.positions).point
        slices = np.array(self.slices)
        slice_index = hash_vectors(vectors).view(np.int64) % slices[cell]
        return np.int32(cell), np.int32(
            (np.cumsum(slices) - slices)[cell] + slice_index
        )

    def nearest(
        self, vectors: np.ndarray, n_cells: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, block id) pairs for each vector's ``n_cells`` nearest cells."""
        return self._blocks_of(*nearest_centres(vectors, self.positions, n_cells)[:2])

    def in_reach(
        self, vectors: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, block id) pairs for blocks that may hold a point within ``reach``."""
        return self._blocks_of(
            *find_candidate_cells(vectors, self.positions, np.square(reach))
        )

    def _blocks_of(
        self, row_index: np.ndarray, cell: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        slices = np.array(self.slices)
        block_ids = concat_ranges((np.cumsum(slices) - slices)[cell], slices[cell])
        return np.repeat(row_index, slices[cell]), np.int32(block_ids)


def bucket_count(df: DataFrame, n_rows: int, block_rows: int) -> int:
    """Return a bucket count that uses all cores and leaves only a few full blocks per bucket."""
    return max(task_count(df), n_rows // (_BLOCKS_PER_BUCKET * block_rows))
