"""Quantization of high-dimensional vectors, and searches that use only the quantized codes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vicinal.kernels.batches import to_binary_column, to_byte_matrix
from vicinal.kernels.dense import kth_smallest_upper_bound
from vicinal.kernels.matches import Matches
from vicinal.kernels.patches import PatchIndex

_ROUNDING_MARGIN = 1 + 1e-9
_ESTIMATES_PER_BATCH = 250_000
_MAX_QUERIES_PER_BATCH = 512


class Approximations(NamedTuple):
    """Decoded ``vectors``, with ``errors`` bounding each one's distance from the original."""

    vectors: np.ndarray
    errors: np.ndarray


class ResidualCode(NamedTuple):
    """Scalar quantizer for a vector's residual from a centre.

    Uses ``bits`` bits per dimension, scaled to each residual's own min-max range.
    """

    bits: int

    SCHEMA = "code binary, low double, step double, error double"

    def encode(self, vectors: np.ndarray, centres: np.ndarray) -> pa.Table:
        residuals = (vectors - centres).astype(np.float64)
        low = residuals.min(axis=1)
        step = np.ptp(residuals, axis=1) / ((1 << self.bits) - 1)
        levels = np.rint(
            (residuals - low[:, None]) / np.where(step > 0, step, 1)[:, None]
        )
        levels = np.pad(levels, ((0, 0), (0, -levels.shape[1] % len(self._places))))
        packed = levels.reshape(len(levels), -1, len(self._places)) @ 2.0**self._places
        encoded = pa.table(
            {
                "code": to_binary_column(packed.astype(np.uint8)),
                "low": low,
                "step": step,
            }
        )
        errors = (vectors - self._decoded(encoded, centres)).astype(np.float64)
        return encoded.append_column(
            "error", [_ROUNDING_MARGIN * np.linalg.norm(errors, axis=1)]
        )

    def decode(self, encoded: pa.Table, centres: np.ndarray) -> Approximations:
        return Approximations(
            self._decoded(encoded, centres), encoded["error"].to_numpy()
        )

    @property
    def _places(self) -> np.ndarray:
        return np.arange(0, 8, self.bits, dtype=np.uint8)

    def _decoded(self, encoded: pa.Table, centres: np.ndarray) -> np.ndarray:
        levels = (
            to_byte_matrix(encoded["code"])[:, :, None] >> self._places
            & (1 << self.bits) - 1
        )
        levels = levels.reshape(len(levels), -1)[:, : centres.shape[1]]
        low, step = (encoded[name].to_numpy()[:, None] for name in ("low", "step"))
        return centres + (low + step * levels)


def prune_pairs_by_bounds(
    queries: Approximations, points: Approximations, k: int, limit: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, Matches, Matches]]:
    """Prune query-point pairs using the triangle inequality, one batch of queries at a time.

    Yields the batch's row slice, its tightened limits, each query's ``k`` pairs with the smallest
    upper bounds, and all pairs whose lower bound is within the limit. Limits and bounds are not
    squared.
    """
    max_error = queries.errors + points.errors.max()
    batches = PatchIndex(points.vectors).near(
        queries.vectors, limit + max_error, k, 2 * max_error
    )
    for rows, (query, point, dist_sq), tolerance in batches:
        error = queries.errors[rows][query] + points.errors[point]
        k_per_query = np.full(len(tolerance), k)
        upper_bounds = Matches(
            query, point, np.sqrt(dist_sq + tolerance[query]) + error
        ).best(k_per_query)
        lower_bounds = Matches(
            query, point, np.sqrt((dist_sq - tolerance[query]).clip(0)) - error
        )
        cutoff = np.minimum(limit[rows], upper_bounds.bound(k_per_query))
        yield rows, cutoff, upper_bounds.within(cutoff), lower_bounds.within(cutoff)


def count_in_radius_by_bounds(
    queries: Approximations, points: Approximations, weights: np.ndarray, radius: float
) -> Iterator[tuple[slice, np.ndarray, Matches]]:
    """Count points within ``radius`` using the triangle inequality, one batch of queries at a time.

    Yields the batch's row slice, each query's total weight of points guaranteed to be in range,
    and the ambiguous pairs that the codes alone cannot resolve.
    """
    batches = PatchIndex(points.vectors).near(
        queries.vectors, radius + queries.errors + points.errors.max()
    )
    for rows, (query, point, dist_sq), tolerance in batches:
        error = queries.errors[rows][query] + points.errors[point]
        in_range = (
            _ROUNDING_MARGIN * (np.sqrt(dist_sq + tolerance[query]) + error) <= radius
        )
        is_candidate = dist_sq - tolerance[query] <= _ROUNDING_MARGIN * np.square(
            radius + error
        )
        counts = np.bincount(
            query[in_range], weights[point[in_range]], len(tolerance)
        ).astype(np.int64)
        yield rows, counts, Matches(query, point, dist_sq).where(
            is_candidate & ~in_range
        )


def nearest_product_codes(
    vectors: np.ndarray, codebooks: Sequence[np.ndarray], codes: np.ndarray, k: int
) -> Matches:
    """Find each vector's ``k`` nearest product quantization codes.

    Each byte of a code indexes the codebook of one subspace. The codes are decoded once, then
    scored against each batch of vectors with a single matrix product.
    """
    decoded = np.hstack(
        [
            codebook[indices]
            for codebook, indices in zip(codebooks, codes.T, strict=True)
        ]
    )
    points = np.float32(decoded - decoded[0])
    results = []
    # Append two dimensions so that the product computes |a|^2 - 2 a.b + |b|^2.
    right = np.column_stack(
        [-2 * points, np.square(points).sum(axis=1), np.ones_like(points[:, 0])]
    )
    batch_size = np.clip(_ESTIMATES_PER_BATCH // len(codes), 8, _MAX_QUERIES_PER_BATCH)
    for start in range(0, len(vectors), batch_size):
        batch = np.float32(vectors[start : start + batch_size] - decoded[0])
        left = np.column_stack(
            [batch, np.ones_like(batch[:, 0]), np.square(batch).sum(axis=1)]
        )
        estimates = left @ right.T
        flat_idx = np.flatnonzero(
            estimates <= kth_smallest_upper_bound(estimates, k)[:, None]
        )
        top_k = Matches(
            *np.divmod(flat_idx, len(codes)), estimates.take(flat_idx)
        ).best(np.full(batch_size, k))
        results.append(top_k._replace(query=top_k.query + start))
    return Matches.concat(results)
