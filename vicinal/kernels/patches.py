"""Neighbour search over one task's high-dimensional vectors, without an all-pairs matrix product.

The points are partitioned into small *patches* along their leading principal components. Projection
never increases a distance, so a query is multiplied only with the patches whose bounding boxes lie
within its search radius. The projection affects how much is pruned, but never the result.
"""

from collections.abc import Iterator

import numpy as np

from vicinal.kernels.dense import kth_smallest_upper_bound
from vicinal.kernels.kdtree import KdTree
from vicinal.kernels.matches import (
    Matches,
    Points,
    Queries,
    distances,
    mark_required_duplicates,
)

PATCH_ROWS = 384
MAX_PAIRS = 1_000_000

_PROJECTION_DIMS = 8
_SAMPLE_ROWS = 256
_QUERY_BATCH_SIZE = 32_768
_CELLS_AT_ONCE = 65_536
_ROUNDING_FACTOR = 1 + 1e-9


class PatchIndex:
    """An index for neighbour search by matrix multiplication. Requires at least one vector."""

    def __init__(self, vectors: np.ndarray) -> None:
        step = len(vectors) // _SAMPLE_ROWS + 1
        rows = np.arange(len(vectors))
        self._origin = np.median(vectors[::step], axis=0)
        centred = (vectors - self._origin).astype(float, copy=False)
        self._directions = np.linalg.svd(centred[::step], full_matrices=False).Vh[
            :_PROJECTION_DIMS
        ]
        self._tree = KdTree(
            Points(centred @ self._directions.T, rows, 0 * rows), PATCH_ROWS
        )
        norms = np.einsum("ij,ij->i", centred, centred)
        self._largest_norm = norms.max()
        # Append two columns so that a single matrix product gives |a|^2 - 2 a.b + |b|^2.
        self._right = np.column_stack([centred, norms, np.ones(len(rows))])[
            self._tree.order
        ]

    def near(
        self,
        vectors: np.ndarray,
        reach: np.ndarray,
        k: int = 0,
        margin: np.ndarray | float = 0.0,
    ) -> Iterator[tuple[slice, Matches, np.ndarray]]:
        """Find a superset of the pairs within each vector's ``reach``, in memory-bounded batches.

        If ``k`` is set, the radius is capped at ``margin`` beyond the k-th nearest point. Yields
        each batch's row slice, its pairs sorted by query, and a per-query error bound on their
        squared distances.
        """
        start = 0
        margin = np.broadcast_to(margin, len(vectors))
        batch_size = max_batch_size = max(
            min(_QUERY_BATCH_SIZE, MAX_PAIRS // (4 * k + 1)), 1
        )
        while start < len(vectors):
            rows = slice(start, min(start + batch_size, len(vectors)))
            if (
                result := self._search(vectors[rows], reach[rows], k, margin[rows])
            ) is None:
                batch_size = max((rows.stop - start) // 4, 1)
                continue
            yield rows, *result
            start = rows.stop
            if len(result[0].query) < MAX_PAIRS // 16:
                batch_size = min(2 * batch_size, max_batch_size)

    def _search(
        self, vectors: np.ndarray, reach: np.ndarray, k: int, margin: np.ndarray
    ) -> tuple[Matches, np.ndarray] | None:
        """Search one batch, or return None if it has too many pairs and must be split."""

        def pad_bound(kth: np.ndarray) -> np.ndarray:
            return (
                _ROUNDING_FACTOR * np.square(np.sqrt(kth + error) + margin) + 2 * error
            )

        centred = (vectors - self._origin).astype(float, copy=False)
        projected = self._directions @ centred.T
        norms = np.einsum("ij,ij->i", centred, centred)
        left = np.column_stack([-2 * centred, np.ones(len(norms)), norms])
        error = 8 * left.shape[1] * np.finfo(float).eps * (norms + self._largest_norm)
        limit = _ROUNDING_FACTOR * np.square(reach) + 2 * error
        inner = np.full(len(norms), -1.0)
        fractions = [1.0]
        if 0 < k <= len(self._right) and len(
            unbounded := np.flatnonzero(np.isinf(limit))
        ):
            limit = np.fmin(
                limit, pad_bound(self._guess(left, projected, unbounded, k))
            )
            # Search the closest patches first to tighten the estimated limit and prune the rest.
            fractions = [1 / 32, 1.0]

        pairs = Matches.concat([])
        for fraction in fractions:
            parts = [pairs]
            n_pairs = len(pairs.query)
            outer = fraction * (limit + _PROJECTION_DIMS * error)
            for columns, query_rows in self._in_reach(projected, inner, outer):
                for rows, approx in self._products(left, query_rows, columns):
                    hits = np.flatnonzero(~(approx > limit.take(rows)[:, None]))
                    row, column = np.divmod(hits, approx.shape[1])
                    parts.append(
                        Matches(
                            rows.take(row), column + columns.start, approx.take(hits)
                        )
                    )
                    if (n_pairs := n_pairs + len(hits)) > MAX_PAIRS and len(
                        vectors
                    ) > 1:
                        return None
            pairs, inner = Matches.concat(parts), outer
            if k:
                limit = np.fmin(
                    limit, pad_bound(_kth_distance_upper_bounds(pairs, k, len(vectors)))
                )
                pairs = pairs.where(~(pairs.dist_sq > limit.take(pairs.query)))
        order = np.argsort(pairs.query)
        query, column, approx = (values.take(order) for values in pairs)
        return Matches(query, self._tree.order.take(column), approx), error

    def _guess(
        self, left: np.ndarray, projected: np.ndarray, rows: np.ndarray, k: int
    ) -> np.ndarray:
        """Return an upper bound on each row's k-th squared distance, using its own patch."""
        tree, kth = self._tree, np.full(len(left), np.inf)
        leaf = tree.descend(projected.T[rows], tree.left == 0)
        leaves, counts = np.unique(leaf, return_counts=True)
        groups = np.split(rows[np.argsort(leaf)], np.cumsum(counts)[:-1])
        for node, leaf_rows in zip(leaves, groups, strict=True):
            width = max(tree.size[node], 4 * k)
            start = max(min(tree.start[node], len(self._right) - width), 0)
            for batch_rows, approx in self._products(
                left, leaf_rows, slice(start, start + width)
            ):
                kth[batch_rows] = kth_smallest_upper_bound(approx, k)
        return kth

    def _in_reach(
        self, projected: np.ndarray, inner: np.ndarray, outer: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each patch with the rows whose squared distance to it is in ``(inner, outer]``."""
        tree = self._tree
        stack = [(0, np.arange(len(outer)))]
        while stack:
            node, rows = stack.pop()
            offsets = projected.take(rows, axis=1)
            offsets -= offsets.clip(tree.low[:, node, None], tree.high[:, node, None])
            box_dist_sq = np.einsum("ij,ij->j", offsets, offsets)
            in_range = ~(box_dist_sq > outer.take(rows))
            if not (left := tree.left[node]):
                columns = slice(tree.start[node], tree.start[node] + tree.size[node])
                yield columns, rows[in_range & (box_dist_sq > inner.take(rows))]
            elif len(rows := rows[in_range]):
                stack += [(left, rows), (left + 1, rows)]

    def _products(
        self, left: np.ndarray, rows: np.ndarray, columns: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of rows with their approximate squared distances to a slice of points."""
        right = self._right[columns].T
        batch_size = max(_CELLS_AT_ONCE // right.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            yield batch_rows, left.take(batch_rows, axis=0) @ right


def _kth_distance_upper_bounds(pairs: Matches, k: int, n_queries: int) -> np.ndarray:
    """Return an upper bound on each query's k-th distance among unsorted pairs.

    The bound is infinite for queries with fewer than ``k`` pairs.
    """
    with np.errstate(over="ignore"):
        dist_f32 = np.nextafter(
            pairs.dist_sq.clip(0).astype(np.float32), np.float32(np.inf)
        )
    # Positive floats sort like their bit patterns, so one integer sort orders by (query, distance).
    codes = np.sort(pairs.query << 32 | dist_f32.view(np.uint32))
    counts = np.bincount(pairs.query, minlength=n_queries)
    kth = np.full(n_queries, np.inf)
    positions = (np.cumsum(counts) - counts)[counts >= k] + k - 1
    kth[counts >= k] = codes[positions].astype(np.uint32).view(np.float32)
    return kth


def nearest_in_patches(points: Points, k: int) -> Matches:
    """Return each point's ``k`` nearest other points, with distances recomputed axis by axis."""
    required = np.flatnonzero(mark_required_duplicates(points, k + 1))
    parts = []
    no_limit = np.full(len(points), np.inf)
    for rows, pairs, _ in PatchIndex(points.vectors[required]).near(
        points.vectors, no_limit, k + 1
    ):
        pairs = pairs._replace(point=required[pairs.point])
        query, point, _ = pairs.where(pairs.query + rows.start != pairs.point)
        batch = Queries.plain(points.vectors[rows], k)
        top_k = Matches(
            query, point, distances(batch, query, points, point, True)
        ).best(batch.k)
        parts.append(top_k._replace(query=top_k.query + rows.start))
    return Matches.concat(parts)
