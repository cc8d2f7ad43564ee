"""A k-d tree over one task's points, with batched breadth-first nearest-neighbour search."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import numpy as np

from vicinal.kernels.batches import concat_ranges
from vicinal.kernels.matches import Matches, Points, Queries, distances

LEAF_ROWS = 12
_QUERY_BATCH_SIZE = 4096
MAX_PAIRS = 4_000_000
_MAX_NODES_PER_QUERY = 12
_LEAST_HISTORY_ROWS = 256


def box_lower_bounds(
    queries: Queries,
    query: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    box: np.ndarray,
) -> np.ndarray:
    """Return the minimum cost per (query, box) pair, or NaN if the box excludes the query's key."""
    min_cost = np.zeros(len(query), np.result_type(queries.vectors, low, float))
    for axis, (values, lows, highs) in enumerate(
        zip(queries.axes, low, high, strict=True)
    ):
        value = values.take(query)
        best_within = (
            np.clip if axis < queries.key_axes else queries.measure.best_within
        )
        queries.add_axis(
            min_cost, axis, value, best_within(value, lows.take(box), highs.take(box))
        )
    return min_cost


class DuplicateHistory:
    """A time-ordered index over the duplicates of one vector, for as-of lookups.

    After each block of ``width`` rows, it stores the ``width`` smallest row indices seen so far.
    """

    def __init__(self, rows: np.ndarray, times: np.ndarray, width: int) -> None:
        self._rows = rows
        self._times = times
        self._width = width
        best = np.sort(rows[: len(rows) // width * width].reshape(-1, width))
        stride = 1
        while stride < len(best):
            best[stride:] = np.sort(np.hstack([best[stride:], best[:-stride]]))[
                :, :width
            ]
            stride *= 2
        self._best = best

    def contenders(
        self, query: np.ndarray, times: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, row) pairs, fewer than ``2 * width`` per query.

        The candidates include the ``width`` smallest row indices as of each query's time.
        """
        n_blocks, n_tail = np.divmod(
            np.searchsorted(self._times, times, "right"), self._width
        )
        prefix_rows = self._best[n_blocks[n_blocks > 0] - 1].ravel()
        tail_rows = self._rows[concat_ranges(n_blocks * self._width, n_tail)]
        query_idx = np.r_[
            np.repeat(query[n_blocks > 0], self._width), np.repeat(query, n_tail)
        ]
        return query_idx, np.r_[prefix_rows, tail_rows]


class KdTree:
    """A k-d tree that splits each node at the mean of its widest axis.

    Splitting stops when a node has at most ``leaf_rows`` points or contains only duplicates. Key
    axes are split before any other axis.

    Node ``n`` holds ``order[start[n]:][:size[n]]`` inside the box ``low[:, n]..high[:, n]``. Its
    children are ``left[n]`` (0 for a leaf) and ``left[n] + 1``; values ``>= cut[n]`` go right.
    """

    def __init__(self, points: Points, leaf_rows: int = LEAF_ROWS) -> None:
        self.points, self._leaf_rows = points, leaf_rows
        self._histories: dict[tuple[int, int], DuplicateHistory] = {}
        self.order = np.argsort(points.times, kind="stable")
        levels = list(self._split(points.axes))
        columns = (
            np.concatenate(column, axis=-1) for column in zip(*levels, strict=True)
        )
        (
            self.start,
            self.size,
            self.earliest,
            self.low,
            self.high,
            self.axis,
            self.cut,
            internal,
        ) = columns
        self.left = np.where(internal, 2 * np.cumsum(internal) - 1, 0)

    def _split(self, coords: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        start = np.array([0])
        size = np.array([len(self.order)])
        while len(start):
            nodes = np.arange(len(size))
            offsets = np.cumsum(size) - size
            node = np.repeat(nodes, size)
            positions = concat_ranges(start, size)
            rows = self.order[positions]
            level_coords = coords.take(rows, axis=1)
            low = np.minimum.reduceat(level_coords, offsets, axis=1)
            high = np.maximum.reduceat(level_coords, offsets, axis=1)
            extent = high - low
            key_extent = extent[: self.points.key_axes]
            key_extent[key_extent > 0] = np.inf
            axis = extent.argmax(axis=0)
            axis_min = low[axis, nodes]
            axis_max = high[axis, nodes]
            value = level_coords[axis[node], np.arange(len(node))]
            mean = np.add.reduceat(value / size[node], offsets)
            cut = np.clip(mean, np.nextafter(axis_min, np.inf), axis_max)
            internal = (size > self._leaf_rows) & (axis_min < axis_max)
            yield start, size, rows[offsets], low, high, axis, cut, internal

            child = 2 * node + (value >= cut[node])
            self.order[positions] = rows[np.argsort(child, kind="stable")]
            child_sizes = np.bincount(child, minlength=2 * len(size)).reshape(-1, 2)[
                internal
            ]
            start = np.column_stack(
                [start[internal], start[internal] + child_sizes[:, 0]]
            ).ravel()
            size = child_sizes.ravel()

    def descend(self, vectors: np.ndarray, is_terminal: np.ndarray) -> np.ndarray:
        """Return the first node flagged in ``is_terminal`` on each vector's path from the root."""
        node = np.zeros(len(vectors), np.int64)
        active = np.flatnonzero(~is_terminal[node])
        while len(active):
            cur = node[active]
            node[active] = cur = self.left[cur] + (
                vectors[active, self.axis[cur]] >= self.cut[cur]
            )
            active = active[~is_terminal[cur]]
        return node

    def children(
        self, query: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with both children of its node."""
        left = self.left.take(node)
        return np.concatenate([query, query]), np.concatenate([left, left + 1])

    def nearest(self, queries: Queries, equal: bool = True) -> Matches:
        """Return each query's nearest points, sorted by (query, distance, point)."""
        matches = []
        for rows, batch_matches in self._in_groups(
            queries, partial(self._search, equal=equal)
        ):
            matches.append(batch_matches._replace(query=rows.take(batch_matches.query)))
        matches = Matches.concat(matches)
        order = np.argsort(matches.query, kind="stable")
        return Matches(*(values.take(order) for values in matches))

    def rough_bound(self, queries: Queries, equal: bool) -> np.ndarray:
        """Return a cheap upper bound on each query's k-th distance."""
        bound = np.empty(len(queries), np.result_type(queries.vectors, self.low, float))
        for rows, (batch_bound, _) in self._in_groups(
            queries, partial(self._guess, equal=equal)
        ):
            bound[rows] = batch_bound
        return bound

    def _in_groups(
        self, queries: Queries, func: Callable
    ) -> Iterator[tuple[np.ndarray, Any]]:
        """Apply ``func`` to batches of similar queries, halving a batch if it returns None."""
        leaf = self.descend(queries.starts(), self.left == 0)
        k_class = np.frexp(np.maximum(queries.k, LEAF_ROWS))[1]
        order = np.argsort(
            k_class.astype(np.int64) * len(self.order) + self.start.take(leaf)
        )
        pending = (
            np.split(order, np.flatnonzero(np.diff(k_class[order])) + 1)
            if len(order)
            else []
        )
        while pending:
            rows = pending.pop()
            width = min(2 * queries.k[rows].max(), len(self.order))
            fits = len(rows) <= max(min(_QUERY_BATCH_SIZE, MAX_PAIRS // width), 1)
            result = func(queries.take(rows), leaf.take(rows)) if fits else None
            if result is None:
                pending += np.array_split(rows, 2)
            else:
                yield rows, result

    def _guess(
        self, queries: Queries, leaf: np.ndarray, equal: bool
    ) -> tuple[np.ndarray, Matches]:
        """Return each query's k-th distance among points stored near its leaf, and those pairs."""
        n_points = len(self.order)
        width = min(2 * queries.k.max() + LEAF_ROWS, n_points)
        start = np.clip(
            self.start[leaf] + (self.size[leaf] - width) // 2, 0, n_points - width
        )
        query = np.arange(len(queries))
        point = self.order.take(start[:, None] + np.arange(width))
        dist_sq = distances(queries, query[:, None], self.points, point, equal)
        kth = np.sort(dist_sq, axis=1)[query, np.minimum(queries.k, width) - 1]
        bound = np.where(np.isnan(kth) | (queries.k > width), np.inf, kth)
        return bound, Matches(np.repeat(query, width), point.ravel(), dist_sq.ravel())

    def _search(
        self, queries: Queries, leaf: np.ndarray, equal: bool
    ) -> Matches | None:
        """Run a branch-and-bound search, or return None if the batch exceeds the memory budget."""

        def score_pairs(query: np.ndarray, point: np.ndarray) -> Matches:
            dist_sq = distances(queries, query, self.points, point, equal)
            return Matches(query, point, dist_sq).within(
                np.minimum(bound, queries.limit)
            )

        budget = MAX_PAIRS if len(queries) > 1 else np.inf
        needs_time_filter = self.points.latest > queries.times.min()
        bound, initial_matches = self._guess(queries, leaf, equal)
        known, leaves = [initial_matches], []
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        while len(query):
            min_cost = box_lower_bounds(queries, query, self.low, self.high, node)
            if needs_time_filter:
                min_cost[
                    self.points.times[self.earliest[node]] > queries.times[query]
                ] = np.nan
            query, node, min_cost = Matches(query, node, min_cost).within(
                queries.reach(bound)
            )
            # A loose bound prunes too few nodes, so tighten it by scoring one point from each.
            is_loose = (
                np.bincount(query, minlength=len(queries))
                > _MAX_NODES_PER_QUERY + 2 * queries.k
            )
            if is_loose.any():
                pairs = np.flatnonzero(is_loose.take(query))
                known.append(
                    score_pairs(query[pairs], self.earliest[node[pairs]]).best(
                        queries.k
                    )
                )
                bound = np.minimum(bound, known[-1].bound(queries.k))
            internal = self.left.take(node) > 0
            leaves.append(Matches(query, node, min_cost).where(~internal))
            query, node = self.children(query[internal], node[internal])
            if len(query) > budget:
                return None

        query, node, _ = Matches.concat(leaves).within(queries.reach(bound))
        width = 1 << int(queries.k.max() - 1).bit_length()
        size = self.size.take(node)
        use_history = size > max(2 * width, _LEAST_HISTORY_ROWS)
        if np.where(use_history, 2 * min(width, len(self.order)), size).sum() > budget:
            return None
        size[use_history] = 0
        pairs = [
            (
                np.repeat(query, size),
                self.order.take(concat_ranges(self.start[node], size)),
            )
        ]
        query, node = query[use_history], node[use_history]
        for duplicate_leaf in np.unique(node):
            rows = query[node == duplicate_leaf]
            pairs.append(
                self._history(duplicate_leaf, width).contenders(
                    rows, queries.times[rows]
                )
            )
        matches = score_pairs(*map(np.concatenate, zip(*pairs, strict=True)))
        if queries.slack.max() > 1:
            matches = Matches.concat([matches, *known]).within(
                np.minimum(bound, queries.limit)
            )
        return matches.best(queries.k)

    def _history(self, leaf: int, width: int) -> DuplicateHistory:
        if (leaf, width) not in self._histories:
            rows = self.order[self.start[leaf] :][: self.size[leaf]]
            self._histories[leaf, width] = DuplicateHistory(
                rows, self.points.times[rows], width
            )
        return self._histories[leaf, width]
