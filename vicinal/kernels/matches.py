"""Input types, ranking and tie-breaking shared by the per-task nearest-neighbour searches."""

from dataclasses import dataclass, fields, replace
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from vicinal.kernels.batches import to_exact_matrix, index_within_group, sorted_distinct
from vicinal.kernels.bits import hash64
from vicinal.kernels.measures import SQUARED_EUCLIDEAN, Measure


def _column_or_default(table: pa.Table, name: str, default: float) -> np.ndarray:
    if name in table.column_names:
        return table[name].to_numpy()
    return np.full(table.num_rows, default)


def _extract_coordinates(table: pa.Table) -> tuple[np.ndarray, int]:
    """Return the vectors and the number of leading axes that encode ``_group`` (0 if absent)."""
    vectors = to_exact_matrix(table["vec"])
    if "_group" not in table.column_names:
        return vectors, 0
    key_parts = np.divmod(table["_group"].to_numpy(), 2**32)
    return np.column_stack([*key_parts, vectors]), len(key_parts)


def cast_costs(costs: np.ndarray, dtype: str) -> np.ndarray:
    """Cast costs to ``"double"`` or ``"long"``; for longs, the extreme values signal overflow."""
    if dtype == "double":
        return costs.astype(np.float64, copy=False)
    max_long = np.longdouble(2) ** 63 - 1
    return (
        costs if costs.dtype == np.float64 else costs.clip(-max_long, max_long)
    ).astype(np.int64)


def round_up_to_double(limits: np.ndarray) -> np.ndarray:
    """Return the smallest double greater than or equal to each limit."""
    doubles = limits.astype(np.float64)
    return np.where(doubles < limits, np.nextafter(doubles, np.inf), doubles)


class _KeyedRows:
    """Rows whose first ``key_axes`` coordinates are join keys: they must match and add no cost."""

    def __len__(self) -> int:
        return len(self.vectors)

    @cached_property
    def axes(self) -> np.ndarray:
        """The vectors transposed to one contiguous row per axis."""
        return np.ascontiguousarray(self.vectors.T)

    def take(self, rows: np.ndarray | slice) -> Self:
        names = (field.name for field in fields(self) if field.type is np.ndarray)
        return replace(self, **{name: getattr(self, name)[rows] for name in names})


@dataclass(frozen=True)
class Points(_KeyedRows):
    """Points to search. They must be sorted by id, because ties are broken by row index."""

    vectors: np.ndarray
    ids: np.ndarray
    times: np.ndarray
    key_axes: int = 0

    @classmethod
    def of(cls, table: pa.Table) -> "Points":
        vectors, key_axes = _extract_coordinates(table)
        return cls(
            vectors,
            table["id"].to_numpy(),
            _column_or_default(table, "_time", 0),
            key_axes,
        )

    @cached_property
    def latest(self) -> float:
        return self.times.max()


@dataclass(frozen=True)
class Queries(_KeyedRows):
    """A batch of queries, each for the ``k`` nearest points within ``limit`` as of its time.

    ``slack`` is the approximation factor: a search may miss a point unless it is ``slack`` times
    nearer than the k-th result. Both ``limit`` and ``slack`` apply to the cost defined by
    ``measure``, which defaults to squared distance.
    """

    vectors: np.ndarray
    k: np.ndarray
    limit: np.ndarray
    slack: np.ndarray
    times: np.ndarray
    key_axes: int = 0
    measure: Measure = SQUARED_EUCLIDEAN

    @classmethod
    def of(
        cls, table: pa.Table, k: int = 1, measure: Measure = SQUARED_EUCLIDEAN
    ) -> "Queries":
        vectors, key_axes = _extract_coordinates(table)
        return cls(
            vectors,
            _column_or_default(table, "_k", k),
            _column_or_default(table, "_limit", np.inf),
            _column_or_default(table, "_slack", 1.0),
            _column_or_default(table, "_time", 0),
            key_axes,
            measure,
        )

    @classmethod
    def plain(cls, vectors: np.ndarray, k: int) -> "Queries":
        """Build exact k-nearest-neighbour queries with no distance limit."""
        ones = np.ones(len(vectors))
        return cls(vectors, np.full(len(vectors), k), np.inf * ones, ones, 0 * ones)

    def add_axis(
        self, total: np.ndarray, axis: int, q_val: np.ndarray, p_val: np.ndarray
    ) -> None:
        """Accumulate one axis into ``total``. A mismatch on a key axis sets the cost to NaN."""
        if axis < self.key_axes:
            total[q_val != p_val] = np.nan
        else:
            self.measure.add_axis(total, q_val, p_val.astype(total.dtype, copy=False))

    def starts(self) -> np.ndarray:
        """Return each query's starting position, near which its best matches are likely to lie."""
        keys, coordinates = np.hsplit(self.vectors, [self.key_axes])
        return np.hstack([keys, self.measure.ideal(coordinates)])

    def reach(self, bound: np.ndarray) -> np.ndarray:
        """Return the search radius, given that ``k`` points are known to lie within ``bound``."""
        is_bounded = (bound <= self.limit) & (bound < np.inf)
        return np.where(
            is_bounded, np.where(is_bounded, bound, 0) / self.slack, self.limit
        )


def distances(
    queries: Queries, query: np.ndarray, points: Points, point: np.ndarray, equal: bool
) -> np.ndarray:
    """Compute the squared distance of each (query, point) index pair, summing in axis order.

    The result is NaN if the point has a different key or is later than the query. Zero distances
    also become NaN unless ``equal`` is set.
    """
    dist_sq = np.zeros(
        point.shape, np.result_type(queries.vectors, points.vectors, float)
    )
    for axis, (query_vals, point_vals) in enumerate(
        zip(queries.axes, points.axes, strict=True)
    ):
        queries.add_axis(dist_sq, axis, query_vals.take(query), point_vals.take(point))
    if points.latest > queries.times.min():
        dist_sq[points.times.take(point) > queries.times.take(query)] = np.nan
    if not equal:
        dist_sq[dist_sq == 0] = np.nan
    return dist_sq


class Matches(NamedTuple):
    """Pairs of query and point row indices, with their squared distances."""

    query: np.ndarray
    point: np.ndarray
    dist_sq: np.ndarray

    @classmethod
    def concat(cls, parts: list["Matches"]) -> "Matches":
        empty = cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))

    def where(self, mask: np.ndarray) -> "Matches":
        rows = np.flatnonzero(mask)
        return Matches(*(values.take(rows) for values in self))

    def within(self, limit: np.ndarray) -> "Matches":
        """Keep the pairs within their query's limit, dropping NaN distances."""
        return self.where(self.dist_sq <= limit.take(self.query))

    def best(self, k: np.ndarray) -> "Matches":
        """Return each query's top ``k`` distinct pairs, sorted by (query, distance, point)."""
        if len(self.query) == 0:
            return self
        values, dist_rank = np.unique(self.dist_sq, return_inverse=True)
        n_points = self.point.max() + 1
        codes = sorted_distinct(
            (self.query * len(values) + dist_rank) * n_points + self.point
        )
        query = codes // (len(values) * n_points)
        codes, point = np.divmod(
            codes[index_within_group(query) < k.take(query)], n_points
        )
        query, dist_rank = np.divmod(codes, len(values))
        return Matches(query, point, values.take(dist_rank))

    def kth(self, k: np.ndarray) -> "Matches":
        """Return the k-th pair of each query that has one. Expects the output of :meth:`best`."""
        return self.where(index_within_group(self.query) == k[self.query] - 1)

    def bound(self, k: np.ndarray) -> np.ndarray:
        """Return each query's k-th distance, or infinity if it has fewer than ``k`` pairs.

        Expects the output of :meth:`best`.
        """
        kth_matches = self.kth(k)
        bound = np.full(len(k), np.inf, self.dist_sq.dtype)
        bound[kth_matches.query] = kth_matches.dist_sq
        return bound


def hash_vectors(vectors: np.ndarray) -> np.ndarray:
    """Hash each vector, so that duplicates can be grouped without sorting on every axis."""
    hashes = np.zeros(len(vectors), np.uint64)
    for axis_bits in np.add(vectors, 0.0, dtype=np.float64).view(np.uint64).T:
        hashes = hash64(hashes ^ axis_bits)
    return hashes


def mark_required_duplicates(points: Points, k: int) -> np.ndarray:
    """Return a mask of the points that can be among some query's ``k`` nearest neighbours.

    A point is redundant if ``k`` duplicates of its vector have smaller ids and are no later.
    """
    order = np.lexsort((points.times, hash_vectors(points.vectors)))
    vectors = points.vectors[order]
    group_id = np.cumsum(np.r_[False, (vectors[1:] != vectors[:-1]).any(axis=1)])
    is_required = np.zeros(len(points), bool)
    if points.times.min() == points.times.max():
        is_required[order[index_within_group(group_id) < k]] = True
        return is_required
    # Each pass takes the running minimum of the row indices in time order and carries displaced
    # values over, so pass k finds the k-th smallest. Later groups are offset to lower values, which
    # resets the minimum at each group boundary.
    offset_rows = remaining = order - group_id * len(points)
    for _ in range(min(k, np.bincount(group_id).max())):
        running_min = np.minimum.accumulate(remaining)
        remaining = np.maximum(remaining, np.r_[len(points), running_min[:-1]])
    is_required[order[offset_rows <= running_min]] = True
    return is_required
