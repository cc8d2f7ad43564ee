"""Strategies for partitioning space into tiles, fitted on a sample of the points.

A layout assigns each point to one tile and routes each query to every tile that may contain one of
its neighbours. The sample is a subset of the points, so a query's k-th distance within it is a
guaranteed upper bound for its search. The sample affects load balancing, but never the result.
"""

from dataclasses import replace
from typing import NamedTuple, Protocol

import numpy as np

from vicinal.kernels.batches import sorted_distinct
from vicinal.kernels.dense import (
    find_candidate_cells,
    nearest_centres,
    nearest_dense,
    fit_kmeans_centres,
)
from vicinal.kernels.kdtree import KdTree, box_lower_bounds
from vicinal.kernels.matches import (
    Matches,
    Points,
    Queries,
    hash_vectors,
    mark_required_duplicates,
)


class TileProbes(NamedTuple):
    """The (query index, tile) pairs to search, and each query's tightened distance limit."""

    query: np.ndarray
    tile: np.ndarray
    limit: np.ndarray


class Layout(Protocol):
    max_tiles: int
    max_tile_rows: int
    n_tiles: int
    n_regions: int

    def __init__(self, sample: Points, n_tiles: int) -> None: ...

    def tile_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the tile that contains each vector."""

    def visits(self, queries: Queries, equal: bool) -> TileProbes:
        """Return the tiles that each query must search."""

    @staticmethod
    def search(points: Points, queries: Queries, equal: bool) -> Matches:
        """Search the points of one tile."""


class BoxLayout:
    """A low-dimensional layout: each tile is a range of leaves in the sample's k-d tree."""

    max_tiles = 1 << 18
    # Building a tree takes several hundred bytes per point, and every core runs a Python worker.
    max_tile_rows = 400_000

    def __init__(self, sample: Points, n_tiles: int) -> None:
        self.tree = tree = KdTree(sample)
        self.n_tiles = n_tiles
        self.tile = tree.start * n_tiles // len(sample)
        last_tile = (tree.start + tree.size - 1) * n_tiles // len(sample)
        self.undivided = (tree.left == 0) | (self.tile == last_tile)
        # Unlike the tree's boxes, these regions also cover the points that were not sampled.
        self.low = np.full_like(tree.low, -np.inf)
        self.high = np.full_like(tree.high, np.inf)
        node, self._divided = np.array([0]), []
        while len(node := node[~self.undivided[node]]):
            self._divided.append(node)
            left, right = tree.left[node], tree.left[node] + 1
            for corner in self.low, self.high:
                corner[:, left] = corner[:, right] = corner[:, node]
            self.high[tree.axis[node], left] = self.low[tree.axis[node], right] = (
                tree.cut[node]
            )
            node = np.concatenate([left, right])
        self.n_regions = 1 + sum(map(len, self._divided))

    def tile_of(self, vectors: np.ndarray) -> np.ndarray:
        return self.tile[self.region_of(vectors)]

    def region_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the largest node that contains each vector and lies within a single tile."""
        return self.tree.descend(vectors, self.undivided)

    def shrink(self, regions: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> None:
        """Shrink each region to the actual bounding box of all its points."""
        self.low, self.high = np.array(
            [self.low, self.high], np.result_type(self.low, lows, highs)
        )
        self.low[:, regions], self.high[:, regions] = lows.T, highs.T
        for node in reversed(self._divided):
            left = self.tree.left[node]
            self.low[:, node] = np.minimum(self.low[:, left], self.low[:, left + 1])
            self.high[:, node] = np.maximum(self.high[:, left], self.high[:, left + 1])

    def visits(self, queries: Queries, equal: bool) -> TileProbes:
        limit = np.minimum(self.tree.rough_bound(queries, equal), queries.limit)
        query, tile = self._tiles_within(queries, limit, Matches.concat([]))
        # Most queries probe a single tile, so only tighten the limit for those that probe several.
        n_probes = np.bincount(query, minlength=len(queries))
        rows = np.flatnonzero(n_probes > 1)
        multi = queries.take(rows)
        neighbours = self.tree.nearest(multi, equal)
        bound = neighbours.bound(multi.k)
        limit[rows] = np.minimum(bound, multi.limit)
        multi_query, multi_tile = self._tiles_within(
            multi, multi.reach(bound), neighbours
        )
        single = n_probes[query] == 1
        return TileProbes(
            np.r_[query[single], rows[multi_query]],
            np.r_[tile[single], multi_tile],
            limit,
        )

    def _tiles_within(
        self, queries: Queries, radius: np.ndarray, neighbours: Matches
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query, tile) pairs within ``radius``.

        The tiles of ``neighbours`` are included too, since slack can put them outside the radius.
        """
        beyond = neighbours.where(neighbours.dist_sq > radius[neighbours.query])
        codes = [
            beyond.query * self.n_tiles
            + self.tile_of(self.tree.points.vectors[beyond.point])
        ]
        query = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        while len(query):
            min_cost = box_lower_bounds(queries, query, self.low, self.high, node)
            query, node, _ = Matches(query, node, min_cost).within(radius)
            is_terminal = self.undivided[node]
            codes.append(
                query[is_terminal] * self.n_tiles + self.tile[node[is_terminal]]
            )
            query, node = self.tree.children(query[~is_terminal], node[~is_terminal])
        return np.divmod(sorted_distinct(np.concatenate(codes)), self.n_tiles)

    @staticmethod
    def search(points: Points, queries: Queries, equal: bool) -> Matches:
        return KdTree(points).nearest(queries, equal)


class PivotLayout:
    """A high-dimensional layout: each tile is the Voronoi cell of one k-means centre.

    A query skips a tile if the hyperplane bisecting that tile's centre and the query's nearest
    centre is beyond its distance limit.
    """

    max_tiles = 1 << 12
    max_tile_rows = 100_000
    _WITNESSES_PER_TILE = 16
    _PASSES = 3

    def __init__(self, sample: Points, n_tiles: int) -> None:
        step = max(len(sample) // (self._WITNESSES_PER_TILE * max(n_tiles, 64)), 1)
        self.witnesses = sample.take(slice(None, None, step))
        self.centres = fit_kmeans_centres(
            self.witnesses.vectors.astype(float), n_tiles, self._PASSES
        )
        self.n_tiles = self.n_regions = len(self.centres)

    def tile_of(self, vectors: np.ndarray) -> np.ndarray:
        return nearest_centres(vectors, self.centres).point

    def visits(self, queries: Queries, equal: bool) -> TileProbes:
        bound = nearest_dense(self.witnesses, queries, equal).bound(queries.k)
        limit = np.minimum(bound, queries.limit)
        return TileProbes(
            *find_candidate_cells(queries.vectors, self.centres, limit), limit
        )

    search = staticmethod(nearest_dense)


class RedundantDuplicateFilter:
    """Filters out duplicates of a frequent vector that ``k`` sampled duplicates always outrank."""

    def __init__(self, sample: Points, is_required: np.ndarray, k: int) -> None:
        hashes = hash_vectors(sample.vectors)
        self.k = k
        self.repeated = np.unique(hashes[~is_required])
        top_duplicates = sample.take(is_required & np.isin(hashes, self.repeated))
        self.winners = KdTree(top_duplicates) if len(top_duplicates) else None

    def others(self, points: Points) -> np.ndarray:
        """Return the row indices of the points that are not redundant duplicates."""
        keep = np.ones(len(points), bool)
        rows = np.flatnonzero(np.isin(hash_vectors(points.vectors), self.repeated))
        if len(rows):
            rows = rows[np.argsort(points.ids[rows])]
            keep[rows] = mark_required_duplicates(points.take(rows), self.k)
            rows = rows[keep[rows]]
            duplicates = points.take(rows)
            queries = Queries.plain(duplicates.vectors, self.k)
            queries = replace(
                queries, limit=np.zeros(len(rows)), times=duplicates.times
            )
            kth = self.winners.nearest(queries).kth(queries.k)
            keep[rows[kth.query]] = (
                duplicates.ids[kth.query] <= self.winners.points.ids[kth.point]
            )
        return np.flatnonzero(keep)
