"""Spatial partitioning that co-locates each query with its candidate neighbours.

A sample is used to partition space into tiles of about equal size. Each point is shuffled to its
tile and each query to the few tiles within its search range, where a task searches that tile alone.

Skew is handled in three ways. Duplicates of a frequent vector that can never win a tie-break are
dropped before the shuffle. A tile with many queries is replicated, and the queries are distributed
across the replicas. A tile that is too large for one task is split into slices, each of which
receives all of the tile's queries.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.functions.vectors import arithmetic_type, axes
from vicinal.kernels.batches import rebatch, to_exact_matrix, concat_ranges, with_column
from vicinal.kernels.layouts import BoxLayout, Layout, RedundantDuplicateFilter
from vicinal.kernels.matches import (
    Matches,
    Points,
    Queries,
    mark_required_duplicates,
    round_up_to_double,
)
from vicinal.kernels.measures import Measure
from vicinal.plans.sizing import (
    JoinSizes,
    measure_sides,
    sample_fraction,
    ensure_parallelism,
    task_count,
)
from vicinal.plans.tasks import (
    MAX_MATCHES_PER_TASK,
    cogroup_by_task,
    compute_replica_counts,
    piece_count,
)

MIN_TILE_ROWS = 1_000
SAMPLE_ROWS_PER_TILE = 2_000
# Every routing task holds the sample in memory, so beyond this size we sample fewer rows per tile.
FULL_SAMPLE_ROWS = 300_000
MIN_SAMPLE_ROWS_PER_TILE = 64
MAX_SAMPLE_VALUES = 16_000_000
# With many tiles and fewer sampled points than this per tile and requested neighbour, the sample's
# distance bounds are so loose that it is cheaper to search each query's own tile first.
TIGHT_SAMPLE_ROWS = 64
MANY_TILES = 64
# The outer tiles are unbounded, so queries far from the data probe many of them. Above this mean
# number of tiles per query, an extra scan computes the actual bounding boxes of the points.
MAX_MEAN_VISITS = 3
# A query may still reach every region. This caps the coordinates per routing batch in that case.
MAX_ROUTED_VALUES = 16_000_000

_SAMPLED_QUERIES_PER_TASK = 250
_SEARCH_COST_IN_MATCHES = 8
_ROUTING_BATCH_ROWS = 25_000
_POINTS_PER_QUERY_COST = 10

PlacementFn = Callable[[pa.Table], tuple[pa.Table, np.ndarray]]
ReportFn = Callable[[pa.Table, pa.Table, Matches], pa.Table]


@dataclass(frozen=True)
class Tiling:
    """A tile layout with the size estimates needed to balance its tiles across tasks.

    Points have ``id`` and ``vec``; queries have ``query_id``, ``vec``, ``_k``, ``_limit`` and
    ``_slack``. Both may have ``_time``, a ``_group`` equi-join key, and additional columns.
    """

    layout: Layout
    spare: RedundantDuplicateFilter
    sizes: JoinSizes
    equal: bool
    measure: Measure
    tile_rows: np.ndarray
    query_sample: pa.Table
    loose: bool

    @classmethod
    def plan(
        cls,
        queries: DataFrame,
        points: DataFrame,
        equal: bool,
        measure: Measure,
        choose_layout: Callable[[int], type[Layout]],
        sizes: JoinSizes | None = None,
    ) -> "Tiling | None":
        """Build a tiling from statistics and samples of both sides; return None if one is empty.

        ``choose_layout`` maps the dimension count to a layout. Passing ``sizes`` saves a scan.
        """
        point_df = points.select(
            F.lit(True).alias("_is_point"), "id", *_search_columns(points)
        )
        query_df = queries.select(
            F.lit(False).alias("_is_point"), *_search_columns(queries)
        )
        union_df = point_df.unionByName(query_df, allowMissingColumns=True)
        sizes = sizes or measure_sides(union_df)
        if not sizes.n_points or not sizes.n_queries:
            return None
        layout_cls = choose_layout(sizes.dims)
        load = sizes.n_queries * (
            min(sizes.mean_k, sizes.n_points) + _SEARCH_COST_IN_MATCHES
        )
        tile_sizes = (MIN_TILE_ROWS, layout_cls.max_tile_rows // 2)
        n_tiles = piece_count(sizes.n_points, tile_sizes, load, task_count(points))
        n_tiles = min(n_tiles, layout_cls.max_tiles)
        n_tasks = max(n_tiles, load / MAX_MATCHES_PER_TASK)
        max_rows = MAX_SAMPLE_VALUES // (sizes.dims + 1)
        point_fraction = sample_fraction(
            min(sample_rows(n_tiles), max_rows), sizes.n_points
        )
        query_fraction = sample_fraction(
            min(n_tasks * _SAMPLED_QUERIES_PER_TASK, max_rows), sizes.n_queries
        )
        fraction = F.when(F.col("_is_point"), point_fraction).otherwise(query_fraction)
        sample = union_df.where(F.rand(0) < fraction).toArrow()

        point_sample = Points.of(sample.filter(sample["_is_point"]).sort_by("id"))
        required = mark_required_duplicates(point_sample, sizes.max_k)
        layout = layout_cls(point_sample.take(required), n_tiles)
        counts = np.bincount(
            layout.tile_of(point_sample.vectors[required]), minlength=layout.n_tiles
        )
        query_sample = sample.filter(pc.invert(sample["_is_point"]))
        if (
            isinstance(layout, BoxLayout)
            and n_tiles > MANY_TILES
            and query_sample.num_rows
        ):
            n_visits = sum(
                len(layout.visits(Queries.of(batch, measure=measure), equal).tile)
                for batch in rebatch(
                    query_sample.to_batches(), _query_batch_size(layout, sizes.dims)
                )
            )
            if n_visits > MAX_MEAN_VISITS * query_sample.num_rows:
                _tighten_region_bounds(layout, points, sizes.dims)
        return cls(
            layout=layout,
            spare=RedundantDuplicateFilter(point_sample, required, sizes.max_k),
            sizes=sizes,
            equal=equal,
            measure=measure,
            tile_rows=counts / point_fraction,
            query_sample=query_sample,
            loose=n_tiles > MANY_TILES
            and counts.mean() < TIGHT_SAMPLE_ROWS * sizes.mean_k,
        )

    def search(
        self,
        queries: DataFrame,
        points: DataFrame,
        to_rows: ReportFn,
        schema: StructType,
    ) -> DataFrame:
        """Search all tiles in range; ``to_rows`` converts each tile's matches to output rows."""
        layout = self.layout
        equal = self.equal
        measure = self.measure

        def assign_own_tile(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
            return table, layout.tile_of(Queries.of(table, measure=measure).starts())

        def assign_candidate_tiles(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
            query, tile, limit = layout.visits(
                Queries.of(table, measure=measure), equal
            )
            return (
                with_column(table, "_limit", round_up_to_double(limit)).take(query),
                tile,
            )

        sizes = self.sizes
        queries = ensure_parallelism(
            queries, "query_id", sizes.n_queries, sizes.query_partitions
        )
        point_load = sizes.n_points // _POINTS_PER_QUERY_COST
        points = ensure_parallelism(points, "id", point_load, sizes.point_partitions)
        if self.loose:
            queries = self._meet(
                queries,
                points,
                assign_own_tile,
                _with_distance_limits,
                queries.schema,
                False,
            )
        return self._meet(
            queries, points, assign_candidate_tiles, to_rows, schema, True
        )

    def _meet(
        self,
        queries: DataFrame,
        points: DataFrame,
        assign_tiles: PlacementFn,
        to_rows: ReportFn,
        schema: StructType,
        all_slices: bool,
    ) -> DataFrame:
        """Cogroup queries and points, and search with one task per tile, slice and replica."""
        layout = self.layout
        dedup_filter = self.spare
        max_k = self.sizes.max_k
        equal = self.equal
        slices = np.ceil(self.tile_rows / layout.max_tile_rows).clip(1).astype(np.int64)
        batch_size = _query_batch_size(layout, self.sizes.dims, int(slices.sum()))
        replicas = compute_replica_counts(
            self._work_per_tile(assign_tiles, batch_size), task_count(points)
        )
        first_task = np.cumsum(slices * replicas) - slices * replicas
        search, measure = layout.search, self.measure

        def route_points(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
            batch = Points.of(table)
            row = dedup_filter.others(batch)
            tile = layout.tile_of(batch.vectors[row])
            slice_id = table["_task"].to_numpy()[row] % slices[tile]
            tasks = concat_ranges(
                first_task[tile] + slice_id * replicas[tile], replicas[tile]
            )
            return table.take(np.repeat(row, replicas[tile])), tasks

        def route_queries(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
            table, tile = assign_tiles(table)
            task = first_task[tile] + table["_task"].to_numpy() % replicas[tile]
            n_slices = slices[tile] if all_slices else np.ones_like(tile)
            row = np.repeat(np.arange(len(tile)), n_slices)
            return (
                table.take(row),
                task[row] + concat_ranges(0, n_slices) * replicas[tile[row]],
            )

        def search_tile(asked: pa.Table, tile: pa.Table) -> pa.Table:
            matches = Matches.concat([])
            if asked.num_rows and tile.num_rows:
                tile = tile.sort_by("id")
                tile = tile.filter(mark_required_duplicates(Points.of(tile), max_k))
                matches = search(
                    Points.of(tile), Queries.of(asked, measure=measure), equal
                )
            return to_rows(asked.drop_columns("_task"), tile, matches)

        query_df = _route_to_tasks(queries, "query_id", route_queries, batch_size)
        point_df = _route_to_tasks(points, "id", route_points, _ROUTING_BATCH_ROWS)
        return cogroup_by_task(
            query_df, point_df, int((slices * replicas).sum()), search_tile, schema
        )

    def _work_per_tile(self, assign_tiles: PlacementFn, batch_size: int) -> np.ndarray:
        loads = np.zeros(self.layout.n_tiles)
        for batch in rebatch(self.query_sample.to_batches(), batch_size):
            assigned, tile = assign_tiles(batch)
            n_matches = np.minimum(assigned["_k"].to_numpy(), self.tile_rows[tile])
            loads += np.bincount(tile, n_matches + _SEARCH_COST_IN_MATCHES, len(loads))
        return loads * self.sizes.n_queries / max(self.query_sample.num_rows, 1)


def sample_rows(n_tiles: int) -> int:
    """Return the sample size for fitting the tiles. It affects their balance, never the results."""
    max_rows = max(FULL_SAMPLE_ROWS, n_tiles * MIN_SAMPLE_ROWS_PER_TILE)
    return min(n_tiles * SAMPLE_ROWS_PER_TILE, max_rows)


def _query_batch_size(layout: Layout, dims: int, n_slices: int = 1) -> int:
    """Return how many queries fit in a task's memory, even if each is replicated to every tile."""
    max_queries = MAX_ROUTED_VALUES // max(dims * max(layout.n_regions, n_slices), 1)
    return min(max(max_queries, 1), _ROUTING_BATCH_ROWS)


def _search_columns(df: DataFrame) -> list[str]:
    names = ("vec", "_group", "_time", "_k", "_limit", "_slack")
    return [name for name in names if name in df.columns]


def _tighten_region_bounds(layout: BoxLayout, points: DataFrame, dims: int) -> None:
    """Shrink each region to the bounding box of its points.

    Collecting one box per region is safe because there are fewer regions than sampled points.
    """
    if "_group" in points.columns:
        group_coords = F.array(
            F.shiftright("_group", 32), F.col("_group").bitwiseAND(2**32 - 1)
        )
        points = points.select(F.concat(group_coords, "vec").alias("vec"))
        dims += 2
    region = F.arrow_udf(
        lambda vec: pa.array(layout.region_of(to_exact_matrix(vec))), "long"
    )("vec")
    coords = axes("vec", dims, arithmetic_type(points))
    bounds = F.array(*map(F.min, coords)), F.array(*map(F.max, coords))
    regions, mins, maxs = points.groupBy(region).agg(*bounds).toArrow().columns
    layout.shrink(regions.to_numpy(), to_exact_matrix(mins), to_exact_matrix(maxs))


def _route_to_tasks(
    df: DataFrame, id_column: str, route: PlacementFn, batch_size: int
) -> DataFrame:
    """Replicate rows to the tasks chosen by ``route``, which receives the id hash in ``_task``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, batch_size):
            routed, task = route(table)
            yield from with_column(routed, "_task", task.astype(np.int32)).to_batches()

    hashed_df = df.withColumn("_task", F.hash(id_column))
    return hashed_df.mapInArrow(route_batches, hashed_df.schema)


def _with_distance_limits(asked: pa.Table, _: pa.Table, matches: Matches) -> pa.Table:
    limit = np.minimum(
        asked["_limit"].to_numpy(), matches.bound(asked["_k"].to_numpy())
    )
    return with_column(asked, "_limit", round_up_to_double(limit))
