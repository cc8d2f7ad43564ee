"""Batch range searches over balls or boxes, implemented as equi-joins on Z-order cells.

Each shape traverses a pyramid of cell summaries top-down, from the level that matches its size.
At each level, disjoint cells are pruned, fully covered cells are aggregated, and only partially
covered cells are expanded. A cell has a bounded number of children, so the number of rows per
join key is bounded, however large the shape or dense the data.

A large ball partially covers hundreds of small cells. For counts, the finest levels are therefore
nested inside the rows of a coarser one and exploded after the join, which avoids another shuffle.

All searches run on the distinct vectors from :func:`vicinal.operators.points.locations`.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid, axes, sum_of_squares
from vicinal.functions.zorder import packed_long, z_long
from vicinal.plans.scratch import checkpoint, scratch_path
from vicinal.plans.sizing import task_count
from vicinal.plans.skew import salted_join
from vicinal.sources.buckets import Buckets
from vicinal.sources.folders import Location

MAX_BROADCAST_PROBES = 200_000
CELLS_PER_BUCKET = 1_000_000
MAX_NESTED_CELLS = 4096

_FAN_OUT = 20

# Takes one level's (shape, cell) pairs, and returns results and the pairs to expand.
_LevelStep = Callable[[DataFrame], tuple[list[DataFrame], DataFrame]]


class _LeafLevel(NamedTuple):
    """The last joined level, its number of nested levels, and the shape-covers-cell predicate."""

    bits: int = 0
    depth: int = 0
    covers: Column | None = None


class CellPyramid:
    """A multi-resolution index of occupied cells, with up to ``max_children`` children per cell.

    A high fan-out needs fewer passes, which suits small shapes. A low fan-out follows the boundary
    of a large shape more closely. With ``keep``, each level is saved in buckets on first use, and
    later searches read only the buckets of the cells that they probe.
    """

    def __init__(
        self,
        locations: DataFrame,
        grid: Grid,
        keep: bool = False,
        max_children: int = 4096,
    ) -> None:
        self.grid = grid
        self.step = max((max_children.bit_length() - 1) // grid.dims, 1)
        self._places = locations
        self._keep = keep
        self._levels: dict[tuple[int, int], Buckets] = {}

    def level(self, bits: int, probes: DataFrame, depth: int = 0) -> DataFrame:
        """Return counts and bounding box per ``child`` of side ``2 ** bits``, by parent ``cell``.

        Cells not referenced by ``probes`` may be omitted. With a ``depth``, each child nests that
        many finer levels in its ``inside`` column, and only points are counted.
        """
        if not self._keep:
            return self._nested(bits, depth)
        if (bits, depth) not in self._levels:
            spark = self._places.sparkSession
            n_buckets = max(
                math.ceil(self._places.count() / CELLS_PER_BUCKET), task_count(probes)
            )
            folder = Location(spark, scratch_path(spark, "cells"))
            cells = self._nested(bits, depth)
            self._levels[bits, depth] = Buckets.save(cells, "cell", n_buckets, folder)
        return self._levels[bits, depth].matching(probes)

    def _nested(self, bits: int, depth: int) -> DataFrame:
        if depth == 0:
            return self._summaries(bits)
        finer = self._nested(bits - self.step, depth - 1).drop(
            "child", "id", "n_vectors"
        )
        children = finer.groupBy(F.col("cell").alias("child")).agg(
            F.sum("n_points").alias("n_points"),
            *(
                F.min(f"low{axis}").alias(f"low{axis}")
                for axis in range(self.grid.dims)
            ),
            *(
                F.max(f"high{axis}").alias(f"high{axis}")
                for axis in range(self.grid.dims)
            ),
            F.collect_list(F.struct(*finer.drop("cell").columns)).alias("inside"),
        )
        return children.withColumn(
            "cell", F.shiftright("child", self.grid.dims * self.step)
        )

    def _summaries(self, bits: int) -> DataFrame:
        coords = dict(enumerate(axes("vec", self.grid.dims)))
        children = self._places.select(
            F.shiftright("z", self.grid.dims * bits).alias("child"),
            "id",
            "n_points",
            F.lit(1).cast("long").alias("n_vectors"),
            *(
                x.alias(f"{end}{axis}")
                for end in ("low", "high")
                for axis, x in coords.items()
            ),
        )
        if bits:
            children = children.groupBy("child").agg(
                *(F.sum(name).alias(name) for name in ("n_points", "n_vectors")),
                *(
                    F.min(name).alias(name)
                    for name in ("id", *(f"low{axis}" for axis in coords))
                ),
                *(F.max(f"high{axis}").alias(f"high{axis}") for axis in coords),
            )
        return children.withColumn(
            "cell", F.shiftright("child", self.grid.dims * self.step)
        )


def radius_join(queries: DataFrame, pyramid: CellPyramid, radius: Column) -> DataFrame:
    """Join each query to the locations within its radius: query_id, id, n_points, dist_sq.

    A null or negative radius matches nothing.
    """
    grid = pyramid.grid
    balls = _build_query_balls(queries, radius, grid)
    intersects = _min_dist_sq_to_cell(grid) <= F.col("radius") * F.col("radius")
    matches = _traverse_pyramid(
        balls, pyramid, intersects, lambda pairs: ([], checkpoint(pairs))
    )
    return matches.select(
        "query_id", "id", "n_points", _min_dist_sq_to_cell(grid).alias("dist_sq")
    )


def radius_counts(
    queries: DataFrame, pyramid: CellPyramid, radius: int, tolerance: int = 0
) -> DataFrame:
    """Count the points within ``radius`` of each query, as ``n_points``.

    Points within ``tolerance`` of the boundary may or may not be counted, which lets the search
    stop at coarse cells. Duplicate query vectors are searched once.
    """
    grid = pyramid.grid
    distinct = _distinct_queries(queries)
    balls = _build_query_balls(distinct, F.lit(radius - tolerance), grid)
    intersects = _min_dist_sq_to_cell(grid) <= (radius - tolerance) ** 2
    covers = _max_dist_sq_to_cell(grid) <= (radius + tolerance) ** 2
    leaf = _LeafLevel(
        *_choose_join_levels(pyramid, radius - tolerance, 2 * tolerance), covers
    )
    covered = _traverse_pyramid(
        balls, pyramid, intersects, _make_aggregation_step(balls, covers), leaf
    )
    counts = _sum_per_shape(distinct, covered).join(distinct, "query_id")
    all_queries = queries.select("query_id", "vec")
    return salted_join(
        all_queries, counts.select("vec", "n_points"), "vec", "query_id"
    ).drop("vec")


def far_queries(queries: DataFrame, pyramid: CellPyramid, radius: int) -> DataFrame:
    """Return the queries, with all their columns, that have no point within ``radius``.

    The search for a query stops as soon as its ball covers any occupied cell.
    """
    grid = pyramid.grid
    distinct = _distinct_queries(queries)
    balls = _build_query_balls(distinct, F.lit(radius), grid)
    aggregation_step = _make_aggregation_step(
        balls, _max_dist_sq_to_cell(grid) <= radius**2
    )

    def prune_matched_queries(pairs: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        [hits], to_expand = aggregation_step(pairs)
        return [hits], checkpoint(
            to_expand.join(hits.select("query_id"), "query_id", "left_anti")
        )

    matched = _traverse_pyramid(
        balls, pyramid, _min_dist_sq_to_cell(grid) <= radius**2, prune_matched_queries
    )
    unmatched = distinct.join(
        matched.select("query_id").distinct(), "query_id", "left_anti"
    )
    return salted_join(queries, unmatched.select("vec"), "vec", "query_id").select(
        queries.columns
    )


def box_counts(boxes: DataFrame, pyramid: CellPyramid) -> DataFrame:
    """Return ``n_points``, ``n_vectors`` and ``first_id`` for each box, with inclusive bounds.

    Boxes have ``query_id`` and the corners ``low_vec`` and ``high_vec``; a box with low above
    high on any axis is empty.
    """
    grid = pyramid.grid
    all_axes = range(grid.dims)
    shapes = _with_extent(
        boxes, axes("low_vec", grid.dims), axes("high_vec", grid.dims), grid
    )
    shapes = shapes.select(
        "query_id", *(f"{end}{a}" for end in ("from", "to") for a in all_axes)
    )
    intersects, covers = F.lit(True), F.lit(True)
    for axis in all_axes:
        low, high, start, end = (
            F.col(f"{name}{axis}") for name in ("low", "high", "from", "to")
        )
        intersects &= (high >= start) & (low <= end)
        covers &= (low >= start) & (high <= end)
    return _sum_per_shape(
        boxes,
        _traverse_pyramid(
            shapes, pyramid, intersects, _make_aggregation_step(shapes, covers)
        ),
    )


def _choose_join_levels(
    pyramid: CellPyramid, radius: int, margin: int
) -> tuple[int, int]:
    """Return the last level to join, and the nesting depth at which cells fit within ``margin``."""
    grid, step = pyramid.grid, pyramid.step
    coarsest = (max(min(int(radius), grid.max_coord), 1).bit_length() - 1) // step
    side = math.isqrt(max(int(margin), 0) ** 2 // grid.dims) + 1
    finest = min((side.bit_length() - 1) // step, coarsest)
    depth = min(
        (MAX_NESTED_CELLS.bit_length() - 1) // (grid.dims * step), coarsest - finest
    )
    return (finest + depth) * step, depth


def _distinct_queries(queries: DataFrame) -> DataFrame:
    return checkpoint(queries.groupBy("vec").agg(F.min("query_id").alias("query_id")))


def _build_query_balls(queries: DataFrame, radius: Column, grid: Grid) -> DataFrame:
    balls = queries.where(radius >= 0).select(
        "query_id",
        F.least(radius.cast("long"), F.lit(grid.dims * grid.max_coord)).alias("radius"),
        *(x.alias(f"q{axis}") for axis, x in enumerate(axes("vec", grid.dims))),
    )
    centre = [F.col(f"q{axis}") for axis in range(grid.dims)]
    lows = [q - F.col("radius") for q in centre]
    highs = [q + F.col("radius") for q in centre]
    return _with_extent(balls, lows, highs, grid)


def _min_dist_sq_to_cell(grid: Grid) -> Column:
    """Return the squared distance from a ball's centre to a cell's bounding box."""
    bounds = [
        (F.col(f"low{a}"), F.col(f"q{a}"), F.col(f"high{a}")) for a in range(grid.dims)
    ]
    return sum_of_squares(
        F.greatest(low - q, q - high, F.lit(0)) for low, q, high in bounds
    )


def _max_dist_sq_to_cell(grid: Grid) -> Column:
    """Return the squared distance from a ball's centre to a cell's farthest bounding box corner."""
    bounds = [
        (F.col(f"low{a}"), F.col(f"q{a}"), F.col(f"high{a}")) for a in range(grid.dims)
    ]
    return sum_of_squares(F.greatest(q - low, high - q) for low, q, high in bounds)


def _with_extent(
    df: DataFrame, lows: Sequence[Column], highs: Sequence[Column], grid: Grid
) -> DataFrame:
    """Add each shape's extent, clipped to the grid, as ``from0``, ``to0`` and so on."""
    starts = {f"from{axis}": F.greatest(low, F.lit(0)) for axis, low in enumerate(lows)}
    ends = {
        f"to{axis}": F.least(high, F.lit(grid.max_coord))
        for axis, high in enumerate(highs)
    }
    non_empty = (
        F.col(start) <= F.col(end) for start, end in zip(starts, ends, strict=True)
    )
    return df.withColumns(starts | ends).where(reduce(and_, non_empty))


def _explode_cells(
    df: DataFrame,
    spans: Sequence[tuple[Column, Column]],
    grid: Grid,
    key: Callable[[Sequence[Column], int], Column],
) -> DataFrame:
    """Explode to one row per ``cell`` whose coordinates lie within the spans, one span per axis."""
    names = [f"_cell{axis}" for axis in range(grid.dims)]
    for name, (first, last) in zip(names, spans, strict=True):
        df = df.withColumn(name, F.explode(F.sequence(first, last)))
    return df.withColumn("cell", key([F.col(name) for name in names], grid.bits)).drop(
        *names
    )


def _traverse_pyramid(
    shapes: DataFrame,
    pyramid: CellPyramid,
    intersects: Column,
    process_level: _LevelStep,
    leaf: _LeafLevel = _LeafLevel(),
) -> DataFrame:
    """Traverse top-down, and union the ``process_level`` results with the ``leaf`` matches."""
    grid, step = pyramid.grid, pyramid.step
    last_level = leaf.bits + step
    extents = [(F.col(f"from{axis}"), F.col(f"to{axis}")) for axis in range(grid.dims)]
    max_extent = F.greatest(F.lit(0), *(end - start for start, end in extents))
    start_level = F.ceil(F.length(F.bin(max_extent)) / step).cast("int") * step
    shapes = shapes.withColumn("level", F.greatest(start_level, F.lit(last_level)))
    spans = [
        (
            F.call_function("shiftright", start, "level"),
            F.call_function("shiftright", end, "level"),
        )
        for start, end in extents
    ]
    pending = checkpoint(_explode_cells(shapes, spans, grid, z_long))

    results = []
    while True:
        coarsest = pending.groupBy("level").count().orderBy(F.desc("level")).first()
        if results and not coarsest:
            break
        level, n_probes = coarsest or (last_level, 0)
        probes = pending.where(F.col("level") == level)
        depth = leaf.depth if level == last_level else 0
        children = pyramid.level(level - step, probes, depth)
        pairs = _with_children(probes, n_probes, children).where(intersects)
        if level == last_level:
            results.append(
                _aggregate_points_in_shapes(pairs, intersects, leaf.covers)
                if depth
                else pairs
            )
            break
        level_results, to_expand = process_level(pairs)
        results += level_results
        to_expand = to_expand.withColumns(
            {"cell": F.col("child"), "level": F.lit(level - step)}
        )
        pending = pending.where(F.col("level") < level).union(
            to_expand.select(pending.columns)
        )
    return reduce(
        DataFrame.union, (part.select(results[0].columns) for part in results)
    )


def _with_children(probes: DataFrame, n_probes: int, children: DataFrame) -> DataFrame:
    if n_probes <= MAX_BROADCAST_PROBES:
        return children.join(F.broadcast(probes), "cell")
    if "inside" in children.columns:
        # Nested cells are costly to replicate, and their pairs are aggregated, not materialised.
        return salted_join(probes, children, "cell", "query_id")
    child_counts = children.groupBy("cell").count()
    (fan_out,) = child_counts.agg(
        F.ceil(F.try_divide(F.sum(F.col("count") * F.col("count")), F.sum("count")))
    ).first()
    return salted_join(probes, children, "cell", "query_id", fan_out=fan_out or 1)


def _aggregate_points_in_shapes(
    pairs: DataFrame, intersects: Column, covers: Column
) -> DataFrame:
    """Count each shape's points in nested cells, expanding only the partially covered cells."""
    while "inside" in pairs.columns:
        subcells = F.explode_outer(F.when(~covers, F.col("inside")))
        pairs = pairs.withColumn("part", subcells).drop("inside")
        coalesced_cols = {
            name: (
                F.coalesce(f"part.{name}", name)
                if name != "inside"
                else F.col("part.inside")
            )
            for name in pairs.schema["part"].dataType.names
        }
        pairs = pairs.withColumns(coalesced_cols).drop("part").where(intersects)
    totals = pairs.groupBy("query_id").agg(F.sum("n_points").alias("n_points"))
    return totals.withColumns({"n_vectors": F.lit(0), "id": F.lit(None)})


def _make_aggregation_step(shapes: DataFrame, covers: Column) -> _LevelStep:
    """Build a level step that aggregates fully covered cells before checkpointing.

    It keeps one row of totals per shape, and one list of children to expand per boundary cell.
    """

    def aggregate_level(pairs: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        flagged = pairs.withColumn("cut_cell", F.when(~covers, F.col("cell")))
        aggregated = checkpoint(
            flagged.groupBy(*shapes.columns, "cut_cell").agg(
                *(F.sum(name).alias(name) for name in ("n_points", "n_vectors")),
                F.min("id").alias("id"),
                F.collect_list(F.when(F.isnotnull("cut_cell"), F.col("child"))).alias(
                    "children"
                ),
            )
        )
        totals = aggregated.where(F.col("cut_cell").isNull()).select(
            "query_id", "n_points", "n_vectors", "id"
        )
        return [totals], aggregated.withColumn("child", F.explode("children"))

    return aggregate_level


def _sum_per_shape(shapes: DataFrame, covered: DataFrame) -> DataFrame:
    """Sum the counts of each shape's covered cells; a shape with none gets zeros."""
    covered = covered.select("query_id", "n_points", "n_vectors", "id")
    combined = covered.unionByName(shapes.select("query_id"), allowMissingColumns=True)
    return combined.groupBy("query_id").agg(
        F.coalesce(F.sum("n_points"), F.lit(0)).alias("n_points"),
        F.coalesce(F.sum("n_vectors"), F.lit(0)).alias("n_vectors"),
        F.min("id").alias("first_id"),
    )


def pairs_within(
    left: DataFrame,
    locations: DataFrame,
    radius: int,
    grid: Grid,
    one_way: bool = False,
    same: str | None = None,
) -> DataFrame:
    """Join rows to the locations within a small fixed ``radius``, in a single grid join.

    The locations' columns get the prefix ``other_``, and ``dist_sq`` is added. A cell holds at
    most ``(2 * radius) ** dims`` locations, since they are distinct, and skewed cells are
    salted. For a self-join, ``one_way`` returns each pair of different locations once. ``same``
    names an additional equi-join column.
    """
    side = max(2 * radius, 1)
    left_cols = [f"_own{axis}" for axis in range(grid.dims)]
    right_cols = [f"_other{axis}" for axis in range(grid.dims)]
    coords = axes("vec", grid.dims)
    spans = []
    for axis, name in enumerate(left_cols):
        low = F.greatest(
            F.col(name) - (0 if one_way and axis == 0 else radius), F.lit(0)
        )
        high = F.least(F.col(name) + radius, F.lit(grid.max_coord))
        spans.append((F.floor(low / side), F.floor(high / side)))
    flattened = left.withColumns(dict(zip(left_cols, coords, strict=True)))
    cells = locations.select(
        *(F.col(name).alias(f"other_{name}") for name in locations.columns),
        *(x.alias(name) for x, name in zip(coords, right_cols, strict=True)),
        packed_long([F.floor(x / side) for x in coords], grid.bits).alias("cell"),
    )
    probes = _explode_cells(flattened, spans, grid, packed_long)
    if same:
        probes = probes.withColumn("cell", F.xxhash64("cell", same))
        cells = cells.withColumn("cell", F.xxhash64("cell", f"other_{same}"))
    dist_sq = sum_of_squares(
        F.col(a) - F.col(b) for a, b in zip(left_cols, right_cols, strict=True)
    )
    pairs = (
        salted_join(probes, cells.hint("merge"), "cell", "id", fan_out=_FAN_OUT)
        .withColumn("dist_sq", dist_sq)
        .where(F.col("dist_sq") <= radius**2)
    )
    if same:
        pairs = pairs.where(F.col(same) == F.col(f"other_{same}"))
    if one_way:
        tie_break = (F.col("_own0") == F.col("_other0")) & (
            F.col("id") < F.col("other_id")
        )
        pairs = pairs.where((F.col("_own0") < F.col("_other0")) | tie_break)
    return pairs.drop("cell", *left_cols, *right_cols)


def filter_near_other_groups(
    locations: DataFrame, group: str, piece: str, radius: int, grid: Grid
) -> DataFrame:
    """Return a superset of the locations within ``radius`` of a location in another ``group``.

    Locations are joined only to bounding boxes, one per ``piece`` of a group, and only in cells
    that several groups reach. Pieces should be about as wide as the radius, so that each cell
    holds few of them.
    """
    side = max(2 * radius, 1)
    coords = dict(enumerate(axes("vec", grid.dims)))
    boxes = locations.groupBy(F.col(group).alias("_owner"), piece).agg(
        *(F.min(x).alias(f"low{axis}") for axis, x in coords.items()),
        *(F.max(x).alias(f"high{axis}") for axis, x in coords.items()),
    )
    lows = [F.col(f"low{axis}") - radius for axis in coords]
    highs = [F.col(f"high{axis}") + radius for axis in coords]
    spans = [
        (F.floor(F.col(f"from{a}") / side), F.floor(F.col(f"to{a}") / side))
        for a in coords
    ]
    buffered_boxes = _with_extent(boxes.drop(piece), lows, highs, grid)
    box_cells = _explode_cells(buffered_boxes, spans, grid, packed_long)
    cell_window = Window.partitionBy("cell")
    is_multi_group = F.min("_owner").over(cell_window) != F.max("_owner").over(
        cell_window
    )
    box_cells = box_cells.withColumn("_contested", is_multi_group).where(
        F.col("_contested")
    )

    cell = packed_long([F.floor(x / side) for x in coords.values()], grid.bits)
    probes = locations.withColumns(
        {"cell": cell} | {f"q{axis}": x for axis, x in coords.items()}
    )
    joined = salted_join(probes, box_cells, "cell", "id", fan_out=_FAN_OUT)
    matches = joined.where(
        (F.col(group) != F.col("_owner")) & (_min_dist_sq_to_cell(grid) <= radius**2)
    )
    return matches.select(locations.columns).distinct()


def near_counts(locations: DataFrame, radius: int, grid: Grid) -> DataFrame:
    """Add ``n_within``, the number of points within ``radius`` of a location, including its own."""
    pairs = pairs_within(locations, locations, radius, grid)
    counts = pairs.groupBy("z").agg(F.sum("other_n_points").alias("n_within"))
    return locations.join(counts, "z")
