"""Aggregation and partitioning of a point table along the unshifted Z-order curve.

Dropping the lowest ``dims * b`` bits of a point's key gives its enclosing cell of side ``2 ** b``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid, axes, sum_of_squares
from vicinal.functions.zorder import z_long
from vicinal.operators.curves import with_z_value, z_sort
from vicinal.plans.ordering import number_rows
from vicinal.plans.sizing import collect_if_small

MAX_LISTED_BLOCKS = 1_000

# 2 ** 15 HyperLogLog registers give a standard error of about 0.5%.
_SKETCH_BITS = 15


def cell_key(grid: Grid, cell_bits: int, vec: str = "vec") -> Column:
    """Return the Z-order key of the cell of side ``2 ** cell_bits`` that contains the vector."""
    coords = [F.shiftright(x, cell_bits) for x in axes(vec, grid.dims)]
    return z_long(coords, max(grid.bits - cell_bits, 1))


def cell_pyramid(points: DataFrame, grid: Grid, cell_bits: Sequence[int]) -> DataFrame:
    """Compute ``n_points``, ``first_id`` and ``mean`` for each resolution and non-empty cell."""
    levels = points.withColumn("z", cell_key(grid, 0)).select(
        "*", F.explode(F.lit(list(cell_bits))).alias("cell_bits")
    )
    dropped_bits = grid.dims * F.least("cell_bits", F.lit(grid.bits))
    cell = F.call_function("shiftright", "z", dropped_bits).alias("cell_z")
    means = [F.sum(x) / F.count("*") for x in axes("vec", grid.dims)]
    return levels.groupBy("cell_bits", cell).agg(
        F.count("*").alias("n_points"),
        F.min("id").alias("first_id"),
        F.array(*means).alias("mean"),
    )


def occupied_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Estimate ``n_cells`` at every resolution in one scan; only HLL sketches are shuffled."""
    estimates = [
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.shiftright("z", grid.dims * bits), _SKETCH_BITS)
        )
        for bits in range(grid.bits + 1)
    ]
    counts = points.select(cell_key(grid, 0).alias("z")).agg(
        F.array(*estimates).alias("counts")
    )
    return counts.select(F.posexplode("counts").alias("cell_bits", "n_cells"))


def with_block_no(points: DataFrame, grid: Grid, block_rows: int) -> DataFrame:
    """Split the Z-ordered points into blocks of ``block_rows``; only the last may be smaller."""
    blocks = z_sort(points, grid).withColumn(
        "block_no", F.floor(F.col("z_pos") / block_rows)
    )
    return blocks.drop("z_pos")


def block_directory(blocks: DataFrame, grid: Grid) -> DataFrame:
    """Compute each block's ``n_points``, key range and bounding box (``low`` to ``high``)."""
    return blocks.groupBy("block_no").agg(
        F.count("*").alias("n_points"),
        F.min("z").alias("z_min"),
        F.max("z").alias("z_max"),
        F.array(*map(F.min, axes("vec", grid.dims))).alias("low"),
        F.array(*map(F.max, axes("vec", grid.dims))).alias("high"),
    )


def blocks_near(
    blocks: DataFrame, directory: DataFrame, query: Sequence[int], k: int
) -> DataFrame:
    """Filter to the blocks that could contain one of the query's ``k`` nearest neighbours.

    For any block with at least ``k`` points, the distance to its farthest corner is an upper bound
    on the k-th neighbour's distance. Blocks entirely beyond the tightest such bound are pruned.
    """
    bounds = [
        (F.col("low")[axis], F.lit(x), F.col("high")[axis])
        for axis, x in enumerate(query)
    ]
    min_dist_sq = sum_of_squares(
        F.greatest(low - x, x - high, F.lit(0)) for low, x, high in bounds
    )
    max_dist_sq = sum_of_squares(
        F.greatest(x - low, high - x) for low, x, high in bounds
    )
    (upper_bound,) = (
        directory.where(F.col("n_points") >= k).agg(F.min(max_dist_sq)).first()
    )
    if upper_bound is None:
        return blocks
    candidate_blocks = directory.where(min_dist_sq <= upper_bound).select("block_no")
    collected = collect_if_small(candidate_blocks, MAX_LISTED_BLOCKS)
    if collected is None:
        return blocks.join(candidate_blocks, "block_no", "left_semi")
    return blocks.where(F.col("block_no").isin(collected["block_no"].to_pylist()))


def range_splits(points: DataFrame, grid: Grid, n_ranges: int) -> DataFrame:
    """Split the Z-order curve into ranges whose sizes differ by at most one row.

    Duplicate keys may span ranges. Returns one row per range, with ``n_points`` and the
    ``first_z`` and ``first_id`` of its first point.
    """
    rows, n_rows = number_rows(
        with_z_value(points, grid).select("z", "id"), ["z", "id"]
    )
    range_no = F.floor(F.col("position") * min(n_ranges, n_rows) / max(n_rows, 1)).cast(
        "int"
    )
    return rows.groupBy(range_no.alias("range_no")).agg(
        F.min("z").alias("first_z"),
        F.min_by("id", "position").alias("first_id"),
        F.count("*").alias("n_points"),
    )
