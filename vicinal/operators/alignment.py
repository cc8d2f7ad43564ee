"""Point cloud alignment using iterative closest point (ICP; Besl and McKay, 1992).

The target cloud is bucketed once, into grid cells that overlap by the matching radius and are
hashed into blocks. Each iteration routes a query to the single block containing its current
position, so the points are never reshuffled. Duplicate queries are collapsed into one row, weighted
by their count. The transform is always fitted from the queries' original integer vectors, so its
sums are exact regardless of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, mul
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.functions.vectors import Grid, axes
from vicinal.kernels.kdtree import KdTree
from vicinal.kernels.matches import Points, Queries
from vicinal.operators.curves import with_z_value
from vicinal.operators.points import locations
from vicinal.plans.scratch import scratch_path
from vicinal.plans.sizing import task_count
from vicinal.plans.skew import salted_join
from vicinal.plans.visits import visit
from vicinal.sources.buckets import Buckets
from vicinal.sources.folders import Location
from vicinal.sources.models import Model

MEAN_BLOCK_ROWS = 250_000
MAX_BLOCK_ROWS = 2_000_000

# Larger cells replicate fewer points into adjacent cells; smaller cells split up dense clouds.
_CELL_SIDES_IN_RADII = (64, 16, 4, 2)
_BLOCKS_PER_BUCKET = 4
_SEARCH_COST_IN_MATCHES = 8
_EPSILON = 1e-13


@dataclass(frozen=True)
class Motion(Model):
    """The rigid transform ``rotation @ vec + translation``."""

    rotation: list[list[float]]
    translation: list[float]

    @classmethod
    def shift(cls, offset: Sequence[float]) -> Self:
        return cls(np.eye(len(offset)).tolist(), list(map(float, offset)))

    @classmethod
    def fit(cls, pairs: DataFrame, dims: int) -> Self | None:
        """Fit the least-squares transform from integer ``start`` to ``partner`` vectors.

        Pairs are weighted by ``weight``. Reflection and scaling are excluded (Kabsch, 1976).
        Returns None if the solution is not unique.
        """
        sources, targets = (
            [F.lit(1), *axes(name, dims)] for name in ("start", "partner")
        )
        weight = F.col("weight").cast("decimal(19, 0)")
        sums = pairs.agg(
            *(F.sum(weight * (a * b)) for a in sources for b in targets)
        ).first()
        sums = np.array([int(value or 0) for value in sums], object).reshape(
            dims + 1, -1
        )
        n_pairs = sums[0, 0]
        source_sum = sums[1:, 0]
        target_sum = sums[0, 1:]
        covariance = n_pairs * sums[1:, 1:] - np.outer(source_sum, target_sum)
        u, sigma, vt = np.linalg.svd(covariance.astype(float))
        signs = np.r_[np.ones(dims - 1), np.sign(np.linalg.det(u @ vt))]
        is_degenerate = dims > 1 and (signs * sigma)[-2:].sum() <= _EPSILON * sigma[0]
        if is_degenerate or not n_pairs:
            return None
        rotation = (u * signs @ vt).T
        translation = np.float64(target_sum / n_pairs) - rotation @ np.float64(
            source_sum / n_pairs
        )
        return cls(rotation.tolist(), translation.tolist())

    def applied(self, vec: str = "vec") -> Column:
        """Return the transformed vector as an array of doubles."""
        coords = axes(vec, len(self.translation), "double")
        rows = zip(self.rotation, self.translation, strict=True)
        return F.array(
            *(reduce(add, map(mul, coords, row)) + offset for row, offset in rows)
        )


def align_to(
    queries: DataFrame,
    points: DataFrame,
    grid: Grid,
    initial: Motion,
    radius: int,
    passes: int,
) -> tuple[Motion, DataFrame]:
    """Run up to ``passes`` ICP iterations and return the overall transform and aligned queries.

    Starting from ``initial``, each iteration matches every query to its nearest point within
    ``radius``, breaking ties by smallest id, and applies the best rigid fit of those pairs if it is
    unique. The output has ``query_id``, the final ``vec``, and the ``id`` and ``dist_sq`` of the
    final match, which are null for unmatched queries.
    """
    cloud = _BlockedPointCloud.save(locations(points, grid), grid.dims, radius)
    distinct = locations(queries.select(F.col("query_id").alias("id"), "vec"), grid)
    distinct = distinct.select(
        "z", F.col("vec").alias("start"), F.col("n_points").alias("weight")
    )
    motion = initial
    for _ in range(passes):
        fitted = Motion.fit(cloud.partners(distinct, motion), grid.dims)
        if fitted in (None, motion):
            break
        motion = fitted
    matches = cloud.partners(distinct, motion).select("z", "id", "dist_sq")
    keyed_queries = with_z_value(queries.select("query_id", "vec"), grid)
    aligned = salted_join(keyed_queries, matches, "z", "query_id", "left")
    return motion, aligned.select(
        "query_id", motion.applied().alias("vec"), "id", "dist_sq"
    )


@dataclass(frozen=True)
class _BlockedPointCloud:
    """Distinct point locations, bucketed by block.

    The block for any position contains every location within ``radius`` of that position.
    """

    saved: Buckets
    n_blocks: int
    side: int
    radius: int

    @classmethod
    def save(cls, locations_df: DataFrame, dims: int, radius: int) -> Self:
        spark = locations_df.sparkSession
        n_locations = locations_df.count()
        n_blocks = max(
            n_locations // MEAN_BLOCK_ROWS,
            _BLOCKS_PER_BUCKET * task_count(locations_df),
        )
        cell_cols = [f"cell{axis}" for axis in range(dims)]
        for side in (n_radii * max(radius, 1) for n_radii in _CELL_SIDES_IN_RADII):
            replicated = locations_df
            for name, x in zip(cell_cols, axes("vec", dims), strict=True):
                cell_range = (
                    F.floor((x + margin) / side) for margin in (-radius - 1, radius)
                )
                replicated = replicated.withColumn(
                    name, F.explode(F.sequence(*cell_range))
                )
            replicated = replicated.select(_block_id(cell_cols, n_blocks), "id", "vec")
            oversized = (
                replicated.groupBy("block")
                .count()
                .where(F.col("count") > MAX_BLOCK_ROWS)
            )
            if n_locations <= MEAN_BLOCK_ROWS or oversized.isEmpty():
                break
        output_dir = Location(spark, scratch_path(spark, "cloud"))
        buckets = Buckets.save(
            replicated, "block", n_blocks // _BLOCKS_PER_BUCKET, output_dir
        )
        return cls(buckets, n_blocks, side, radius)

    def partners(self, queries: DataFrame, motion: Motion) -> DataFrame:
        """Match each transformed query to its nearest point within ``radius``.

        Adds the point's ``id``, vector (``partner``) and ``dist_sq``; drops unmatched queries.
        """
        query_cols = queries.columns

        def match_block(requests: pa.Table, block: pa.Table) -> pa.Table:
            if not requests.num_rows or not block.num_rows:
                return pa.table({})
            block = block.sort_by("id")
            matches = KdTree(Points.of(block)).nearest(Queries.of(requests))
            left = requests.select(query_cols).take(matches.query)
            right = block.take(matches.point)
            return pa.table(
                [*left.columns, right["id"], right["vec"], matches.dist_sq],
                schema.names,
            )

        cells = [
            F.floor(x / self.side)
            for x in axes("vec", len(motion.translation), "double")
        ]
        transformed = queries.withColumn("vec", motion.applied("start")).select(
            "*",
            _block_id(cells, self.n_blocks),
            F.lit(float(self.radius**2)).alias("_limit"),
        )
        match_schema = self.saved.rows.select(
            "id", F.col("vec").alias("partner")
        ).schema
        schema = (
            StructType([*queries.schema, *match_schema])
            .add("dist_sq", "double")
            .toNullable()
        )
        return visit(
            self.saved, transformed, "z", _SEARCH_COST_IN_MATCHES, match_block, schema
        )


def _block_id(cells: Sequence[Column | str], n_blocks: int) -> Column:
    return F.pmod(F.hash(*cells), F.lit(n_blocks)).alias("block")
