"""Assignment, refinement and selection of a small set of centres over a large point table.

The centres are sent to every task. Each pass is one scan that shuffles only per-centre aggregates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.functions.vectors import arithmetic_type, axes, raise_on_overflow
from vicinal.kernels.batches import (
    rebatch,
    to_exact_matrix,
    to_matrix,
    to_vector_column,
)
from vicinal.kernels.dense import (
    farthest_first_traversal,
    nearest_centres,
    fit_kmeans_centres,
    sum_by_group,
)
from vicinal.kernels.matches import cast_costs
from vicinal.operators.exact_join import knn_join_exact
from vicinal.plans.ordering import top_rows_per_group
from vicinal.plans.scratch import checkpoint_to_parquet
from vicinal.plans.sizing import collect_if_small, sample_fraction, create_small_df
from vicinal.sources.models import Model

MAX_CENTRES = 4096
MAX_PICKS = 512
MAX_PASSES = 100

_ASSIGNMENT_BATCH_SIZE = 100_000
_SAMPLE_ROWS_PER_CELL = 500
_MAX_SAMPLE_ROWS = 200_000
_SAMPLE_PASSES = 15
_INITIAL_POOL_ROWS = 20_000
_CANDIDATES_PER_STEP = 512


def two_nearest_anchors(points: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find the nearest and second-nearest anchor of each point.

    Returns ``id``, ``anchor_id``, ``dist_sq``, ``second_anchor_id`` and ``second_dist_sq``. Up to
    ``MAX_CENTRES`` anchors need no shuffle; larger sets fall back to the exact kNN join.
    """
    dtype = arithmetic_type(points, anchors)
    prefixes = ("", "second_")
    local_anchors = collect_if_small(anchors.select("id", "vec"), MAX_CENTRES)
    if local_anchors is None or local_anchors.num_rows < len(prefixes):
        queries = points.withColumnRenamed("id", "query_id")
        columns = (
            F.max(F.when(F.col("rank") == rank, F.col(source))).alias(prefix + name)
            for rank, prefix in enumerate(prefixes, 1)
            for source, name in (("id", "anchor_id"), ("dist_sq", "dist_sq"))
        )
        pivoted = (
            knn_join_exact(queries, anchors, len(prefixes))
            .groupBy("query_id")
            .agg(*columns)
        )
        return pivoted.withColumnRenamed("query_id", "id")

    local_anchors = local_anchors.sort_by("id")
    centres = to_exact_matrix(local_anchors["vec"])

    def assign_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, _ASSIGNMENT_BATCH_SIZE):
            nearest = nearest_centres(
                to_exact_matrix(chunk["vec"]), centres, len(prefixes)
            )
            columns = {"id": chunk["id"]}
            for offset, prefix in enumerate(prefixes):
                columns[f"{prefix}anchor_id"] = local_anchors["id"].take(
                    nearest.point[offset::2]
                )
                columns[f"{prefix}dist_sq"] = cast_costs(
                    nearest.dist_sq[offset::2], dtype
                )
            yield from pa.table(columns).to_batches()

    schema = StructType([points.schema["id"]])
    for prefix in prefixes:
        schema.add(f"{prefix}anchor_id", anchors.schema["id"].dataType)
        schema.add(f"{prefix}dist_sq", dtype)
    checked_cols = {
        name: raise_on_overflow(name, dtype) for name in ("dist_sq", "second_dist_sq")
    }
    return (
        points.select("id", "vec")
        .mapInArrow(assign_anchors, schema)
        .withColumns(checked_cols)
    )


def _aggregate_by_centre(
    points: DataFrame, centres: np.ndarray, previous: np.ndarray | None = None
) -> list[Row]:
    """Assign points to their nearest centre and return a row per non-empty ``centre``, in order.

    Each row has the point count ``n``, the coordinate ``sums``, the total ``dist_sq``, the
    ``farthest`` point, and ``moved``, the number of points assigned to a different index under the
    ``previous`` centres. Integer coordinates are split into 32-bit halves, which doubles sum
    exactly within a chunk, and the final sums are decimals.
    """
    is_integral = arithmetic_type(points) == "long"
    dims = centres.shape[1]

    def partial_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, _ASSIGNMENT_BATCH_SIZE):
            terms = vectors = to_exact_matrix(chunk["vec"])
            if is_integral:
                terms = np.hstack(np.divmod(to_matrix(chunk["vec"], np.int64), 2**32))
            nearest = nearest_centres(vectors, centres)
            labels = nearest.point
            dist_sq = nearest.dist_sq.astype(float)
            moved = labels != (
                labels if previous is None else nearest_centres(vectors, previous).point
            )
            non_empty = np.flatnonzero(np.bincount(labels))
            max_dist_sq = np.zeros(len(centres))
            farthest_idx = np.zeros(len(centres), np.int64)
            np.maximum.at(max_dist_sq, labels, dist_sq)
            rows_at_max = np.flatnonzero(dist_sq == max_dist_sq[labels])
            farthest_idx[labels[rows_at_max]] = rows_at_max
            yield pa.record_batch(
                {
                    "centre": non_empty,
                    "n": np.bincount(labels)[non_empty],
                    "sums": to_vector_column(
                        sum_by_group(labels, terms, len(centres))[non_empty]
                    ),
                    "dist_sq": np.bincount(labels, dist_sq)[non_empty],
                    "moved": np.bincount(labels, moved)[non_empty],
                    "reach": max_dist_sq[non_empty],
                    "vec": to_vector_column(
                        vectors[farthest_idx[non_empty]].astype(float)
                    ),
                }
            )

    schema = (
        "centre long, n long, sums array<double>, dist_sq double, moved double,"
        " reach double, vec array<double>"
    )
    if is_integral:
        halves = [F.sum(half.cast("decimal(20)")) for half in axes("sums", 2 * dims)]
        sums = [
            high * 2**32 + low
            for high, low in zip(halves[:dims], halves[dims:], strict=True)
        ]
    else:
        sums = map(F.sum, axes("sums", dims, "double"))
    totals = (
        points.select("vec")
        .mapInArrow(partial_aggregate, schema)
        .groupBy("centre")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "dist_sq", "moved")),
            F.array(*sums).alias("sums"),
            F.max(F.struct("reach", "vec")).alias("farthest"),
        )
    )
    return sorted(totals.collect())


def refine_anchors(points: DataFrame, anchors: DataFrame, passes: int) -> DataFrame:
    """Run up to ``passes`` k-means iterations on integer anchors, rounding each mean down.

    Returns one row per anchor: ``id``, the updated ``vec``, ``n_points`` and their
    ``mean_dist_sq``. Up to ``MAX_CENTRES`` anchors are sent to every task; larger sets use the
    exact kNN join in every iteration.
    """
    local_anchors = collect_if_small(anchors.select("id", "vec"), MAX_CENTRES)
    if local_anchors is None:
        return _refine_by_joins(points, anchors.select("id", "vec"), passes)
    local_anchors = local_anchors.sort_by("id")
    centres = to_matrix(local_anchors["vec"], np.int64)
    totals: list[Row] = []
    for iteration in range(passes + 1 if len(centres) else 0):
        totals = _aggregate_by_centre(
            points, to_exact_matrix(to_vector_column(centres))
        )
        new_centres = centres.copy()
        for row in totals:
            new_centres[row.centre] = [int(total) // row.n for total in row.sums]
        if iteration == passes or (new_centres == centres).all():
            break
        centres = new_centres
    stats_by_centre = {row.centre: (row.n, row.dist_sq / row.n) for row in totals}
    rows = [
        (anchor_id, centres[idx].tolist(), *stats_by_centre.get(idx, (0, None)))
        for idx, anchor_id in enumerate(local_anchors["id"].to_pylist())
    ]
    id_type = anchors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, vec array<long>, n_points long, mean_dist_sq double"
    return create_small_df(points.sparkSession, rows, schema)


def _refine_by_joins(points: DataFrame, anchors: DataFrame, passes: int) -> DataFrame:
    queries = points.select(
        F.col("id").alias("query_id"), "vec", F.col("vec").alias("own")
    )
    totals = map(F.sum, axes("own", len(anchors.first().vec)))
    count = F.count("*")
    mean = [
        F.call_function("div", total - F.pmod(total, count), count) for total in totals
    ]
    for _ in range(passes + 1):
        nearest = knn_join_exact(queries, anchors, 1, query_cols=["own"])
        stats = nearest.groupBy("id").agg(
            F.array(*mean).alias("mean"),
            F.count("*").alias("n_points"),
            F.avg("dist_sq").alias("mean_dist_sq"),
        )
        stats = checkpoint_to_parquet(
            anchors.join(stats, "id", "left").fillna({"n_points": 0})
        )
        if stats.where(F.col("mean") != F.col("vec")).isEmpty():
            break
        anchors = stats.select("id", F.coalesce("mean", "vec").alias("vec"))
    return stats.select(
        "id", F.col("vec").cast("array<long>"), "n_points", "mean_dist_sq"
    )


def farthest_point_centres(points: DataFrame, n_centres: int) -> DataFrame:
    """Select centres by farthest-first traversal, starting from the smallest id.

    Returns one row per centre: ``pick_no``, ``id`` and ``gap_sq``, the squared distance to the
    nearest earlier centre. No vector is selected twice, so there may be fewer than ``n_centres``
    rows. Selection is inherently sequential, so ``n_centres`` is limited to ``MAX_PICKS``.

    To avoid one scan per centre, the traversal first runs on a small random candidate pool. One
    scan then adds the true farthest points for every step of that traversal to the pool. The result
    is exact once a scan leaves it unchanged, and every scan confirms at least one more step.
    """
    if not 0 < n_centres <= MAX_PICKS:
        raise ValueError(f"n_centres must be between 1 and {MAX_PICKS}")
    points, dtype = points.select("id", "vec"), arithmetic_type(points)
    sample = points.sample(
        fraction=sample_fraction(_INITIAL_POOL_ROWS, points.count()), seed=0
    )
    pool, centre_ids, gaps = (
        dict(points.orderBy("id").limit(1).union(sample).collect()),
        [],
        [],
    )
    while pool:
        ids = sorted(pool)
        rows, gaps = farthest_first_traversal(
            to_exact_matrix(pa.array([pool[i] for i in ids])), n_centres
        )
        proposed_ids = [ids[row] for row in rows]
        if proposed_ids == centre_ids:
            break
        centre_ids = proposed_ids
        centres = to_exact_matrix(pa.array([pool[i] for i in centre_ids]))
        pool.update(_find_farthest_per_step(points, centres))
    gaps = cast_costs(np.array(gaps), dtype).tolist()
    rows = zip(range(1, len(centre_ids) + 1), centre_ids, [None, *gaps], strict=False)
    id_type = points.schema["id"].dataType.simpleString()
    result = create_small_df(
        points.sparkSession, rows, f"pick_no int, id {id_type}, gap_sq {dtype}"
    )
    return result.withColumn("gap_sq", raise_on_overflow("gap_sq", dtype))


def _find_farthest_per_step(points: DataFrame, centres: np.ndarray) -> list[Row]:
    """Collect the ``_CANDIDATES_PER_STEP`` points farthest from each prefix of ``centres``."""
    dtype = arithmetic_type(points)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, _ASSIGNMENT_BATCH_SIZE):
            chunk, gaps = chunk.sort_by("id"), np.inf
            vectors = np.asfortranarray(to_exact_matrix(chunk["vec"]))
            top_n = min(_CANDIDATES_PER_STEP, len(chunk))
            for step, centre in enumerate(centres):
                gaps = np.minimum(gaps, np.square(vectors - centre).sum(axis=1))
                rows = np.union1d(
                    np.argpartition(gaps, -top_n)[-top_n:], [gaps.argmax()]
                )
                candidates = chunk.take(rows).append_column(
                    "step", [np.full(len(rows), step)]
                )
                candidates = candidates.append_column(
                    "gap_sq", [cast_costs(gaps[rows], dtype)]
                )
                yield from candidates.to_batches()

    schema = points.schema.toNullable().add("step", "long").add("gap_sq", dtype)
    candidates = points.mapInArrow(find_candidates, schema)
    order = [F.desc("gap_sq"), "id"]
    farthest = top_rows_per_group(candidates, ["step"], order, _CANDIDATES_PER_STEP)
    return farthest.select("id", "vec").collect()


@dataclass(frozen=True)
class LearnedCells(Model):
    """k-means cells: vectors are assigned to the nearest of ``seeds``; ``centres`` are cell means.

    Seeds and centres nearly coincide; keeping both makes each centre the exact mean of its cell.
    """

    seeds: list[list[float]]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, points: DataFrame, n_cells: int, max_moved: float = 0.02
    ) -> "LearnedCells":
        """Fit ``n_cells`` non-empty cells, or one per distinct vector if there are fewer.

        Centres are initialised from a sample, then refined over all points until at most a
        ``max_moved`` fraction of them are closer to another cell's centre than to their own. All
        centres are sent to every task, so ``n_cells`` is limited to ``MAX_CENTRES``. Raises
        RuntimeError if the fit does not converge within ``MAX_PASSES`` iterations.
        """
        if not 0 < n_cells <= MAX_CENTRES:
            raise ValueError(f"n_cells must be between 1 and {MAX_CENTRES}")
        n_points = points.count()
        if n_points == 0:
            return cls([], [])
        fraction = sample_fraction(
            min(n_cells * _SAMPLE_ROWS_PER_CELL, _MAX_SAMPLE_ROWS), n_points
        )
        # PySpark ignores the seed keyword unless fraction is also passed by keyword.
        sample = to_matrix(
            points.select("vec").sample(fraction=fraction, seed=0).toArrow()["vec"]
        )
        centres = fit_kmeans_centres(sample, n_cells, _SAMPLE_PASSES)
        seeds = None
        for _ in range(MAX_PASSES):
            totals = _aggregate_by_centre(points, centres, seeds)
            farthest = sorted(
                (row.farthest for row in totals if row.farthest.reach), reverse=True
            )
            reseeded = [point.vec for point in farthest[: n_cells - len(totals)]]
            converged = sum(row.moved for row in totals) <= max_moved * n_points
            if seeds is not None and converged and not reseeded:
                return cls(seeds.tolist(), centres.tolist())
            seeds = centres if len(totals) == len(centres) and not reseeded else None
            centres = np.array(
                [*(np.array(row.sums, float) / row.n for row in totals), *reseeded]
            )
        raise RuntimeError(
            f"The cells did not settle in {MAX_PASSES} passes; raise max_moved"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each vector's ``cell_no`` and its ``dist_sq`` to that cell's centre."""
        seeds = np.array(self.seeds)
        centres = np.array(self.centres)

        def assign(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            labels = nearest_centres(matrix, seeds).point
            dist_sq = np.square(matrix - centres[labels]).sum(axis=1)
            columns = {"cell_no": labels.astype(np.int32), "dist_sq": dist_sq}
            return pa.record_batch(columns).to_struct_array()

        assigned = df.withColumn(
            "_cell", F.arrow_udf(assign, "cell_no int, dist_sq double")("vec")
        )
        return assigned.select(*df.columns, "_cell.*")
