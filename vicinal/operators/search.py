"""Nearest-neighbour search for a single query vector. Only candidates are sorted or shuffled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid
from vicinal.operators.curves import (
    DEFAULT_SHIFT_RANGE,
    Curves,
    Shifts,
    random_shifts,
    validate_k,
    side_quota,
)
from vicinal.operators.points import measure_grid, with_distance
from vicinal.plans.ordering import top_rows, top_rows_per_group

_CANDIDATE_COLUMNS = ("round_no", "side", "side_rank")


def knn_exact(points: DataFrame, query: Sequence[float], k: int) -> DataFrame:
    """Return the ``k`` points nearest to ``query``, with ``dist_sq``, ``distance`` and ``rank``."""
    validate_k(k)
    return top_rows(with_distance(points, query), ["dist_sq", "id"], k)


def z_candidates(
    points: DataFrame,
    query: Sequence[int],
    k: int,
    curves: Curves,
    include_equal: bool = True,
) -> DataFrame:
    """Return the ``k`` points on either side of ``query`` on each Z-order curve.

    If one side has fewer than ``k`` points, the other makes up the shortfall. Adds ``round_no``,
    ``side`` and ``side_rank``, which counts outward from the query. Points equal to the query rank
    first on the upper side, or are excluded if ``include_equal`` is false.
    """
    validate_k(k)
    if not curves.grid.holds(query):
        raise ValueError(f"The query {tuple(query)} is off {curves.grid}")
    key = F.col("key")
    query_key = F.get(F.lit(curves.keys_of(query)), F.col("round_no"))
    is_upper = key >= query_key
    keyed = curves.keyed(points, "vec")
    with_side = (keyed if include_equal else keyed.where(key != query_key)).withColumn(
        "_stretch", 2 * F.col("round_no") + is_upper.cast("int")
    )
    sort_order = [
        F.when(is_upper, key),
        F.when(is_upper, F.col("id")),
        key.desc(),
        F.desc("id"),
    ]
    prefiltered = _prefilter_nearest_keys(with_side, 2 * k)
    ranked = top_rows_per_group(
        prefiltered, ["_stretch"], sort_order, 2 * k, "side_rank"
    )
    n_same_side = F.count("*").over(Window.partitionBy("_stretch"))
    n_other_side = F.count("*").over(Window.partitionBy("round_no")) - n_same_side
    return (
        ranked.withColumn("_quota", side_quota(n_same_side, n_other_side, k))
        .where(F.col("side_rank") <= F.col("_quota"))
        .withColumn("side", F.when(is_upper, "upper").otherwise("lower"))
        .select(*points.columns, *_CANDIDATE_COLUMNS)
    )


def _prefilter_nearest_keys(df: DataFrame, limit: int) -> DataFrame:
    """Drop most rows that are not among the first ``limit`` of their ``_stretch`` (round and side).

    Rows are hashed into ``limit`` buckets. Finding each bucket's nearest key takes only an
    aggregation, and the farthest of those keys is a cutoff that keeps at least ``limit`` rows.
    Keys ascend from the query for odd ``_stretch`` values and descend for even ones.
    """
    bucket = F.pmod(F.hash("id"), F.lit(max(limit, 1)))
    bounds = (
        df.groupBy("_stretch", bucket)
        .agg(
            F.when(F.col("_stretch") % 2 == 1, F.min("key"))
            .otherwise(F.max("key"))
            .alias("key")
        )
        .groupBy("_stretch")
        .agg(
            F.count("*").alias("_piles"),
            F.min("key").alias("_low"),
            F.max("key").alias("_high"),
        )
    )
    predicate = f"_piles < {limit} OR key BETWEEN _low AND _high"
    return df.join(F.broadcast(bounds), "_stretch").where(predicate).select(df.columns)


def merge_candidates(*candidates: DataFrame) -> DataFrame:
    """Union the candidates and deduplicate by id; equal vectors with different ids are kept."""
    combined = reduce(
        DataFrame.unionByName, (df.drop(*_CANDIDATE_COLUMNS) for df in candidates)
    )
    return combined.dropDuplicates(["id"])


def knn_search(
    points: DataFrame,
    query: Sequence[int],
    k: int,
    rounds: int = 4,
    *,
    seed: int | None = 42,
    shift_range: int = DEFAULT_SHIFT_RANGE,
    shifts: Shifts | None = None,
    include_equal: bool = True,
    grid: Grid | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest points to ``query``, from the candidates of all rounds.

    Works for any number of dimensions. Unless ``shifts`` are given, they are generated from
    ``rounds``, ``seed`` and ``shift_range``. Passing ``grid`` avoids the scan needed to infer it.
    """
    curves = _resolve_curves(points, query, rounds, seed, shift_range, shifts, grid)
    candidates = z_candidates(points, query, k, curves, include_equal)
    return knn_exact(merge_candidates(candidates), query, k)


def search_vectors(
    vectors: DataFrame,
    query: Sequence[int],
    k: int,
    rounds: int = 4,
    *,
    vec_col: str = "vec",
    seed: int | None = 42,
    shift_range: int = DEFAULT_SHIFT_RANGE,
    shifts: Shifts | None = None,
    include_equal: bool = True,
    grid: Grid | None = None,
) -> DataFrame:
    """Return the ranked nearest vectors, like :func:`knn_search` but for a table without ids.

    Duplicate vectors stay separate rows, and ties go to the smaller vector. Rows get a temporary
    id from their scan position, which needs no shuffle and is dropped from the result.
    """
    points = vectors.select(F.monotonically_increasing_id(), vec_col).toDF("id", "vec")
    curves = _resolve_curves(points, query, rounds, seed, shift_range, shifts, grid)
    candidates = merge_candidates(z_candidates(points, query, k, curves, include_equal))
    return top_rows(with_distance(candidates.drop("id"), query), ["dist_sq", "vec"], k)


def _resolve_curves(
    points: DataFrame,
    query: Sequence[int],
    rounds: int,
    seed: int | None,
    shift_range: int,
    shifts: Shifts | None,
    grid: Grid | None,
) -> Curves:
    if grid is None:
        data_grid = measure_grid(points)
        grid = Grid(len(query), max(data_grid.max_coord if data_grid else 0, *query))
    if shifts is None:
        shifts = random_shifts(grid.dims, rounds, seed, shift_range)
    return Curves(grid, shifts)
