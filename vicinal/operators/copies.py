"""Deduplicate vectors before a search and join the results back to the original rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinal.functions.vectors import is_empty_or_has_null
from vicinal.plans.ordering import top_rows_per_group
from vicinal.plans.skew import salted_join


def validate_table_shape(
    points: DataFrame, queries: DataFrame | None = None
) -> tuple[int, int]:
    """Return the number of points and dimensions; raise if either table has malformed vectors."""
    vectors = points.select("vec", F.lit(True).alias("is_point"))
    if queries is not None:
        vectors = vectors.union(queries.select("vec", F.lit(False)))
    max_abs_value = F.greatest(-F.array_min("vec").cast("double"), F.array_max("vec"))
    n_points, min_dims, max_dims, n_invalid = vectors.agg(
        F.count_if("is_point"),
        F.min(F.size("vec")),
        F.max(F.size("vec")),
        F.count_if(is_empty_or_has_null("vec") | (max_abs_value >= math.inf)),
    ).first()
    if n_invalid or min_dims != max_dims:
        raise ValueError(
            "All vectors must have the same length and hold finite numbers only"
        )
    return n_points, max_dims or 1


def _vector_key() -> Column:
    hashes = (F.lpad(F.hex(F.xxhash64(F.lit(seed), "vec")), 16, "0") for seed in (0, 1))
    return F.unhex(F.concat(*hashes)).alias("vector_key")


def distinct_points(points: DataFrame, k: int) -> DataFrame:
    """Deduplicate by ``vec``, with a 128-bit ``vector_key``, lowest ``id`` and k lowest ``ids``."""
    top_rows = top_rows_per_group(
        points.select(_vector_key(), "id", "vec"), ["vector_key"], ["id"], k
    )
    return top_rows.groupBy("vector_key").agg(
        F.min("id").alias("id"),
        F.collect_list("id").alias("ids"),
        F.first("vec").alias("vec"),
    )


def distinct_points_with_counts(points: DataFrame) -> DataFrame:
    """Deduplicate by ``vec``, with its ``vector_key``, lowest ``id`` and row count ``n_points``."""
    counts = points.groupBy("vec").agg(
        F.min("id").alias("id"), F.count("*").alias("n_points")
    )
    return counts.select(_vector_key(), "*")


def distinct_queries(queries: DataFrame) -> DataFrame:
    """Return each distinct ``vec`` with its ``vector_key``."""
    return queries.select("vec").distinct().select(_vector_key(), "vec")


def join_results_to_queries(
    queries: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each ``query_id`` to ``results``, which must have at most one row per ``vector_key``."""
    keyed_queries = queries.select("query_id", _vector_key())
    return salted_join(keyed_queries, results, "vector_key", "query_id", how).drop(
        "vector_key"
    )


def expand_duplicate_results(
    queries: DataFrame, matches: DataFrame, k: int, exclude_self: bool = False
) -> DataFrame:
    """Rank each query's neighbours, given the ``dist_sq`` and point ``ids`` per ``vector_key``."""
    pairs = matches.select("vector_key", "dist_sq", F.explode("ids").alias("id"))
    neighbour_lists = (
        top_rows_per_group(pairs, ["vector_key"], ["dist_sq", "id"], k + exclude_self)
        .groupBy("vector_key")
        .agg(F.sort_array(F.collect_list(F.struct("dist_sq", "id"))).alias("found"))
    )
    query_results = join_results_to_queries(queries, neighbour_lists)
    without_self = F.filter("found", lambda point: point["id"] != F.col("query_id"))
    top_k = F.posexplode(
        F.slice(without_self if exclude_self else "found", 1, k)
    ).alias("place", "point")
    return query_results.select("query_id", top_k).select(
        "query_id", (F.col("place") + 1).alias("rank"), "point.id", "point.dist_sq"
    )
