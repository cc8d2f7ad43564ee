"""Evaluation of approximate nearest neighbours against exact ground truth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinal.operators.exact_join import knn_join_few
from vicinal.plans.ordering import top_rows_per_group
from vicinal.plans.scratch import checkpoint
from vicinal.plans.sizing import ensure_parallelism

MAX_RECALL = 0.99

_SMALL_FILE_ROWS = 100_000
_MARGIN_STANDARD_ERRORS = 4


def recall_at_k(approximate: DataFrame, exact: DataFrame) -> DataFrame:
    """Compute ``n_shared``, ``recall`` and ``distance_ratio`` for each query in ``exact``.

    The ratio is the farthest approximate neighbour's distance over the farthest exact neighbour's.
    """

    def summarise(neighbours: DataFrame, name: str) -> DataFrame:
        return neighbours.groupBy("query_id").agg(
            F.collect_list("id").alias(name),
            F.sqrt(F.max("dist_sq")).alias(f"{name}_reach"),
        )

    joined = summarise(exact, "exact").join(
        summarise(approximate, "found"), "query_id", "left"
    )
    n_shared = F.when(F.isnull("found"), 0).otherwise(
        F.size(F.array_intersect("exact", "found"))
    )
    same_distance = F.col("found_reach") == F.col("exact_reach")
    ratio = F.when(same_distance, 1.0).otherwise(
        F.try_divide("found_reach", "exact_reach")
    )
    return joined.select(
        "query_id",
        n_shared.alias("n_shared"),
        (n_shared / F.size("exact")).alias("recall"),
        ratio.alias("distance_ratio"),
    )


def recall_by_rounds(
    candidates: DataFrame, exact: DataFrame, n_rounds: Sequence[int]
) -> DataFrame:
    """Compute ``n_candidates``, ``n_hits`` and ``recall`` for each round count in ``n_rounds``.

    Each pair is attributed to the first round that finds it, so one pass covers all round counts.
    """
    pairs = candidates.select("query_id", "id", "round_no").unionByName(
        exact.select("query_id", "id", F.lit(True).alias("is_true")),
        allowMissingColumns=True,
    )
    distinct_pairs = pairs.groupBy("query_id", "id").agg(
        F.min("round_no").alias("first_round"), F.max("is_true").alias("is_true")
    )
    totals = [
        F.struct(
            F.lit(n).alias("n_rounds"),
            F.count_if(F.col("first_round") < n).alias("n_candidates"),
            F.count_if((F.col("first_round") < n) & F.col("is_true")).alias("n_hits"),
        )
        for n in n_rounds
    ]
    return (
        distinct_pairs.agg(
            F.count_if("is_true").alias("n_true"), F.array(*totals).alias("totals")
        )
        .select("n_true", F.inline("totals"))
        .withColumn("recall", F.try_divide("n_hits", "n_true"))
        .drop("n_true")
    )


def audit_sample(
    points: DataFrame, n_points: int, n_queries: int, k: int
) -> tuple[DataFrame, DataFrame]:
    """Sample about ``n_queries`` points as queries and find their exact ``k`` nearest neighbours.

    Self-matches are excluded. Recall measured on the sample has a standard error of at most
    ``0.5 / sqrt(n_queries)`` regardless of table size, and costs one table scan.
    """
    sampled = points.where(
        F.pmod(F.xxhash64("id"), F.lit(max(n_points, 1))) < n_queries
    )
    queries = checkpoint(sampled.select(F.col("id").alias("query_id"), "vec"))
    points = ensure_parallelism(points, "id", n_points, n_points // _SMALL_FILE_ROWS)
    neighbours = knn_join_few(queries, points, k + 1).where(
        F.col("id") != F.col("query_id")
    )
    return queries, top_rows_per_group(neighbours, ["query_id"], ["dist_sq", "id"], k)


def recall_lower_bound(graph: DataFrame, limits: DataFrame, n_points: int) -> float:
    """Return the sampled recall minus a margin of error.

    The margin shrinks to zero as the sample approaches all points (finite population correction).
    ``limits`` holds each sampled query's exact k-th squared distance in its ``limit`` column.
    """
    by_query = graph.join(F.broadcast(limits), "query_id").groupBy("query_id")
    recalls = by_query.agg(
        (F.count_if(F.col("dist_sq") <= F.col("limit")) / F.count("*")).alias("share")
    )
    n = F.count("*")
    std_err = (F.stddev_pop("share") / F.sqrt(n) + 1 / n) * F.sqrt(1 - n / n_points)
    return recalls.agg(
        F.round(F.avg("share") - _MARGIN_STANDARD_ERRORS * std_err, 9)
    ).first()[0]
