"""Approximate kNN joins on shifted curves, their intermediate stages, and recall evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.functions.vectors import is_real_vector, axis_columns
from vicinal.jobs.preparation import MEASUREMENT_BITS
from vicinal.operators import audit, curve_join
from vicinal.operators.curve_join import WindowSearch
from vicinal.operators.curves import Curves
from vicinal.operators.exact_join import knn_join_exact
from vicinal.operators.transforms import Quantizer
from vicinal.plans.scratch import scratch_path, checkpoint_to_parquet
from vicinal.plans.sizing import measure_tables
from vicinal.programs import join_to_table, read_shifts
from vicinal.sources.folders import Location
from vicinal.sources.tables import (
    DESCRIPTOR_GRID,
    MEASUREMENT_AXES,
    POINT_GRID,
    SCHEMAS,
    first_shifts,
)

K = 4
ROUNDS = 4
ALL_ROUNDS = 8
AUDITED_DESCRIPTORS = 5_000


def knn_join(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Write each query's four approximate nearest neighbours, excluding exact matches."""
    output = output or scratch_path(spark, "output")
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")

    points = points.withColumnRenamed("point_id", "id")
    shift_vectors = first_shifts(shifts, ROUNDS)
    neighbours = join_to_table(
        queries, points, K, ROUNDS, output, grid=POINT_GRID, shifts=shift_vectors
    )
    return neighbours.withColumnRenamed("id", "point_id")


def knn_join_fresh_shifts(
    spark: SparkSession, sf_dir: str, output: str | None = None, seed: int | None = None
) -> DataFrame:
    """Write an approximate kNN join using random shifts, and list the shifts in each returned row."""
    output = output or scratch_path(spark, "output")
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")

    points = points.withColumnRenamed("point_id", "id")
    neighbours = join_to_table(
        queries, points, K, ROUNDS, output, grid=POINT_GRID, seed=seed
    )
    shifts_csv = ",".join(
        str(offset) for shift in read_shifts(spark, output)[1:] for offset in shift
    )
    return (
        neighbours.withColumnRenamed("id", "point_id")
        .drop("distance")
        .withColumn("shifts_used", F.lit(shifts_csv))
    )


def knn_join_hilbert(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write an approximate kNN join on Hilbert curves and compare its recall with Z-order.

    Creates two tables under ``output``: ``neighbours``, and ``recall`` by curve and round count.
    """
    output = output or scratch_path(spark, "output")
    Location(spark, output).require_absent()
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")
    shift_vectors = first_shifts(shifts, ROUNDS)
    sizes = measure_tables(queries, points)

    def generate_candidates(hilbert: bool) -> DataFrame:
        search = WindowSearch(
            Curves(POINT_GRID, shift_vectors, hilbert), K, include_equal=False
        )
        return search.candidates(queries, points, sizes=sizes).drop("side", "side_rank")

    def compute_recall(curve_name: str, candidates: DataFrame) -> DataFrame:
        by_rounds = audit.recall_by_rounds(candidates, exact, range(1, ROUNDS + 1))
        return by_rounds.select(F.lit(curve_name).alias("curve"), "*")

    exact = checkpoint_to_parquet(
        knn_join_exact(queries, points, K, include_equal=False, sizes=sizes)
    )
    hilbert_candidates = checkpoint_to_parquet(generate_candidates(hilbert=True))
    recall = compute_recall("hilbert", hilbert_candidates).union(
        compute_recall("z_order", generate_candidates(hilbert=False))
    )
    recall.write.parquet(f"{output}/recall")
    top_k = curve_join.nearest_candidates(hilbert_candidates, K, ["vec"])
    keyed = (
        Curves.unshifted(POINT_GRID, hilbert=True)
        .keyed(top_k, "vec")
        .drop("vec", "round_no")
    )
    neighbours = keyed.withColumnsRenamed({"id": "point_id", "key": "point_key"})
    neighbours.write.parquet(f"{output}/neighbours")
    return spark.read.schema(neighbours.schema).parquet(f"{output}/neighbours")


def knn_join_until_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an approximate kNN join until each query's neighbours stop changing, up to eight rounds."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")
    curves = Curves(POINT_GRID, first_shifts(shifts, ALL_ROUNDS))

    neighbours = curve_join.knn_join_until_stable(
        queries, points, K, curves, include_equal=False
    )
    return neighbours.withColumnRenamed("id", "point_id")


def knn_self_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the approximate kNN graph of the points table."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")
    curves = Curves(POINT_GRID, first_shifts(shifts, ROUNDS))

    graph = curve_join.knn_self_join(points, K, curves)
    return graph.withColumnsRenamed({"query_id": "point_id", "id": "neighbour_id"})


def knn_self_join_float(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the approximate kNN graph of the measurements table.

    Candidates are generated from quantized vectors and ranked using the original values.
    """
    measurements = (
        spark.read.schema(SCHEMAS["measurements"])
        .parquet(f"{sf_dir}/measurements.parquet")
        .where(is_real_vector("vec", MEASUREMENT_AXES))
        .withColumnRenamed("measurement_id", "id")
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")

    quantizer = Quantizer.fit(measurements, MEASUREMENT_AXES, MEASUREMENT_BITS)
    curves = Curves(quantizer.grid, first_shifts(shifts, ROUNDS))
    graph = curve_join.knn_self_join(
        quantizer.transform(measurements), K, curves, on="grid_vec"
    )
    return graph.withColumnsRenamed(
        {"query_id": "measurement_id", "id": "neighbour_id"}
    )


def knn_self_join_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the approximate kNN graph of the descriptors table using 288-bit curve keys."""
    descriptors = (
        spark.read.schema(SCHEMAS["descriptors"])
        .parquet(f"{sf_dir}/descriptors.parquet")
        .where(DESCRIPTOR_GRID.contains("vec"))
        .withColumnRenamed("descriptor_id", "id")
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")

    curves = Curves(DESCRIPTOR_GRID, first_shifts(shifts, ROUNDS))
    graph = curve_join.knn_self_join(descriptors, K, curves)
    return graph.withColumnsRenamed({"query_id": "descriptor_id", "id": "neighbour_id"})


def curve_side_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each query's position on the curve and its candidate count on each side."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    return curve_join.side_counts(queries, points, K, POINT_GRID)


def z_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each query's candidates per curve, ranked by their offset from the query on it."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")
    curves = Curves(POINT_GRID, first_shifts(shifts, ROUNDS))

    candidates = WindowSearch(curves, K, include_equal=False).candidates(
        queries, points
    )
    return candidates.select(
        "query_id", "round_no", F.col("id").alias("point_id"), "side", "side_rank"
    )


def candidate_pool(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each query's candidates, deduplicated across rounds, for reranking by another measure."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")
    curves = Curves(POINT_GRID, first_shifts(shifts, ROUNDS))

    candidates = WindowSearch(curves, K, include_equal=False).candidates(
        queries, points
    )
    pool = curve_join.pool_candidates(candidates).withColumnRenamed("id", "point_id")
    return pool.select(
        "query_id", "point_id", "first_round", "n_rounds", *axis_columns("vec", 3)
    )


def recall_at_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-query recall@k of the approximate join against the exact neighbours."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")
    curves = Curves(POINT_GRID, first_shifts(shifts, ROUNDS))

    sizes = measure_tables(queries, points)
    approximate = curve_join.knn_join(
        queries, points, K, curves, include_equal=False, sizes=sizes
    )
    exact = knn_join_exact(queries, points, K, include_equal=False, sizes=sizes)
    return audit.recall_at_k(approximate, exact)


def recall_by_rounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cumulative recall and candidate counts for one to eight rounds."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")
    curves = Curves(POINT_GRID, first_shifts(shifts, ALL_ROUNDS))

    search = WindowSearch(curves, K, include_equal=False)
    sizes = measure_tables(queries, points)
    candidates = search.candidates(queries, points, sizes=sizes)
    exact = knn_join_exact(queries, points, K, include_equal=False, sizes=sizes)
    return audit.recall_by_rounds(candidates, exact, range(1, ALL_ROUNDS + 1))


def wide_recall_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate recall on the descriptors table from the exact neighbours of a random sample."""
    descriptors = (
        spark.read.schema(SCHEMAS["descriptors"])
        .parquet(f"{sf_dir}/descriptors.parquet")
        .where(DESCRIPTOR_GRID.contains("vec"))
        .withColumnRenamed("descriptor_id", "id")
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")

    curves = Curves(DESCRIPTOR_GRID, first_shifts(shifts, ALL_ROUNDS))
    sampled_queries, exact = audit.audit_sample(
        descriptors, descriptors.count(), AUDITED_DESCRIPTORS, K
    )
    candidates = WindowSearch(curves, K, exclude_self=True).candidates(
        sampled_queries, descriptors
    )
    return audit.recall_by_rounds(candidates, exact, (1, 2, 4, 8)).select(
        "n_rounds", "recall"
    )
