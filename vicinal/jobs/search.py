"""Nearest-neighbour search jobs for a single query vector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.functions.vectors import axis_columns
from vicinal.jobs.preparation import BLOCK_ROWS
from vicinal.operators.cells import blocks_near
from vicinal.operators.curves import Curves
from vicinal.operators.points import to_points, with_distance
from vicinal.operators.search import knn_exact, knn_search, search_vectors, z_candidates
from vicinal.plans.scratch import scratch_path
from vicinal.programs import save_blocks, search_to_text
from vicinal.sources.tables import POINT_GRID, SCHEMAS, first_shifts
from vicinal.sources.text import read_neighbours

QUERY = (1, 5, 3)
OTHER_QUERY = (1, 3, 5)
NEAR_DEFAULT_QUERY = (262_144, 262_144, 262_145)
TARGET_PART_VECTOR = (25, 10, 13)
MIN_PART_PRICE = 900


def knn_search_to_text(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the query's three approximate nearest neighbours as text and read the lines back."""
    output = output or scratch_path(spark, "output")
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")

    points = points.withColumnRenamed("point_id", "id")
    search_to_text(
        points, QUERY, 3, 4, output, grid=POINT_GRID, shifts=first_shifts(shifts, 4)
    )
    return read_neighbours(spark, output)


def knn_search_random_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the query's four approximate nearest neighbours, using randomly generated shifts."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    points = points.select("id", "vec")
    knn_df = knn_search(
        points, OTHER_QUERY, k=4, rounds=4, include_equal=False, grid=POINT_GRID
    )
    return knn_df.select(
        "rank", F.col("id").alias("point_id"), *axis_columns("vec", 3), "distance"
    )


def knn_search_without_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return four approximate nearest neighbours for each of two queries, without an id column."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")

    vectors = points.where(POINT_GRID.contains("vec")).select("vec")
    offsets = first_shifts(shifts, 4)
    first_df, second_df = (
        search_vectors(
            vectors, query, 4, shifts=offsets, include_equal=False, grid=POINT_GRID
        )
        .withColumn("query_no", F.lit(query_no))
        .select("query_no", "rank", *axis_columns("vec", 3), "dist_sq")
        for query_no, query in enumerate([OTHER_QUERY, NEAR_DEFAULT_QUERY], 1)
    )
    return first_df.union(second_df)


def knn_search_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the query's three exact nearest neighbours."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    knn_df = knn_exact(points, QUERY, 3).withColumnRenamed("id", "point_id")
    return knn_df.select(
        "rank", "point_id", *axis_columns("vec", 3), "dist_sq", "distance"
    )


def knn_search_blocks(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the points in blocks, then find three exact nearest neighbours with block pruning."""
    output = output or scratch_path(spark, "output")
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")

    points = points.select(F.col("point_id").alias("id"), "vec")
    blocks, directory = save_blocks(points, BLOCK_ROWS, output, grid=POINT_GRID)
    candidates = blocks_near(blocks, directory, QUERY, 3)
    knn_df = knn_exact(candidates, QUERY, 3).withColumnRenamed("id", "point_id")
    return knn_df.select(
        "rank", "point_id", *axis_columns("vec", 3), "dist_sq", "distance"
    )


def knn_search_from_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five parts approximately nearest to a target size, price and brand number."""
    parts = spark.read.parquet(f"{sf_dir}/part.parquet")

    coords = [
        F.col("p_size").cast("long"),
        F.try_subtract(F.floor("p_retailprice"), F.lit(MIN_PART_PRICE)),
        F.regexp_extract("p_brand", r"\ABrand#([0-9]+)\z", 1).try_cast("long"),
    ]
    points = (
        to_points(parts, coords, "p_partkey")
        .select("id", "vec")
        .where(POINT_GRID.contains())
    )
    knn_df = knn_search(
        points, TARGET_PART_VECTOR, k=5, rounds=4, seed=42, grid=POINT_GRID
    )
    return knn_df.select("rank", F.col("id").alias("p_partkey"), "dist_sq")


def search_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the candidates from each round of a search, to help explain its results."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    shifts = spark.read.schema(SCHEMAS["shifts"]).parquet(f"{sf_dir}/shifts.parquet")

    curves = Curves(POINT_GRID, first_shifts(shifts, 4))
    candidates = z_candidates(points, QUERY, 3, curves, include_equal=False)
    return with_distance(candidates, QUERY).select(
        "round_no", "side", "side_rank", F.col("id").alias("point_id"), "dist_sq"
    )


def distance_to_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's distance to the query, or null if the row's vector is malformed."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")

    return with_distance(points, QUERY, POINT_GRID).select(
        "point_id", "dist_sq", "distance"
    )
