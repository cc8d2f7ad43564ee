"""Radius and bounding-box range queries.

A *location* is a distinct point vector, identified by the smallest id of the points that share it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.operators import range_join
from vicinal.operators.coded_ranges import radius_counts_coded
from vicinal.operators.matching import match_closest_first
from vicinal.operators.points import locations, spread_to_points
from vicinal.operators.range_join import CellPyramid
from vicinal.plans.scratch import scratch_path
from vicinal.sources.folders import Location
from vicinal.sources.tables import DESCRIPTOR_GRID, POINT_GRID, SCHEMAS

# Cell fan-out: counts benefit from resolving fully covered cells early, joins only from fewer passes.
FINE_STEPS = 64
WIDE_STEPS = 4096


def radius_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all locations within each query's radius."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    pyramid = CellPyramid(
        locations(points, POINT_GRID), POINT_GRID, max_children=WIDE_STEPS
    )
    pairs = range_join.radius_join(queries, pyramid, F.col("radius"))
    return pairs.withColumnRenamed("id", "location_id")


def radius_count_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the point count within 20,000 of each query, with a 10% tolerance on the radius."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    pyramid = CellPyramid(
        locations(points, POINT_GRID), POINT_GRID, max_children=FINE_STEPS
    )
    counts = range_join.radius_counts(queries, pyramid, 20_000, tolerance=2_000)
    return counts.withColumnRenamed("n_points", "n_estimate")


def box_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the points and distinct vectors in each box."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    boxes = (
        spark.read.schema(SCHEMAS["boxes"])
        .parquet(f"{sf_dir}/boxes.parquet")
        .where(POINT_GRID.contains("low_vec") & POINT_GRID.contains("high_vec"))
        .withColumnRenamed("box_id", "query_id")
    )

    pyramid = CellPyramid(
        locations(points, POINT_GRID), POINT_GRID, max_children=FINE_STEPS
    )
    counts = range_join.box_counts(boxes, pyramid)
    return counts.withColumnsRenamed(
        {"query_id": "box_id", "first_id": "first_point_id"}
    )


def distance_self_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all pairs of locations within distance 10 of each other."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    locations_df = locations(points, POINT_GRID)
    return range_join.pairs_within(
        locations_df, locations_df, 10, POINT_GRID, one_way=True
    ).select(
        F.least("id", "other_id").alias("location_a"),
        F.greatest("id", "other_id").alias("location_b"),
        "dist_sq",
        (F.col("n_points") * F.col("other_n_points")).alias("n_point_pairs"),
    )


def neighbour_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each point, count the other points within distance 20 and those with the same vector."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    counts = range_join.near_counts(
        locations(points, POINT_GRID), 20, POINT_GRID
    ).select(
        "z",
        (F.col("n_within") - 1).alias("n_near"),
        (F.col("n_points") - 1).alias("n_equal"),
    )
    return spread_to_points(points, counts, POINT_GRID).withColumnRenamed(
        "id", "point_id"
    )


def descriptor_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each descriptor's neighbours within distance 20, to identify common and rare patterns."""
    descriptors = (
        spark.read.schema(SCHEMAS["descriptors"])
        .parquet(f"{sf_dir}/descriptors.parquet")
        .where(DESCRIPTOR_GRID.contains("vec"))
        .withColumnRenamed("descriptor_id", "id")
    )

    counts = radius_counts_coded(
        descriptors.withColumnRenamed("id", "query_id"), descriptors, 20
    )
    return counts.select("query_id", F.col("n_points") - 1).toDF(
        "descriptor_id", "n_near"
    )


def match_one_to_one(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a greedy one-to-one matching of queries to points, as in case-control matching.

    Closest pairs are matched first. A query with no unmatched point within its radius gets nulls.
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

    pairs = match_closest_first(queries, points, POINT_GRID).withColumnRenamed(
        "id", "point_id"
    )
    pairs.write.parquet(output)
    return spark.read.schema(pairs.schema).parquet(output)
