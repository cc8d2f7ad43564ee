"""Exact nearest-neighbour joins, and approximate joins with a guaranteed error bound."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.functions.vectors import axes, is_real_vector
from vicinal.operators import exact_join
from vicinal.operators.centres import two_nearest_anchors
from vicinal.operators.coded_join import knn_self_join_coded
from vicinal.plans.scratch import checkpoint, scratch_path
from vicinal.plans.skew import salted_join
from vicinal.sources.folders import Location
from vicinal.sources.tables import DESCRIPTOR_GRID, EMBEDDING_AXES, POINT_GRID, SCHEMAS

K = 4
MILLISECONDS_PER_STEP = 1000


def knn_join_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four exact nearest points for each query."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    neighbours = exact_join.knn_join_exact(queries, points, K)
    return neighbours.withColumnRenamed("id", "point_id").withColumn(
        "distance", F.sqrt("dist_sq")
    )


def knn_self_join_exact(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exact kNN graph of the points as an edge table."""
    output = output or scratch_path(spark, "output")
    Location(spark, output).require_absent()
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    graph = exact_join.knn_self_join_exact(points, K)
    edges = graph.withColumnsRenamed({"query_id": "point_id", "id": "neighbour_id"})
    edges.write.parquet(output)
    return spark.read.schema(edges.schema).parquet(output)


def knn_self_join_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the embeddings' exact kNN graph; a Z-order search has low recall in 64 dimensions."""
    embeddings = (
        spark.read.parquet(f"{sf_dir}/embeddings.parquet")
        .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
        .where(is_real_vector("vec", EMBEDDING_AXES))
    )

    graph = knn_self_join_coded(embeddings, K)
    return graph.withColumnsRenamed({"query_id": "vec_id", "id": "neighbour_id"})


def descriptor_exact_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the descriptors' exact kNN graph, using their clusters to prune most comparisons."""
    descriptors = (
        spark.read.schema(SCHEMAS["descriptors"])
        .parquet(f"{sf_dir}/descriptors.parquet")
        .where(DESCRIPTOR_GRID.contains("vec"))
        .withColumnRenamed("descriptor_id", "id")
    )

    graph = knn_self_join_coded(descriptors, K)
    return graph.withColumnsRenamed({"query_id": "descriptor_id", "id": "neighbour_id"})


def knn_join_chosen_measure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top four points for each query by Manhattan distance and by inner product."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    def top_k_by(measure: str) -> DataFrame:
        top_k = exact_join.knn_join_by(queries, points, K, measure)
        return top_k.select(F.lit(measure).alias("measure"), "*")

    return (
        top_k_by("manhattan")
        .union(top_k_by("inner_product"))
        .withColumnRenamed("id", "point_id")
    )


def knn_join_space_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each query's four nearest points in space and time, with one grid step as one second.

    Distances are in milliseconds. Squared distances exceed double precision but remain exact.
    """
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    def with_time_axis(df: DataFrame, time_col: str) -> DataFrame:
        coords = (x * MILLISECONDS_PER_STEP for x in axes("vec", POINT_GRID.dims))
        return df.dropna(subset=time_col).withColumn(
            "vec", F.array(*coords, F.unix_millis(time_col))
        )

    queries_4d = with_time_axis(queries, "asked_at")
    points_4d = with_time_axis(points, "seen_at")
    return exact_join.knn_join_exact(queries_4d, points_4d, K).withColumnRenamed(
        "id", "point_id"
    )


def knn_join_own_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact nearest neighbours with a per-query k, taken from ``want_k``."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    return exact_join.knn_join_own_k(queries, points, "want_k").withColumnRenamed(
        "id", "point_id"
    )


def knn_join_same_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each query's exact nearest neighbours among points with the same ``source_id``."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    neighbours = exact_join.knn_join_exact(queries, points, K, same="source_id")
    return neighbours.withColumnRenamed("id", "point_id")


def knn_join_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each query's exact nearest neighbours among points seen at or before query time."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    neighbours = exact_join.knn_join_exact(
        queries, points, K, as_of=("asked_at", "seen_at")
    )
    return neighbours.withColumnRenamed("id", "point_id")


def knn_join_target_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ten neighbours per query, with an overall recall of at least 95%.

    In three dimensions the exact join is the fastest one available, so the actual recall is 100%.
    """
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    return exact_join.knn_join_exact(queries, points, 10).withColumnRenamed(
        "id", "point_id"
    )


def knn_join_within_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return four neighbours per query, each within 1.5 times the exact distance for its rank."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    neighbours = exact_join.knn_join_exact(queries, points, K, factor=1.5)
    return neighbours.withColumnRenamed("id", "point_id")


def nearest_within_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snap each query to the nearest point within its radius, keeping unmatched queries."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    valid_queries = queries.where(POINT_GRID.contains("vec") & (F.col("radius") >= 0))
    nearest = exact_join.knn_join_exact(
        valid_queries, points, 1, max_dist_sq=F.pow("radius", 2)
    )
    attributes = points.select("id", "class_no", "remark")
    matches = salted_join(checkpoint(nearest), attributes, "id", "query_id")
    return (
        queries.select("query_id")
        .join(matches, "query_id", "left")
        .select(
            "query_id", F.col("id").alias("point_id"), "dist_sq", "class_no", "remark"
        )
    )


def closest_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 1000 closest query-point pairs, excluding exact matches."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    pairs = exact_join.closest_pairs(queries, points, 1000)
    return pairs.select("rank", "query_id", F.col("id").alias("point_id"), "dist_sq")


def nearest_anchor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nearest and second-nearest anchor for each point."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    anchors = spark.read.schema(SCHEMAS["anchors"]).parquet(f"{sf_dir}/anchors.parquet")
    anchors = anchors.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "anchor_id", "id"
    )

    return two_nearest_anchors(points, anchors).withColumnRenamed("id", "point_id")


def nearest_other_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each labelled point's nearest point of another class, to locate class boundaries."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    return exact_join.nearest_other_class(points, "class_no").withColumnRenamed(
        "id", "point_id"
    )
