"""kNN prediction jobs, and jobs that fit small models on full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.functions.vectors import is_real_vector, axis_columns
from vicinal.operators import centres, predict
from vicinal.operators.alignment import Motion, align_to
from vicinal.operators.transforms import Projection, learn_axis_weights
from vicinal.plans.scratch import scratch_path
from vicinal.sources.folders import Location
from vicinal.sources.tables import (
    DESCRIPTOR_GRID,
    MEASUREMENT_AXES,
    POINT_GRID,
    SCHEMAS,
)


def knn_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each query by majority vote of its five nearest labelled points."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    predictions = predict.knn_classify(queries, points, 5, "class_no")
    return predictions.withColumnRenamed("predicted", "predicted_class")


def knn_regress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the reading at each query from its four nearest points."""
    queries = spark.read.schema(SCHEMAS["query_points"]).parquet(
        f"{sf_dir}/query_points.parquet"
    )
    queries = queries.where(POINT_GRID.contains("vec"))
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    return predict.knn_regress(queries, points, 4, "reading")


def knn_choose_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute leave-one-out accuracy for several values of k and flag the best one."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    return predict.choose_k(points, (1, 3, 5, 9, 15), "class_no")


def knn_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each missing value from the four nearest complete measurements."""
    measurements = spark.read.schema(SCHEMAS["measurements"]).parquet(
        f"{sf_dir}/measurements.parquet"
    )

    imputed = predict.knn_impute(
        measurements.withColumnRenamed("measurement_id", "id"), MEASUREMENT_AXES, 4
    )
    return imputed.withColumnRenamed("id", "measurement_id")


def knn_classify_learned_scale(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Learn and save axis weights, then classify each measurement using the weighted distance."""
    output = output or scratch_path(spark, "output")
    Location(spark, output).require_absent()
    measurements = (
        spark.read.schema(SCHEMAS["measurements"])
        .parquet(f"{sf_dir}/measurements.parquet")
        .where(is_real_vector("vec", MEASUREMENT_AXES))
        .withColumnRenamed("measurement_id", "id")
    )

    weights, predictions = learn_axis_weights(
        measurements, MEASUREMENT_AXES, "class_no"
    )
    weights.save(spark, output)
    return predictions.withColumnsRenamed(
        {"id": "measurement_id", "predicted": "predicted_class"}
    )


def refine_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the anchors with ten k-means iterations over the points."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    anchors = spark.read.schema(SCHEMAS["anchors"]).parquet(f"{sf_dir}/anchors.parquet")
    anchors = anchors.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "anchor_id", "id"
    )

    refined = centres.refine_anchors(points, anchors, passes=10).withColumnRenamed(
        "id", "anchor_id"
    )
    return refined.select(
        "anchor_id", *axis_columns("vec", 3), "n_points", "mean_dist_sq"
    )


def farthest_point_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 16 centres that cover the dataset, using farthest-point sampling."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    return centres.farthest_point_centres(points, 16).withColumnRenamed(
        "id", "point_id"
    )


def learned_projection(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a projection of the descriptors to 3D, where Z-order search works well."""
    output = output or scratch_path(spark, "output")
    Location(spark, output).require_absent()
    descriptors = (
        spark.read.schema(SCHEMAS["descriptors"])
        .parquet(f"{sf_dir}/descriptors.parquet")
        .where(DESCRIPTOR_GRID.contains("vec"))
        .withColumnRenamed("descriptor_id", "id")
    )

    projection = Projection.fit(descriptors, DESCRIPTOR_GRID.dims, 3)
    projection.save(spark, output)
    projected = projection.transform(descriptors)
    return projected.select(
        F.col("id").alias("descriptor_id"), *axis_columns("projected", 3, "p")
    )


def learned_cells(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit 16 cells, then save their centres and the descriptors partitioned by cell."""
    output = output or scratch_path(spark, "output")
    Location(spark, output).require_absent()
    descriptors = (
        spark.read.schema(SCHEMAS["descriptors"])
        .parquet(f"{sf_dir}/descriptors.parquet")
        .where(DESCRIPTOR_GRID.contains("vec"))
        .withColumnRenamed("descriptor_id", "id")
    )

    cells = centres.LearnedCells.fit(descriptors, 16)
    cells.save(spark, f"{output}/centres")
    assignments = cells.transform(descriptors).withColumnRenamed("id", "descriptor_id")
    assignments.write.partitionBy("cell_no").parquet(f"{output}/vectors")
    saved = spark.read.schema(assignments.schema).parquet(f"{output}/vectors")
    return saved.select("descriptor_id", "cell_no", "dist_sq")


def align_point_sets(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rigidly align the queries to the points in ten iterations from a rough initial estimate.

    Writes the overall ``motion`` and the ``aligned`` queries with their matches under ``output``.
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

    initial_motion = Motion.shift((6, -4, 3))
    motion, transformed = align_to(
        queries, points, POINT_GRID, initial_motion, radius=50, passes=10
    )
    motion.save(spark, f"{output}/motion")
    coords = axis_columns("vec", POINT_GRID.dims)
    aligned = transformed.select(
        "query_id", *coords, F.col("id").alias("point_id"), "dist_sq"
    )
    aligned.write.parquet(f"{output}/aligned")
    return spark.read.schema(aligned.schema).parquet(f"{output}/aligned")
