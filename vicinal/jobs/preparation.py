"""Validation, profiling and data layout jobs that prepare a dataset for search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.functions.vectors import is_real_vector, axis_columns
from vicinal.operators import cells
from vicinal.operators import points as point_tables
from vicinal.operators.changes import as_changes
from vicinal.operators.curves import with_z_value, z_sort
from vicinal.operators.transforms import Quantizer
from vicinal.plans.scratch import scratch_path
from vicinal.programs import save_blocks, validate_table
from vicinal.sources.folders import Location
from vicinal.sources.tables import (
    DESCRIPTOR_GRID,
    MEASUREMENT_AXES,
    POINT_GRID,
    SCHEMAS,
)

MEASUREMENT_BITS = 14
BLOCK_ROWS = 256


def validate_points(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid points, quarantine the invalid ones, and return each row's status."""
    output = output or scratch_path(spark, "output")
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")

    accepted, rejected = validate_table(points, output, grid=POINT_GRID)
    validated = accepted.withColumn("status", F.lit("ok")).unionByName(rejected)
    return validated.select("point_id", "status", F.array_size("vec").alias("n_axes"))


def profile_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dataset's row counts, per-axis bounds and required key width."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")

    return point_tables.profile_points(points, POINT_GRID)


def fetch_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the stored vector and payload of each point referenced by a change record."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )
    changes = spark.read.schema(SCHEMAS["point_changes"]).parquet(
        f"{sf_dir}/point_changes.parquet"
    )
    changes = as_changes(changes.withColumnRenamed("point_id", "id"), POINT_GRID)

    matched = point_tables.fetch_rows(points, changes).withColumnRenamed(
        "id", "point_id"
    )
    return matched.select("point_id", *axis_columns("vec", 3), "source_id", "remark")


def line_items_as_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert line items to searchable (quantity, discount, tax) points with surrogate keys."""
    items = spark.read.parquet(f"{sf_dir}/lineitem.parquet")

    values = [F.col("l_quantity"), 100 * F.col("l_discount"), 100 * F.col("l_tax")]
    vec = F.array(*(F.round(value).try_cast("long") for value in values))
    valid_items = items.select("l_orderkey", vec.alias("vec")).where(
        POINT_GRID.contains("vec")
    )
    points = point_tables.with_row_id(valid_items, ["l_orderkey", "vec"], "point_id")
    return points.select("point_id", "l_orderkey", *axis_columns("vec", 3))


def z_sort_table(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the points in Z-order and return their keys and positions."""
    output = output or scratch_path(spark, "output")
    Location(spark, output).require_absent()
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    z_sorted = z_sort(points.select("id", "vec"), POINT_GRID).withColumnRenamed(
        "id", "point_id"
    )
    z_sorted.write.parquet(output)
    return (
        spark.read.schema(z_sorted.schema)
        .parquet(output)
        .select("point_id", "z", "z_pos")
    )


def z_keys_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each descriptor's 256-bit Z-order key in hexadecimal and its position on the curve."""
    descriptors = (
        spark.read.schema(SCHEMAS["descriptors"])
        .parquet(f"{sf_dir}/descriptors.parquet")
        .where(DESCRIPTOR_GRID.contains("vec"))
        .withColumnRenamed("descriptor_id", "id")
    )

    z_sorted = z_sort(descriptors, DESCRIPTOR_GRID).withColumnRenamed(
        "id", "descriptor_id"
    )
    return z_sorted.select("descriptor_id", F.lower(F.hex("z")).alias("z_hex"), "z_pos")


def z_block_layout(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the points in Z-ordered blocks of 256 rows, with an index of their bounding boxes."""
    output = output or scratch_path(spark, "output")
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")

    _, block_index = save_blocks(
        points, BLOCK_ROWS, output, grid=POINT_GRID, id_name="point_id"
    )
    bounds = [*axis_columns("low", 3, "low"), *axis_columns("high", 3, "high")]
    return block_index.select("block_no", "n_points", "z_min", "z_max", *bounds)


def z_range_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the Z-order curve into 32 ranges with equal row counts, for use as index shards."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    ranges = cells.range_splits(points, POINT_GRID, 32)
    return ranges.withColumnRenamed("first_id", "first_point_id")


def quantize_grid(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Quantize the measurements to an integer grid and save the quantizer for later queries."""
    output = output or scratch_path(spark, "output")
    Location(spark, output).require_absent()
    measurements = (
        spark.read.schema(SCHEMAS["measurements"])
        .parquet(f"{sf_dir}/measurements.parquet")
        .where(is_real_vector("vec", MEASUREMENT_AXES))
        .withColumnRenamed("measurement_id", "id")
    )

    quantizer = Quantizer.fit(measurements, MEASUREMENT_AXES, MEASUREMENT_BITS)
    quantizer.save(spark, output)
    quantized = with_z_value(
        quantizer.transform(measurements), quantizer.grid, "grid_vec"
    )
    coords = axis_columns("grid_vec", MEASUREMENT_AXES, "g")
    return quantized.select(F.col("id").alias("measurement_id"), *coords, "z")


def cell_pyramid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-cell counts and means at five resolutions, from exact duplicates to regions."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    summary = cells.cell_pyramid(points, POINT_GRID, (0, 4, 8, 12, 16))
    first_id = F.col("first_id").alias("first_point_id")
    return summary.select(
        "cell_bits", "cell_z", "n_points", first_id, *axis_columns("mean", 3, "mean")
    )


def occupied_cells_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the non-empty cell count at each resolution, to choose how many key bits to keep."""
    points = spark.read.schema(SCHEMAS["points"]).parquet(f"{sf_dir}/points.parquet")
    points = points.where(POINT_GRID.contains("vec")).withColumnRenamed(
        "point_id", "id"
    )

    return cells.occupied_cells(points, POINT_GRID)
