"""Vectors as lines of text, such as ``Vector(12, 0, 7)``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid
from vicinal.plans.ordering import number_rows
from vicinal.plans.scratch import checkpoint


def format_vector(vec_col: str = "vec") -> Column:
    """Format a vector column as a line of text."""
    coords = F.array_join(F.col(vec_col).cast("array<string>"), ", ")
    return F.concat(F.lit("Vector("), coords, F.lit(")"))


def parse_vector(line_col: str, grid: Grid) -> Column:
    """Parse a line into a vector, returning null if it is malformed or outside the grid.

    Coordinates are ASCII digits with any number of leading zeros. Spaces are allowed around them
    and at both ends of the line; any other whitespace is rejected.
    """
    coord_pattern = rf" *0*[0-9]{{1,{len(str(grid.max_coord))}}} *"
    well_formed = F.col(line_col).rlike(
        rf"\A *Vector\({','.join([coord_pattern] * grid.dims)}\) *\z"
    )
    vec = F.split(F.translate(line_col, "Vector() ", ""), ",").try_cast("array<long>")
    return F.when(well_formed & grid.contains(vec), vec)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of UTF-8 files as ``file_name``, zero-based ``line_no`` and ``line_text``."""
    return _with_line_no(_scan_text_files(spark, folder))


def read_vector_files(
    spark: SparkSession, folder: str, grid: Grid
) -> tuple[DataFrame, DataFrame]:
    """Parse a folder of vector files and return the valid points and the raw invalid lines.

    Points get sequential IDs from 0, ordered by file name and line number. Both DataFrames include
    ``file_name`` and ``line_no``.
    """
    parsed = _scan_text_files(spark, folder).withColumn(
        "vec", parse_vector("line_text", grid)
    )
    invalid_text = F.when(F.isnull("vec"), F.col("line_text"))
    lines = _with_line_no(parsed.withColumn("line_text", invalid_text))
    valid_lines = lines.dropna(subset="vec").drop("line_text")
    points = number_rows(valid_lines, ["file_name", "line_no"], "id").rows
    return points, lines.where(F.col("vec").isNull()).drop("vec")


def _scan_text_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _with_line_no(raw_lines: DataFrame) -> DataFrame:
    """Convert each line's position within its input split to a line number within its file.

    Only the line counts of the preceding splits are needed, so no task has to process a whole file.
    """
    lines = checkpoint(raw_lines)
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("n_lines"), F.max("line_no").alias("last"))
        .select(
            "file_name", "split", (running_total - 1 - F.col("last")).alias("offset")
        )
    )
    joined = lines.join(split_offsets, ["file_name", "split"])
    return joined.withColumn("line_no", F.col("line_no") + F.col("offset")).drop(
        "split", "offset"
    )


def write_neighbours(neighbours: DataFrame, folder: str) -> None:
    """Write one query's ``k`` neighbours to a single text file, nearest first.

    Fails if the folder already exists.
    """
    sorted_neighbours = neighbours.repartition(1).sortWithinPartitions("rank")
    sorted_neighbours.select(format_vector()).write.text(folder)


def read_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved neighbours as ``line_text``, with ``rank`` assigned in file and line order."""
    lines = number_rows(
        _scan_text_files(spark, folder), ["file_name", "split", "line_no"]
    ).rows
    return lines.select((F.col("position").cast("int") + 1).alias("rank"), "line_text")
