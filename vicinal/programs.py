"""End-to-end jobs that take unvalidated input and save a result.

Each job validates every vector, drops or quarantines those outside the grid, and fails fast if the
output folder already exists.

A search generates new random shifts below ``shift_range`` unless it is given a ``seed`` or explicit
``shifts``. They are saved with the result and can be loaded with :func:`read_shifts` to reproduce
the run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid
from vicinal.operators.cells import block_directory, with_block_no
from vicinal.operators.curve_index import CurveIndex
from vicinal.operators.curve_join import knn_join
from vicinal.operators.curves import DEFAULT_SHIFT_RANGE, Curves, Shifts, random_shifts
from vicinal.operators.search import knn_search, search_vectors
from vicinal.plans.scratch import checkpoint
from vicinal.sources.folders import Location
from vicinal.sources.text import read_vector_files, write_neighbours

# Readers of the output folder skip files whose names start with an underscore.
_SHIFTS_FILE = "_shifts.json"


def search_to_text(
    points: DataFrame,
    query: Sequence[int],
    k: int,
    rounds: int,
    output: str,
    *,
    grid: Grid,
    shifts: Shifts | None = None,
    seed: int | None = None,
    shift_range: int = DEFAULT_SHIFT_RANGE,
    include_equal: bool = False,
) -> DataFrame:
    """Save the approximate ``k`` nearest neighbours of ``query`` as text lines, and return them.

    The ``id`` column is optional; the result includes it only if ``points`` does.
    """
    folder = Location(points.sparkSession, output)
    folder.require_absent()
    shifts = _build_curves(grid, rounds, shifts, seed, shift_range).shifts
    valid_df = points.where(grid.contains())
    search_fn = search_vectors
    if "id" in points.columns:
        search_fn = knn_search
        valid_df = valid_df.select("id", "vec")
    neighbours = checkpoint(
        search_fn(
            valid_df, query, k, shifts=shifts, include_equal=include_equal, grid=grid
        )
    )
    write_neighbours(neighbours, output)
    (folder / _SHIFTS_FILE).write_json(shifts)
    return neighbours


def search_files_to_text(
    spark: SparkSession,
    folder: str,
    query: Sequence[int],
    k: int,
    rounds: int,
    output: str,
    *,
    grid: Grid,
    shifts: Shifts | None = None,
    seed: int | None = None,
    shift_range: int = DEFAULT_SHIFT_RANGE,
    include_equal: bool = False,
) -> DataFrame:
    """Run :func:`search_to_text` on the vectors in a folder of text files."""
    Location(spark, output).require_absent()
    shifts = _build_curves(grid, rounds, shifts, seed, shift_range).shifts
    points, _ = read_vector_files(spark, folder, grid)
    return search_to_text(
        points,
        query,
        k,
        rounds,
        output,
        grid=grid,
        shifts=shifts,
        include_equal=include_equal,
    )


def join_to_table(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    rounds: int,
    output: str,
    *,
    grid: Grid,
    shifts: Shifts | None = None,
    seed: int | None = None,
    shift_range: int = DEFAULT_SHIFT_RANGE,
    include_equal: bool = False,
) -> DataFrame:
    """Save each query's approximate ``k`` nearest neighbours as Parquet, and return the table."""
    folder = Location(points.sparkSession, output)
    folder.require_absent()
    curves = _build_curves(grid, rounds, shifts, seed, shift_range)
    queries = queries.where(grid.contains())
    points = points.where(grid.contains())
    neighbours = knn_join(queries, points, k, curves, include_equal=include_equal)
    neighbours = neighbours.withColumn("distance", F.sqrt("dist_sq"))
    neighbours.write.parquet(output)
    (folder / _SHIFTS_FILE).write_json(curves.shifts)
    return points.sparkSession.read.schema(neighbours.schema).parquet(output)


def read_shifts(spark: SparkSession, output: str) -> Shifts:
    """Read the shifts used by a saved search or join, with the unshifted round first."""
    return (Location(spark, output) / _SHIFTS_FILE).read_json()


def search_index(
    queries: DataFrame, index_path: str, k: int, *, include_equal: bool = True
) -> DataFrame:
    """Run a kNN join against a saved index, using the grid and shifts stored with it."""
    index = CurveIndex.open(queries.sparkSession, index_path)
    valid_df = queries.where(index.curves.grid.contains())
    return index.knn_join(valid_df, k, include_equal=include_equal)


def import_vector_files(
    spark: SparkSession, folder: str, output: str, *, grid: Grid
) -> tuple[DataFrame, DataFrame]:
    """Parse text files; save valid lines under ``points`` and invalid ones under ``quarantine``."""
    Location(spark, output).require_absent()
    points, bad_lines = read_vector_files(spark, folder, grid)
    points.write.parquet(f"{output}/points")
    bad_lines.write.parquet(f"{output}/quarantine")
    return (
        spark.read.schema(points.schema).parquet(f"{output}/points"),
        spark.read.schema(bad_lines.schema).parquet(f"{output}/quarantine"),
    )


def validate_table(
    df: DataFrame, output: str, *, grid: Grid
) -> tuple[DataFrame, DataFrame]:
    """Save valid rows under ``points`` and the rest, with a ``status``, under ``quarantine``."""
    spark = df.sparkSession
    Location(spark, output).require_absent()
    valid_df = df.where(grid.contains())
    invalid_df = df.where(~grid.contains()).withColumn("status", grid.status())
    valid_df.write.parquet(f"{output}/points")
    invalid_df.write.parquet(f"{output}/quarantine")
    return (
        spark.read.schema(valid_df.schema).parquet(f"{output}/points"),
        spark.read.schema(invalid_df.schema).parquet(f"{output}/quarantine"),
    )


def save_blocks(
    points: DataFrame, block_rows: int, output: str, *, grid: Grid, id_name: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Save Z-ordered blocks under ``points`` and their bounding boxes under ``directory``."""
    spark = points.sparkSession
    Location(spark, output).require_absent()
    valid_df = points.where(grid.contains()).withColumnRenamed(id_name, "id")
    blocks = with_block_no(valid_df, grid, block_rows).withColumnRenamed("id", id_name)
    blocks.write.parquet(f"{output}/points")
    saved_df = spark.read.schema(blocks.schema).parquet(f"{output}/points")
    directory = block_directory(saved_df, grid)
    directory.write.parquet(f"{output}/directory")
    return saved_df, spark.read.schema(directory.schema).parquet(f"{output}/directory")


def _build_curves(
    grid: Grid, rounds: int, shifts: Shifts | None, seed: int | None, shift_range: int
) -> Curves:
    if shifts is None:
        shifts = random_shifts(grid.dims, rounds, seed, shift_range)
    if len(shifts) < rounds:
        raise ValueError(
            f"{rounds} rounds were asked for, but only {len(shifts)} shifts given"
        )
    return Curves(grid, shifts[: max(rounds, 1)])
