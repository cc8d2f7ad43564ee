"""Helpers for building, validating and profiling point tables."""

from collections.abc import Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinal.functions.vectors import (
    Grid,
    arithmetic_type,
    axes,
    is_real_vector,
    sum_of_squares,
)
from vicinal.operators.curves import DEFAULT_SHIFT_RANGE, with_z_value
from vicinal.plans.ordering import SortKeys, number_rows
from vicinal.plans.scratch import checkpoint
from vicinal.plans.skew import salted_join


def to_points(
    df: DataFrame, cols: Sequence[Column | str], id_col: str | None = None
) -> DataFrame:
    """Assemble ``cols`` into ``vec`` and add ``id``, preserving all other columns.

    Without ``id_col``, ids are assigned sequentially in vector order.
    """
    points = df.withColumn("vec", F.array(*cols))
    return (
        points.withColumn("id", F.col(id_col))
        if id_col
        else with_row_id(points, ["vec"])
    )


def with_row_id(df: DataFrame, order_by: SortKeys, output_col: str = "id") -> DataFrame:
    """Add consecutive zero-based row ids. Ties are broken by input order."""
    indexed = df.withColumn("_arrival", F.monotonically_increasing_id())
    return number_rows(indexed, [*order_by, "_arrival"], output_col).rows.drop(
        "_arrival"
    )


def fetch_rows(points: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the points whose ``id`` appears in ``ids_df``, ignoring duplicates in ``ids_df``."""
    # distinct() deduplicates hot keys on the map side, before the shuffle.
    return points.join(ids_df.select("id").distinct(), "id")


def squared_distance_to(points: DataFrame, query: Sequence[float]) -> Column:
    """Return the squared distance from ``vec`` to ``query``, an exact BIGINT for integer inputs."""
    is_integral = all(isinstance(value, Integral) for value in query)
    dtype = arithmetic_type(points) if is_integral else "double"
    pairs = zip(
        axes("vec", len(query), dtype),
        map(int if is_integral else float, query),
        strict=True,
    )
    return sum_of_squares(x - y for x, y in pairs)


def with_distance(
    points: DataFrame, query: Sequence[float], grid: Grid | None = None
) -> DataFrame:
    """Add ``dist_sq`` and the Euclidean ``distance`` to ``query``.

    With a ``grid``, vectors outside it get nulls. Without one, a malformed vector raises an error.
    """
    if grid:
        dist_sq = F.when(grid.contains(), squared_distance_to(points, query))
    else:
        error = F.raise_error(
            f"Every vector must hold exactly {len(query)} finite numbers"
        )
        is_valid = is_real_vector("vec", len(query))
        dist_sq = F.when(is_valid, squared_distance_to(points, query)).otherwise(error)
    return points.withColumn("dist_sq", dist_sq).withColumn(
        "distance", F.sqrt("dist_sq")
    )


def measure_grid(*dfs: DataFrame) -> Grid | None:
    """Infer the smallest grid that fits the input vectors, or return None if there are none."""
    stats = [
        df.agg(F.max(F.size("vec")), F.max(F.array_max("vec"))).first() for df in dfs
    ]
    stats = [row for row in stats if row[1] is not None]
    if not stats:
        return None
    return Grid(
        max(dims for dims, _ in stats), max(0, *(max_coord for _, max_coord in stats))
    )


def profile_points(
    points: DataFrame, grid: Grid, shift_range: int = DEFAULT_SHIFT_RANGE
) -> DataFrame:
    """Return one row per axis with table-level counts, the axis bounds and the required key bits.

    ``n_rows`` counts all rows; the other statistics cover only vectors inside the grid.
    """
    coords = axes("vec", grid.dims)
    vector_counts = points.groupBy(
        F.when(grid.contains(), F.col("vec")).alias("vec")
    ).count()
    bounds = [F.struct(F.min(x).alias("low"), F.max(x).alias("high")) for x in coords]
    totals = vector_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.isnotnull("vec"), F.col("count"))), F.lit(0)).alias(
            "n_valid"
        ),
        F.count("vec").alias("n_vectors"),
        F.array(*bounds).alias("bounds"),
    )
    return totals.select("*", F.posexplode("bounds").alias("axis_no", "axis")).select(
        "axis_no",
        "n_rows",
        "n_valid",
        "n_vectors",
        F.col("axis.low").alias("min_coord"),
        F.col("axis.high").alias("max_coord"),
        F.length(F.bin(F.col("axis.high") + (shift_range - 1))).alias("key_bits"),
    )


def locations(points: DataFrame, grid: Grid) -> DataFrame:
    """Deduplicate and checkpoint the vectors: ``z``, minimum ``id``, ``vec`` and ``n_points``.

    Duplicates are aggregated before the shuffle, so frequently repeated vectors do not cause skew.
    """
    return checkpoint(
        with_z_value(points, grid)
        .groupBy("z")
        .agg(
            F.min("id").alias("id"),
            F.array(*map(F.min, axes("vec", grid.dims))).alias("vec"),
            F.count("*").alias("n_points"),
        )
    )


def spread_to_points(
    points: DataFrame, location_df: DataFrame, grid: Grid
) -> DataFrame:
    """Left-join point ids to the columns of ``location_df`` on ``z``, with nulls if unmatched."""
    keyed = with_z_value(points, grid).select("id", "z")
    return salted_join(keyed, location_df, "z", "id", "left").drop("z")
