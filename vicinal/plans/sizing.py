"""Helpers for table statistics, choosing parallelism and size-bounded collects."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vicinal.functions.vectors import is_empty_or_has_null

_MIN_ROWS_TO_REPARTITION = 25_000
_MAX_SAMPLE_FRACTION = 0.1
_SMALL_TABLE_ROWS = 200


class JoinSizes(NamedTuple):
    """Statistics on both input tables that are needed to plan a join."""

    n_points: int
    n_queries: int
    max_k: int
    mean_k: float
    point_partitions: int
    query_partitions: int
    dims: int


def measure_tables(queries: DataFrame, points: DataFrame) -> JoinSizes:
    """Validate both tables and compute their statistics in one scan, for reuse across joins."""
    tagged_points = points.select(F.lit(True).alias("_is_point"), "vec")
    tagged_queries = queries.select(
        F.lit(False).alias("_is_point"), "vec", F.lit(1).alias("_k")
    )
    return measure_sides(
        tagged_points.unionByName(tagged_queries, allowMissingColumns=True)
    )


def measure_sides(union_df: DataFrame) -> JoinSizes:
    """Compute statistics for a union of points (``_is_point`` true) and queries (with ``_k``)."""
    with_partition_id = union_df.withColumn("_part", F.spark_partition_id())
    is_point = F.col("_is_point")
    max_abs_value = F.greatest(-F.array_min("vec").cast("double"), F.array_max("vec"))
    *stats, min_dims, max_dims, n_invalid = with_partition_id.agg(
        F.count_if(is_point),
        F.count_if(~is_point),
        F.max("_k"),
        F.avg("_k"),
        partitions_of(is_point),
        partitions_of(~is_point),
        F.min(F.size("vec")),
        F.max(F.size("vec")),
        F.count_if(is_empty_or_has_null("vec") | (max_abs_value >= math.inf)),
    ).first()
    if n_invalid or min_dims != max_dims:
        raise ValueError(
            "All vectors must have the same length and hold finite numbers only"
        )
    return JoinSizes(*stats, dims=max_dims)


def task_count(df: DataFrame) -> int:
    """Return the number of tasks needed for a small table to use the whole cluster."""
    return df.sparkSession.sparkContext.defaultParallelism


def partition_count(df: DataFrame) -> int:
    """Return the partition count for a shuffle of rows that are small but expensive to process.

    An explicit count keeps adaptive query execution from coalescing partitions that look small.
    """
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), task_count(df)
    )


def partitions_of(side_filter: Column) -> Column:
    """Count the partitions of one side of a union, given their ids in ``_part``."""
    partition_id = F.when(side_filter, F.col("_part"))
    return F.coalesce(F.max(partition_id) - F.min(partition_id) + 1, F.lit(0))


def ensure_parallelism(
    df: DataFrame, key: str, n_rows: int, n_partitions: int
) -> DataFrame:
    """Repartition a table of expensive rows if it has too few partitions to use the cores."""
    if n_rows > _MIN_ROWS_TO_REPARTITION and 2 * n_partitions <= task_count(df):
        return df.repartition(task_count(df), key)
    return df


def sample_fraction(target_rows: float, n_rows: int) -> float:
    """Return the fraction that samples about ``target_rows`` rows, capped for non-tiny tables."""
    return min(
        target_rows, max(n_rows * _MAX_SAMPLE_FRACTION, _SMALL_TABLE_ROWS), n_rows
    ) / max(n_rows, 1)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
