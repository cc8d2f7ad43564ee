"""Test helpers for building small DataFrames, running SQL in DuckDB and comparing results."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vicinal.functions.vectors import Grid
from vicinal.plans.sizing import create_small_df


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def read_valid_vectors(
    path: str, id_col: str, grid: Grid
) -> dict[int, tuple[int, ...]]:
    """Read the vectors that fit the grid, keyed by ``id_col``. Validates in plain Python."""
    records = pq.read_table(path, columns=[id_col, "vec"]).to_pylist()
    return {
        row[id_col]: tuple(row["vec"])
        for row in records
        if grid.holds(row["vec"] or ())
    }


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in non_float_cols:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
        else:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )


def make_vectors_df(
    spark: SparkSession, vectors: dict, id_col: str = "id", dtype: str = "long"
) -> DataFrame:
    """Create a DataFrame with ``id_col`` and ``vec`` columns from an id-to-vector mapping."""
    return create_small_df(spark, vectors.items(), f"{id_col} long, vec array<{dtype}>")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def collect_vectors(df: DataFrame) -> dict:
    return {row.id: tuple(row.vec) for row in df.select("id", "vec").collect()}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def make_skewed_vectors(n: int, seed: int, dims: int = 3, top: int = 1000) -> dict:
    """Generate skewed vectors keyed by non-contiguous ids.

    About a third are duplicates of one point. The rest are tight clusters with distance ties,
    uniform outliers and grid corners.
    """
    rng = Random(seed)
    centres = [
        [Random(cluster * dims + axis).randint(0, top) for axis in range(dims)]
        for cluster in range(5)
    ]

    def sample_vector() -> tuple[int, ...]:
        u = rng.random()
        if u < 0.33:
            return tuple(centres[0])
        if u < 0.40:
            return tuple(rng.randint(0, top) for _ in range(dims))
        if u < 0.43:
            return (rng.choice([0, top]),) * dims
        return tuple(
            min(max(x + rng.randint(-6, 6), 0), top) for x in rng.choice(centres)
        )

    return {key - 2**40: sample_vector() for key in rng.sample(range(2**41), n)}
