"""Tests for jobs on tables that are empty or small enough to verify by hand."""

import math

import numpy as np
import pytest
from tests.support import make_vectors_df, rows
from vicinal import Grid, blocks_near, knn_exact, programs, search_vectors
from vicinal.jobs import search
from vicinal.plans.sizing import create_small_df

TABLE_SCHEMAS = {
    "points": "point_id long, vec array<long>, class_no int, reading double",
    "query_points": "query_id long, vec array<long>",
    "measurements": "measurement_id long, vec array<double>",
    "point_changes": "point_id long",
    "shifts": "round_no long, shift_vec array<long>",
}
ZERO_SHIFTS = [(round_no, [0, 0, 0]) for round_no in range(8)]
# Four valid points on a line, at 0, 0, 3 and 7, and queries at 0 and 5.
SMALL_TABLE_ROWS = {
    "points": [
        (1, [0, 0, 0], 5, 10.0),
        (2, [0, 0, 0], 2, 20.0),
        (3, [0, 0, 3], 2, math.nan),
        (4, [0, 0, 7], 5, 60.0),
        (5, [0, -1, 0], 1, 0.0),
    ],
    "query_points": [(8, [0, 0, 0]), (9, [0, 0, 5]), (10, None)],
    "measurements": [
        (1, [0.0, 2.0, 0.0, 0.0]),
        (2, [1.0, 4.0, 0.0, 0.0]),
        (3, [1e70, None, 0.0, 0.0]),
        (4, [math.nan, None, math.inf, None]),
    ],
    "point_changes": [(3,), (3,), (77,)],
}


def save(spark, output_dir, tables):
    for name, schema in TABLE_SCHEMAS.items():
        records = (tables | {"shifts": ZERO_SHIFTS}).get(name, [])
        create_small_df(spark, records, schema).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def few(spark, tmp_path_factory):
    return save(spark, tmp_path_factory.mktemp("few"), SMALL_TABLE_ROWS)


@pytest.fixture(scope="module")
def no_points(spark, tmp_path_factory):
    tables = {
        "query_points": SMALL_TABLE_ROWS["query_points"][:1],
        "measurements": SMALL_TABLE_ROWS["measurements"][2:],
    }
    return save(spark, tmp_path_factory.mktemp("no_points"), tables)


def test_search_prunes_distant_blocks(spark, tmp_path):
    points_df = make_vectors_df(spark, {i: (i, i) for i in range(100)})
    blocks_df, directory_df = programs.save_blocks(
        points_df, 10, f"{tmp_path}/blocks", grid=Grid(2, 99)
    )
    nearby_df = blocks_near(blocks_df, directory_df, (44, 44), 3)
    assert set(rows(nearby_df, "block_no")) == {(3,), (4,)}
    assert rows(knn_exact(nearby_df, (44, 44), 3), "id") == [(43,), (44,), (45,)]


def test_search_without_ids_keeps_duplicates_and_breaks_ties_by_value(spark):
    vectors_df = create_small_df(
        spark, [([6],), ([4],), ([5],), ([4],), ([9],)], "place array<int>"
    )
    result_df = search_vectors(vectors_df, [5], 3, vec_col="place", include_equal=False)
    assert rows(result_df, "rank", "vec") == [(1, [4]), (2, [4]), (3, [6])]
