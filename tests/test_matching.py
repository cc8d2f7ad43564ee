from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_vectors_df, make_skewed_vectors, rows, read_valid_vectors
from vicinal.functions.vectors import Grid
from vicinal.jobs import ranges
from vicinal.operators import matching
from vicinal.plans.ordering import number_within_groups
from vicinal.plans.sizing import create_small_df
from vicinal.sources.tables import POINT_GRID

GRID = Grid(dims=3, max_coord=1000)


def brute_force_greedy_matching(queries, points):
    ids = np.array(list(points))
    matrix = np.array(list(points.values())).reshape(-1, 3)
    pairs, matches, matched_point_ids = [], {}, set()
    for query_id, vec, radius in queries:
        if radius is not None and radius >= 0:
            sq_distances = np.square(matrix - vec).sum(axis=1)
            pairs += [
                (sq_distances[i], query_id, ids[i])
                for i in np.flatnonzero(sq_distances <= radius**2)
            ]
    for dist_sq, query_id, point_id in sorted(pairs):
        if query_id not in matches and point_id not in matched_point_ids:
            matches[query_id] = point_id, dist_sq
            matched_point_ids.add(point_id)
    return sorted(
        (query_id, *matches.get(query_id, (None, None))) for query_id, _, _ in queries
    )


def collect_matches(spark, queries, points):
    queries_df = create_small_df(
        spark, queries, "query_id long, vec array<long>, radius int"
    )
    return rows(
        matching.match_closest_first(queries_df, make_vectors_df(spark, points), GRID)
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the number of pending entries in each matching pass."""
    pending_counts = []
    original_undisputed = matching._undisputed

    def spy_undisputed(pending_df):
        pending_counts.append(pending_df.count())
        return original_undisputed(pending_df)

    monkeypatch.setattr(matching, "_undisputed", spy_undisputed)
    return pending_counts


def test_numbers_rows_within_groups_across_partitions(spark, many_partitions):
    df = spark.range(300).select(
        "id",
        F.when(F.col("id") % 3 == 0, F.col("id") % 7 - 3).otherwise(0).alias("key"),
    )
    ids_by_key = {
        key: [i for i, row_key in rows(df) if row_key == key] for key in range(-3, 4)
    }
    expected = sorted(
        (i, key, position)
        for key in ids_by_key
        for position, i in enumerate(ids_by_key[key])
    )
    assert rows(number_within_groups(df, "key", ["id"], "place")) == expected


def test_job_output_equals_brute_force_greedy_matching(spark, any_data_dir, tmp_path):
    output_path = str(tmp_path / "pairs")
    points = read_valid_vectors(
        f"{any_data_dir}/points.parquet", "point_id", POINT_GRID
    )
    queries_df = spark.read.parquet(f"{any_data_dir}/query_points.parquet").where(
        POINT_GRID.contains()
    )
    queries = [
        tuple(row) for row in queries_df.select("query_id", "vec", "radius").collect()
    ]
    ranges.match_one_to_one(spark, any_data_dir, output_path)
    output_df = spark.read.parquet(output_path)
    assert output_df.dtypes == [
        (name, "bigint") for name in ("query_id", "point_id", "dist_sq")
    ]
    assert rows(output_df) == brute_force_greedy_matching(queries, points)


def test_component_exceeding_task_limit_takes_multiple_passes(
    spark, many_partitions, monkeypatch, passes
):
    monkeypatch.setattr(matching, "MAX_TASK_ENTRIES", 150)
    rng = Random(0)
    points = make_skewed_vectors(200, 1)
    radii = [None, -1, 0, 4, 9, 9, 9, 30]
    queries = [
        (i, vec, rng.choice(radii)) for i, vec in make_skewed_vectors(260, 2).items()
    ]
    assert collect_matches(spark, queries, points) == brute_force_greedy_matching(
        queries, points
    )
    assert len(passes) > 1


def test_large_component_is_matched_in_parallel_across_regions(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(matching, "MAX_TASK_ENTRIES", 1500)
    vectors = (
        np.random.default_rng(0).integers((500, 500, 1), size=(12_000, 3)).tolist()
    )
    points = dict(enumerate(vectors[:4000]))
    queries = [(i, vec, 20) for i, vec in enumerate(vectors[4000:])]
    assert collect_matches(spark, queries, points) == brute_force_greedy_matching(
        queries, points
    )
    assert passes[0] > 40 * 1500 and len(passes) <= 4


def test_queries_near_hot_vector_are_matched_in_one_pass(spark, monkeypatch, passes):
    monkeypatch.setattr(matching, "MAX_TASK_ENTRIES", 10)
    points = {i: (5, 5, 5) for i in range(3000)} | {
        -i: (5, 5, 8 + i) for i in range(1, 20)
    }
    queries = [(i, (5, 5 + i % 3, 5), 40) for i in range(900)]
    expected_order = sorted(range(900), key=lambda i: (i % 3, i))
    actual = collect_matches(spark, queries, points)
    assert actual == sorted(
        (i, point_id, (i % 3) ** 2) for point_id, i in enumerate(expected_order)
    )
    assert passes == [600]


def test_ties_between_equidistant_vectors_are_broken_by_point_id(spark):
    points = {1: (0, 0, 0), 4: (0, 0, 0), 5: (0, 0, 0), 2: (2, 0, 0), 3: (2, 0, 0)}
    queries = [(i, (1, 0, 0), 1) for i in range(1, 7)]
    assert collect_matches(spark, queries, points) == [
        *((i, i, 1) for i in range(1, 6)),
        (6, None, None),
    ]


def test_handles_empty_inputs(spark):
    assert collect_matches(spark, [(1, (0, 0, 0), 5)], {}) == [(1, None, None)]
    assert collect_matches(spark, [], {1: (0, 0, 0)}) == []
