import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, get_query_plan, rows
from vicinal import (
    Curves,
    Grid,
    knn_exact,
    knn_search,
    merge_candidates,
    random_shifts,
    z_candidates,
)
from vicinal.jobs.search import knn_search_random_shifts

SAMPLE_POINTS = dict(
    enumerate(
        [(0, 0, 0), (1, 2, 3), (1, 5, 4), (5, 5, 8), (1, 1, 2), (1, 2, 4), (3, 4, 5)]
    )
)


def ids(df, order_by="rank"):
    return [point_id for _, point_id in rows(df, order_by, "id")]


@pytest.mark.parametrize(
    ("query", "k", "expected"),
    [
        ((1, 3, 5), 4, [5, 1, 2, 6]),
        ((1, 5, 3), 3, [2, 1, 6]),
        ((1, 3, 5), 0, []),
        ((1, 3, 5), 10, [5, 1, 2, 6, 4, 3, 0]),
    ],
)
def test_search_returns_expected_neighbours(spark, query, k, expected):
    points_df = make_vectors_df(spark, SAMPLE_POINTS).withColumn(
        "note", F.concat(F.lit("row "), "id")
    )
    assert rows(knn_search(points_df, query, k), "rank", "id", "vec", "note") == [
        (rank, i, list(SAMPLE_POINTS[i]), f"row {i}")
        for rank, i in enumerate(expected, 1)
    ]
    assert ids(knn_exact(points_df, query, k)) == expected


@pytest.mark.parametrize(
    ("query", "k", "include_equal", "upper", "lower"),
    [
        ((9, 9, 9), 2, True, [], [3, 6, 2, 5]),
        ((0, 0, 1), 2, True, [4, 1, 5], [0]),
        ((1, 2, 3), 1, True, [1], [4]),
        ((1, 2, 3), 1, False, [5], [4]),
    ],
)
def test_candidate_window_boundaries(spark, query, k, include_equal, upper, lower):
    candidates_df = z_candidates(
        make_vectors_df(spark, SAMPLE_POINTS),
        query,
        k,
        Curves.unshifted(Grid(3, 9)),
        include_equal,
    )
    actual = [
        (side, i) for side, _, i in rows(candidates_df, "side", "side_rank", "id")
    ]
    assert actual == [("lower", i) for i in lower] + [("upper", i) for i in upper]


def test_shifted_curve_finds_missed_neighbour(spark):
    points_df = make_vectors_df(
        spark, dict(enumerate([(3, 4), (2, 7), (7, 3), (6, 6)]))
    )
    assert ids(knn_search(points_df, (4, 4), 1, rounds=0)) == [3]
    assert ids(knn_search(points_df, (4, 4), 1, shifts=[(0, 0), (1, 1)])) == [0]


@pytest.mark.parametrize(("dims", "k"), [(1, 3), (3, 3), (3, 501), (12, 3)])
@pytest.mark.parametrize("include_equal", [True, False])
def test_search_handles_heavily_duplicated_vector(
    spark, many_partitions, dims, k, include_equal
):
    points = make_skewed_vectors(1800, seed=2, dims=dims)
    query = brute_force.most_frequent(points.values())
    shifts = random_shifts(dims, 3)
    result_df = knn_search(
        make_vectors_df(spark, points),
        query,
        k,
        shifts=shifts,
        include_equal=include_equal,
    )
    expected = brute_force.curve_knn(
        {0: query}, points, k, shifts, include_equal=include_equal
    )
    assert rows(result_df, "rank", "id", "dist_sq") == [row[1:] for row in expected]


def test_empty_input_returns_no_rows_with_full_schema(spark):
    result_df = knn_search(make_vectors_df(spark, {}), (1, 2), 3)
    assert result_df.columns == ["id", "vec", "dist_sq", "distance", "rank"]
    assert result_df.count() == 0


@pytest.mark.parametrize(
    ("query", "k"), [((1, 2, 3), -1), ((1, -2, 3), 1), ((1, 2), 1)]
)
def test_rejects_invalid_arguments(spark, query, k):
    with pytest.raises(ValueError, match=r"negative|off"):
        knn_search(make_vectors_df(spark, SAMPLE_POINTS), query, k, grid=Grid(3, 9))


def test_merging_keeps_equal_vectors_with_different_ids(spark):
    merged_df = merge_candidates(
        make_vectors_df(spark, {1: (5,), 2: (5,)}),
        make_vectors_df(spark, {2: (5,), 3: (6,)}),
    )
    assert rows(merged_df) == [(1, [5]), (2, [5]), (3, [6])]


def test_search_prunes_columns_and_limits_rows_before_shuffle(spark, data_dir):
    plan = get_query_plan(knn_search_random_shifts(spark, data_dir))
    assert plan.count("ReadSchema") == 2
    assert plan.count("ReadSchema: struct<point_id:bigint,vec:array<bigint>>") == 2
    assert "row_number(), 8, Partial" in plan
    assert "Python" not in plan
