import re

import pytest

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, get_query_plan, rows
from vicinal import (
    Curves,
    Grid,
    WindowSearch,
    knn_join,
    knn_join_until_stable,
    knn_self_join,
    random_shifts,
    recall_at_k,
)
from vicinal.functions import steps
from vicinal.operators import curve_join
from vicinal.plans import sections, tasks
from vicinal.plans.sizing import create_small_df


def curves(dims=3, n_rounds=3):
    return Curves(Grid(dims, 1000), random_shifts(dims, n_rounds))


@pytest.fixture
def like_a_large_table(monkeypatch):
    """Simulate a large table: force many sections, sparse sampling and hot-section replication."""
    monkeypatch.setattr(sections, "MIN_SECTION_ROWS", 1)
    monkeypatch.setattr(sections, "WANTED_OVERLAP_RATIO", 8)
    monkeypatch.setattr(sections, "MIN_MARK_SPACING", 4)
    monkeypatch.setattr(tasks, "MAX_MATCHES_PER_TASK", 300)
    monkeypatch.setattr(curve_join, "MAX_LISTED_PROBES", 200)


@pytest.mark.parametrize("dims", [3, 10])
@pytest.mark.parametrize("include_equal", [True, False])
def test_candidate_windows_match_brute_force(
    spark, like_a_large_table, dims, include_equal
):
    points = make_skewed_vectors(400, 1, dims)
    queries = make_skewed_vectors(120, 2, dims)
    search = WindowSearch(curves(dims), 3, include_equal)
    candidates_df = search.candidates(
        make_vectors_df(spark, queries, "query_id"), make_vectors_df(spark, points)
    )
    assert rows(
        candidates_df, "query_id", "round_no", "side", "side_rank", "id"
    ) == brute_force.candidate_windows(
        queries, points, 3, search.curves.shifts, include_equal
    )


@pytest.mark.parametrize("dims", [3, 10])
def test_partitions_by_position_when_table_is_too_large_to_sample(
    spark, like_a_large_table, monkeypatch, dims
):
    monkeypatch.setattr(sections, "MAX_MARK_BYTES", 2000)
    monkeypatch.setattr(steps, "MAX_INLINE_CUTS", 2)
    points = make_skewed_vectors(400, 1, dims)
    queries = make_skewed_vectors(120, 2, dims)
    queries_df = make_vectors_df(spark, queries, "query_id")
    points_df = make_vectors_df(spark, points)
    result_df = knn_join(queries_df, points_df, 3, curves(dims), include_equal=False)
    assert rows(result_df) == brute_force.curve_knn(
        queries, points, 3, curves(dims).shifts, include_equal=False
    )


@pytest.mark.parametrize("n_points", [1, 5, 300])
def test_self_join_excludes_point_from_its_own_window(
    spark, like_a_large_table, n_points
):
    points = make_skewed_vectors(n_points, 3)
    expected = brute_force.curve_knn(
        points, points, 2, curves().shifts, exclude_self=True
    )
    assert rows(knn_self_join(make_vectors_df(spark, points), 2, curves())) == expected


@pytest.mark.parametrize("n_rounds", [1, 5])
def test_queries_stop_early_when_neighbours_converge(spark, n_rounds):
    points = make_skewed_vectors(400, 6)
    queries = make_skewed_vectors(80, 7)
    shifts = random_shifts(3, n_rounds)
    results_by_round = [
        brute_force.curve_knn(queries, points, 2, shifts[: r + 1])
        for r in range(n_rounds)
    ]
    expected = []
    for q in sorted(queries):
        query_results = [
            [row for row in result if row[0] == q] for result in results_by_round
        ]
        last_round = next(
            (r for r in range(1, n_rounds) if query_results[r] == query_results[r - 1]),
            n_rounds - 1,
        )
        expected += [(*row, last_round) for row in query_results[last_round]]
    queries_df = make_vectors_df(spark, queries, "query_id")
    points_df = make_vectors_df(spark, points)
    assert (
        rows(knn_join_until_stable(queries_df, points_df, 2, curves(3, n_rounds)))
        == expected
    )


def test_generates_curves_from_round_count(spark):
    points = make_skewed_vectors(200, 1, 2)
    queries = make_skewed_vectors(30, 2, 2, top=5000)
    result_df = knn_join(
        make_vectors_df(spark, queries, "query_id"),
        make_vectors_df(spark, points),
        2,
        3,
    )
    assert rows(result_df) == brute_force.curve_knn(
        queries, points, 2, random_shifts(2, 3)
    )


def test_zero_k_returns_no_rows(spark):
    assert (
        knn_self_join(
            make_vectors_df(spark, make_skewed_vectors(20, 8)), 0, curves()
        ).count()
        == 0
    )


def test_join_shuffles_each_side_and_candidates_once(spark, like_a_large_table):
    vectors = make_skewed_vectors(500, 9)
    plan = get_query_plan(
        knn_join(
            make_vectors_df(spark, vectors, "query_id"),
            make_vectors_df(spark, vectors),
            2,
            curves(),
        )
    )
    assert plan.count(") Exchange") == 3
    for forbidden_node in (
        "BatchEvalPython",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden_node not in plan


def test_self_join_shuffles_input_once(spark, like_a_large_table):
    plan = get_query_plan(
        knn_self_join(make_vectors_df(spark, make_skewed_vectors(500, 9)), 2, curves())
    )
    assert plan.count(") Exchange") == 2


def test_recall_includes_queries_with_no_hits(spark):
    schema = "query_id long, id long, dist_sq long"
    exact_df = create_small_df(
        spark, [(1, 1, 1), (1, 2, 4), (2, 1, 0), (3, 1, 1)], schema
    )
    approx_df = create_small_df(spark, [(1, 1, 1), (1, 3, 16), (2, 9, 0)], schema)
    expected = [(1, 1, 0.5, 2.0), (2, 0, 0.0, 1.0), (3, 0, 0.0, None)]
    assert rows(recall_at_k(approx_df, exact_df)) == expected
