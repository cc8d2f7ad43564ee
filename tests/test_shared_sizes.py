"""Tests that table size statistics can be computed once and reused across joins."""

import pytest

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, rows
from vicinal import (
    Curves,
    Grid,
    knn_join,
    knn_join_exact,
    measure_tables,
    random_shifts,
)
from vicinal.operators import curve_join
from vicinal.plans import tiling

CURVES = Curves(Grid(3, 1000), random_shifts(3, 2))


def test_joins_reuse_precomputed_sizes(spark, monkeypatch):
    queries = make_skewed_vectors(80, 1)
    points = make_skewed_vectors(700, 2)
    queries_df = make_vectors_df(spark, queries, "query_id")
    points_df = make_vectors_df(spark, points)
    sizes = measure_tables(queries_df, points_df)
    assert (sizes.n_queries, sizes.n_points, sizes.dims) == (80, 700, 3)
    monkeypatch.setattr(
        tiling, "measure_sides", lambda _: pytest.fail("Measured again")
    )
    monkeypatch.setattr(
        curve_join, "partitions_of", lambda _: pytest.fail("Counted again")
    )
    approximate_df = knn_join(queries_df, points_df, 5, CURVES, sizes=sizes)
    assert rows(approximate_df) == brute_force.curve_knn(
        queries, points, 5, CURVES.shifts
    )
    expected = [
        row
        for q in sorted(queries)
        for row in brute_force.rank_candidates(q, queries[q], points, points, 5)
    ]
    assert rows(knn_join_exact(queries_df, points_df, 5, sizes=sizes)) == expected


@pytest.mark.parametrize(
    ("n_queries", "n_points", "k"), [(0, 5, 2), (5, 0, 2), (5, 5, 0)]
)
def test_precomputed_sizes_with_empty_input_or_zero_k(spark, n_queries, n_points, k):
    queries_df = make_vectors_df(spark, make_skewed_vectors(n_queries, 1), "query_id")
    points_df = make_vectors_df(spark, make_skewed_vectors(n_points, 2))
    sizes = measure_tables(queries_df, points_df)
    assert rows(knn_join(queries_df, points_df, k, CURVES, sizes=sizes)) == []
    assert rows(knn_join_exact(queries_df, points_df, k, sizes=sizes)) == []
