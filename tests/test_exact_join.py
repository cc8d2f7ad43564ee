import math
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, get_query_plan, rows
from vicinal import (
    Curves,
    Grid,
    Measure,
    closest_pairs,
    knn_exact,
    knn_join,
    knn_join_by,
    knn_join_coded,
    knn_join_exact,
    knn_join_few,
    knn_join_own_k,
    knn_self_join_blocks,
    knn_self_join_exact,
    nearest_other_class,
    random_shifts,
)
from vicinal.kernels import kdtree
from vicinal.kernels.layouts import BoxLayout, PivotLayout
from vicinal.kernels.matches import Points, Queries, distances
from vicinal.kernels.measures import MEASURES
from vicinal.operators import exact_join
from vicinal.plans import tasks, tiling
from vicinal.plans.sizing import create_small_df

POINTS = make_skewed_vectors(1200, seed=1)
QUERIES = make_skewed_vectors(150, seed=2)


@pytest.fixture(autouse=True)
def like_a_large_table(monkeypatch):
    """Simulate a large table by lowering the planner's thresholds.

    Forces sparse sampling, many tiles, a bound-tightening pass, and tile splitting and replication.
    """
    monkeypatch.setattr(tiling, "SAMPLE_ROWS_PER_TILE", 16)
    monkeypatch.setattr(tiling, "MANY_TILES", 4)
    monkeypatch.setattr(tiling, "MAX_MEAN_VISITS", 1.5)
    monkeypatch.setattr(tasks, "MAX_MATCHES_PER_TASK", 1500)
    for layout in BoxLayout, PivotLayout:
        monkeypatch.setattr(layout, "max_tiles", 10)
        monkeypatch.setattr(layout, "max_tile_rows", 70)


def make_tagged_df(spark, vectors, id_col, tags, tag_type):
    records = [(i, vector, tags[i]) for i, vector in vectors.items()]
    return create_small_df(
        spark, records, f"{id_col} long, vec array<long>, tag {tag_type}"
    )


def join(spark, k, **options):
    return knn_join_exact(
        make_vectors_df(spark, QUERIES, "query_id"),
        make_vectors_df(spark, POINTS),
        k,
        **options,
    )


def test_matches_brute_force_without_cross_join(spark):
    result_df = join(spark, 4)
    assert "Cartesian" not in get_query_plan(
        result_df
    ) and "NestedLoop" not in get_query_plan(result_df)
    assert rows(result_df) == brute_force.brute_force_knn(QUERIES, POINTS, 4)


def test_queries_far_from_all_points(spark):
    distant_queries = {
        q: [50 * x - 30_000 for x in vector] for q, vector in QUERIES.items()
    }
    result_df = knn_join_exact(
        make_vectors_df(spark, distant_queries, "query_id"),
        make_vectors_df(spark, POINTS),
        2,
    )
    assert rows(result_df) == brute_force.brute_force_knn(distant_queries, POINTS, 2)


def test_excludes_equal_points_and_applies_max_distance(spark):
    assert rows(
        join(spark, 3, include_equal=False, max_dist_sq=2)
    ) == brute_force.brute_force_knn(
        QUERIES,
        POINTS,
        3,
        lambda q, p: 0 < brute_force.dist_sq(QUERIES[q], POINTS[p]) <= 2,
    )


@pytest.mark.parametrize(("dims", "longest_list"), [(2, 1024), (2, 2), (20, 1024)])
def test_self_join_on_float_vectors_matches_brute_force(
    spark, monkeypatch, dims, longest_list
):
    monkeypatch.setattr(exact_join, "MAX_LIST_LENGTH", longest_list)
    points = {
        i: [x / 7 - 1e6 for x in v]
        for i, v in make_skewed_vectors(500, 3, dims).items()
    }
    result_df = knn_self_join_exact(make_vectors_df(spark, points, dtype="double"), 3)
    assert rows(result_df) == brute_force.brute_force_knn_graph(points, 3)


def test_supports_unbounded_per_query_k(spark):
    k_by_query = {q: Random(q).choice([None, -1, 0, 1, 7, 7, 60]) for q in QUERIES}
    k_by_query[min(QUERIES)] = 2**31 - 1
    queries_df = make_tagged_df(spark, QUERIES, "query_id", k_by_query, "int")
    result_df = knn_join_own_k(queries_df, make_vectors_df(spark, POINTS), "tag")
    assert rows(result_df) == sorted(
        row
        for q, k in k_by_query.items()
        for row in brute_force.rank_candidates(q, QUERIES[q], POINTS, POINTS, k or 0)
    )


def test_grouped_join_matches_only_within_group(spark):
    group_keys = [None, -1, 0, 0, 0, 2**32, 2**62, 2**62 + 1, -(2**63)]
    group_by_id = {
        i: Random(i).choice([*group_keys, i % 90]) for i in [*POINTS, *QUERIES]
    }
    queries_df = make_tagged_df(spark, QUERIES, "query_id", group_by_id, "long")
    result_df = knn_join_exact(
        queries_df,
        make_tagged_df(spark, POINTS, "id", group_by_id, "long"),
        3,
        same="tag",
    )
    assert rows(result_df) == brute_force.brute_force_knn(
        QUERIES,
        POINTS,
        3,
        lambda q, p: group_by_id[q] is not None and group_by_id[q] == group_by_id[p],
    )


@pytest.mark.parametrize("smaller_ids_come_later", [False, True])
def test_as_of_join_excludes_future_points(spark, smaller_ids_come_later):
    def make_timestamp(i):
        hours = -i // 2**35 if smaller_ids_come_later else Random(i).randrange(40)
        return (
            None
            if i % 19 == 0
            else datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)
        )

    timestamps = {i: make_timestamp(i) for i in [*POINTS, *QUERIES]}
    queries_df = make_tagged_df(spark, QUERIES, "query_id", timestamps, "timestamp")
    points_df = make_tagged_df(spark, POINTS, "id", timestamps, "timestamp")
    result_df = knn_join_exact(queries_df, points_df, 3, as_of=("tag", "tag"))
    assert rows(result_df) == brute_force.brute_force_knn(
        QUERIES,
        POINTS,
        3,
        lambda q, p: timestamps[q] and timestamps[p] and timestamps[p] <= timestamps[q],
    )


def test_neighbours_are_within_approximation_factor(spark):
    exact = brute_force.brute_force_knn(QUERIES, POINTS, 4)
    actual = rows(join(spark, 4, factor=1.5))
    assert len({(q, i) for q, _, i, _ in actual}) == len(exact)
    for (q, rank, i, dist_sq), exact_row in zip(actual, exact, strict=True):
        assert (q, rank) == exact_row[:2]
        assert (
            brute_force.dist_sq(QUERIES[q], POINTS[i]) == dist_sq <= 2.25 * exact_row[3]
        )


def test_result_is_independent_of_query_partitioning(spark):
    expected = brute_force.brute_force_knn(QUERIES, POINTS, 10)
    for n_partitions in 1, 7:
        queries_df = make_vectors_df(spark, QUERIES, "query_id").repartition(
            n_partitions
        )
        assert (
            rows(knn_join_exact(queries_df, make_vectors_df(spark, POINTS), 10))
            == expected
        )


def test_grouped_join_has_no_distance_limit(spark):
    points = [(1, [1e150], 1), (2, [0.0], 2)]
    points = create_small_df(spark, points, "id long, vec array<double>, tag long")
    queries = create_small_df(
        spark, [(9, [0.0], 1)], "query_id long, vec array<double>, tag long"
    )
    assert rows(knn_join_exact(queries, points, 2, same="tag")) == [(9, 1, 1, 1e150**2)]


@pytest.mark.parametrize("n_points", [1, 3, 500])
def test_block_self_join_matches_brute_force(spark, monkeypatch, n_points):
    monkeypatch.setattr(exact_join, "MAX_BLOCK_VALUES", 1500)
    points = {
        i: [x / 7 - 1e6 for x in v]
        for i, v in make_skewed_vectors(n_points, 3, 20).items()
    }
    result_df = knn_self_join_blocks(make_vectors_df(spark, points, dtype="double"), 3)
    assert get_query_plan(result_df).count(") Exchange") == 2
    assert rows(result_df) == brute_force.brute_force_knn_graph(points, 3)


@pytest.mark.parametrize("most_queries", [1000, 10])
def test_knn_join_few_returns_top_k_per_group(spark, monkeypatch, most_queries):
    monkeypatch.setattr(exact_join, "MAX_FEW_QUERIES", most_queries)
    points_df = make_vectors_df(spark, POINTS).withColumn(
        "half", F.pmod("id", F.lit(2))
    )
    result_df = knn_join_few(
        make_vectors_df(spark, QUERIES, "query_id"), points_df, 2, per="half"
    )
    assert rows(result_df, "half", "query_id", "rank", "id", "dist_sq") == [
        (half, *row)
        for half in (0, 1)
        for row in brute_force.brute_force_knn(
            QUERIES, POINTS, 2, lambda _, p, h=half: p % 2 == h
        )
    ]


def test_nearest_other_class_with_imbalanced_labels(spark):
    points = make_skewed_vectors(400, 4)
    labels = {i: Random(i).choices([None, 5, 6, -3], [10, 95, 2, 1])[0] for i in points}
    labelled_points = {
        i: vector for i, vector in points.items() if labels[i] is not None
    }
    expected = brute_force.brute_force_knn(
        labelled_points, labelled_points, 1, lambda q, p: labels[q] != labels[p]
    )
    result_df = nearest_other_class(
        make_tagged_df(spark, points, "id", labels, "int"), "tag"
    )
    assert rows(result_df) == [
        (q, i, labels[i], dist_sq) for q, _, i, dist_sq in expected
    ]


def test_closest_pairs(spark):
    pairs = (
        (brute_force.dist_sq(QUERIES[q], POINTS[p]), q, p)
        for q in QUERIES
        for p in POINTS
    )
    expected = sorted(pair for pair in pairs if pair[0])[:40]
    result_df = closest_pairs(
        make_vectors_df(spark, QUERIES, "query_id"), make_vectors_df(spark, POINTS), 40
    )
    assert [
        row[1:] for row in rows(result_df, "rank", "dist_sq", "query_id", "id")
    ] == expected


@pytest.mark.parametrize(
    "odd", [None, [1.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
)
def test_rejects_malformed_vectors(spark, odd):
    with pytest.raises(ValueError, match="same length"):
        knn_self_join_exact(
            make_vectors_df(spark, {1: [1.0, 2.0], 2: odd}, dtype="double"), 1
        )


def test_integer_distances_are_exact_or_raise_on_overflow(spark):
    result_df = knn_self_join_exact(make_vectors_df(spark, {1: [0], 2: [2**27 + 1]}), 1)
    assert rows(result_df, "dist_sq") == [((2**27 + 1) ** 2,)] * 2
    with pytest.raises(PySparkException, match="2\\^63"):
        knn_self_join_exact(make_vectors_df(spark, {1: [0], 2: [2**32]}), 1).collect()


def test_joins_distinguish_distances_beyond_double_precision(spark):
    max_coord = 3_000_000_000
    points = {i: (max_coord, y % 13, z % 13) for i, (_, y, z) in POINTS.items()}
    queries = {
        q: (q % 2, y % 13, z % 13) for q, (_, y, z) in list(QUERIES.items())[:20]
    }
    expected = brute_force.brute_force_knn(queries, points, 3)
    assert 2**62 < expected[0][3] < 2**63
    queries_df = make_vectors_df(spark, queries, "query_id")
    points_df = make_vectors_df(spark, points)
    single_query_df = knn_exact(points_df, queries[min(queries)], 3)
    assert rows(single_query_df, "rank", "id", "dist_sq") == [
        row[1:] for row in expected[:3]
    ]
    for join_fn in knn_join_exact, knn_join_few, knn_join_coded:
        assert rows(join_fn(queries_df, points_df, 3)) == expected
    curves = Curves(Grid(3, max_coord), random_shifts(3, 2))
    expected_approx = brute_force.curve_knn(queries, points, 3, curves.shifts)
    assert rows(knn_join(queries_df, points_df, 3, curves)) == expected_approx


@pytest.mark.parametrize("dims", [3, 12])
def test_self_joins_are_exact_with_large_coordinates_and_distant_clusters(spark, dims):
    points = make_skewed_vectors(300, 5, dims)
    points = {
        i: [x + (i % 3 - 1) * 2**62 for x in vector] for i, vector in points.items()
    }
    for self_join in knn_self_join_exact, knn_self_join_blocks:
        assert rows(
            self_join(make_vectors_df(spark, points), 2)
        ) == brute_force.brute_force_knn_graph(points, 2)


SCORE_FUNCTIONS = {
    "manhattan": lambda q, p: sum(abs(a - b) for a, b in zip(q, p, strict=True)),
    "chebyshev": lambda q, p: max(abs(a - b) for a, b in zip(q, p, strict=True)),
    "inner_product": math.sumprod,
    "uphill": lambda q, p: sum(
        max(2 * (b - a), a - b) for a, b in zip(q, p, strict=True)
    ),
}


@pytest.mark.parametrize("name", SCORE_FUNCTIONS)
def test_non_euclidean_measures_match_brute_force(spark, name):
    class AsymmetricManhattan(Measure):
        def add_axis(self, total, query_coords, point_coords):
            total += np.maximum(
                2 * (point_coords - query_coords), query_coords - point_coords
            )

    points = {i: [x - 300 for x in vector] for i, vector in POINTS.items()}
    queries = {q: [x - 500 for x in vector] for q, vector in QUERIES.items()}
    queries |= {0: [0, 0, 0], 1: [0, 0, 0], 2: [0, 7, 0]}
    measure = AsymmetricManhattan() if name == "uphill" else name
    result_df = knn_join_by(
        make_vectors_df(spark, queries, "query_id"),
        make_vectors_df(spark, points),
        4,
        measure,
    )
    sign = -1 if name == "inner_product" else 1
    expected = []
    for q, query in sorted(queries.items()):
        top_k = sorted(
            (sign * SCORE_FUNCTIONS[name](query, point), i)
            for i, point in points.items()
        )[:4]
        expected += [
            (q, rank, i, sign * cost) for rank, (cost, i) in enumerate(top_k, 1)
        ]
    assert rows(result_df) == expected


@pytest.mark.parametrize("name", ["manhattan", "inner_product"])
def test_kdtree_prunes_with_measure_specific_bound(monkeypatch, name):
    def spy_distances(*args):
        costs = distances(*args)
        distance_counts.append(costs.size)
        return costs

    distance_counts = []
    vectors = np.random.default_rng(0).uniform(-1, 1, (20_500, 3))
    monkeypatch.setattr(kdtree, "distances", spy_distances)
    tree = kdtree.KdTree(Points(vectors[500:], np.arange(20_000), np.zeros(20_000)))
    tree.nearest(replace(Queries.plain(vectors[:500], 4), measure=MEASURES[name]))
    assert sum(distance_counts) < 0.02 * 500 * 20_000
