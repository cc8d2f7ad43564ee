from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import dist_sq
from tests.support import make_vectors_df, make_skewed_vectors, get_query_plan, rows
from vicinal import (
    CellPyramid,
    Grid,
    box_counts,
    far_queries,
    locations,
    pairs_within,
    radius_counts,
    radius_join,
)
from vicinal.operators import range_join
from vicinal.plans import skew
from vicinal.plans.scratch import checkpoint
from vicinal.plans.sizing import create_small_df


@pytest.fixture(autouse=True)
def like_a_large_table(monkeypatch, many_partitions):
    monkeypatch.setattr(range_join, "MAX_BROADCAST_PROBES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)


def build_pyramid(spark, points, dims, **options):
    grid = Grid(dims, 1000)
    return CellPyramid(locations(make_vectors_df(spark, points), grid), grid, **options)


@pytest.mark.parametrize("dims", [2, 3])
def test_radius_join_matches_brute_force_with_per_query_radii(spark, dims):
    points = make_skewed_vectors(400, 1, dims)
    queries = make_skewed_vectors(90, 2, dims)
    radii = {q: Random(q).choice([None, -1, 0, 3, 8, 300, 2**31 - 1]) for q in queries}
    data = [(q, vector, radii[q]) for q, vector in queries.items()]
    queries_df = create_small_df(
        spark, data, "query_id long, vec array<long>, radius int"
    )
    vector_counts = Counter(points.values())
    assert rows(
        radius_join(queries_df, build_pyramid(spark, points, dims), F.col("radius"))
    ) == sorted(
        (q, i, vector_counts[location], dist_sq(queries[q], location))
        for q, r in radii.items()
        for i, location in brute_force.locations(points).items()
        if r is not None and r >= 0 and dist_sq(queries[q], location) <= r * r
    )


@pytest.mark.parametrize(("radius", "tolerance"), [(7, 0), (400, 40)])
def test_radius_counts_are_within_tolerance(spark, radius, tolerance):
    points = make_skewed_vectors(400, 3)
    queries = make_skewed_vectors(90, 4)
    queries_df = make_vectors_df(spark, queries, "query_id")
    counts = dict(
        rows(
            radius_counts(
                queries_df, build_pyramid(spark, points, 3), radius, tolerance
            )
        )
    )
    for q, query in queries.items():
        distances = [dist_sq(query, point) ** 0.5 for point in points.values()]
        assert sum(d <= radius - tolerance for d in distances) <= counts[q]
        assert sum(d <= radius + tolerance for d in distances) >= counts[q]


def test_large_radius_on_dense_data_checkpoints_few_rows(spark, monkeypatch):
    def make_uniform_vectors(n):
        return {i: [rng.randrange(1000) for _ in range(3)] for i in range(n)}

    def spy_checkpoint(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    rng, checkpointed_dfs = Random(0), []
    points = make_uniform_vectors(40_000)
    queries = make_uniform_vectors(10)
    pyramid = build_pyramid(spark, points, 3, max_children=64)
    monkeypatch.setattr(range_join, "checkpoint", spy_checkpoint)
    duplicate_queries_df = make_vectors_df(
        spark, {q: queries[q % 10] for q in range(1000)}, "query_id"
    )
    counts = dict(rows(radius_counts(duplicate_queries_df, pyramid, 330, 33)))
    assert sum(df.count() for df in checkpointed_dfs) < 100 * len(queries)
    for q, query in queries.items():
        distances = [dist_sq(query, point) ** 0.5 for point in points.values()]
        assert (
            sum(d <= 297 for d in distances)
            <= counts[q]
            <= sum(d <= 363 for d in distances)
        )
        assert counts[q + 500] == counts[q]


def test_far_queries_use_bucket_pruning(spark):
    points = make_skewed_vectors(400, 3)
    queries = make_skewed_vectors(150, 4)
    pyramid = build_pyramid(spark, points, 3, keep=True)
    for radius in 2, 90:
        nearest = brute_force.brute_force_knn(queries, points, 1)
        result_df = far_queries(
            make_vectors_df(spark, queries, "query_id"), pyramid, radius
        )
        assert rows(result_df, "query_id") == [
            (q,) for q, _, _, d in nearest if d > radius**2
        ]
    single_cell_df = (
        pyramid.level(0, spark.range(1).toDF("cell")).groupBy("cell").count()
    )
    assert "SelectedBucketsCount: 1 out of" in get_query_plan(single_cell_df)


def test_box_counts_match_brute_force(spark):
    points = make_skewed_vectors(400, 5)
    rng = Random(0)

    def random_corner(centre, sign):
        return [
            min(max(x + sign * rng.choice([-1, 0, 3, 9, 1000]), 0), 1000)
            for x in centre
        ]

    boxes = [
        (b, random_corner(v, -1), random_corner(v, 1))
        for b, v in make_skewed_vectors(150, 6).items()
    ]
    expected = []
    for b, low, high in boxes:
        ids_in_box = [
            i
            for i, v in points.items()
            if all(low[a] <= v[a] <= high[a] for a in range(3))
        ]
        n_distinct = len({points[i] for i in ids_in_box})
        expected.append((b, len(ids_in_box), n_distinct, min(ids_in_box, default=None)))
    boxes_df = create_small_df(
        spark, boxes, "query_id long, low_vec array<long>, high_vec array<long>"
    )
    assert rows(box_counts(boxes_df, build_pyramid(spark, points, 3))) == sorted(
        expected
    )


@pytest.mark.parametrize("radius", [0, 1, 5])
def test_pairs_within_returns_each_pair_once(spark, radius):
    points = make_skewed_vectors(500, 7)
    grid = Grid(3, 1000)
    distinct = brute_force.locations(points)
    locations_df = locations(make_vectors_df(spark, points), grid)
    actual = rows(
        pairs_within(locations_df, locations_df, radius, grid, one_way=True),
        "id",
        "other_id",
    )
    assert sorted(map(sorted, actual)) == sorted(
        [a, b]
        for a in distinct
        for b in distinct
        if a < b and dist_sq(distinct[a], distinct[b]) <= radius**2
    )


def test_nested_cells_give_same_counts_without_shuffling_boundary_cells(
    spark, monkeypatch
):
    def make_uniform_vectors(n):
        return {i: [rng.randrange(1000) for _ in range(3)] for i in range(n)}

    def spy_with_children(probes, n_probes, children):
        probe_counts.append(n_probes)
        return original_with_children(probes, n_probes, children)

    rng = Random(0)
    probe_counts = []
    original_with_children = range_join._with_children
    monkeypatch.setattr(range_join, "_with_children", spy_with_children)
    queries_df = make_vectors_df(spark, make_uniform_vectors(20), "query_id")
    pyramid = build_pyramid(spark, make_uniform_vectors(10_000), 3, max_children=64)
    nested_counts = rows(radius_counts(queries_df, pyramid, 330, 33))
    assert sum(probe_counts) <= 8 * 20
    monkeypatch.setattr(range_join, "MAX_NESTED_CELLS", 1)
    assert rows(radius_counts(queries_df, pyramid, 330, 33)) == nested_counts
