"""Check the in-task search kernels against brute force on small grids with many distance ties."""

from dataclasses import replace

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vicinal.kernels import dense, kdtree
from vicinal.kernels.layouts import BoxLayout, PivotLayout, RedundantDuplicateFilter
from vicinal.kernels.matches import Points, Queries, mark_required_duplicates

seeds = st.integers(0, 2**32)
layouts = st.sampled_from([BoxLayout, PivotLayout])
thorough_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def make_random_case(seed):
    rng = np.random.default_rng(seed)
    n, dims, side, n_times = rng.integers(1, [400, 5, 30, 6])
    vectors = rng.integers(side, size=(n, dims)) / 3
    points = Points(vectors, np.arange(n), rng.integers(n_times, size=n))
    queries = Queries(
        vectors=rng.integers(-side, 2 * side, size=(30, dims)) / 3,
        k=rng.choice([1, 2, 5, 40], 30),
        limit=rng.choice([0, 9, np.inf, np.inf], 30),
        slack=np.ones(30),
        times=rng.integers(-1, n_times, size=30),
    )
    return points, queries, rng


def brute_force_matches(points, queries, equal):
    matches = []
    for q in range(len(queries)):
        dist_sq = sum(
            np.square(axis) for axis in (points.vectors - queries.vectors[q]).T
        )
        eligible = (dist_sq <= queries.limit[q]) & (points.times <= queries.times[q])
        ranked = sorted(
            (dist_sq[p], p) for p in np.flatnonzero(eligible & (equal | (dist_sq > 0)))
        )
        matches += [(q, p, d) for d, p in ranked[: queries.k[q]]]
    return matches


@thorough_settings
@given(seeds, layouts, st.booleans())
def test_search_matches_brute_force(seed, layout_cls, equal):
    points, queries, _ = make_random_case(seed)
    actual = layout_cls.search(points, queries, equal)
    assert list(zip(*actual, strict=True)) == brute_force_matches(
        points, queries, equal
    )


@thorough_settings
@given(seeds, layouts, st.booleans())
def test_queries_visit_every_tile_containing_a_neighbour(seed, layout_cls, equal):
    points, queries, rng = make_random_case(seed)
    layout = layout_cls(
        points.take(slice(None, None, rng.integers(1, 6))), rng.integers(1, 20)
    )
    visits = layout.visits(queries, equal)
    visited = set(zip(visits.query, visits.tile, strict=True))
    tile_ids = layout.tile_of(points.vectors)
    assert len(visited) == len(visits.query)
    for q, p, dist_sq in brute_force_matches(points, queries, equal):
        assert (q, tile_ids[p]) in visited and dist_sq <= visits.limit[q]


def test_tight_bounding_boxes_prune_most_tiles_for_distant_queries():
    rng = np.random.default_rng(0)
    points = Points(rng.normal(0, 40, (20_000, 3)), np.arange(20_000), np.zeros(20_000))
    queries = Queries.plain(rng.uniform(-1e5, 1e5, (200, 3)), 4)
    layout = BoxLayout(points.take(slice(None, None, 3)), 64)
    n_visits_before = len(layout.visits(queries, True).tile)
    region_ids = layout.region_of(points.vectors)
    region_vectors = [
        points.vectors[region_ids == region_id] for region_id in np.unique(region_ids)
    ]
    bounds = (
        np.array([agg(vectors, axis=0) for vectors in region_vectors])
        for agg in (np.min, np.max)
    )
    layout.shrink(np.unique(region_ids), *bounds)
    visits = layout.visits(queries, True)
    assert len(visits.tile) < n_visits_before / 2
    visited = set(zip(visits.query, visits.tile, strict=True))
    tile_ids = layout.tile_of(points.vectors)
    assert all(
        (q, tile_ids[p]) in visited
        for q, p, _ in brute_force_matches(points, queries, True)
    )


@thorough_settings
@given(seeds, st.integers(1, 4))
def test_duplicate_filter_retains_all_true_neighbours(seed, k):
    points, queries, _ = make_random_case(seed)
    sample = points.take(slice(None, None, 3))
    retained = RedundantDuplicateFilter(
        sample, mark_required_duplicates(sample, k), k
    ).others(points)
    neighbours = {
        p
        for _, p, _ in brute_force_matches(
            points, replace(queries, k=np.full(30, k)), True
        )
    }
    assert (
        neighbours
        <= set(np.flatnonzero(mark_required_duplicates(points, k)))
        <= set(retained)
    )


def test_duplicate_filter_retains_only_k_duplicates_of_hot_vector():
    points = Points(np.ones((50_000, 3)), np.arange(50_000), np.zeros(50_000))
    sample = points.take(slice(None, None, 100))
    duplicate_filter = RedundantDuplicateFilter(
        sample, mark_required_duplicates(sample, 4), 4
    )
    assert duplicate_filter.others(points).tolist() == [0, 1, 2, 3]
    assert duplicate_filter.others(points.take(slice(301, None))).tolist() == []


@thorough_settings
@given(seeds)
def test_approximate_distances_are_within_slack_at_every_rank(seed):
    points, queries, _ = make_random_case(seed)
    actual = BoxLayout.search(points, replace(queries, slack=np.full(30, 4.0)), True)
    exact = brute_force_matches(points, queries, True)
    assert actual.query.tolist() == [q for q, _, _ in exact]
    assert all(actual.dist_sq <= [4 * dist_sq for _, _, dist_sq in exact])


def test_kdtree_is_exact_with_small_memory_budget(monkeypatch):
    monkeypatch.setattr(kdtree, "MAX_PAIRS", 50)
    for seed in range(20):
        points, queries, _ = make_random_case(seed)
        actual = kdtree.KdTree(points).nearest(queries)
        assert list(zip(*actual, strict=True)) == brute_force_matches(
            points, queries, True
        )


def test_kdtree_computes_few_distances_for_hot_vector_with_ids_in_reverse_time_order(
    monkeypatch,
):
    n = 20_000
    pair_counts = []
    original_distances = kdtree.distances

    def spy_distances(queries, query, points, point, equal):
        pair_counts.append(point.size)
        return original_distances(queries, query, points, point, equal)

    monkeypatch.setattr(kdtree, "distances", spy_distances)
    points = Points(np.ones((n, 3)), np.arange(n), n - 1 - np.arange(n))
    times = np.arange(-1, n, 19)
    queries = replace(Queries.plain(np.zeros((len(times), 3)), 4), times=times)
    actual = kdtree.KdTree(points).nearest(queries)
    assert actual.point.tolist() == [p for t in times for p in range(n - 1 - t, n)[:4]]
    assert sum(pair_counts) < 30 * len(times)


def test_kdtree_is_exact_with_duplicate_histories(monkeypatch):
    monkeypatch.setattr(kdtree, "_LEAST_HISTORY_ROWS", kdtree.LEAF_ROWS)
    for seed in range(40):
        points, queries, _ = make_random_case(seed)
        points = replace(points, vectors=points.vectors // 4)
        actual = kdtree.KdTree(points).nearest(queries)
        assert list(zip(*actual, strict=True)) == brute_force_matches(
            points, queries, True
        )


def test_bidirectional_knn_uses_single_matrix_product(monkeypatch):
    product_sizes = []
    original_rough_distances = dense.rough_distances

    def spy_rough_distances(vectors, others):
        product_sizes.append(len(vectors) * len(others))
        return original_rough_distances(vectors, others)

    monkeypatch.setattr(dense, "rough_distances", spy_rough_distances)
    monkeypatch.setattr(dense, "_CELLS_AT_ONCE", 1)
    for seed in range(30):
        sides, k = [side.vectors for side in make_random_case(seed)[:2]], 1 + seed % 5
        left, right = (
            Points(side, np.arange(len(side)), 0 * side[:, 0]) for side in sides
        )
        results = dense.bidirectional_knn(left, right, k)
        assert (product_sizes.pop(), product_sizes) == (len(left) * len(right), [])
        for actual, (queries, points) in zip(
            results, [(left, right), (right, left)], strict=True
        ):
            expected = brute_force_matches(
                points, Queries.plain(queries.vectors, k), True
            )
            assert list(zip(*actual, strict=True)) == expected
