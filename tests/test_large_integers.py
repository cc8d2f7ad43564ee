"""Check that anchors, centres and high-dimensional graphs stay exact beyond float64 precision."""

from random import Random

import pytest

from tests import brute_force
from tests.brute_force import dist_sq
from tests.support import make_vectors_df, rows
from vicinal import (
    Grid,
    farthest_point_centres,
    high_recall_graph,
    refine_anchors,
    refined_curve_graph,
    two_nearest_anchors,
)

LARGE_COORD = 3_000_000_000
# Squared distances between the two sets are about 9e18 and differ by less than float64 can resolve.
LEFT_VECTORS = {i: (0, 5 - i) for i in range(6)}
RIGHT_VECTORS = {10 + i: (LARGE_COORD, 9 - 2 * i) for i in range(5)}


def test_two_nearest_anchors_are_exact(spark):
    nearest = {
        i: brute_force.rank_candidates(i, vec, RIGHT_VECTORS, RIGHT_VECTORS, 2)
        for i, vec in LEFT_VECTORS.items()
    }
    expected = [(i, *first[2:], *second[2:]) for i, (first, second) in nearest.items()]
    assert (
        rows(
            two_nearest_anchors(
                make_vectors_df(spark, LEFT_VECTORS),
                make_vectors_df(spark, RIGHT_VECTORS),
            )
        )
        == expected
    )


def test_raises_when_squared_distance_overflows_bigint(spark):
    anchors_df = make_vectors_df(
        spark, {1: (2 * LARGE_COORD, 0), 2: (3 * LARGE_COORD, 0)}
    )
    with pytest.raises(Exception, match="exceeds 2\\^63"):
        rows(two_nearest_anchors(make_vectors_df(spark, LEFT_VECTORS), anchors_df))


@pytest.mark.parametrize("sign", [1, -1])
def test_mean_of_microsecond_timestamps_is_exact(spark, sign):
    rng = Random(1)
    timestamps = [
        sign * (1_740_000_000_000_000 + rng.randrange(1000)) for _ in range(6000)
    ]
    points_df = make_vectors_df(
        spark, {i: (timestamp, i) for i, timestamp in enumerate(timestamps)}
    ).coalesce(1)
    [(_, vec, n_points, _)] = rows(
        refine_anchors(points_df, make_vectors_df(spark, {1: (timestamps[0], 0)}), 1)
    )
    assert (vec, n_points) == ([sum(timestamps) // 6000, 2999], 6000)


def test_farthest_point_centres_are_exact(spark):
    points = (
        LEFT_VECTORS
        | {i: (x, 10 - y) for i, (x, y) in RIGHT_VECTORS.items()}
        | {20: (LARGE_COORD, 11)}
    )
    expected = [(1, 0, None)]
    while len(expected) < 5:
        min_dist_sq = {
            i: min(dist_sq(points[i], points[p]) for _, p, _ in expected)
            for i in points
        }
        farthest_id = min(
            points, key=lambda i, min_dist_sq=min_dist_sq: (-min_dist_sq[i], i)
        )
        expected.append((len(expected) + 1, farthest_id, min_dist_sq[farthest_id]))
    assert rows(farthest_point_centres(make_vectors_df(spark, points), 5)) == expected


def test_knn_graphs_are_exact(spark):
    points_df = make_vectors_df(spark, LEFT_VECTORS | RIGHT_VECTORS)
    expected = brute_force.brute_force_knn_graph(LEFT_VECTORS | RIGHT_VECTORS, 7)
    assert rows(high_recall_graph(points_df, 7, recall=0.9)) == expected
    assert (
        rows(refined_curve_graph(points_df, Grid(2, LARGE_COORD), 7, passes=2))
        == expected
    )
