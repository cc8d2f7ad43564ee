import numpy as np
import pytest

from tests.support import make_vectors_df, rows, read_valid_vectors
from vicinal import Grid, Motion, align_to
from vicinal.jobs import learning
from vicinal.operators import alignment
from vicinal.sources.tables import POINT_GRID

GRID = Grid(3, 1000)


def brute_force_alignment(queries, points):
    """Align queries to points with a reference iterative closest point (ICP) implementation."""
    ids = sorted(points)
    cloud = np.array([points[i] for i in ids], float)
    positions = np.array(list(queries.values()), float) + (6, -4, 3)
    for iteration in range(11):
        nearest = np.array(
            [np.square(cloud - position).sum(axis=1).argmin() for position in positions]
        )
        dists_sq = np.square(cloud[nearest] - positions).sum(axis=1)
        source = positions[dists_sq <= 2500]
        target = cloud[nearest][dists_sq <= 2500]
        u, _, vt = np.linalg.svd(
            (source - source.mean(0)).T @ (target - target.mean(0))
        )
        rotation = u @ np.diag([1, 1, np.linalg.det(u @ vt)]) @ vt
        if iteration < 10:
            positions = (positions - source.mean(0)) @ rotation + target.mean(0)
    pairs = zip(nearest, dists_sq, strict=True)
    matches = [
        (ids[row], dist_sq) if dist_sq <= 2500 else (None, None)
        for row, dist_sq in pairs
    ]
    return sorted(
        (q, *p, *pair) for q, p, pair in zip(queries, positions, matches, strict=True)
    )


def test_job_matches_brute_force_and_saves_transform(spark, any_data_dir, tmp_path):
    points = read_valid_vectors(
        f"{any_data_dir}/points.parquet", "point_id", POINT_GRID
    )
    queries = read_valid_vectors(
        f"{any_data_dir}/query_points.parquet", "query_id", POINT_GRID
    )
    actual = rows(learning.align_point_sets(spark, any_data_dir, f"{tmp_path}/out"))
    assert actual == [
        pytest.approx(row, abs=1e-5) for row in brute_force_alignment(queries, points)
    ]
    transform = Motion.load(spark, f"{tmp_path}/out/motion")
    transformed = (
        np.array(transform.rotation) @ queries[actual[0][0]] + transform.translation
    )
    assert transformed == pytest.approx(actual[0][1:4])


def test_recovers_rotation_of_dense_point_cloud(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(alignment, "MEAN_BLOCK_ROWS", 50)
    monkeypatch.setattr(alignment, "MAX_BLOCK_ROWS", 200)
    points = dict(
        enumerate(np.random.default_rng(0).integers(1000, size=(600, 3)).tolist())
    )
    queries = {i: (y, 1000 - x, z) for i, (x, y, z) in points.items()}
    rotation_90 = [[0.0, -1.0, 0.0], [1.0, 0.0, 0.0], [0.0, 0.0, 1.0]]
    initial_transform = Motion(rotation_90, [1012.0, -9.0, 7.0])
    queries_df = make_vectors_df(spark, queries, "query_id")
    transform, aligned_df = align_to(
        queries_df,
        make_vectors_df(spark, points),
        GRID,
        initial_transform,
        radius=20,
        passes=9,
    )
    assert np.ravel(transform.rotation) == pytest.approx(
        np.ravel(rotation_90), abs=1e-9
    )
    assert rows(aligned_df, "query_id", "id") == [(i, i) for i in points]


@pytest.mark.parametrize(
    "points", [{}, {1: (0, 0, 0)}, {1: (0, 0, 0), 2: (90, 90, 90)}]
)
def test_keeps_initial_transform_when_fit_is_underdetermined(spark, points):
    queries_df = make_vectors_df(
        spark, {7: (1, 0, 0), 8: (90, 91, 90), 9: (500, 0, 0)}, "query_id"
    )
    initial_transform = Motion.shift((0, 0, -2))
    transform, aligned_df = align_to(
        queries_df,
        make_vectors_df(spark, points),
        GRID,
        initial_transform,
        radius=5,
        passes=3,
    )
    assert transform == initial_transform
    assert rows(aligned_df)[0] == (7, [1, 0, -2], *((1, 5) if points else (None, None)))
