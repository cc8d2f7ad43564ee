import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import dist_sq
from tests.support import (
    collect_vectors,
    make_vectors_df,
    make_skewed_vectors,
    rows,
    read_valid_vectors,
)
from vicinal import (
    AxisWeights,
    LearnedCells,
    Projection,
    learn_axis_weights,
    two_nearest_anchors,
)
from vicinal.functions.vectors import is_real_vector
from vicinal.jobs import learning
from vicinal.operators import centres
from vicinal.operators.centres import LearnedCells
from vicinal.plans.sizing import create_small_df
from vicinal.sources.tables import DESCRIPTOR_GRID, MEASUREMENT_AXES, POINT_GRID


def test_two_nearest_anchors_join_fallback_matches_direct_search(spark, monkeypatch):
    points_df = make_vectors_df(spark, make_skewed_vectors(200, 1))
    anchors_df = make_vectors_df(spark, make_skewed_vectors(30, 2))
    expected = rows(two_nearest_anchors(points_df, anchors_df))
    monkeypatch.setattr(centres, "MAX_CENTRES", 10)
    assert rows(two_nearest_anchors(points_df, anchors_df)) == expected


def test_refine_anchors_matches_reference_kmeans(spark, data_dir):
    points = read_valid_vectors(f"{data_dir}/points.parquet", "point_id", POINT_GRID)
    anchors = read_valid_vectors(f"{data_dir}/anchors.parquet", "anchor_id", POINT_GRID)

    def assign_points():
        clusters = {a: [] for a in anchors}
        for point in points.values():
            clusters[
                min((dist_sq(point, vec), a) for a, vec in anchors.items())[1]
            ].append(point)
        return clusters

    for _ in range(10):
        anchors |= {
            a: (np.sum(members, 0) // len(members)).tolist()
            for a, members in assign_points().items()
            if members
        }
    assert rows(learning.refine_anchors(spark, data_dir)) == [
        (
            a,
            *anchors[a],
            len(members),
            np.mean([dist_sq(p, anchors[a]) for p in members]) if members else None,
        )
        for a, members in sorted(assign_points().items())
    ]


def test_refine_anchors_join_fallback_matches_direct_search(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points_df, anchors_df = (
        make_vectors_df(spark, dict(enumerate(rng.integers(-40, 40, (n, 3)).tolist())))
        for n in (8000, 5000)
    )
    join_result = rows(centres.refine_anchors(points_df, anchors_df, passes=2))
    monkeypatch.setattr(centres, "MAX_CENTRES", 5000)
    assert join_result == rows(centres.refine_anchors(points_df, anchors_df, passes=2))


def test_farthest_point_centres_match_brute_force(spark, data_dir):
    points = read_valid_vectors(f"{data_dir}/points.parquet", "point_id", POINT_GRID)
    expected = [(1, min(points), None)]
    while len(expected) < 16:
        min_dist_sq = {
            i: min(dist_sq(v, points[centre[1]]) for centre in expected)
            for i, v in points.items()
        }
        farthest_id = min((-d, i) for i, d in min_dist_sq.items())[1]
        expected.append((len(expected) + 1, farthest_id, min_dist_sq[farthest_id]))
    assert rows(learning.farthest_point_centres(spark, data_dir)) == expected


def test_farthest_point_centres_skip_duplicate_vectors(spark):
    points_df = make_vectors_df(spark, {5: (0, 0), 6: (3, 4), 7: (3, 4), 8: (0, 0)})
    assert rows(centres.farthest_point_centres(points_df, 9)) == [
        (1, 5, None),
        (2, 6, 25),
    ]


def test_projection_maximises_explained_variance(spark, data_dir, tmp_path):
    descriptors = read_valid_vectors(
        f"{data_dir}/descriptors.parquet", "descriptor_id", DESCRIPTOR_GRID
    )
    vectors = np.array([descriptors[i] for i in sorted(descriptors)], float)
    output_path = str(tmp_path / "model")
    projected_df = learning.learned_projection(spark, data_dir, output_path)
    actual = np.array([row[1:] for row in rows(projected_df)])
    directions = np.array(Projection.load(spark, output_path).directions)
    np.testing.assert_allclose(directions @ directions.T, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        actual, (vectors - vectors.mean(0)) @ directions.T, atol=1e-7
    )
    max_variance = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[-3:].sum()
    assert actual.var(axis=0).sum() == pytest.approx(max_variance)


def check_cells(vectors, assignments, n_cells):
    matrix = np.array([vectors[i] for i, _, _ in assignments], float)
    cell_ids = np.array([cell_id for _, cell_id, _ in assignments])
    assert len(assignments) == len(vectors) and set(cell_ids) == set(range(n_cells))
    centroids = np.array(
        [matrix[cell_ids == cell_id].mean(axis=0) for cell_id in range(n_cells)]
    )
    distances = np.square(matrix[:, None] - centroids).sum(axis=2)
    assigned_distances = distances[np.arange(len(cell_ids)), cell_ids]
    np.testing.assert_allclose(
        [distance for _, _, distance in assignments], assigned_distances, atol=1e-6
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.97


def test_learned_cells_output_is_partitioned_by_cell(spark, data_dir, tmp_path):
    assignments = rows(learning.learned_cells(spark, data_dir, str(tmp_path / "cells")))
    check_cells(
        read_valid_vectors(
            f"{data_dir}/descriptors.parquet", "descriptor_id", DESCRIPTOR_GRID
        ),
        assignments,
        16,
    )
    assert len(list(tmp_path.glob("cells/vectors/cell_no=*"))) == 16
    assert len(LearnedCells.load(spark, str(tmp_path / "cells/centres")).centres) == 16


@pytest.mark.parametrize(("n_rare", "n_cells"), [(2, 3), (9, 4)])
def test_cells_are_non_empty_when_sample_has_one_distinct_vector(
    spark, n_rare, n_cells
):
    vectors = dict.fromkeys(range(40_000), (7, 7)) | {
        -i: (i * i, 50) for i in range(1, n_rare + 1)
    }
    df = make_vectors_df(spark, vectors)
    assignments_df = LearnedCells.fit(df, 4).transform(df)
    check_cells(vectors, rows(assignments_df, "id", "cell_no", "dist_sq"), n_cells)


def test_learned_weights_classify_held_out_rows(spark):
    rng = np.random.default_rng(0)
    classes = rng.integers(3, size=900)
    informative_feature = classes * 0.01 + rng.normal(0, 0.002, 900)
    vectors = np.column_stack(
        [informative_feature, rng.normal(0, 500, 900), np.full(900, 4.0)]
    )
    data = [(i, vectors[i], classes[i] if i < 600 else None) for i in range(900)]
    df = create_small_df(spark, data, "id long, vec array<double>, tag int")
    model, predictions_df = learn_axis_weights(df, 3, "tag")
    assert model.weights[0] > 1000 * model.weights[1] > model.weights[2] == 0
    assert (
        np.mean([label == classes[i] for i, label in rows(predictions_df)[600:]]) > 0.95
    )


def test_learned_weights_are_at_least_as_accurate_as_standard_scaling(
    spark, data_dir, tmp_path
):
    measurements_df = (
        spark.read.parquet(f"{data_dir}/measurements.parquet")
        .where(is_real_vector("vec", MEASUREMENT_AXES))
        .withColumnRenamed("measurement_id", "id")
    )
    output_path = str(tmp_path / "weights")
    vectors = collect_vectors(measurements_df)
    labels = dict(measurements_df.select("id", "class_no").collect())
    stddevs = np.std(list(vectors.values()), axis=0)
    scaled = {i: (vector / stddevs).tolist() for i, vector in vectors.items()}
    labelled = {i: vector for i, vector in scaled.items() if labels[i] is not None}
    neighbours = brute_force.brute_force_knn(scaled, labelled, 5, lambda q, p: q != p)
    baseline = {
        i: brute_force.most_frequent(labels[p] for q, _, p, _ in neighbours if q == i)
        for i in labels
    }
    actual = dict(
        rows(learning.knn_classify_learned_scale(spark, data_dir, output_path))
    )
    assert sum(actual[i] == labels[i] for i in labels) >= sum(
        baseline[i] == labels[i] for i in labels
    )
    assert (
        np.mean([actual[i] == baseline[i] for i in labels if labels[i] is None]) >= 0.6
    )
    assert len(AxisWeights.load(spark, output_path).weights) == 4


def test_learned_cells_fit_is_deterministic(spark):
    coords = [F.pmod(F.xxhash64("id", F.lit(axis)), F.lit(1000)) for axis in range(3)]
    points_df = spark.range(5000).withColumn("vec", F.array(*coords))
    assert LearnedCells.fit(points_df, 8) == LearnedCells.fit(points_df, 8)
