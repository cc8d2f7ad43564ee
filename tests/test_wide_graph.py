import numpy as np

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, rows
from vicinal import high_recall_graph, layout_2d
from vicinal.operators import wide_graph


def test_runs_scale_with_table_size_and_are_searched_exactly(spark, monkeypatch):
    monkeypatch.setattr(wide_graph, "RUN_ROWS", 20)
    monkeypatch.setattr(wide_graph, "RUNS_PER_ORDERING", 1)
    monkeypatch.setattr(wide_graph, "FIRST_ORDERINGS", 1)
    points = make_skewed_vectors(800, 1, dims=10)
    assert rows(
        high_recall_graph(make_vectors_df(spark, points), 5, 0)
    ) == brute_force.brute_force_knn_graph(points, 5)


def test_layout_shuffles_positions_not_edges_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    def spy_relaxed(positions_df, edges_df, regions_df):
        shuffled_row_counts.append(
            sum(len(row.regions) for row in regions_df.collect())
        )
        return original_relaxed(positions_df, edges_df, regions_df)

    shuffled_row_counts = []
    original_relaxed = wide_graph._relaxed
    monkeypatch.setattr(wide_graph, "_relaxed", spy_relaxed)
    monkeypatch.setattr(wide_graph, "task_count", lambda _: 1)
    vectors = np.random.default_rng(0).integers(10_000, size=(600, 3))
    points_df = make_vectors_df(spark, dict(enumerate(vectors.tolist())))
    single_region_layout = rows(layout_2d(points_df, 3, passes=1))
    monkeypatch.setattr(wide_graph, "REGION_ROWS", 100)
    assert rows(layout_2d(points_df, 3, passes=1)) == single_region_layout
    assert (
        len(vectors)
        == shuffled_row_counts[0]
        < shuffled_row_counts[1]
        < 3 * len(vectors)
    )
