"""Subcell tests. A low per-level centroid limit makes small tables partition like very large ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, rows
from vicinal import (
    CompressedIndex,
    knn_join_coded,
    knn_self_join_coded,
    radius_counts_coded,
)
from vicinal.operators import coded_join, compressed_index
from vicinal.operators.coded_join import QuantisedBlocks
from vicinal.plans import blocks, tasks


def make_nested_clusters(n_outer, n_inner, cluster_size):
    rng = np.random.default_rng(0)
    n_clusters = n_outer * n_inner
    outer_centroids = rng.normal(0, 300, (n_outer, 16)).repeat(n_inner, axis=0)
    inner_centroids = outer_centroids + rng.normal(0, 30, (n_clusters, 16))
    return inner_centroids.repeat(cluster_size, axis=0) + rng.normal(
        size=(n_clusters * cluster_size, 16)
    )


def brute_force_knn_indices(vectors, k):
    return np.array(
        [
            np.square(vectors - query).sum(axis=1).argsort()[1 : k + 1]
            for query in vectors
        ]
    )


def count_scanned_rows(probes_df, index_df):
    return (
        probes_df.join(index_df.groupBy("block").count(), "block")
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )


def test_exact_searches_match_brute_force_with_split_and_skewed_subcells(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_CELLS", 2)
    monkeypatch.setattr(coded_join, "MAX_BLOCK_VALUES", 20 * 40)
    monkeypatch.setattr(tasks, "MAX_MATCHES_PER_TASK", 20 * 60)
    queries = make_skewed_vectors(120, 1, 20)
    points = make_skewed_vectors(600, 2, 20)
    input_dfs = make_vectors_df(spark, queries, "query_id"), make_vectors_df(
        spark, points
    )
    result_df = knn_join_coded(*input_dfs, 5, bits=2)
    assert rows(result_df) == brute_force.brute_force_knn(queries, points, 5)
    assert rows(radius_counts_coded(*input_dfs, 23)) == brute_force.radius_counts(
        queries, points, 23
    )


def test_subcell_boundaries_prune_most_rows_in_cell(spark, monkeypatch):
    def spy_elsewhere(index, codes):
        probes_df = original_elsewhere(index, codes)
        scanned_row_counts.append(
            count_scanned_rows(probes_df.union(codes), index.saved.rows)
        )
        return probes_df

    scanned_row_counts = []
    original_elsewhere = QuantisedBlocks.elsewhere
    monkeypatch.setattr(QuantisedBlocks, "elsewhere", spy_elsewhere)
    monkeypatch.setattr(blocks, "MAX_CELLS", 4)
    vectors = make_nested_clusters(4, 4, 256)
    result_df = knn_self_join_coded(
        make_vectors_df(spark, dict(enumerate(vectors)), dtype="double"), 3
    )
    assert [row[2] for row in rows(result_df)] == brute_force_knn_indices(
        vectors, 3
    ).ravel().tolist()
    # Without subcell pruning, a single top-level cell would scan 1,024 rows per query.
    assert scanned_row_counts[0] / len(vectors) < 400


def test_reloaded_index_scans_only_nearest_subcells(spark, monkeypatch, tmp_path):
    def spy_visit(inverted_lists, probes_df, *args):
        scanned_row_counts.append(count_scanned_rows(probes_df, inverted_lists.rows))
        return original_visit(inverted_lists, probes_df, *args)

    scanned_row_counts = []
    original_visit = compressed_index.visit
    monkeypatch.setattr(compressed_index, "visit", spy_visit)
    monkeypatch.setattr(compressed_index, "MAX_BLOCK_CODES", 40)
    monkeypatch.setattr(blocks, "MAX_CELLS", 8)
    vectors = make_nested_clusters(8, 8, 64)
    points_df = make_vectors_df(spark, dict(enumerate(vectors)), dtype="double")
    CompressedIndex.build(points_df, f"{tmp_path}/index")
    index = CompressedIndex(spark, f"{tmp_path}/index")
    queries_df = points_df.toDF("query_id", "vec")
    results = rows(index.knn_join(queries_df, 1, shortlist=48, exclude_self=True))
    assert (
        np.mean(
            [row[2] for row in results] == brute_force_knn_indices(vectors, 1).ravel()
        )
        >= 0.9
    )
    # Without subcell pruning, four top-level cells would scan 2,048 rows per query.
    assert scanned_row_counts[0] / len(vectors) < 400
