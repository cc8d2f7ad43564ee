import numpy as np
import pytest

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, rows
from vicinal import CompressedIndex
from vicinal.cli import main
from vicinal.kernels.codes import nearest_product_codes
from vicinal.operators import compressed_index


def test_lookup_table_distances_match_decoded_vectors():
    rng = np.random.default_rng(0)
    codebooks = [
        rng.integers(99, size=(n, width)) * 1.0 for n, width in ((256, 3), (7, 2))
    ]
    codes = np.column_stack(
        [rng.integers(len(codebook), size=300) for codebook in codebooks]
    )
    vectors = rng.integers(99, size=(700, 5)) * 1.0
    decoded = np.hstack(
        [
            codebook[indices]
            for codebook, indices in zip(codebooks, codes.T, strict=True)
        ]
    )
    expected_dist_sq = np.square(vectors[:, None] - decoded).sum(axis=2)
    actual = nearest_product_codes(vectors, codebooks, codes.astype(np.uint8), 5)
    assert (
        actual.point == np.argsort(expected_dist_sq, kind="stable")[:, :5].ravel()
    ).all()
    assert (actual.dist_sq == np.sort(expected_dist_sq)[:, :5].ravel()).all()


def test_reloaded_index_serves_queries_and_audit_reaches_target_recall(
    spark, monkeypatch, many_partitions, tmp_path
):
    monkeypatch.setattr(compressed_index, "MAX_BLOCK_CODES", 15)
    monkeypatch.setattr(compressed_index, "ENTRIES_PER_PIECE", 32)
    points = {i: [x / 4 for x in v] for i, v in make_skewed_vectors(500, 1, 11).items()}
    points_df = make_vectors_df(spark, points, dtype="float")
    CompressedIndex.build(points_df, f"{tmp_path}/index", n_pieces=3, max_k=3)
    index = CompressedIndex(spark, f"{tmp_path}/index")
    queries = make_skewed_vectors(40, 2, 11, top=250)
    queries_df = make_vectors_df(spark, queries, "query_id")
    exhaustive_df = index.knn_join(queries_df, 3, n_cells=99, shortlist=500)
    assert rows(exhaustive_df) == brute_force.brute_force_knn(queries, points, 3)

    def compute_recall(knn_df):
        pairs = zip(
            rows(knn_df), brute_force.brute_force_knn_graph(points, 1), strict=True
        )
        return np.mean([actual[3] == expected[3] for actual, expected in pairs])

    baseline_df = index.knn_join(
        points_df.toDF("query_id", "vec"), 1, exclude_self=True
    )
    graph_df, audited_recall = index.audited_graph(points_df, 1, recall=0.95)
    assert (
        compute_recall(baseline_df)
        < 0.95
        <= audited_recall
        == pytest.approx(compute_recall(graph_df))
    )
    with pytest.raises(ValueError, match="built for"):
        index.knn_join(queries_df, 4)


def test_cli_compressed_search_matches_exact_join(spark, tmp_path):
    points_path, queries_path, codes_path = (
        f"{tmp_path}/{name}" for name in ("points", "queries", "codes")
    )
    make_vectors_df(spark, make_skewed_vectors(15, 1)).write.parquet(points_path)
    make_vectors_df(spark, make_skewed_vectors(9, 2), "query_id").write.parquet(
        queries_path
    )
    main(["compress", points_path, "--bytes", "2", "--output", codes_path])
    main(["search-codes", queries_path, codes_path, "--output", f"{tmp_path}/found"])
    main(["join-exact", queries_path, points_path, "--output", f"{tmp_path}/exact"])
    actual, expected = (
        rows(spark.read.parquet(f"{tmp_path}/{name}")) for name in ("found", "exact")
    )
    assert actual == expected and len(actual) == 4 * 9


def test_audit_tunes_on_sample_and_searches_full_table_once(
    spark, monkeypatch, tmp_path
):
    def spy_knn_join(index, queries, **options):
        query_counts.append(queries.count())
        return original_knn_join(index, queries, **options)

    query_counts = []
    original_knn_join = CompressedIndex.knn_join
    monkeypatch.setattr(CompressedIndex, "knn_join", spy_knn_join)
    monkeypatch.setattr(compressed_index, "MAX_ROWS_WITHOUT_TRIAL", 0)
    monkeypatch.setattr(compressed_index, "AUDIT_QUERIES", 200)
    monkeypatch.setattr(compressed_index, "ENTRIES_PER_PIECE", 1)
    vectors = np.random.default_rng(0).integers(1000, size=(900, 2))
    points = dict(enumerate(vectors.tolist()))
    points_df = make_vectors_df(spark, points)
    graph_df, _ = CompressedIndex.build(points_df, f"{tmp_path}/index").audited_graph(
        points_df, 1, 0.8
    )
    pairs = zip(
        rows(graph_df), brute_force.brute_force_knn_graph(points, 1), strict=True
    )
    assert np.mean([actual == expected for actual, expected in pairs]) >= 0.8
    assert len(query_counts) > 2 and query_counts.count(len(points)) == 1
