import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, rows
from vicinal import knn_join_coded, knn_self_join_coded
from vicinal.kernels.codes import ResidualCode
from vicinal.operators import coded_join
from vicinal.operators.coded_join import QuantisedBlocks
from vicinal.plans import tasks


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_residual_code_size_and_error_bound(bits):
    vectors, centres = np.random.default_rng(bits).standard_t(2, (2, 200, 21))
    vectors[0] = centres[0]
    encoded = ResidualCode(bits).encode(vectors, centres)
    assert len(encoded["code"][0].as_py()) == -(-21 * bits // 8)
    decoded, error_bounds = ResidualCode(bits).decode(encoded.slice(1), centres[1:])
    assert (np.linalg.norm(decoded - vectors[1:], axis=1) <= error_bounds).all()
    assert (
        error_bounds
        <= 21**0.5 * np.ptp(vectors - centres, axis=1)[1:] / (2**bits - 1) / 2
    ).all()


@pytest.mark.parametrize("bits", [1, 8])
def test_joins_are_exact_with_skewed_blocks_and_candidate_overflow(
    spark, monkeypatch, many_partitions, bits
):
    monkeypatch.setattr(coded_join, "MAX_BLOCK_VALUES", 20 * 40)
    monkeypatch.setattr(coded_join, "MAX_LISTED_SURVIVORS", 5)
    monkeypatch.setattr(tasks, "MAX_MATCHES_PER_TASK", 20 * 60)
    points = {
        i: [x / 7 - 1e6 for x in v] for i, v in make_skewed_vectors(500, 3, 20).items()
    }
    result_df = knn_self_join_coded(
        make_vectors_df(spark, points, dtype="double"), 3, bits=bits
    )
    assert rows(result_df) == brute_force.brute_force_knn_graph(points, 3)
    queries = make_skewed_vectors(80, 1, 20)
    points = make_skewed_vectors(400, 2, 20)
    result_df = knn_join_coded(
        make_vectors_df(spark, queries, "query_id"),
        make_vectors_df(spark, points),
        50,
        bits=bits,
    )
    assert rows(result_df) == brute_force.brute_force_knn(queries, points, 50)


def test_prunes_most_block_probes_and_exact_distances_on_clustered_data(
    spark, monkeypatch
):
    def spy_elsewhere(index, codes):
        probes_df = original_elsewhere(index, codes)
        metrics["visits"] = probes_df.count() / sum(index.blocks.slices)
        return probes_df

    def spy_measure(index, candidates_df, queries_df):
        block_sizes_df = index.saved.rows.groupBy("block").count()
        n_candidates = F.when(F.isnull("wanted"), F.col("count")).otherwise(
            F.size("wanted")
        )
        (metrics["distances"],) = (
            candidates_df.join(block_sizes_df, "block").agg(F.sum(n_candidates)).first()
        )
        return original_measure(index, candidates_df, queries_df)

    metrics = {}
    original_elsewhere = QuantisedBlocks.elsewhere
    original_measure = QuantisedBlocks.measure
    monkeypatch.setattr(QuantisedBlocks, "elsewhere", spy_elsewhere)
    monkeypatch.setattr(QuantisedBlocks, "measure", spy_measure)
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 4, (10, 64)).repeat(400, axis=0) + rng.normal(
        size=(4000, 64)
    )
    result_df = knn_self_join_coded(
        make_vectors_df(spark, dict(enumerate(vectors)), dtype="double"), 4
    )
    norms_sq = np.square(vectors).sum(axis=1)
    expected_ids = np.argsort(norms_sq - 2 * vectors @ vectors.T)[:, 1:5]
    assert [row[2] for row in rows(result_df)] == expected_ids.ravel().tolist()
    assert metrics["visits"] < 0.15 * len(vectors)
    assert metrics["distances"] < 10 * len(vectors)


@pytest.mark.parametrize("points", [{}, {1: (5, 5)}, dict.fromkeys(range(9), (5, 5))])
def test_handles_empty_single_row_and_all_duplicate_inputs(spark, points):
    assert rows(
        knn_self_join_coded(make_vectors_df(spark, points), 2)
    ) == brute_force.brute_force_knn_graph(points, 2)


def test_rejects_malformed_vectors(spark):
    with pytest.raises(ValueError, match="same length"):
        knn_join_coded(
            make_vectors_df(spark, {1: [1]}, "query_id"),
            make_vectors_df(spark, {1: [1, 2]}),
            1,
        )
