import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, rows, run_sql
from vicinal.llm import embedding_duplicates
from vicinal.llm.embedding_duplicates import (
    EMBEDDING_LINKS,
    Codebook,
    CodeSettings,
    audit_recall,
    learn_rotation,
    link_embeddings,
    link_with_audit,
    quantised_embedding_links,
    explode_hash_tables,
    normalise_rows,
)
from vicinal.llm.tiles import covering_tiles
from vicinal.plans.sizing import create_small_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_duplicate_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, component = unit_vectors @ unit_vectors.T >= 0.95, np.arange(
        len(vectors)
    )
    while (
        (next_component := np.where(adjacency, component, len(vectors)).min(axis=1))
        != component
    ).any():
        component = next_component
    return [(i, adjacency[i].sum() - 1, c, i == c) for i, c in enumerate(component)]


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalise_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("tiny_tiles", [False, True])
def test_links_match_brute_force(spark, monkeypatch, many_partitions, tiny_tiles):
    if tiny_tiles:
        monkeypatch.setattr(embedding_duplicates, "SLICE_VECTORS", 24)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((200, 32))
    dense_cluster = centres[0] + rng.normal(0, 0.14, (200, 32))
    loose_clusters = centres[1:21].repeat(8, axis=0) + rng.normal(0, 0.22, (160, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                dense_cluster,
                loose_clusters,
                dense_cluster[:30],
                3 * loose_clusters[:30],
            ]
        )
    )
    df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert rows(
        link_embeddings(df, CodeSettings(recall=0.999999))
    ) == brute_force_duplicate_groups(vectors)


@pytest.mark.parametrize(("dims", "offset"), [(3, 0), (64, 0), (64, 1), (300, 0.3)])
def test_recall_just_above_similarity_threshold(spark, dims, offset):
    rng = np.random.default_rng(dims)
    unit_vectors = normalise_rows(
        rng.standard_normal((700, dims)) * np.linspace(0.3, 1.5, dims) + offset
    )
    vectors = np.vstack(
        [
            unit_vectors,
            make_vectors_at_cosine(unit_vectors, 0.9501, rng),
            make_vectors_at_cosine(unit_vectors, 0.9499, rng),
        ]
    )
    actual = rows(
        link_embeddings(
            create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        )
    )
    n_actual, n_expected = (
        np.array([row[1] for row in result])
        for result in (actual, brute_force_duplicate_groups(vectors))
    )
    assert (n_actual <= n_expected).all()
    assert n_actual.sum() >= 0.98 * n_expected.sum()


def test_audit_measures_recall_with_too_few_hash_tables(spark):
    rng = np.random.default_rng(0)
    unit_vectors = normalise_rows(rng.standard_normal((300, 16)))
    vectors = np.vstack(
        [unit_vectors, make_vectors_at_cosine(unit_vectors, 0.951, rng)]
    )
    df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = link_embeddings(df, CodeSettings(recall=0.5))
    recall = sum(row[1] for row in rows(actual)) / sum(
        row[1] for row in brute_force_duplicate_groups(vectors)
    )
    assert 0.5 <= recall < 0.9
    assert audit_recall(df, actual) == pytest.approx(recall)
    assert audit_recall(df.limit(0), actual) is None


def test_failed_audit_adds_hash_tables_and_exact_mode_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "SLICE_VECTORS", 100)
    rng = np.random.default_rng(0)
    unit_vectors = normalise_rows(rng.standard_normal((300, 16)))
    vectors = np.vstack(
        [unit_vectors, make_vectors_at_cosine(unit_vectors, 0.9501, rng)]
    )
    df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert link_with_audit(df, CodeSettings(recall=0.8), least_recall=0.95)[1] >= 0.95
    assert rows(
        link_embeddings(df, CodeSettings(recall=1))
    ) == brute_force_duplicate_groups(vectors)


def compute_recall(codebook, vectors, neighbours):
    a = codebook.encode(vectors)[0]
    b = codebook.encode(neighbours)[0]
    within_radius = (
        np.bitwise_count((a ^ b)[:, :4].view(np.uint64)).sum(axis=1) <= codebook.radius
    )
    return np.mean(within_radius & (codebook.keys(a) == codebook.keys(b)).any(axis=1))


def test_long_keys_keep_recall_for_high_dimensional_pairs_differing_on_principal_axes():
    rng = np.random.default_rng(0)
    unit_vectors = normalise_rows(
        rng.standard_normal((3000, 1536)) * np.arange(1, 1537) ** -0.2
    )
    held_out = unit_vectors[1000:]
    orthogonal = np.zeros((2000, 1536))
    principal = normalise_rows(held_out[:, :16])
    noise = rng.standard_normal((2000, 16))
    orthogonal[:, :16] = normalise_rows(
        noise - principal * (noise * principal).sum(axis=1, keepdims=True)
    )
    codebook = Codebook.fit(
        unit_vectors[:1000], 0.95, key_bits=19, recall=0.999, seed=0
    )
    assert (
        compute_recall(
            codebook,
            held_out,
            0.9501 * held_out + math.sqrt(1 - 0.9501**2) * orthogonal,
        )
        >= 0.99
    )


def test_long_keys_keep_shuffle_size_small_for_uncentred_vectors(spark):
    rng = np.random.default_rng(0)
    unit_vectors = normalise_rows(rng.standard_normal((1000, 64)) + 1)
    codebook = Codebook.fit(unit_vectors[:500], 0.95, key_bits=22, recall=0.999, seed=0)
    assert (
        compute_recall(
            codebook,
            unit_vectors[500:],
            make_vectors_at_cosine(unit_vectors[500:], 0.9501, rng),
        )
        >= 0.99
    )
    records = [(i, 1, vector) for i, vector in enumerate(unit_vectors[:50].tolist())]
    nodes = create_small_df(
        spark, records, "node long, n_copies long, vector array<double>"
    )
    entries = explode_hash_tables(embedding_duplicates._encode_nodes(nodes, codebook))
    assert entries.toArrow().nbytes / len(records) < 32_000


def test_dense_cluster_missed_by_sample_takes_linear_work(spark, monkeypatch):
    def covering_tiles_spy(entries):
        tiles = covering_tiles(entries)
        row_counts.extend([entries.count(), tiles.count()])
        return tiles

    row_counts = []
    monkeypatch.setattr(embedding_duplicates, "covering_tiles", covering_tiles_spy)
    monkeypatch.setattr(embedding_duplicates, "SLICE_VECTORS", 16)
    monkeypatch.setattr(embedding_duplicates, "BUCKET_VECTORS", 16)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1200, 64))
    vectors[:800] = vectors[0] + rng.normal(0, 0.05, (800, 64))
    df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert rows(
        link_embeddings(df, CodeSettings(sample_rows=7))
    ) == brute_force_duplicate_groups(vectors)
    n_entries, n_compared = row_counts
    assert n_compared < 3 * n_entries


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.1, 2, 16)
    rotation = learn_rotation(points, rng)
    random_rotation, _ = np.linalg.qr(rng.standard_normal((16, 16)))
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-9)
    assert (
        np.abs(points @ rotation).sum() > 1.01 * np.abs(points @ random_rotation).sum()
    )
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05


def test_dense_cluster_is_detected_as_clique():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((900, 64))
    vectors[:300] = vectors[0] + rng.normal(0, 0.1, (300, 64))
    _, clique_ids = Codebook.fit(vectors, 0.95, 8, 0.99, 0).encode(vectors)
    members = normalise_rows(vectors[clique_ids == 0])
    assert len(members) == 300 and (members @ members.T).min() >= 0.95


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    records = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (21, [1e-300, 0.0]),
    ]
    records += [
        (22, [1.0, 0.0, 0.0]),
        (23, [1.0] * 5000),
        (24, [2.0] * 5000),
        (25, [-1.0, 0.0]),
    ]
    df = create_small_df(spark, [*enumerate(invalid_vectors), *records], VECTORS_SCHEMA)
    df = add_conflicting_columns(df, "vector", "n_links", "kept", "vector_key")
    actual = link_embeddings(df)
    expected = [(i, 0, i, True) for i in range(len(invalid_vectors))] + [
        (20, 3, 20, True)
    ] * 2
    expected += [
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    assert rows(actual.dropna()) == [*expected, (25, 0, 25, True)]
    assert rows(actual.where(F.col("vec_id").isNull())) == [(None, 3, 20, False)]
    assert link_embeddings(df.limit(0)).collect() == []


def test_job_matches_sql(spark, any_data_dir):
    actual = quantised_embedding_links(spark, any_data_dir).toArrow()
    assert_same_rows(actual, run_sql(EMBEDDING_LINKS, any_data_dir))
