import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, rows, run_sql
from vicinal.llm.clustering import (
    CLUSTER_ASSIGNMENTS,
    QuantisationCells,
    ClusterSettings,
    LookupTables,
    approximation_file_clusters,
    cluster_embeddings,
)
from vicinal.plans.sizing import create_small_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_clusters(records, dims=64, n_clusters=16, rounds=3):
    """Run reference k-means and return the (id, cluster, squared distance) rows and centroids."""
    valid_records = [
        (sha256(f"1:{'' if i is None else i}"), [math.floor(64 * x) for x in vector], i)
        for i, vector in records
        if len(vector or ()) == dims
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    _, vectors, ids = zip(*sorted(valid_records, key=lambda row: row[:2]), strict=True)
    vectors = np.array(vectors)
    centroids = vectors[:n_clusters].copy()
    for round_no in range(rounds + 1):
        distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if round_no < rounds else ():
            centroids[cluster] = vectors[nearest == cluster].sum(axis=0) // sum(
                nearest == cluster
            )
    return list(zip(ids, nearest, distances.min(axis=1), strict=True)), centroids


@pytest.mark.parametrize("bits", [2, 3, 5, 8])
def test_distance_bounds_contain_exact_distances(bits):
    rng = np.random.default_rng(bits)
    vectors = (rng.standard_t(2, (500, 7)) * 40).astype(np.int64) + 1000
    vectors[:, 3] = 5
    cells = QuantisationCells.fit(vectors[:60], vectors.min(), vectors.max(), bits)
    approximations = cells.approximate(vectors)
    assert len(approximations[0]["cells"].as_py()) == math.ceil(7 * bits / 8)
    lower, upper = LookupTables(cells, vectors[:9]).intervals(approximations)
    exact_distances = np.square(vectors[:, None] - vectors[:9]).sum(axis=2)
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()


def test_well_separated_clusters_rarely_need_exact_distances():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-300, 300, (16, 64))
    vectors = centroids[rng.integers(16, size=3000)] + rng.integers(-60, 60, (3000, 64))
    cells = QuantisationCells.fit(vectors[:500], vectors.min(), vectors.max(), bits=4)
    lower, upper = LookupTables(cells, centroids).intervals(cells.approximate(vectors))
    assert np.mean((lower <= upper.min(axis=1, keepdims=True)).sum(axis=1) > 1) < 0.01


@pytest.mark.parametrize(("bits", "rounds"), [(2, 0), (3, 6), (6, 30)])
def test_clusters_match_brute_force_despite_ties(spark, many_partitions, bits, rounds):
    vectors = np.random.default_rng(1).integers(-6, 6, (900, 3)) / 64
    vectors[::3] = vectors[0]
    records = list(enumerate(vectors.tolist()))
    settings = ClusterSettings(9, rounds, dims=3, bits=bits, sample_rows=40)
    actual = cluster_embeddings(
        create_small_df(spark, records, VECTORS_SCHEMA).repartition(5), settings
    )
    expected, centroids = brute_force_clusters(records, 3, 9, rounds)
    assert rows(actual.assignments) == sorted(expected)
    assert (actual.centroids == centroids).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [0.0] * 5000,
    ]
    records = [
        *enumerate(invalid_vectors),
        (9, [1.0, -0.001]),
        (9, [1.0, -0.001]),
        (None, [1e5, 0.0]),
    ]
    df = add_conflicting_columns(
        create_small_df(spark, records, VECTORS_SCHEMA),
        "vector",
        "cluster",
        "approximation",
    )
    settings = ClusterSettings(dims=2)
    actual = cluster_embeddings(df, settings)
    assert Counter(map(tuple, actual.assignments.collect())) == Counter(
        brute_force_clusters(records, 2)[0]
    )
    assert (len(actual.centroids), actual.inertias) == (3, [0, 0, 0])
    empty_result = cluster_embeddings(df.limit(0), settings)
    assert empty_result.assignments.dtypes == actual.assignments.dtypes
    assert (empty_result.assignments.collect(), empty_result.inertias) == ([], [])
    with pytest.raises(ValueError, match="64 bits"):
        cluster_embeddings(
            create_small_df(spark, [(1, [1e30, 0.0])], VECTORS_SCHEMA), settings
        )


def test_job_matches_brute_force_and_sql(spark, any_data_dir):
    actual = approximation_file_clusters(spark, any_data_dir)
    assert_same_rows(actual.toArrow(), run_sql(CLUSTER_ASSIGNMENTS, any_data_dir))
    df = spark.read.parquet(f"{any_data_dir}/embeddings.parquet")
    assignments, centroids = brute_force_clusters(
        df.select("vec_id", "embedding").collect()
    )
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert rows(actual) == sorted(
        (*row, inertias[row[1]], inertias.total(), digests[row[1]])
        for row in assignments
    )


def test_job_handles_empty_table(spark, tmp_path):
    create_small_df(spark, [], VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert approximation_file_clusters(spark, str(tmp_path)).collect() == []
