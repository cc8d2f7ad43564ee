import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, rows
from vicinal import radius_counts_coded
from vicinal.cli import main
from vicinal.operators import coded_join, coded_ranges
from vicinal.plans import tasks


def collect_radius_counts(spark, queries, points, radius, dtype="long", **options):
    input_dfs = make_vectors_df(spark, queries, "query_id", dtype), make_vectors_df(
        spark, points, dtype=dtype
    )
    return rows(radius_counts_coded(*input_dfs, radius, **options))


@pytest.mark.parametrize(("bits", "radius"), [(1, 22), (8, 22), (4, 0), (2, 1800)])
def test_counts_are_exact_with_skewed_blocks_and_candidate_overflow(
    spark, monkeypatch, many_partitions, bits, radius
):
    monkeypatch.setattr(coded_join, "MAX_BLOCK_VALUES", 20 * 40)
    monkeypatch.setattr(coded_ranges, "MAX_LISTED_RIM", 5)
    monkeypatch.setattr(tasks, "MAX_MATCHES_PER_TASK", 20 * 15)
    queries = make_skewed_vectors(150, 1, 20)
    points = make_skewed_vectors(500, 2, 20)
    actual = collect_radius_counts(spark, queries, points, radius, bits=bits)
    assert actual == brute_force.radius_counts(queries, points, radius)


def test_radius_boundary_is_inclusive_and_exact(spark):
    radius = 3_000_000_000
    points = {
        1: (radius, 0),
        2: (radius, 1),
        3: (1_800_000_000, -2_400_000_000),
        4: (radius, 0),
    }
    assert collect_radius_counts(
        spark, {7: (0, 0), 8: (-radius, 1)}, points, radius
    ) == [(7, 3), (8, 0)]


def test_codes_avoid_most_exact_distances_in_dense_neighbourhoods(spark, monkeypatch):
    def spy_settle_by_codes(*args):
        result_df = original_settle_by_codes(*args)
        metrics.extend(
            result_df.agg(F.sum(F.size("rim")), F.count_if(F.isnull("rim"))).first()
        )
        return result_df

    metrics = []
    original_settle_by_codes = coded_ranges.settle_by_codes
    monkeypatch.setattr(coded_ranges, "settle_by_codes", spy_settle_by_codes)
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 4, (8, 64)).repeat(300, axis=0) + rng.normal(
        size=(2400, 64)
    )
    expected_counts = [
        int((np.square(vectors - query).sum(axis=1) <= 144).sum()) for query in vectors
    ]
    points = dict(enumerate(vectors))
    assert collect_radius_counts(spark, points, points, 12.0, "double") == list(
        enumerate(expected_counts)
    )
    n_exact_distances, n_overflows = metrics
    assert n_overflows == 0 and 0 < n_exact_distances < 0.15 * sum(expected_counts)


def test_handles_empty_inputs_and_rejects_invalid_radii(spark):
    assert collect_radius_counts(spark, {1: (5, 5)}, {}, 3) == [(1, 0)]
    assert collect_radius_counts(spark, {}, {1: (5, 5)}, 3) == []
    for radius in -1, math.inf, math.nan:
        with pytest.raises(ValueError, match="radius"):
            collect_radius_counts(spark, {}, {}, radius)


def test_cli_joins_and_counts_high_dimensional_vectors(spark, tmp_path):
    queries = make_skewed_vectors(9, 1, 12)
    points = make_skewed_vectors(40, 2, 12)
    input_paths = [f"{tmp_path}/queries", f"{tmp_path}/points"]
    make_vectors_df(spark, queries, "query_id").write.parquet(input_paths[0])
    make_vectors_df(spark, points).write.parquet(input_paths[1])
    main(
        [
            "join-wide",
            *input_paths,
            "-k",
            "2",
            "--bits",
            "4",
            "--output",
            f"{tmp_path}/joined",
        ]
    )
    main(
        [
            "count-wide",
            *input_paths,
            "--radius",
            "17.5",
            "--output",
            f"{tmp_path}/counted",
        ]
    )
    join_rows, count_rows = (
        rows(spark.read.parquet(f"{tmp_path}/{name}")) for name in ("joined", "counted")
    )
    assert join_rows == brute_force.brute_force_knn(queries, points, 2)
    assert count_rows == brute_force.radius_counts(queries, points, 17.5)
