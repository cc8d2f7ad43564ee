import math
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.support import rows
from vicinal.cli import main
from vicinal.plans.sizing import create_small_df

ENTRIES_SCHEMA = "id long, term long, weight double"
QUERIES_SCHEMA = "query_id long, term int, weight double"


def brute_force_join(queries, entries, k, exclude_self=False):
    def build_sparse_vectors(records):
        vectors = defaultdict(Counter)
        for i, term, weight in records:
            vectors[i][term] += weight
        return [
            (i, v, sum(weight**2 for weight in v.values())) for i, v in vectors.items()
        ]

    points = build_sparse_vectors(entries)
    results = []
    for query_id, query_vec, query_norm_sq in build_sparse_vectors(queries):
        scored = []
        for i, point_vec, point_norm_sq in points:
            if (i != query_id or not exclude_self) and (
                shared_terms := query_vec.keys() & point_vec.keys()
            ):
                dot = sum(query_vec[term] * point_vec[term] for term in shared_terms)
                scored.append(
                    (
                        -dot / math.sqrt(query_norm_sq * point_norm_sq),
                        i,
                        len(shared_terms),
                    )
                )
        results += [
            (query_id, rank, i, n_shared, -score)
            for rank, (score, i, n_shared) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def brute_force_graph(entries, k):
    return brute_force_join(entries, entries, k, exclude_self=True)


def test_cli_joins_sparse_tables(spark, tmp_path):
    queries_path, entries_path, output_path = (
        f"{tmp_path}/{name}" for name in ("queries", "entries", "found")
    )
    create_small_df(spark, [(1, 5, 3.0), (1, 6, 4.0)], QUERIES_SCHEMA).write.parquet(
        queries_path
    )
    create_small_df(
        spark, [(1, 5, 1.0), (2, 6, 9.0), (3, 7, 1.0)], ENTRIES_SCHEMA
    ).write.parquet(entries_path)
    main(["join-sparse", queries_path, entries_path, "--output", output_path])
    assert rows(spark.read.parquet(output_path)) == [
        (1, 1, 2, 1, 0.8),
        (1, 2, 1, 1, 0.6),
    ]
