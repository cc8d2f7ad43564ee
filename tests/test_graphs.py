from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import UnionFind, dist_sq
from tests.support import make_vectors_df, make_skewed_vectors, rows, read_valid_vectors
from vicinal import (
    Grid,
    connected_components,
    high_recall_graph,
    layout_2d,
    locations,
    minimum_spanning_forest,
    refined_curve_graph,
    spread_labels,
)
from vicinal.operators import components, predict, wide_graph
from vicinal.plans.sizing import create_small_df
from vicinal.sources.tables import POINT_GRID


@pytest.fixture(scope="module")
def points(spark, data_dir):
    return read_valid_vectors(f"{data_dir}/points.parquet", "point_id", POINT_GRID)


@pytest.fixture(scope="module")
def location_graph(points):
    return brute_force.brute_force_knn_graph(brute_force.locations(points), 10)


def make_edge_case_graph():
    """Build ordered and shuffled chains, a star, random edges, a self-loop and duplicate edges."""
    rng = Random(0)
    edges = [*pairwise(range(300)), *pairwise(rng.sample(range(-400, 0), 400))]
    edges += [(2**62, 1000 + leaf) for leaf in range(300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(400)
    ]
    return [*edges, (5000, 5000), *edges[::9]]


def test_multi_pass_connected_components_match_union_find(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 100)
    edges = make_edge_case_graph()
    actual = dict(
        rows(connected_components(create_small_df(spark, edges, "src long, dst long")))
    )
    union_find = UnionFind(edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert all(
        union_find.find(node) == union_find.find(root) for node, root in actual.items()
    )
    assert len(set(actual.values())) == len({union_find.find(node) for node in actual})


def test_multi_pass_spanning_forest_matches_kruskal(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 250)
    weighted_edges = [
        (hash(frozenset(edge)) % 7, *sorted(edge), *edge)
        for edge in make_edge_case_graph()
    ]
    edges_df = create_small_df(
        spark, weighted_edges, "weight long, a long, b long, src long, dst long"
    )
    union_find = UnionFind()
    expected = [
        edge[:3] for edge in sorted(weighted_edges) if union_find.join(*edge[3:])
    ]
    assert rows(minimum_spanning_forest(edges_df, ["weight", "a", "b"])) == expected


def brute_force_dbscan(points, radius, min_points):
    neighbours = {
        a: [b for b in points if dist_sq(points[a], points[b]) <= radius**2]
        for a in points
    }
    core_ids = {a for a in points if len(neighbours[a]) >= min_points}
    clusters = UnionFind(
        (a, b) for a in core_ids for b in neighbours[a] if b in core_ids
    )

    def classify_point(a):
        if a in core_ids:
            return a, "core", clusters.find(a)
        nearest = brute_force.rank_candidates(
            a, points[a], points, core_ids.intersection(neighbours[a]), 1
        )
        return (
            (a, "border", clusters.find(nearest[0][2]))
            if nearest
            else (a, "noise", None)
        )

    return sorted(map(classify_point, points))


def brute_force_label_propagation(vectors, labels, k):
    neighbours = defaultdict(list)
    for q, _, i, _ in brute_force.brute_force_knn_graph(vectors, k):
        neighbours[q].append(i)
    labelled = {i: (label, 0) for i, label in labels.items() if label is not None}
    for step in range(1, len(vectors)):
        votes_by_id = {
            q: [labelled[i][0] for i in neighbours[q] if i in labelled]
            for q in vectors.keys() - labelled
        }
        if not any(votes_by_id.values()):
            break
        labelled |= {
            q: (brute_force.most_frequent(votes), step)
            for q, votes in votes_by_id.items()
            if votes
        }
    return sorted((i, *labelled.get(i, (None, None))) for i in vectors)


def test_labels_propagate_over_many_hops_and_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(predict, "MAX_BLOCK_POINTS", 100)
    rng = Random(1)
    vectors = {i: (i // 2, rng.randrange(3)) for i in range(400)}
    vectors |= dict.fromkeys(range(400, 550), (90, 1)) | {
        i: (900, i) for i in range(550, 570)
    }
    labels = dict.fromkeys(vectors) | {0: 2, 1: -1, 3: 2, 399: 0}
    data = [(i, vector, labels[i]) for i, vector in vectors.items()]
    df = create_small_df(spark, data, "id long, vec array<long>, tag int")
    expected = brute_force_label_propagation(vectors, labels, 8)
    assert max(step or 0 for _, _, step in expected) > 30
    assert rows(spread_labels(df, 8, "tag", Grid(2, 1000))) == expected


def brute_force_refine_graph(vectors, k, n_passes):
    sorted_ids = sorted(vectors, key=lambda i: (brute_force.z_value(vectors[i]), i))
    candidates = {
        i: set(sorted_ids[max(pos - k, 0) : pos + k + 1])
        for pos, i in enumerate(sorted_ids)
    }
    for _ in range(n_passes + 1):
        top_k = (
            brute_force.rank_candidates(i, vectors[i], vectors, candidates[i] - {i}, k)
            for i in sorted_ids
        )
        edges = [row for neighbours in top_k for row in neighbours]
        adjacency = defaultdict(set)
        for q, _, i, _ in edges:
            adjacency[q].add(i)
            adjacency[i].add(q)
        candidates = {
            i: adjacency[i].union(*(adjacency[other] for other in adjacency[i]))
            for i in sorted_ids
        }
    return sorted(edges)


def test_blockwise_graph_refinement_matches_global_refinement(spark):
    vectors = make_skewed_vectors(1200, 2, dims=9, top=255)
    graph_df = refined_curve_graph(
        make_vectors_df(spark, vectors), Grid(9, 255), k=3, passes=3
    )
    assert rows(graph_df) == brute_force_refine_graph(vectors, 3, 3)


def test_reaches_target_recall_on_uniform_random_data(spark, monkeypatch):
    monkeypatch.setattr(wide_graph, "RUN_ROWS", 100)
    monkeypatch.setattr(wide_graph, "FIRST_ORDERINGS", 1)
    noise = np.random.default_rng(1).integers(256, size=(500, 16)).tolist()
    vectors = dict(enumerate(noise + [noise[0]] * 200))
    exact = brute_force.brute_force_knn_graph(vectors, 3)
    kth_dist_sq = {q: distance for q, _, _, distance in exact}
    actual = rows(high_recall_graph(make_vectors_df(spark, vectors), 3, 0.9))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert all(q != i and d == dist_sq(vectors[q], vectors[i]) for q, _, i, d in actual)
    assert sum(d <= kth_dist_sq[q] for q, _, _, d in actual) >= 0.9 * len(actual)
    assert actual != exact
    assert (
        rows(high_recall_graph(make_vectors_df(spark, vectors).repartition(3), 3, 0.9))
        == actual
    )


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_high_recall_graph_handles_fewer_than_k_points(spark, n_points):
    vectors = {i: [i * i] * 10 for i in range(n_points)}
    graph_df = high_recall_graph(make_vectors_df(spark, vectors), 4, 0.9)
    assert rows(graph_df) == brute_force.brute_force_knn_graph(vectors, 4)


def nearest_pairs(vectors, k):
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids], float)
    pairs = set()
    for row, vector in enumerate(matrix):
        order = np.argsort(np.square(matrix - vector).sum(axis=1), kind="stable")
        pairs |= {(ids[row], ids[other]) for other in order[order != row][:k]}
    return pairs


XFAIL_DOMINANT_HUB = pytest.mark.xfail(
    strict=True,
    raises=AssertionError,
    reason="Only about 80% are kept: a quarter of this table's pairs point at one repeated vector",
)


def test_layout_2d_is_independent_of_partitioning(spark, many_partitions):
    points = make_vectors_df(spark, make_skewed_vectors(400, 1, dims=9, top=255))
    embeddings = []
    for n_partitions in 4, 8:
        spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
        embeddings.append(
            rows(layout_2d(points.repartition(n_partitions), 9, passes=3))
        )
    assert embeddings[0] == embeddings[1]


def test_layout_2d_places_single_distinct_vector_at_origin(spark):
    first, second = rows(
        layout_2d(make_vectors_df(spark, {1: (4, 5, 6), 2: (4, 5, 6)}), 3, passes=1)
    )
    assert first[1:] == second[1:] == pytest.approx((0, 0), abs=1e-9)
