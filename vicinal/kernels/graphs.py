"""Graph algorithms on one task's edges. Nodes are numbered from 0; edges connect ``a`` to ``b``."""

import numpy as np

from vicinal.kernels.batches import concat_ranges, sorted_distinct
from vicinal.kernels.matches import Matches


def component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def boruvka_spanning_forest(
    a: np.ndarray, b: np.ndarray, n_nodes: int, n_inactive: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Run Boruvka's algorithm on edges sorted by ascending weight.

    Returns a mask of the selected edges and each node's root. A tree that contains one of the
    first ``n_inactive`` nodes is rooted at that node and selects no edges itself.
    """
    root = np.arange(n_nodes)
    edges = np.arange(len(a))
    is_selected = np.zeros(len(a), bool)
    while True:
        edges = edges[root[a[edges]] != root[b[edges]]]
        min_edge = np.full(n_nodes, len(a))
        for endpoints in a, b:
            np.minimum.at(min_edge, root[endpoints[edges]], edges)
        new_edges = min_edge[n_inactive:][min_edge[n_inactive:] < len(a)]
        if len(new_edges) == 0:
            return is_selected, root
        is_selected[new_edges] = True
        root = component_roots(root[a[new_edges]], root[b[new_edges]], n_nodes)[root]


def _get_incident_edges(
    nodes: np.ndarray, sorted_endpoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's degree and the concatenated indices of the incident edges."""
    starts = np.searchsorted(sorted_endpoints, nodes)
    degree = np.searchsorted(sorted_endpoints, nodes, side="right") - starts
    return degree, concat_ranges(starts, degree)


def propagate_labels(
    a: np.ndarray, b: np.ndarray, n_nodes: int, votes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate class labels from ``b`` to ``a`` along each edge by plurality vote.

    ``votes`` holds the initial external votes as three rows: node, step and class. Returns the
    step at which each node was labelled (0 if never reached) and its class.
    """
    by_source = np.argsort(b)
    a, b = a[by_source], b[by_source]
    step = np.zeros(n_nodes, np.int64)
    labels = np.zeros(n_nodes, np.int64)
    while votes.size:
        current_step = votes[1].min()
        node, _, voted_class = votes[:, votes[1] == current_step]
        classes, voted_class = np.unique(voted_class, return_inverse=True)
        vote_keys, n_votes = np.unique(
            node * len(classes) + voted_class, return_counts=True
        )
        node, voted_class = np.divmod(
            vote_keys[np.argsort(-n_votes, kind="stable")], len(classes)
        )
        frontier, first_idx = np.unique(node, return_index=True)
        step[frontier], labels[frontier] = current_step, classes[voted_class[first_idx]]
        _, edges = _get_incident_edges(frontier, b)
        votes = np.hstack(
            [votes, [a[edges], np.full(len(edges), current_step + 1), labels[b[edges]]]]
        )
        votes = votes[:, step[votes[0]] == 0]
    return step, labels


def refine_knn_graph(
    vectors: np.ndarray, order: np.ndarray, k: int, passes: int
) -> Matches:
    """Build a kNN graph from rows that are close in ``order``, then refine it with NN-descent.

    Each pass evaluates neighbours of neighbours and keeps each row's ``k`` nearest.
    """
    n_rows = len(vectors)

    def merge_top_k(current: Matches, pair_keys: np.ndarray) -> Matches:
        a, b = np.divmod(pair_keys, n_rows)
        dist_sq = sum(np.square(axis.take(a) - axis.take(b)) for axis in axes)
        candidates = [Matches(a, b, dist_sq), Matches(b, a, dist_sq)]
        return (
            Matches.concat([current, *candidates])
            .within(current.bound(k_per_row))
            .best(k_per_row)
        )

    def encode_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return sorted_distinct(np.minimum(a, b) * n_rows + np.maximum(a, b))

    axes = np.ascontiguousarray(vectors.T)
    k_per_row = np.full(n_rows, k)
    positions = np.arange(n_rows)
    window_sizes = np.minimum(k, n_rows - 1 - positions)
    prev_keys = encode_pairs(
        np.repeat(order, window_sizes),
        order[concat_ranges(positions + 1, window_sizes)],
    )
    graph = merge_top_k(Matches.concat([]), prev_keys)
    for _ in range(passes):
        symmetric_edges = np.r_[
            graph.query * n_rows + graph.point, graph.point * n_rows + graph.query
        ]
        node, neighbour = np.divmod(sorted_distinct(symmetric_edges), n_rows)
        edge_idx = np.arange(len(node))
        n_following = np.searchsorted(node, node, side="right") - edge_idx - 1
        pair_keys = encode_pairs(
            np.repeat(neighbour, n_following),
            neighbour[concat_ranges(edge_idx + 1, n_following)],
        )
        # Neighbour lists only improve, so a pair rejected in the last pass would be rejected again.
        graph = merge_top_k(
            graph, pair_keys[~np.isin(pair_keys, prev_keys, assume_unique=True)]
        )
        prev_keys = pair_keys
    return graph
