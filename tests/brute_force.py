"""Brute-force reference implementations in plain Python, over dictionaries of vectors."""

from collections import Counter


def dist_sq(a, b):
    total = 0
    for x, y in zip(a, b, strict=True):
        total += (x - y) * (x - y)
    return total


def z_value(vector):
    bit_groups = zip(*(f"{x:040b}" for x in vector), strict=True)
    return int("".join(map("".join, bit_groups)), 2)


def rank_candidates(query_id, query, points, candidate_ids, k):
    """Return (query_id, rank, id, dist_sq) rows for the ``k`` nearest candidates."""
    nearest = sorted((dist_sq(query, points[i]), i) for i in set(candidate_ids))[
        : max(k, 0)
    ]
    return [
        (query_id, rank, i, distance) for rank, (distance, i) in enumerate(nearest, 1)
    ]


def brute_force_knn(queries, points, k, pair_filter=lambda query_id, point_id: True):
    return sorted(
        row
        for q, query in queries.items()
        for row in rank_candidates(
            q, query, points, (p for p in points if pair_filter(q, p)), k
        )
    )


def brute_force_knn_graph(points, k):
    return brute_force_knn(points, points, k, lambda q, p: q != p)


def candidate_windows(
    queries, points, k, shifts, include_equal=True, exclude_self=False
):
    """Return (query_id, round_no, side, side_rank, id) rows for each query's Z-order candidates."""
    candidates = []
    for round_no, shift in enumerate(shifts):

        def shifted_z_value(vector, shift=shift):
            return z_value(
                [x + offset for x, offset in zip(vector, shift, strict=True)]
            )

        curve = sorted((shifted_z_value(vector), i) for i, vector in points.items())
        for q, query in queries.items():
            query_z = shifted_z_value(query)
            eligible = [(z, i) for z, i in curve if not (exclude_self and i == q)]
            lower = [i for z, i in reversed(eligible) if z < query_z]
            upper = [
                i
                for z, i in eligible
                if z > query_z or (include_equal and z == query_z)
            ]
            for side, ids, opposite_ids in ("lower", lower, upper), (
                "upper",
                upper,
                lower,
            ):
                window = ids[: k + max(k - len(opposite_ids), 0)]
                candidates += [
                    (q, round_no, side, rank, i) for rank, i in enumerate(window, 1)
                ]
    return sorted(candidates)


def curve_knn(queries, points, k, shifts, **options):
    candidates = {q: set() for q in queries}
    for q, *_, i in candidate_windows(queries, points, k, shifts, **options):
        candidates[q].add(i)
    return sorted(
        row
        for q in queries
        for row in rank_candidates(q, queries[q], points, candidates[q], k)
    )


def locations(points):
    min_id_by_vector = {vector: i for i, vector in sorted(points.items(), reverse=True)}
    return {i: vector for vector, i in min_id_by_vector.items()}


def most_frequent(values):
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]


class UnionFind:
    """Disjoint sets, each represented by its smallest member."""

    def __init__(self, pairs=()):
        self.parent = {}
        for pair in pairs:
            self.join(*pair)

    def find(self, node):
        while node in self.parent:
            node = self.parent[node]
        return node

    def join(self, a, b):
        low, high = sorted([self.find(a), self.find(b)])
        if low != high:
            self.parent[high] = low
        return low != high


def radius_counts(queries, points, radius):
    return sorted(
        (q, sum(dist_sq(query, point) <= radius * radius for point in points.values()))
        for q, query in queries.items()
    )
