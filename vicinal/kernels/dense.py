"""Nearest-neighbour search by matrix multiplication, for dimensions too high for tree pruning."""

from collections.abc import Iterator

import numpy as np

from vicinal.kernels.matches import (
    Matches,
    Points,
    Queries,
    distances,
    mark_required_duplicates,
)

_CELLS_AT_ONCE = 500_000
_MIN_ROWS_PER_BATCH = 32
_MEDIAN_SAMPLE_ROWS = 100
_MIN_COLUMN_GROUPS = 64
_MATMUL_TOLERANCE = 1e-9


def rough_distances(
    vectors: np.ndarray, others: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield batches of approximate squared distances to ``others``, with per-row error bounds."""
    origin = np.median(others[:: len(others) // _MEDIAN_SAMPLE_ROWS + 1], axis=0)
    others = (others - origin).astype(float, copy=False)
    norms = np.square(others).sum(axis=1)
    # Append two dimensions so that the product computes |a|^2 - 2 a.b + |b|^2.
    right = np.column_stack([others, norms, np.ones(len(others))]).T
    relative_error = 8 * len(right) * np.finfo(float).eps
    batch_size = max(_CELLS_AT_ONCE // len(others), _MIN_ROWS_PER_BATCH)
    for start in range(0, len(vectors), batch_size):
        batch = (vectors[start : start + batch_size] - origin).astype(float, copy=False)
        batch_norms = np.square(batch).sum(axis=1, keepdims=True)
        estimates = (
            np.column_stack([-2 * batch, np.ones(len(batch)), batch_norms]) @ right
        )
        yield slice(start, start + len(batch)), estimates, relative_error * (
            batch_norms + norms.max()
        )


def kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each row's k-th smallest value, using column group minima."""
    if k == 1:
        return values.min(axis=1)
    group_size = max(values.shape[1] // max(2 * int(k), _MIN_COLUMN_GROUPS), 1)
    # Interleaving the groups also separates nearby points that happen to have consecutive ids.
    groups = values[:, : values.shape[1] // group_size * group_size].reshape(
        len(values), group_size, -1
    )
    minima = groups.min(axis=1)
    return np.sort(minima, axis=1)[:, min(k, minima.shape[1]) - 1]


def nearest_dense(points: Points, queries: Queries, equal: bool = True) -> Matches:
    """Find each query's nearest points, sorted by (query, distance, point).

    Matrix products only select candidates; the returned distances are recomputed from coordinates.
    """
    results = []
    for rows, estimates, error in rough_distances(queries.vectors, points.vectors):
        batch = queries.take(rows)
        if points.latest > batch.times.min():
            estimates[points.times > batch.times[:, None]] = np.inf
        eligible = (
            estimates if equal else np.where(estimates > error, estimates, np.inf)
        )
        cutoff = (
            np.minimum(kth_smallest_upper_bound(eligible, batch.k.max()), batch.limit)[
                :, None
            ]
            + 2 * error
        )
        query, point = np.divmod(np.flatnonzero(~(estimates > cutoff)), len(points))
        candidates = Matches(
            query, point, distances(batch, query, points, point, equal)
        )
        top_k = candidates.within(batch.limit).best(batch.k)
        results.append(top_k._replace(query=top_k.query + rows.start))
    return Matches.concat(results)


def sum_weights_in_range(
    points: Points, weights: np.ndarray, queries: Queries, limit: float
) -> np.ndarray:
    """Sum the weights of the points within squared distance ``limit`` of each query.

    Distances are recomputed from coordinates only for pairs within rounding error of the limit.
    """
    counts = np.zeros(len(queries), np.int64)
    for rows, estimates, error in rough_distances(queries.vectors, points.vectors):
        in_range = estimates < limit - 2 * error
        query, point = np.nonzero(~in_range & ~(estimates > limit + 2 * error))
        in_range[query, point] = (
            distances(queries.take(rows), query, points, point, True) <= limit
        )
        counts[rows] = in_range @ weights
    return counts


def nearest_others(points: Points, k: int) -> Matches:
    """Find each point's ``k`` nearest neighbours, excluding the point itself."""
    required_rows = np.flatnonzero(mark_required_duplicates(points, k + 1))
    matches = nearest_dense(
        points.take(required_rows), Queries.plain(points.vectors, k + 1)
    )
    matches = matches._replace(point=required_rows[matches.point])
    return matches.where(matches.query != matches.point).best(np.full(len(points), k))


def bidirectional_knn(left: Points, right: Points, k: int) -> tuple[Matches, Matches]:
    """Find the ``k`` nearest neighbours left-to-right and right-to-left from one matrix product.

    Left rows are assigned round-robin to ``k`` buckets. For each right point, the largest of the
    buckets' running minimum distances is an upper bound on its k-th nearest distance.
    """

    def rerank(
        query_points: Points, target_points: Points, candidates: Matches
    ) -> Matches:
        queries = Queries.plain(query_points.vectors, k)
        dist_sq = distances(
            queries, candidates.query, target_points, candidates.point, equal=True
        )
        return candidates._replace(dist_sq=dist_sq).best(queries.k)

    left_required = mark_required_duplicates(left, k)
    right_required = mark_required_duplicates(right, k)
    bucket_ids = np.cumsum(left_required) % k
    bucket_minima = np.full((k, len(right)), np.inf)
    forward, backward = [], []
    for rows, estimates, error in rough_distances(left.vectors, right.vectors):
        eligible = (
            estimates
            if right_required.all()
            else np.where(right_required, estimates, np.inf)
        )
        cutoff = kth_smallest_upper_bound(eligible, k)[:, None] + 2 * error
        row, column = np.nonzero(~(estimates > cutoff) & right_required)
        forward.append(Matches(row + rows.start, column, estimates[row, column]))

        for bucket, minima in enumerate(bucket_minima):
            in_bucket = left_required[rows] & (bucket_ids[rows] == bucket)
            np.fmin(
                minima,
                (estimates[in_bucket] + error[in_bucket]).min(axis=0, initial=np.inf),
                out=minima,
            )
        estimates -= error
        row, column = np.nonzero(
            ~(estimates > bucket_minima.max(axis=0)) & left_required[rows, None]
        )
        backward.append(Matches(column, row + rows.start, estimates[row, column]))
    backward = Matches.concat(backward)
    backward = backward.where(
        ~(backward.dist_sq > bucket_minima.max(axis=0)[backward.query])
    )
    return rerank(left, right, Matches.concat(forward)), rerank(right, left, backward)


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, k: int = 1) -> Matches:
    """Find each vector's ``k`` nearest centres, breaking ties by lowest centre index."""
    points = Points(centres, np.arange(len(centres)), np.zeros(len(centres)))
    return nearest_dense(points, Queries.plain(vectors, k))


def find_candidate_cells(
    vectors: np.ndarray, centres: np.ndarray, limit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (vector, centre) index pairs whose Voronoi cell may be within the squared ``limit``.

    A cell is pruned if the hyperplane bisecting its centre and the vector's nearest centre lies
    beyond that vector's limit.
    """
    nearest = nearest_centres(vectors, centres)
    centre_batches = rough_distances(centres[nearest.point], centres)
    flat_idx = []
    for rows, estimates, error in rough_distances(vectors, centres):
        _, centre_dist_sq, centre_error = next(centre_batches)
        margin = np.maximum(estimates - nearest.dist_sq[rows, None] - 4 * error, 0)
        with np.errstate(invalid="ignore"):
            is_pruned = (
                np.square(margin)
                > 4 * (centre_dist_sq + centre_error) * limit[rows, None]
            )
        flat_idx.append(np.flatnonzero(~is_pruned) + rows.start * len(centres))
    return np.divmod(np.concatenate(flat_idx), len(centres))


def sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of ``values`` by group."""
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in values.T]
    )


def fit_kmeans_centres(
    sample: np.ndarray, n_centres: int, passes: int, seed: int = 0, trials: int = 1
) -> np.ndarray:
    """Fit up to ``n_centres`` distinct k-means centres to a sample, initialized with k-means++.

    Each initial centre after the first is the best of ``trials`` candidates. With several trials,
    two initial centres rarely fall in the same cluster.
    """
    rng = np.random.default_rng(seed)
    selected = [rng.integers(len(sample))]
    offsets = sample - sample[selected[0]]
    norms = np.square(offsets).sum(axis=1)
    min_dist_sq = norms.copy()
    rows_to_update = slice(None)
    while len(selected) < n_centres and 0 < min_dist_sq.sum() < np.inf:
        candidates = rng.choice(len(sample), trials, p=min_dist_sq / min_dist_sq.sum())
        best = 0
        if trials > 1:
            candidate_dist_sq = (
                norms[candidates, None] - 2 * offsets[candidates] @ offsets.T + norms
            )
            best = np.minimum(min_dist_sq, candidate_dist_sq).sum(axis=1).argmin()
            tolerance = _MATMUL_TOLERANCE * (norms + norms[candidates[best]])
            rows_to_update = np.flatnonzero(
                ~(candidate_dist_sq[best] > min_dist_sq + tolerance)
            )
        selected.append(candidates[best])
        new_dist_sq = np.square(sample[rows_to_update] - sample[selected[-1]]).sum(
            axis=1
        )
        min_dist_sq[rows_to_update] = np.minimum(
            min_dist_sq[rows_to_update], new_dist_sq
        )
    centres = sample[selected]
    for _ in range(passes):
        labels = nearest_centres(sample, centres).point
        sizes = np.bincount(labels, minlength=len(centres))
        centres = (
            sum_by_group(labels, sample, len(centres))[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return centres


def farthest_first_traversal(
    vectors: np.ndarray, n_samples: int
) -> tuple[list[int], list[float]]:
    """Select up to ``n_samples`` rows by farthest-point sampling, starting from row 0.

    Returns the row indices and, for each row after the first, its squared distance to the nearest
    previously selected row.
    """
    selected, radii_sq, min_dist_sq = [0], [], np.inf
    while len(selected) < n_samples:
        min_dist_sq = np.minimum(
            min_dist_sq, np.square(vectors - vectors[selected[-1]]).sum(axis=1)
        )
        if min_dist_sq.max() == 0:
            break
        selected.append(min_dist_sq.argmax())
        radii_sq.append(min_dist_sq.max())
    return selected, radii_sq
