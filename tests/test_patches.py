import numpy as np
import pytest

from vicinal.kernels import codes, patches
from vicinal.kernels.patches import PatchIndex


def squared_distances(vectors, others):
    return np.array([np.square(others - vector).sum(axis=1) for vector in vectors])


def make_planar_codes(n_rows):
    """Generate 32-dimensional codes near a random plane, with density independent of `n_rows`."""
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(32, 2))).Q.T
    vectors = rng.uniform(0, n_rows**0.5, (n_rows, 2)) @ basis
    noise = rng.normal(0, 0.05, vectors.shape)
    return codes.Approximations(vectors + noise, np.full(n_rows, 0.01))


@pytest.fixture
def products(monkeypatch):
    """Record the size of every matrix product that PatchIndex computes."""

    def spy_products(*args):
        for rows, approx_distances in original_products(*args):
            sizes.append(approx_distances.size)
            yield rows, approx_distances

    sizes = []
    original_products = PatchIndex._products
    monkeypatch.setattr(PatchIndex, "_products", spy_products)
    return sizes


@pytest.mark.parametrize("k", [0, 1, 7, 500])
@pytest.mark.parametrize(("dims", "top"), [(1, 40), (3, 2), (5, 9), (20, 4)])
def test_finds_all_pairs_within_radius_despite_ties_and_duplicates(
    monkeypatch, dims, top, k
):
    monkeypatch.setattr(patches, "PATCH_ROWS", 12)
    monkeypatch.setattr(patches, "MAX_PAIRS", 2000)
    rng = np.random.default_rng(dims)
    points, queries = (rng.integers(top, size=(n, dims)) + 1e6 for n in (400, 90))
    radii = rng.choice([0, 1, 3, 6, np.inf], 90)
    exact_dist_sq = squared_distances(queries, points)
    pair_counts = np.zeros(exact_dist_sq.shape, int)
    for rows, pairs, error_bound in PatchIndex(points).near(queries, radii, k, 1.0):
        np.add.at(pair_counts[rows], pairs[:2], 1)
        assert len(pairs.query) <= 2000 and (np.diff(pairs.query) >= 0).all()
        assert (
            abs(pairs.dist_sq - exact_dist_sq[rows][pairs[:2]])
            <= error_bound[pairs.query]
        ).all()
    if 0 < k <= len(points):
        radii = np.minimum(radii, np.sort(exact_dist_sq)[:, k - 1] ** 0.5 + 1)
    assert (pair_counts == (exact_dist_sq**0.5 <= radii[:, None])).all()


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_pair_pruning_scales_linearly_with_block_size(products, n_rows):
    block = make_planar_codes(n_rows)
    batches = codes.prune_pairs_by_bounds(block, block, 5, np.full(n_rows, np.inf))
    limits = np.concatenate([limit for _, limit, _, _ in batches])
    kth_distances = (
        np.sort(squared_distances(block.vectors[::500], block.vectors))[:, 4] ** 0.5
    )
    assert limits[::500] == pytest.approx(kth_distances + 0.02)
    assert n_rows < sum(products) < 1000 * n_rows


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_radius_counting_scales_linearly_with_block_size(products, n_rows):
    block = make_planar_codes(n_rows)
    batches = codes.count_in_radius_by_bounds(block, block, np.ones(n_rows), 2.0)
    guaranteed_counts = np.concatenate([counts for _, counts, _ in batches])
    exact_distances = squared_distances(block.vectors[::500], block.vectors) ** 0.5
    assert (guaranteed_counts[::500] == (exact_distances <= 1.98).sum(axis=1)).all()
    assert n_rows < sum(products) < 1000 * n_rows
