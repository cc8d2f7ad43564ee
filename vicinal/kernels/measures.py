"""Distance and similarity measures that accumulate per axis and support bounding-box pruning."""

import numpy as np


class Measure:
    """The cost of a point for a query; lower is better. Subclass this to define a custom measure.

    A search prunes a box if its minimum cost is too high. For that to be correct, ``add_axis`` must
    be monotonic in the running total, and ``best_within`` must return the true optimum. The score
    reported to callers is the cost multiplied by ``sign``.
    """

    sign = 1

    def add_axis(self, total: np.ndarray, q_val: np.ndarray, p_val: np.ndarray) -> None:
        """Accumulate one axis of query and point values into ``total``; may overwrite ``p_val``."""
        raise NotImplementedError

    def best_within(
        self, q_val: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lowest-cost coordinate in ``[low, high]``; the bounds may be infinite."""
        return np.minimum(np.maximum(q_val, low), high)

    def ideal(self, vectors: np.ndarray) -> np.ndarray:
        """Return the position near which each query's search should start."""
        return vectors


class SquaredEuclidean(Measure):
    def add_axis(self, total: np.ndarray, q_val: np.ndarray, p_val: np.ndarray) -> None:
        p_val -= q_val
        total += np.square(p_val, out=p_val)


class Manhattan(Measure):
    def add_axis(self, total: np.ndarray, q_val: np.ndarray, p_val: np.ndarray) -> None:
        total += np.abs(p_val - q_val)


class Chebyshev(Measure):
    def add_axis(self, total: np.ndarray, q_val: np.ndarray, p_val: np.ndarray) -> None:
        np.maximum(total, np.abs(p_val - q_val), out=total)


class InnerProduct(Measure):
    """The dot product; higher is better, so the best points lie farthest along the query vector."""

    sign = -1

    def add_axis(self, total: np.ndarray, q_val: np.ndarray, p_val: np.ndarray) -> None:
        total -= q_val * p_val
        # Check every partial sum: later terms can cancel and hide the rounding of large integers.
        if (
            total.dtype != np.float64
            and (np.abs(total[np.isfinite(total)]) >= 2.0**63).any()
        ):
            raise OverflowError(
                "An inner product exceeds 2^63; cast the vectors to doubles"
            )

    def best_within(
        self, q_val: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return np.select([q_val > 0, q_val < 0], [high, low])

    def ideal(self, vectors: np.ndarray) -> np.ndarray:
        return np.select([vectors > 0, vectors < 0], [np.inf, -np.inf])


SQUARED_EUCLIDEAN = SquaredEuclidean()
MEASURES = {
    "squared_euclidean": SQUARED_EUCLIDEAN,
    "manhattan": Manhattan(),
    "chebyshev": Chebyshev(),
    "inner_product": InnerProduct(),
}
