"""Fitted transforms that prepare vectors for a search.

``Quantizer`` maps signed or real vectors onto the integer grid that Z-order keys need.
``Projection`` reduces high-dimensional vectors to their top principal components.
``AxisWeights`` rescales axes with very different units to improve kNN classification.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid, axes
from vicinal.kernels.batches import to_matrix, to_vector_column
from vicinal.operators.exact_join import knn_self_join_exact
from vicinal.operators.predict import votes
from vicinal.plans.scratch import checkpoint
from vicinal.sources.models import Model

VOTER_COUNTS = (5, 11)
# Labels may cover only part of the data. A model is rejected, whatever its accuracy, if it agrees
# with the standardised baseline on less than this fraction of the unlabelled rows.
MIN_AGREEMENT = 0.65


@dataclass(frozen=True)
class Quantizer(Model):
    """Subtracts each axis's minimum and scales all axes uniformly, which preserves shapes."""

    minima: list[float]
    extent: float
    max_coord: int

    @classmethod
    def fit(cls, points: DataFrame, dims: int, bits: int) -> "Quantizer":
        """Fit to the points' bounds, so that the widest axis spans exactly ``bits`` bits."""
        coords = axes("vec", dims, "double")
        bounds = F.array(*map(F.min, coords)), F.array(*map(F.max, coords))
        lows, highs = (
            [x or 0.0 for x in corner] for corner in points.agg(*bounds).first()
        )
        extent = max(high - low for low, high in zip(lows, highs, strict=True))
        return cls(lows, extent, (1 << bits) - 1)

    @property
    def grid(self) -> Grid:
        return Grid(len(self.minima), self.max_coord)

    def transform(
        self, df: DataFrame, vec: str = "vec", name: str = "grid_vec"
    ) -> DataFrame:
        """Add each vector's grid position. Out-of-range values are clamped to the grid bounds."""
        extent = self.extent or float("inf")
        pairs = zip(axes(vec, len(self.minima), "double"), self.minima, strict=True)
        scaled = (
            F.floor((x - low) / extent * float(self.max_coord)) for x, low in pairs
        )
        clamped = (
            F.least(F.greatest(x, F.lit(0)), F.lit(self.max_coord)) for x in scaled
        )
        return df.withColumn(name, F.array(*clamped))


def quantize(points: DataFrame, dims: int, bits: int) -> DataFrame:
    """Add ``grid_vec``, each vector's position on a grid fitted to the table."""
    return Quantizer.fit(points, dims, bits).transform(points)


@dataclass(frozen=True)
class Projection(Model):
    """A PCA projection, defined by the ``mean`` and orthonormal component ``directions``."""

    mean: list[float]
    directions: list[list[float]]
    variances: list[float]

    @classmethod
    def fit(cls, points: DataFrame, dims: int, n_directions: int) -> "Projection":
        """Fit on all points in one scan; each task contributes one small partial Gram matrix."""
        first_row = points.select("vec").first()
        # Centre on an arbitrary point, so a large common offset costs the variance no precision.
        origin = np.array(first_row.vec if first_row else [0] * dims, float)

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((dims + 1, dims + 1))
            for batch in filter(len, batches):
                rows = np.column_stack(
                    [np.ones(len(batch)), to_matrix(batch["vec"]) - origin]
                )
                total += rows.T @ rows
            yield pa.record_batch(
                {"cell": np.arange(total.size), "product": total.ravel()}
            )

        partials = points.select("vec").mapInArrow(
            compute_partial_gram, "cell long, product double"
        )
        gram = np.zeros((dims + 1, dims + 1))
        for cell, total in partials.groupBy("cell").sum("product").collect():
            gram.flat[cell] = total
        moments = gram / max(gram[0, 0], 1)
        mean = moments[0, 1:]
        variances, directions = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        top_n = slice(None, -n_directions - 1, -1)
        return cls(
            (origin + mean).tolist(),
            directions.T[top_n].tolist(),
            variances[top_n].tolist(),
        )

    def transform(self, df: DataFrame, name: str = "projected") -> DataFrame:
        """Add each mean-centred vector's projection onto the principal components."""
        mean = np.array(self.mean)
        directions = np.array(self.directions)

        def project(vectors: pa.Array) -> pa.Array:
            # Unlike a matrix product, einsum sums in a fixed order, so equal vectors stay equal.
            return to_vector_column(
                np.einsum("ij,kj->ik", to_matrix(vectors) - mean, directions)
            )

        return df.withColumn(name, F.arrow_udf(project, "array<double>")("vec"))


@dataclass(frozen=True)
class AxisWeights(Model):
    """Per-axis scale factors, and the number of neighbours ``k`` to use with them."""

    weights: list[float]
    k: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Multiply ``vec`` by the weights."""
        coords = axes("vec", len(self.weights), "double")
        scaled = (x * weight for x, weight in zip(coords, self.weights, strict=True))
        return df.withColumn("vec", F.array(*scaled))


def learn_axis_weights(
    points: DataFrame, dims: int, label: str
) -> tuple[AxisWeights, DataFrame]:
    """Select weights and k by leave-one-out accuracy; also return each point's ``predicted`` class.

    Compares plain standardisation with scaling by the within-class interquartile range, which is
    robust to outliers and gives more weight to the axes that separate classes.
    """
    points = points.select("id", "vec", label, F.col(label).alias("actual"))
    candidates = [
        _inverse_stddev_weights(points, dims),
        _within_class_weights(points, dims, label),
    ]

    def predict(model_idx: int) -> DataFrame:
        scaled = AxisWeights(candidates[model_idx], max(VOTER_COUNTS)).transform(points)
        neighbours = knn_self_join_exact(
            scaled,
            max(VOTER_COUNTS),
            among=F.col(label).isNotNull(),
            query_cols=["actual"],
            point_cols=[label],
        )
        return votes(neighbours, label, VOTER_COUNTS, ["actual"]).withColumn(
            "model", F.lit(model_idx)
        )

    predictions = checkpoint(predict(0).union(predict(1)))
    baseline = predictions.where(
        (F.col("model") == 0) & (F.col("k") == VOTER_COUNTS[0])
    )
    matches_baseline = (F.col("predicted") == F.col("plain")).cast("int")
    best = (
        predictions.join(
            baseline.select("query_id", F.col("predicted").alias("plain")), "query_id"
        )
        .groupBy("model", "k")
        .agg(
            F.count_if(F.col("predicted") == F.col("actual")).alias("n_correct"),
            F.avg(F.when(F.col("actual").isNull(), matches_baseline)).alias(
                "agreement"
            ),
        )
        .where(F.coalesce("agreement", F.lit(1)) >= MIN_AGREEMENT)
        .orderBy(F.desc("n_correct"), "model", "k")
        .first()
    )
    model, k = (best.model, best.k) if best else (0, VOTER_COUNTS[0])
    best_predictions = predictions.where(
        (F.col("model") == model) & (F.col("k") == k)
    ).select(F.col("query_id").alias("id"), "predicted")
    return AxisWeights(candidates[model], k), points.select("id").join(
        best_predictions, "id", "left"
    )


def _invert_spreads(spreads: DataFrame) -> list[float]:
    return [1 / spread if spread and spread > 0 else 0.0 for spread in spreads.first()]


def _inverse_stddev_weights(points: DataFrame, dims: int) -> list[float]:
    return _invert_spreads(points.agg(*map(F.stddev_pop, axes("vec", dims, "double"))))


def _within_class_weights(points: DataFrame, dims: int, label: str) -> list[float]:
    quartiles = (
        F.percentile_approx(x, [0.25, 0.75], 1000).alias(f"quartiles{axis}")
        for axis, x in enumerate(axes("vec", dims, "double"))
    )
    class_stats = (
        points.dropna(subset=label)
        .groupBy(label)
        .agg(F.count("*").alias("n"), *quartiles)
    )
    iqrs = (F.col(f"quartiles{a}")[1] - F.col(f"quartiles{a}")[0] for a in range(dims))
    return _invert_spreads(
        class_stats.agg(*(F.sum(F.col("n") * iqr) / F.sum("n") for iqr in iqrs))
    )
