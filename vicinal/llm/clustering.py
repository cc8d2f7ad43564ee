"""Exact k-means clustering of embeddings using a vector-approximation file (VA-file).

Following Weber, Schek and Blott (VLDB 1998), each dimension is quantised into a few cells, and a
vector is approximated by its bit-packed cell indices. Lookup tables convert those indices into
lower and upper bounds on the distance to each centroid. If the nearest centroid's interval overlaps
no other, the approximation determines the cluster; only the remaining vectors need exact distances.

Approximations are materialised once, alongside their vectors. Each iteration is a single scan that
does not shuffle vectors: rows whose approximation proves their cluster is unchanged are filtered
out, and the rest update the cluster sums incrementally. All arithmetic uses integers, so the result
is independent of partitioning.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.functions.vectors import is_real_vector, long_array_literal
from vicinal.kernels.batches import to_matrix, to_vector_column
from vicinal.kernels.bits import pack_rows
from vicinal.llm.buffers import sizes_to_offsets, unpack_binary
from vicinal.llm.expressions import column, text_or_empty
from vicinal.llm.frames import materialise

MAX_TABLE_ENTRIES = 1 << 23

_INTERVAL_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class ClusterSettings:
    """Configuration for k-means clustering.

    Vectors have ``dims`` components, and each component ``x`` is converted to the integer
    ``floor(scale * x)``. Approximations use ``bits`` bits per dimension. The quantisation cells are
    fitted on at most ``sample_rows`` vectors, which affects how many vectors need exact distances
    but never the result.
    """

    n_clusters: int = 16
    rounds: int = 3
    dims: int = 64
    scale: float = 64
    seed: int = 1
    bits: int = 5
    sample_rows: int = 2048

    def __post_init__(self) -> None:
        if (
            not 2 <= self.bits <= 8
            or min(self.n_clusters, self.dims, self.rounds + 1) < 1
        ):
            raise ValueError(
                "Expected 2 to 8 bits, a cluster, an axis and no negative rounds"
            )
        if self.n_clusters * self.dims << self.bits > MAX_TABLE_ENTRIES:
            raise ValueError(
                "The lookup tables would not fit a task; use fewer bits or clusters"
            )


@dataclass(frozen=True)
class QuantisationCells:
    """A scalar quantiser in which cell ``c`` covers ``[marks[axis, c], marks[axis, c + 1])``."""

    marks: np.ndarray
    origin: np.ndarray
    bits: int

    @classmethod
    def fit(cls, sample: np.ndarray, min_value: int, max_value: int, bits: int) -> Self:
        """Fit cell boundaries to a sample, minimising the average cell width.

        Cell density is proportional to the square root of the value density. The two outer cells
        cover values outside the sample range, so outliers do not widen the inner cells.
        """
        boundaries = []
        quantiles = np.linspace(0, 1, (1 << bits) - 1)
        for axis_values in sample.T:
            values, counts = np.unique(axis_values, return_counts=True)
            edges = np.append(values, values[-1] + 1)
            cum_mass = np.r_[0, np.cumsum(np.sqrt(counts * np.diff(edges)))]
            inner_boundaries = np.interp(
                quantiles * cum_mass[-1], cum_mass, edges
            ).round()
            boundaries.append([min_value, *inner_boundaries, max_value + 1])
        return cls(
            np.array(boundaries, np.int64),
            np.median(sample, axis=0).astype(np.int64),
            bits,
        )

    def approximate(self, vectors: np.ndarray) -> pa.StructArray:
        """Return each vector's packed ``cells`` and ``norm`` (squared distance to ``origin``)."""
        axes = zip(self.marks, vectors.T, strict=True)
        cells = np.column_stack(
            [np.searchsorted(m[1:-1], values, "right") for m, values in axes]
        )
        cell_bits = np.unpackbits(cells.astype(np.uint8)[:, :, None], axis=2)[
            :, :, -self.bits :
        ]
        norms = np.square(vectors - self.origin).sum(axis=1)
        fields = [pack_rows(cell_bits.reshape(len(vectors), -1)), pa.array(norms)]
        return pa.StructArray.from_arrays(fields, ["cells", "norm"])

    def numbers(self, packed: pa.Array) -> np.ndarray:
        """Unpack approximations into cell indices, with one row per dimension."""
        rows = unpack_binary(packed)[0].reshape(len(packed), -1)
        cell_bits = np.unpackbits(rows, axis=1, count=len(self.marks) * self.bits)
        indices = (
            np.packbits(cell_bits.reshape(len(rows), -1, self.bits), axis=2)
            >> 8 - self.bits
        )
        return indices[:, :, 0].T


class LookupTables:
    """Bounds on each cell's contribution to the squared distance, per dimension and centroid.

    Since ``|x - c|^2 = |x|^2 - 2 x.c + |c|^2`` and the norm is stored, only the dot product needs
    to be bounded.
    """

    def __init__(self, cells: QuantisationCells, centroids: np.ndarray) -> None:
        self._cells = cells
        edges = cells.marks - cells.origin[:, None]
        coords = (centroids - cells.origin).T[:, None]
        terms = [
            coords * (coords - 2 * e[:, :, None])
            for e in (edges[:, :-1], edges[:, 1:] - 1)
        ]
        self._tables = np.stack([np.minimum(*terms), np.maximum(*terms)], axis=2)

    def intervals(
        self, approximations: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance for each vector and centroid."""
        cell_indices = self._cells.numbers(approximations.field("cells"))
        bounds = np.zeros((len(approximations), *self._tables.shape[2:]), np.int64)
        for table, axis_cells in zip(self._tables, cell_indices, strict=True):
            bounds += table.take(axis_cells, axis=0)
        bounds += approximations.field("norm").to_numpy()[:, None, None]
        return bounds[:, 0], bounds[:, 1]


class ClusteringResult(NamedTuple):
    """The cluster ``assignments``, with the integer centroid and inertia of each cluster."""

    assignments: DataFrame
    centroids: np.ndarray
    inertias: list[int]


def cluster_embeddings(
    vectors: DataFrame,
    settings: ClusterSettings = ClusterSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusteringResult:
    """Cluster embeddings with Lloyd's algorithm.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each
    iteration assigns every vector to its nearest centroid and updates each centroid to the floored
    mean of its vectors; an empty cluster keeps its centroid. A final assignment produces one row
    per vector with ``vec_id``, ``cluster`` and the squared ``distance``.

    Vectors that are null, have the wrong length, or contain a null or non-finite value are dropped.
    Ties go to the lowest cluster index. Duplicate rows are each counted, and a null id is hashed as
    an empty string. The number of clusters is capped at the number of vectors, so empty input gives
    no clusters. Other columns are ignored regardless of their names. Raises ``ValueError`` if
    squared distances could overflow 64 bits.
    """
    df = vectors.select(
        column(id_col).alias("vec_id"), column(vector_col).alias("vector")
    )
    scaled = F.transform(
        "vector", lambda x: F.floor(x.cast("double") * float(settings.scale))
    )
    df = df.where(is_real_vector("vector", settings.dims)).withColumn("vector", scaled)
    min_value, max_value = df.agg(
        F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    ).first()
    if min_value is None:
        empty_df = df.select("vec_id", F.lit(0), F.lit(0).cast("long"))
        empty_centroids = np.empty((0, settings.dims), np.int64)
        return ClusteringResult(
            empty_df.toDF("vec_id", "cluster", "distance"), empty_centroids, []
        )
    if 16 * settings.dims * max(-min_value, max_value + 1) ** 2 >= 1 << 63:
        raise ValueError("Squared distances would exceed 64 bits; lower the scale")

    sample_key = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), text_or_empty("vec_id")), 256
    )
    sampled = df.select(sample_key.alias("draw"), "vector").orderBy("draw", "vector")
    sampled = sampled.take(max(settings.sample_rows, settings.n_clusters))
    sample = np.array([row.vector for row in sampled], np.int64)
    cells = QuantisationCells.fit(sample, min_value, max_value, settings.bits)
    quantise_udf = F.arrow_udf(
        lambda vectors: cells.approximate(to_matrix(vectors, np.int64)),
        "cells binary, norm long",
    )
    quantised_df = materialise(df.withColumn("approximation", quantise_udf("vector")))

    previous, centroids = None, sample[: settings.n_clusters]
    totals = np.zeros((len(centroids), 1 + settings.dims), np.int64)
    for _ in range(settings.rounds):
        totals += _compute_cluster_deltas(quantised_df, cells, previous, centroids)
        counts, sums = totals[:, :1], totals[:, 1:]
        previous, centroids = centroids, np.where(
            counts > 0, sums // counts.clip(1), centroids
        )
        if (previous == centroids).all():
            break
    assignments = materialise(_assign_clusters(quantised_df, cells, centroids))
    inertias = dict(assignments.groupBy("cluster").sum("distance").collect())
    return ClusteringResult(
        assignments, centroids, [inertias.get(c, 0) for c in range(len(centroids))]
    )


def contenders(cells: QuantisationCells, centroids: np.ndarray) -> Column:
    """Return each row's candidate nearest centroids, pruned using its ``approximation``."""

    def find_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = LookupTables(cells, centroids)
        step = max(_INTERVAL_BATCH_SIZE // len(centroids), 1)
        for batch in batches:
            chunks = []
            for start in range(0, len(batch), step):
                lower, upper = tables.intervals(batch.slice(start, step))
                is_candidate = lower <= upper.min(axis=1, keepdims=True)
                offsets = sizes_to_offsets(is_candidate.sum(axis=1))
                ids = is_candidate.nonzero()[1]
                chunks.append(
                    pa.ListArray.from_arrays(np.int32(offsets), np.int32(ids))
                )
            yield pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(find_candidates, "array<int>").asNondeterministic()(
        "approximation"
    )


def _find_nearest_centroids(
    vectors: np.ndarray, candidates: pa.ListArray, centroids: np.ndarray
) -> np.ndarray:
    """Return each vector's nearest candidate, computing distances only if it has more than one."""
    sizes = candidates.value_lengths().to_numpy()
    cluster_ids = candidates.flatten().to_numpy()
    nearest = cluster_ids[sizes_to_offsets(sizes)[:-1]]
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    row_ids, cluster_ids = row_ids[sizes[row_ids] > 1], cluster_ids[sizes[row_ids] > 1]
    min_distances = np.full(len(sizes), np.iinfo(np.int64).max)
    for cluster_id in np.unique(cluster_ids):
        idx = row_ids[cluster_ids == cluster_id]
        distances = np.square(vectors[idx] - centroids[cluster_id]).sum(axis=1)
        is_closer = distances < min_distances[idx]
        min_distances[idx[is_closer]], nearest[idx[is_closer]] = (
            distances[is_closer],
            cluster_id,
        )
    return nearest


def _compute_cluster_deltas(
    df: DataFrame,
    cells: QuantisationCells,
    old_centroids: np.ndarray | None,
    centroids: np.ndarray,
) -> np.ndarray:
    """Return the change in each cluster's count and sums from ``old_centroids`` to ``centroids``."""
    candidates_df = df.withColumn("new", contenders(cells, centroids))
    updates = [("new", centroids, 1)]
    if old_centroids is not None:
        is_unchanged = (F.size("new") == 1) & (F.col("new") == F.col("old"))
        candidates_df = candidates_df.withColumn(
            "old", contenders(cells, old_centroids)
        ).where(~is_unchanged)
        updates.append(("old", old_centroids, -1))
    shape = len(centroids), 1 + centroids.shape[1]

    def sum_partition_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vector"], np.int64)
            augmented = np.insert(vectors, 0, 1, axis=1)
            for name, centres, sign in updates:
                np.add.at(
                    deltas,
                    _find_nearest_centroids(vectors, batch[name], centres),
                    sign * augmented,
                )
        yield pa.record_batch({"changes": to_vector_column(deltas.reshape(1, -1))})

    input_df = candidates_df.select("vector", *(name for name, *_ in updates))
    partial_df = input_df.mapInArrow(
        sum_partition_deltas, "changes array<long>"
    ).select(F.posexplode("changes"))
    return (
        partial_df.groupBy("pos")
        .sum("col")
        .toArrow()
        .sort_by("pos")[1]
        .to_numpy()
        .reshape(shape)
    )


def _assign_clusters(
    df: DataFrame, cells: QuantisationCells, centroids: np.ndarray
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vector"], np.int64)
            cluster_ids = _find_nearest_centroids(
                vectors, batch["contenders"], centroids
            )
            distances = np.square(vectors - centroids[cluster_ids]).sum(axis=1)
            yield pa.record_batch(
                [batch["vec_id"], cluster_ids, distances], names=schema.names
            )

    schema = (
        df.select("vec_id").schema.add("cluster", "integer").add("distance", "long")
    )
    candidates_df = df.select(
        "vec_id", "vector", contenders(cells, centroids).alias("contenders")
    )
    return candidates_df.mapInArrow(assign_batches, schema)


def approximation_file_clusters(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Group the embeddings into 16 clusters and report each cluster's inertia."""
    result = cluster_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    centroid_strings = (",".join(map(str, centroid)) for centroid in result.centroids)
    digests = F.lit(
        [hashlib.sha256(text.encode()).hexdigest() for text in centroid_strings]
    )
    report_df = result.assignments.select(
        "*",
        F.get(long_array_literal(result.inertias or [0]), "cluster").alias(
            "cluster_inertia"
        ),
        F.lit(sum(result.inertias)).cast("long").alias("inertia"),
        F.get(digests.cast("array<string>"), "cluster").alias("centroid_sha256"),
    )
    return materialise(report_df, output)


def _assignment_sql(round_no: int) -> str:
    return f"""assigned{round_no} AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM coordinates JOIN centroids{round_no} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _centroid_update_sql(round_no: int) -> str:
    return f"""centroids{round_no + 1} AS (
    SELECT cluster, axis, coalesce(floor(sum(x) / count(x))::BIGINT, min(centre)) AS centre
    FROM assigned{round_no} JOIN coordinates USING (vec_id)
    RIGHT JOIN centroids{round_no} USING (cluster, axis) GROUP BY cluster, axis)"""


# Brute-force DuckDB reference query for validating approximation_file_clusters.
CLUSTER_ASSIGNMENTS = f"""
WITH coordinates AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
), centroids0 AS (
    SELECT dense_rank() OVER (ORDER BY sha256('1:' || vec_id))::INT - 1 AS cluster, axis,
           x AS centre
    FROM coordinates QUALIFY cluster < 16
), {", ".join(f"{_assignment_sql(n)}, {_centroid_update_sql(n)}" for n in range(3))}, {_assignment_sql(3)},
digests AS (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids3 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned3 JOIN digests USING (cluster)
"""
