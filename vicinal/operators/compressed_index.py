"""A persistent index that compresses high-dimensional vectors to a few bytes each.

Following Jegou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011), each
vector is split into subvectors, and each subvector is encoded as the index of its nearest codebook
entry. The codes are partitioned into about ``sqrt(n)`` cells. A query probes its nearest cells and
scores their codes. Only its shortlist is reranked against the full vectors, which are stored with
their codes so that a vector is not shuffled once for every query that shortlists it.

The index directory contains the ``quantizer`` and ``blocks``; ``codes``, with one row per point;
``lists``, with the distinct vectors and their codes by block; and ``index.json``, written last.
If there are too many cells for a single level, it also contains their ``subcells``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.functions.vectors import arithmetic_type, raise_on_overflow
from vicinal.kernels.batches import (
    to_binary_column,
    to_byte_matrix,
    rebatch,
    to_list_column,
    to_matrix,
)
from vicinal.kernels.codes import nearest_product_codes
from vicinal.kernels.dense import nearest_centres, fit_kmeans_centres
from vicinal.kernels.matches import Matches, Points, Queries, distances, cast_costs
from vicinal.operators.audit import MAX_RECALL, recall_lower_bound, audit_sample
from vicinal.operators.copies import (
    expand_duplicate_results,
    distinct_points,
    distinct_queries,
    validate_table_shape,
)
from vicinal.plans.blocks import Blocks
from vicinal.plans.ordering import top_rows_per_group
from vicinal.plans.scratch import checkpoint, checkpoint_to_parquet
from vicinal.plans.sizing import partition_count, task_count
from vicinal.plans.subcells import Subcells, needs_subcells
from vicinal.plans.visits import visit
from vicinal.sources.buckets import Buckets
from vicinal.sources.folders import Location
from vicinal.sources.models import Model

ENTRIES_PER_PIECE = 256
MAX_BLOCK_CODES = 250_000
MAX_BLOCK_VALUES = 8_000_000
INITIAL_PROBE_CELLS = 4
INITIAL_SHORTLIST_SIZE = 16
AUDIT_QUERIES = 1000
# Up to this size, searching the whole table costs little more than a trial on the audit sample.
MAX_ROWS_WITHOUT_TRIAL = 100_000

_PASSES = 8
_PROBE_BATCH_SIZE = 100_000
_PAIR_BATCH_SIZE = 100_000
_ROWS_PER_BUCKET = 100_000
_MIN_GAIN = 1 / 8
_MANIFEST_FILE = "index.json"


@dataclass(frozen=True)
class ProductQuantizer(Model):
    """A product quantizer with up to 256 codebook ``entries`` per subvector.

    Subvectors span consecutive dimensions. Entries are rounded for integer vectors.
    """

    entries: list[list[list[float]]]

    @classmethod
    def fit(
        cls, points: DataFrame, shape: tuple[int, int], n_pieces: int, sample_size: int
    ) -> Self:
        """Train each codebook with k-means in its own task, on about ``sample_size`` points."""
        (n_points, dims), is_integer = shape, arithmetic_type(points) == "long"
        subspaces = np.array_split(np.arange(dims), min(n_pieces, dims))

        def fit_codebook(group: pa.Table) -> pa.Table:
            centres = fit_kmeans_centres(
                to_matrix(group.sort_by("id")["axes"]), ENTRIES_PER_PIECE, _PASSES
            )
            entries = np.unique(centres.round() if is_integer else centres, axis=0)
            return pa.table(
                {"piece": group["piece"][:1], "entries": [entries.tolist()]}
            )

        subvectors = F.array(
            *(F.slice("vec", int(axes[0]) + 1, len(axes)) for axes in subspaces)
        )
        codebooks = dict(
            points.where(
                F.pmod(F.xxhash64("id"), F.lit(max(n_points, 1))) < sample_size
            )
            .select("id", F.posexplode(subvectors).alias("piece", "axes"))
            .repartitionById(len(subspaces), "piece")
            .groupBy("piece")
            .applyInArrow(fit_codebook, "piece int, entries array<array<double>>")
            .collect()
        )
        return cls(
            [codebooks.get(i, [[0.0] * len(axes)]) for i, axes in enumerate(subspaces)]
        )

    @cached_property
    def tables(self) -> list[np.ndarray]:
        return [np.array(entries) for entries in self.entries]

    def encoded(self, vec: str = "vec") -> Column:
        """Encode each subvector as one byte: the index of its nearest entry, the lowest on ties."""

        def encode(vectors: pa.Array) -> pa.Array:
            subvectors = np.array_split(to_matrix(vectors), len(self.tables), axis=1)
            nearest = map(nearest_centres, subvectors, self.tables)
            return to_binary_column(
                np.column_stack([matches.point for matches in nearest]).astype(np.uint8)
            )

        return F.arrow_udf(encode, "binary")(vec)

    def decoded(self, code: str = "code") -> Column:
        """Reconstruct the approximate vector from a code, as an array of doubles."""
        subvectors = []
        for position, codebook in enumerate(self.tables, 1):
            values = F.split(F.lit(",".join(map(str, codebook.flat))), ",").cast(
                "array<double>"
            )
            entry_idx = F.conv(F.hex(F.substring(code, position, 1)), 16, 10).cast(
                "int"
            )
            subvectors.append(
                F.slice(values, entry_idx * codebook.shape[1] + 1, codebook.shape[1])
            )
        return F.concat(*subvectors)


class CompressedIndex:
    """An index stored in a directory, searchable without the source points."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = folder = Location(spark, path)
        self._manifest = (folder / _MANIFEST_FILE).read_json()
        self.quantizer = ProductQuantizer.load(spark, (folder / "quantizer").path)
        self._blocks = Blocks.load(spark, (folder / "blocks").path)

    @classmethod
    def build(
        cls,
        points: DataFrame,
        path: str,
        *,
        n_pieces: int = 8,
        max_k: int = 32,
        sample_rows: int = 16_384,
    ) -> Self:
        """Index all points in a new directory, supporting up to ``max_k`` neighbours per query.

        The codebooks are trained on a sample of about ``sample_rows`` points.
        """
        spark = points.sparkSession
        folder = Location(points.sparkSession, path)
        folder.require_absent()
        n_points, dims = shape = validate_table_shape(points)
        n_cells = math.isqrt(n_points)
        block_rows = min(MAX_BLOCK_CODES, math.ceil(MAX_BLOCK_VALUES / dims))
        quantizer = ProductQuantizer.fit(points, shape, n_pieces, sample_rows)
        blocks = Blocks.learn(points, shape, n_cells, block_rows)
        if use_subcells := needs_subcells(n_cells, dims):
            blocks = blocks.unsliced()
        quantizer.save(spark, (folder / "quantizer").path)
        blocks.save(spark, (folder / "blocks").path)

        code = quantizer.encoded()
        n_buckets = max(task_count(points), n_points // _ROWS_PER_BUCKET)
        points.select("id", code.alias("code")).write.parquet((folder / "codes").path)
        unique_points = distinct_points(points, max_k + 1).drop("vector_key")
        block = F.arrow_udf(
            lambda vec: pa.array(blocks.place(to_matrix(vec))[1]), "int"
        )("vec")
        assigned = unique_points.select(block.alias("block"), "id", "ids", "vec")
        if use_subcells:
            assigned = checkpoint_to_parquet(assigned)
            cell_rows = n_points // n_cells
            subcells = Subcells.learn(
                assigned, dims, cell_rows, block_rows, folder / "subcells"
            )
            assigned = subcells.place(assigned, "id")
        Buckets.save(
            assigned.withColumn("code", code), "block", n_buckets, folder / "lists"
        )
        (folder / _MANIFEST_FILE).write_json(
            {"n_points": n_points, "max_k": max_k, "split": use_subcells}
        )
        return cls(spark, path)

    def codes(self) -> DataFrame:
        """Return the ``id`` and ``code`` of every point."""
        return self._folder.spark.read.parquet((self._folder / "codes").path)

    def knn_join(
        self,
        queries: DataFrame,
        k: int,
        *,
        n_cells: int = INITIAL_PROBE_CELLS,
        shortlist: int = INITIAL_SHORTLIST_SIZE,
        exclude_self: bool = False,
        pooled: bool = True,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest points from its ``n_cells`` nearest cells.

        The best-scoring codes are reranked by exact distance, with ``shortlist`` extra candidates
        beyond the result size. If ``pooled``, one shortlist is shared across the cells; otherwise
        each block gets a full shortlist of its own. The latter computes more distances but
        shuffles far fewer pairs, and finds neighbours that are at least as close.
        """
        if not 0 <= k <= self._manifest["max_k"]:
            raise ValueError(
                f"This index was built for a k from 0 to {self._manifest['max_k']}"
            )
        if not self._manifest["n_points"]:
            queries = queries.limit(0)
        (n_queries, dims), n_neighbours = (
            validate_table_shape(queries),
            k + exclude_self,
        )
        if n_queries and dims != len(self._blocks.centres[0]):
            raise ValueError(
                "The queries must have the same length as the indexed vectors"
            )
        unique_queries = distinct_queries(queries).repartition(partition_count(queries))
        # No cell is empty, so probing one cell per neighbour guarantees enough candidates.
        probes = self._visitors(unique_queries, max(n_cells, n_neighbours))
        pairs = self._shortlists(probes, n_neighbours, n_neighbours + shortlist, pooled)
        return expand_duplicate_results(queries, pairs, k, exclude_self)

    def audited_graph(
        self, points: DataFrame, k: int, recall: float
    ) -> tuple[DataFrame, float]:
        """Return the indexed points' approximate kNN graph and a lower bound on its recall.

        Recall is the fraction of neighbours no farther than the true k-th, audited by an exact
        search on a sample. The shortlist size doubles until the bound reaches ``recall``; the
        number of cells doubles too when the gain is small. Each setting is tried on the audit
        sample first, so a large table is searched in full only with one that meets the target.
        """
        if not 0 <= recall <= MAX_RECALL:
            raise ValueError(f"A sample can vouch for a recall of {MAX_RECALL} at most")
        n_points = self._manifest["n_points"]
        queries = points.withColumnRenamed("id", "query_id")
        if min(k, n_points - 1) < 1:
            return self.knn_join(queries, k, exclude_self=True), 1.0
        audit_queries, ground_truth = audit_sample(points, n_points, AUDIT_QUERIES, k)
        kth_distances = checkpoint(
            ground_truth.groupBy("query_id").agg(F.max("dist_sq").alias("limit"))
        )
        search = partial(self.knn_join, k=k, exclude_self=True)
        if n_points <= MAX_ROWS_WITHOUT_TRIAL:
            graph = checkpoint_to_parquet(search(queries))
            if (
                recall_bound := recall_lower_bound(graph, kth_distances, n_points)
            ) >= recall:
                return graph, recall_bound
        search_params = {
            "n_cells": INITIAL_PROBE_CELLS,
            "shortlist": INITIAL_SHORTLIST_SIZE,
            "pooled": False,
        }
        previous_bound = -math.inf
        while True:
            if (
                recall_bound := recall_lower_bound(
                    search(audit_queries, **search_params), kth_distances, n_points
                )
            ) >= recall:
                graph = checkpoint_to_parquet(search(queries, **search_params))
                if (
                    recall_bound := recall_lower_bound(graph, kth_distances, n_points)
                ) >= recall:
                    return graph, recall_bound
            search_params["shortlist"] *= 2
            if recall_bound - previous_bound < _MIN_GAIN * (1 - recall_bound):
                search_params["n_cells"] *= 2
            previous_bound = recall_bound

    def _visitors(self, unique_queries: DataFrame, n_cells: int) -> DataFrame:
        """Replicate each query to every ``block`` of its nearest cells."""
        blocks = self._blocks

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch(
                batches, max(_PROBE_BATCH_SIZE // n_cells // max(blocks.slices), 1)
            ):
                row_idx, block_ids = blocks.nearest(to_matrix(chunk["vec"]), n_cells)
                block_lists = to_list_column(block_ids, row_idx, len(chunk))
                yield from chunk.append_column("block", block_lists).to_batches()

        schema = unique_queries.withColumn(
            "block", F.array(F.lit(0))
        ).schema.toNullable()
        routes = checkpoint_to_parquet(unique_queries.mapInArrow(route_queries, schema))
        probes = routes.withColumn("block", F.explode("block"))
        if not self._manifest.get("split"):
            return probes
        subcells = Subcells(
            Buckets.open(self._folder / "subcells"), len(blocks.centres[0])
        )
        nearest = subcells.nearest(probes, "vector_key", n_cells)
        return routes.drop("block").join(checkpoint_to_parquet(nearest), "vector_key")

    def _shortlists(
        self, probes: DataFrame, k: int, length: int, pooled: bool
    ) -> DataFrame:
        """Return the ``ids`` and exact ``dist_sq`` of the best-scoring codes per ``vector_key``."""
        codebooks = self.quantizer.tables
        inverted_lists = self._lists()
        dtype = arithmetic_type(probes, inverted_lists.rows)

        def scan_block(block_probes: pa.Table, block: pa.Table) -> pa.Table:
            if not block_probes.num_rows or not block.num_rows or not length:
                return pa.table({})
            block, parts = block.sort_by("id"), []
            codes = to_byte_matrix(block["code"])
            point_ids = block.select(["id", "ids"])
            for batch in rebatch(
                block_probes.to_batches(), max(_PAIR_BATCH_SIZE // length, 1)
            ):
                candidates = nearest_product_codes(
                    to_matrix(batch["vec"]), codebooks, codes, length
                )
                pairs = _compute_exact_distances(batch, block, candidates)
                estimates = [candidates.dist_sq]
                if not pooled:
                    pairs = pairs.best(np.full(len(batch), k))
                    estimates = []
                columns = [
                    batch["vector_key"].take(pairs.query),
                    *point_ids.take(pairs.point).columns,
                ]
                columns += [cast_costs(pairs.dist_sq, dtype), *estimates]
                parts.append(pa.table(columns, schema.names))
            return pa.concat_tables(parts)

        fields = [
            probes.schema["vector_key"],
            *inverted_lists.rows.select("id", "ids").schema,
        ]
        schema = StructType(fields).toNullable().add("dist_sq", dtype)
        if pooled:
            schema.add("estimate", "double")
        cost = len(self._blocks.centres[0]) + length
        matches = visit(inverted_lists, probes, "vector_key", cost, scan_block, schema)
        if pooled:
            matches = top_rows_per_group(
                matches, ["vector_key"], ["estimate", "id"], length
            )
        return matches.withColumn("dist_sq", raise_on_overflow("dist_sq", dtype))

    def _lists(self) -> Buckets:
        inverted_lists = Buckets.open(self._folder / "lists")
        if "vec" in inverted_lists.rows.columns:
            return inverted_lists
        # The legacy index format stores the vectors separately.
        vectors = Buckets.open(self._folder / "vectors").rows
        return replace(inverted_lists, rows=inverted_lists.rows.join(vectors, "id"))


def _compute_exact_distances(
    probes: pa.Table, block: pa.Table, candidates: Matches
) -> Matches:
    """Return the candidate pairs with exact distances, unpacking only the candidates' vectors."""
    is_candidate = np.bincount(candidates.point, minlength=len(block)) > 0
    if not is_candidate.any():
        return candidates
    points = Points.of(block.filter(is_candidate))
    point_idx = np.cumsum(is_candidate)[candidates.point] - 1
    return candidates._replace(
        dist_sq=distances(Queries.of(probes), candidates.query, points, point_idx, True)
    )
