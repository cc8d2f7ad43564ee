"""Exact kNN joins for high-dimensional vectors, using quantised codes to reduce shuffle volume.

Deduplicated points are written once, in blocks around learned centres. Each point stores a code
of a few bits per dimension and its exact quantisation error, so two codes give both a lower and an
upper bound on the true distance.

1. A query's code probes its own block, where the k-th upper bound becomes its distance limit.
2. It then probes only the blocks that this limit cannot prune, which tightens the limit further.
3. Points whose lower bound is within the limit are the candidates (*survivors*). The query's full
   vector is shuffled only to their blocks, and exact distances are computed only for them.

On clustered data a query probes few blocks. On unclustered data it probes all of them, as in any
exact method, but using only its code. Where points are too close for codes to distinguish them, no
candidate list is built and the block is searched directly with the full vector. For very large
tables, cells are split into subcells, whose boundaries are used for pruning in the same way. Within
a block, a code is compared only with the patches in range; see :mod:`vicinal.kernels.patches`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.functions.vectors import arithmetic_type, raise_on_overflow
from vicinal.kernels.batches import (
    rebatch,
    to_exact_matrix,
    to_list_column,
    with_column,
)
from vicinal.kernels.codes import Approximations, ResidualCode, prune_pairs_by_bounds
from vicinal.kernels.dense import nearest_dense
from vicinal.kernels.matches import Matches, Points, Queries, distances, cast_costs
from vicinal.operators.copies import (
    expand_duplicate_results,
    distinct_points,
    distinct_queries,
    validate_table_shape,
)
from vicinal.operators.curves import validate_k
from vicinal.plans.blocks import Blocks, bucket_count
from vicinal.plans.scratch import scratch_path, checkpoint_to_parquet
from vicinal.plans.sizing import task_count
from vicinal.plans.subcells import Subcells, needs_subcells
from vicinal.plans.visits import visit
from vicinal.sources.buckets import Buckets
from vicinal.sources.folders import Location

MAX_BLOCK_VALUES = 2_000_000
# Maximum number of candidates listed per query and block, in addition to k.
MAX_LISTED_SURVIVORS = 64

_SMALL_CELL_COUNT = 32
_PROBE_BATCH_SIZE = 200_000
CODE_COLUMNS = ("cell", "block", "code", "low", "step", "error")


def knn_join_coded(
    queries: DataFrame, points: DataFrame, k: int, *, bits: int = 8
) -> DataFrame:
    """Find each query's exact ``k`` nearest points. Vectors must be finite and of equal length.

    Codes use 1, 2, 4 or 8 ``bits`` per dimension. Fewer bits leave more candidates and suit tightly
    clustered data.
    """
    index = QuantisedBlocks.build(
        points, validate_table_shape(points, queries), k, bits
    )
    encoded = checkpoint_to_parquet(index.encoded(distinct_queries(queries)))
    return expand_duplicate_results(
        queries, index.measure(index.survivors(encoded), encoded), k
    )


def knn_self_join_coded(points: DataFrame, k: int, *, bits: int = 8) -> DataFrame:
    """Find each point's exact ``k`` nearest other points; see :func:`knn_join_coded`."""
    validate_k(k)
    index = QuantisedBlocks.build(points, validate_table_shape(points), k + 1, bits)
    matches = index.measure(index.survivors(index.saved.rows), index.saved.rows)
    queries = points.withColumnRenamed("id", "query_id")
    return expand_duplicate_results(queries, matches, k, exclude_self=True)


@dataclass(frozen=True)
class QuantisedBlocks:
    """A kNN index of deduplicated points and their codes, bucketed by block in ``saved``."""

    saved: Buckets
    blocks: Blocks
    code: ResidualCode
    subcells: Subcells | None
    k: int = 1

    @classmethod
    def build(
        cls, points: DataFrame, shape: tuple[int, int], k: int, bits: int
    ) -> Self:
        validate_k(k)
        k = max(k, 1)
        return replace(cls.of(distinct_points(points, k), points, shape, bits), k=k)

    @classmethod
    def of(
        cls, distinct: DataFrame, points: DataFrame, shape: tuple[int, int], bits: int
    ) -> Self:
        """Encode and write the ``distinct`` vectors of ``points``, keeping all their columns."""
        if bits not in (1, 2, 4, 8):
            raise ValueError("A code has 1, 2, 4 or 8 bits per axis")
        (n_points, dims), code = shape, ResidualCode(bits)
        block_rows = max(MAX_BLOCK_VALUES // dims, 1)
        # More cells improve pruning, but on unclustered data every query probes all of them.
        max_cells = max(
            2 * n_points // block_rows, task_count(points), _SMALL_CELL_COUNT
        )
        n_cells = min(math.isqrt(n_points) // 4, max_cells)
        blocks = Blocks.learn(points, shape, n_cells, block_rows)
        subcells = None
        root = Location(
            points.sparkSession, scratch_path(points.sparkSession, "blocks")
        )
        if needs_subcells(n_cells, dims):
            blocks = blocks.unsliced()
            cell_rows = n_points // n_cells
            assigned = checkpoint_to_parquet(_encode_points(distinct, blocks, code))
            subcells = Subcells.learn(
                assigned, dims, cell_rows, block_rows, root / "subcells"
            )
            encoded = subcells.place(assigned, "vector_key")
        else:
            encoded = _encode_points(distinct, blocks, code)
        n_buckets = bucket_count(points, n_points, block_rows)
        return cls(
            Buckets.save(encoded, "block", n_buckets, root / "rows"),
            blocks,
            code,
            subcells,
        )

    def encoded(self, distinct: DataFrame) -> DataFrame:
        """Add each vector's block and code."""
        df = _encode_points(distinct, self.blocks, self.code)
        return (
            self.subcells.place(checkpoint_to_parquet(df), "vector_key")
            if self.subcells
            else df
        )

    @property
    def decoder(self) -> Callable[[pa.Table], Approximations]:
        """A serialisable function that decodes codes into approximate vectors and their errors."""
        return partial(_decoded, blocks=self.blocks, code=self.code)

    def survivors(self, encoded_queries: DataFrame) -> DataFrame:
        """Return the candidate ids (``wanted``) for each ``vector_key`` and ``block``.

        A null ``wanted`` means that the whole block must be searched.
        """
        codes = encoded_queries.select(
            "vector_key", *CODE_COLUMNS, F.lit(math.inf).alias("limit")
        )
        own_bounds = checkpoint_to_parquet(self._bounded(codes, codes.columns))
        other_bounds = self._bounded(
            self.elsewhere(own_bounds.select(codes.columns)), ["vector_key", "block"]
        )
        kth_upper = F.get(F.sort_array(F.flatten(F.collect_list("uppers"))), self.k - 1)
        candidates = F.filter("listed", lambda point: point["lower"] <= F.col("limit"))
        return (
            other_bounds.union(own_bounds.select(other_bounds.columns))
            .repartition("vector_key")
            .groupBy("vector_key")
            .agg(
                F.coalesce(kth_upper, F.lit(math.inf)).alias("limit"),
                F.collect_list(F.struct("block", "listed", "lowest")).alias("visits"),
            )
            .select("vector_key", "limit", F.inline("visits"))
            .where(F.col("lowest") <= F.col("limit"))
            .select("vector_key", "block", candidates["id"].alias("wanted"))
        )

    def elsewhere(self, codes: DataFrame) -> DataFrame:
        """Replicate each code to every block within its ``limit``, excluding its own block."""
        blocks, decode = self.blocks, self.decoder

        def find_blocks(
            chunk: pa.Table, layout: Blocks
        ) -> tuple[np.ndarray, np.ndarray]:
            vectors, errors = decode(chunk)
            return layout.in_reach(vectors, chunk["limit"].to_numpy() + errors)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch(
                batches, max(_PROBE_BATCH_SIZE // sum(blocks.slices), 1)
            ):
                row_idx, block_ids = find_blocks(chunk, blocks)
                target_blocks = to_list_column(block_ids, row_idx, len(chunk))
                yield from with_column(chunk, "block", target_blocks).to_batches()

        unrouted = codes.withColumns({"home": F.col("block"), "block": F.array("cell")})
        # Probes are counted before they run, so checkpoint the routes, with one row per code.
        routes = checkpoint_to_parquet(
            unrouted.mapInArrow(route, unrouted.schema.toNullable())
        )
        probes = routes.withColumn("block", F.explode("block"))
        if self.subcells:
            probes = self.subcells.routed(probes, "vector_key", find_blocks)
        return probes.where(F.col("block") != F.col("home")).drop("home")

    def measure(self, candidates: DataFrame, query_vectors: DataFrame) -> DataFrame:
        """Return the exact ``dist_sq`` and ``ids`` of each query's nearest candidates per block."""
        k = self.k
        dtype = arithmetic_type(query_vectors, self.saved.rows)

        def rerank(requests: pa.Table, block: pa.Table) -> pa.Table:
            if not requests.num_rows:
                return pa.table({})
            block = block.sort_by("id")
            candidate_ids = requests["wanted"].combine_chunks()
            points = Points.of(block)
            queries = Queries.of(requests, k)
            query_idx = pc.list_parent_indices(candidate_ids).to_numpy()
            point_idx = np.searchsorted(
                points.ids, candidate_ids.flatten().to_numpy(zero_copy_only=False)
            )
            scored = Matches(
                query_idx,
                point_idx,
                distances(queries, query_idx, points, point_idx, equal=True),
            )
            full_scan_idx = np.flatnonzero(requests["wanted"].is_null().to_numpy())
            scan_matches = nearest_dense(points, queries.take(full_scan_idx))
            scan_matches = scan_matches._replace(
                query=full_scan_idx[scan_matches.query]
            )
            best = Matches.concat([scored.best(queries.k), scan_matches])
            keys = requests["vector_key"].take(best.query)
            ids = block["ids"].take(best.point)
            return pa.table([keys, ids, cast_costs(best.dist_sq, dtype)], schema.names)

        requests = checkpoint_to_parquet(
            candidates.join(query_vectors.select("vector_key", "vec"), "vector_key")
        )
        schema = self.saved.rows.select("vector_key", "ids").schema.add(
            "dist_sq", dtype
        )
        matches = visit(
            self.only("ids", "vec"), requests, "vector_key", self.dims, rerank, schema
        )
        return matches.withColumn("dist_sq", raise_on_overflow("dist_sq", dtype))

    @property
    def dims(self) -> int:
        return len(self.blocks.centres[0])

    def only(self, *columns: str) -> Buckets:
        """Project the saved points to ``block``, ``id`` and the given columns."""
        return replace(
            self.saved, rows=self.saved.rows.select(sorted({"block", "id", *columns}))
        )

    def _bounded(self, probes: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Compute each probe's distance bounds in its block: ``listed``, ``uppers`` and ``lowest``.

        If ``keep_cols`` includes ``limit``, that column is tightened. Otherwise, probes with no
        candidates are dropped.
        """
        blocks = self.blocks
        code = self.code
        k = self.k
        max_size = self.k + MAX_LISTED_SURVIVORS

        def probe_block(requests: pa.Table, block: pa.Table) -> pa.Table:
            if not requests.num_rows:
                return pa.table({})
            limit = requests["limit"].to_numpy()
            no_matches = Matches.concat([])
            results = [(slice(0, len(requests)), limit, no_matches, no_matches)]
            if block.num_rows:
                decoded_sides = (
                    _decoded(side, blocks, code) for side in (requests, block)
                )
                results = prune_pairs_by_bounds(*decoded_sides, k, limit)
            parts = (
                _build_candidate_lists(requests[rows], block, max_size, *bounds)
                for rows, *bounds in results
            )
            table = pa.concat_tables(parts).select(schema.names)
            return (
                table
                if "limit" in keep_cols
                else table.filter(table["lowest"].is_valid())
            )

        candidates_col = F.array(F.struct("id", F.col("error").alias("lower"))).alias(
            "listed"
        )
        bounds_schema = self.saved.rows.select(
            candidates_col, F.array("error"), "error"
        )
        bounds_schema = bounds_schema.toDF("listed", "uppers", "lowest").schema
        schema = StructType(
            [*probes.select(keep_cols).schema, *bounds_schema]
        ).toNullable()
        return visit(
            self.only(*CODE_COLUMNS),
            probes,
            "vector_key",
            self.dims,
            probe_block,
            schema,
        )


def _encode_points(
    distinct: DataFrame, blocks: Blocks, code: ResidualCode
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cell, block = blocks.place(vectors := to_exact_matrix(batch["vec"]))
            code_cols = code.encode(vectors, blocks.positions[cell]).columns
            yield from pa.table(
                [*batch.columns, cell, block, *code_cols], schema.names
            ).to_batches()

    added_fields = StructType.fromDDL(f"cell int, block int, {code.SCHEMA}")
    schema = StructType([*distinct.schema, *added_fields]).toNullable()
    return distinct.mapInArrow(encode, schema)


def _decoded(coded: pa.Table, blocks: Blocks, code: ResidualCode) -> Approximations:
    return code.decode(coded, blocks.positions[coded["cell"].to_numpy()])


def _build_candidate_lists(
    requests: pa.Table,
    block: pa.Table,
    max_size: int,
    limit: np.ndarray,
    uppers: Matches,
    lowers: Matches,
) -> pa.Table:
    """Add each query's bounds and candidate list; the list is null if it exceeds ``max_size``."""
    counts = np.bincount(lowers.query, minlength=len(requests))
    np.minimum.at(
        min_lower := np.full(len(requests), np.inf), lowers.query, lowers.dist_sq
    )
    candidates = lowers.where(counts[lowers.query] <= max_size)
    fields = [
        block["id"].take(candidates.point).combine_chunks(),
        pa.array(candidates.dist_sq),
    ]
    entries = pa.StructArray.from_arrays(fields, ["id", "lower"])
    return (
        with_column(requests, "limit", limit)
        .append_column(
            "listed",
            to_list_column(entries, candidates.query, len(requests), counts > max_size),
        )
        .append_column(
            "uppers", to_list_column(uppers.dist_sq, uppers.query, len(requests))
        )
        .append_column("lowest", pa.array(min_lower, mask=counts == 0))
    )
