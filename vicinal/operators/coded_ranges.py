"""Exact radius counts for high-dimensional vectors, resolved mostly from quantised codes.

Each query's code is routed to the blocks that its search radius can overlap. Within a block, a
point is counted without an exact comparison if its distance upper bound is within the radius, and
pruned if its lower bound exceeds it. The full query vector is shuffled only for *boundary points*
(the ``rim`` column), whose bounds straddle the radius. Counts are aggregated within each block, so
dense neighbourhoods are never materialised as pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinal.kernels.batches import to_list_column
from vicinal.kernels.codes import count_in_radius_by_bounds
from vicinal.kernels.dense import sum_weights_in_range
from vicinal.kernels.matches import Points, Queries, distances
from vicinal.operators.coded_join import CODE_COLUMNS, QuantisedBlocks
from vicinal.operators.copies import (
    distinct_points_with_counts,
    distinct_queries,
    validate_table_shape,
    join_results_to_queries,
)
from vicinal.plans.scratch import checkpoint_to_parquet
from vicinal.plans.visits import visit

# A query with more boundary points than this in one block falls back to an exact search of it.
MAX_LISTED_RIM = 64


def radius_counts_coded(
    queries: DataFrame, points: DataFrame, radius: float, *, bits: int = 8
) -> DataFrame:
    """Return each ``query_id`` with the exact ``n_points`` within ``radius`` (inclusive).

    Vectors must be finite and of equal length. Duplicate vectors are counted once per row, and a
    query with no points in range gets 0. Codes use 1, 2, 4 or 8 ``bits`` per dimension; fewer bits
    leave more boundary points to check exactly.
    """
    if not 0 <= radius < math.inf:
        raise ValueError("The radius must be finite and not negative")
    index = QuantisedBlocks.of(
        distinct_points_with_counts(points),
        points,
        validate_table_shape(points, queries),
        bits,
    )
    encoded_queries = checkpoint_to_parquet(index.encoded(distinct_queries(queries)))
    partial_counts = checkpoint_to_parquet(
        settle_by_codes(index, encoded_queries, radius)
    )
    unresolved = partial_counts.where(F.isnull("rim") | (F.size("rim") > 0)).drop(
        "n_points"
    )
    requests = checkpoint_to_parquet(
        unresolved.join(encoded_queries.select("vector_key", "vec"), "vector_key")
    )
    counts = (
        partial_counts.select("vector_key", "n_points")
        .union(_count_boundary_points(index, requests, radius))
        .groupBy("vector_key")
        .agg(F.sum("n_points").alias("n_points"))
    )
    return join_results_to_queries(queries, counts, "left").fillna({"n_points": 0})


def settle_by_codes(
    index: QuantisedBlocks, asked: DataFrame, radius: float
) -> DataFrame:
    """Count the points guaranteed to be in range, per ``vector_key`` and ``block``.

    ``n_points`` holds that count and ``rim`` lists the ids of the boundary points. If there are
    too many to list, ``rim`` is null and ``n_points`` is 0, deferring the block to an exact search.
    """
    decode = index.decoder
    max_boundary_size = MAX_LISTED_RIM

    def count_by_bounds(probes: pa.Table, block: pa.Table) -> pa.Table:
        if not probes.num_rows or not block.num_rows:
            return pa.table({})
        weights = block["n_points"].to_numpy()
        ids = block["id"].combine_chunks()
        parts = []
        for rows, n_inside, boundary in count_in_radius_by_bounds(
            decode(probes), decode(block), weights, radius
        ):
            n_boundary = np.bincount(boundary.query, minlength=len(n_inside))
            listed_pairs = boundary.where(
                n_boundary[boundary.query] <= max_boundary_size
            )
            boundary_ids = to_list_column(
                ids.take(listed_pairs.point),
                listed_pairs.query,
                len(n_inside),
                n_boundary > max_boundary_size,
            )
            part = probes[rows].select(["vector_key", "block"])
            part = part.append_column(
                "n_points", [np.where(n_boundary > max_boundary_size, 0, n_inside)]
            )
            parts.append(
                part.append_column("rim", boundary_ids).filter(
                    n_inside + n_boundary > 0
                )
            )
        return pa.concat_tables(parts)

    codes = asked.select(
        "vector_key", *CODE_COLUMNS, F.lit(float(radius)).alias("limit")
    )
    columns = ["vector_key", "block", "n_points", F.array("id").alias("rim")]
    schema = index.saved.rows.select(columns).schema.toNullable()
    probes = codes.union(index.elsewhere(codes))
    blocks = index.only("n_points", *CODE_COLUMNS)
    return visit(blocks, probes, "vector_key", index.dims, count_by_bounds, schema)


def _count_boundary_points(
    index: QuantisedBlocks, requests: DataFrame, radius: float
) -> DataFrame:
    """Return each request's ``vector_key`` and the ``n_points`` added by exact distance checks."""

    def count_exact(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({})
        block = block.sort_by("id")
        boundary_ids = asked["rim"].combine_chunks()
        radius_sq = radius * radius
        points = Points.of(block)
        queries = Queries.of(asked)
        weights = block["n_points"].to_numpy()
        query_idx = pc.list_parent_indices(boundary_ids).to_numpy()
        point_idx = np.searchsorted(
            points.ids, boundary_ids.flatten().to_numpy(zero_copy_only=False)
        )
        in_range = (
            distances(queries, query_idx, points, point_idx, equal=True) <= radius_sq
        )
        np.add.at(
            counts := np.zeros(len(asked), np.int64),
            query_idx[in_range],
            weights[point_idx[in_range]],
        )
        fallback_idx = np.flatnonzero(asked["rim"].is_null().to_numpy())
        counts[fallback_idx] = sum_weights_in_range(
            points, weights, queries.take(fallback_idx), radius_sq
        )
        return pa.table([asked["vector_key"], counts], schema.names)

    schema = index.saved.rows.select("vector_key", "n_points").schema
    return visit(
        index.only("n_points", "vec"),
        requests,
        "vector_key",
        index.dims,
        count_exact,
        schema,
    )
