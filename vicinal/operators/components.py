"""Distributed connected components and minimum spanning forests.

Edges have the BIGINT columns ``src`` and ``dst``. Both operators first range-partition the nodes
and contract each range locally. They are therefore fastest when nearby nodes have nearby ids, as
with Z-order keys, which leave only the cross-range edges for later passes. The remaining graph is
processed in a single task only once a count shows it has at most ``MAX_TASK_EDGES`` edges.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.kernels.batches import rebatch, with_column
from vicinal.kernels.bits import hash64
from vicinal.kernels.graphs import component_roots, boruvka_spanning_forest
from vicinal.plans.ordering import sort_globally
from vicinal.plans.scratch import checkpoint, checkpoint_to_parquet
from vicinal.plans.sizing import partition_count
from vicinal.plans.skew import salted_join

MAX_TASK_EDGES = 2_000_000
# Ranges are contracted on all cores at once, so each gets less memory than the single final task.
MAX_RANGE_EDGES = 500_000


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    endpoints = F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(endpoints, *other_cols)


def _partition_by_node_range(edges: DataFrame) -> DataFrame:
    """Sort so each node's edges are contiguous; a high-degree node may span several partitions."""
    return sort_globally(
        _symmetrise_edges(edges), ["src", "dst"], partition_count(edges)
    )


def _map_edge_chunks(
    edges: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    whole: bool = False,
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive edges.

    With ``whole``, all edges form one chunk; the caller must have checked that they fit in a task.
    """
    chunk_size = MAX_TASK_EDGES if whole else min(MAX_TASK_EDGES, MAX_RANGE_EDGES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, chunk_size):
            yield from func(chunk).to_batches()

    return (edges.repartition(1) if whole else edges).mapInArrow(
        process_partition, schema
    )


def _index_nodes(
    edges: pa.Table, priority: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes sorted by priority, and the edge endpoints as indices into that array."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, inverse = np.unique(endpoints, return_inverse=True)
    order = np.argsort(priority(nodes), kind="stable")
    return nodes[order], *np.split(np.argsort(order)[inverse], 2)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge with its ``component``, labelled by a member's id."""
    return _merge_local_components(checkpoint(edges.select("src", "dst")), depth=0)


def _merge_local_components(edges: DataFrame, depth: int) -> DataFrame:
    """Contract each task's local components to single nodes and recurse on the resulting graph."""

    def find_local_components(chunk: pa.Table) -> pa.Table:
        # Random roots, reseeded at each depth, shrink even a long path by a constant factor.
        nodes, src_idx, dst_idx = _index_nodes(
            chunk, lambda nodes: hash64(hash64(nodes) + depth)
        )
        return pa.table(
            {
                "node": nodes,
                "component": nodes[component_roots(src_idx, dst_idx, len(nodes))],
            }
        )

    schema = "node long, component long"
    if depth and edges.count() <= MAX_TASK_EDGES:
        return _map_edge_chunks(edges, find_local_components, schema, whole=True)

    local_labels = _map_edge_chunks(
        _partition_by_node_range(edges), find_local_components, schema
    )
    node_window = Window.partitionBy("node").orderBy("component")
    local_labels = checkpoint(
        local_labels.withColumns(
            {
                "root": F.first("component").over(node_window),
                "claim": F.row_number().over(node_window),
            }
        )
    )
    contracted_edges = local_labels.where(F.col("component") != F.col("root")).select(
        F.col("root").alias("src"), F.col("component").alias("dst")
    )
    merged = _merge_local_components(checkpoint(contracted_edges.distinct()), depth + 1)
    merged = merged.withColumnRenamed("node", "root")
    roots = local_labels.where(F.col("claim") == 1).select("node", "root")
    return salted_join(roots, merged, "root", "node", "left").select(
        "node", F.coalesce("component", "root").alias("component")
    )


def minimum_spanning_forest(edges: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the ``order_by`` columns of the edges in the minimum spanning forest.

    Those columns define the edge order and must uniquely identify an edge. An edge may occur more
    than once, in either direction.
    """
    edges = checkpoint(edges.select("src", "dst", *order_by))
    schema = edges.withColumn("settled", F.lit(True)).schema.toNullable()

    def contract_chunk(chunk: pa.Table) -> pa.Table:
        # The first and last node may have more edges in the adjacent chunks.
        first_node = chunk["src"][0].as_py()
        last_node = chunk["src"][-1].as_py()
        src = chunk["src"].to_numpy()
        dst = chunk["dst"].to_numpy()
        is_external = (np.minimum(src, dst) <= first_node) | (
            np.maximum(src, dst) >= last_node
        )
        internal = _reduce_local_forest(
            chunk.filter(~is_external & (src < dst)), order_by, src[is_external]
        )
        external = chunk.filter(is_external & (src < dst))
        external = external.append_column("settled", [np.zeros(len(external), bool)])
        return pa.concat_tables([internal, external.cast(internal.schema)])

    contracted = checkpoint(
        _map_edge_chunks(_partition_by_node_range(edges), contract_chunk, schema)
    )
    forest = [contracted.where(F.col("settled"))]
    pending = contracted.where(~F.col("settled")).drop("settled")
    while pending.count() > MAX_TASK_EDGES:
        selected, pending = _boruvka_step(pending, order_by)
        forest.append(selected)
    final_edges = _map_edge_chunks(
        pending,
        lambda chunk: _reduce_local_forest(chunk, order_by, []),
        schema,
        whole=True,
    )
    return reduce(
        DataFrame.union, (part.select(*order_by) for part in (*forest, final_edges))
    )


def _reduce_local_forest(
    edges: pa.Table, order_by: Sequence[str], boundary_nodes: Sequence[int]
) -> pa.Table:
    """Return the local spanning forest, marking edges no external edge can replace as ``settled``.

    ``boundary_nodes`` have edges outside this chunk. Unsettled edges are relabelled to connect
    those nodes directly.
    """
    edges = edges.sort_by([(name, "ascending") for name in order_by])
    nodes, src_idx, dst_idx = _index_nodes(edges, lambda n: ~np.isin(n, boundary_nodes))
    is_settled, roots = boruvka_spanning_forest(
        src_idx, dst_idx, len(nodes), np.isin(nodes, boundary_nodes).sum()
    )
    is_pending, _ = boruvka_spanning_forest(roots[src_idx], roots[dst_idx], len(nodes))
    relabelled = with_column(
        with_column(edges, "src", nodes[roots[src_idx]]), "dst", nodes[roots[dst_idx]]
    )
    return relabelled.append_column("settled", [is_settled]).filter(
        is_settled | is_pending
    )


def _boruvka_step(
    edges: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Run one Boruvka iteration, returning each node's minimum edge and the contracted graph."""

    def select_min_edges(df: DataFrame, *keys: str) -> DataFrame:
        value_cols = [*order_by, *({"dst"} - set(keys))]
        return (
            df.groupBy(*keys)
            .agg(F.min(F.struct(*value_cols)).alias("edge"))
            .select(*keys, "edge.*")
        )

    selected = checkpoint(select_min_edges(_symmetrise_edges(edges), "src"))
    components = checkpoint(connected_components(selected))
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        joined = salted_join(
            edges,
            components.withColumnRenamed("node", endpoint),
            endpoint,
            other_endpoint,
        )
        edges = checkpoint(
            joined.drop(endpoint).withColumnRenamed("component", endpoint)
        )
    cross_edges = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("low"),
        F.greatest("src", "dst").alias("high"),
        *order_by,
    )
    cross_edges = select_min_edges(
        cross_edges.withColumnsRenamed({"low": "src", "high": "dst"}), "src", "dst"
    )
    return selected.select(*order_by).distinct(), checkpoint_to_parquet(cross_edges)
