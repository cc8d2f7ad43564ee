"""Partition the pairwise comparisons within arbitrarily large cells into bounded-size tiles.

Each member of a ``cell`` is a ``node`` with a ``load``, the fraction of a slice's capacity it uses.
Members are hash-partitioned into slices, and a tile consists of the slices ``low`` and ``high``.
Tasks compare members within a tile and emit only counts and spanning edges, so pairs are never
materialised as rows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinal.kernels.graphs import component_roots
from vicinal.llm.frames import skew_safe_left_join, materialise

TILE_COLUMNS = ("cell", "low", "high")


def pair_adjacent_slices(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Pair each slice with the next, which connects a cell of similar members in linear time.

    ``large_cells`` gives ``n_slices`` for cells with more than two slices. Every other cell forms
    a single tile.
    """
    slice_id = F.pmod(F.xxhash64("node"), "n_slices")
    first_tile = F.greatest(slice_id - 1, F.lit(0))
    last_tile = F.coalesce(F.least(slice_id, F.col("n_slices") - 2), F.lit(0))
    return (
        skew_safe_left_join(members, large_cells, "cell", "node")
        .select(
            "cell", "node", F.explode(F.sequence(first_tile, last_tile)).alias("low")
        )
        .withColumn("high", F.col("low") + 1)
    )


def covering_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles that cover every pair in a cell, except within its largest ``clan``.

    A ``clan`` is a group of nodes that need not be compared with each other; null means no group.
    The largest is chosen by total load, and the cost per cell is the cell's size times the number
    of members outside that group. Each row also carries its ``slice``; pairs within one slice
    should be compared in that slice's diagonal tile (``low == high``).
    """
    group_load = F.when(F.isnotnull("clan"), F.struct("load", "clan"))
    cells = (
        members.groupBy("cell", "clan")
        .agg(F.sum("load").alias("load"))
        .groupBy("cell")
        .agg(F.sum("load").alias("load"), F.max(group_load).alias("core"))
    )
    large_cells = materialise(
        cells.where(F.col("load") > 2).select(
            "cell",
            F.col("core.clan").alias("core"),
            F.ceil(F.coalesce("core.load", F.lit(0))).alias("n_core"),
            F.ceil(F.col("load") - F.coalesce("core.load", F.lit(0))).alias("n_outer"),
        )
    )
    in_core = F.col("clan") == F.col("core")
    node_hash = F.xxhash64("node")
    n_core = F.col("n_core")
    n_outer = F.col("n_outer")
    slice_id = F.when(in_core, n_outer + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    partner_slices = F.sequence(
        F.lit(0), n_outer - 1 + F.when(in_core, 0).otherwise(n_core)
    )
    return (
        skew_safe_left_join(members, large_cells, "cell", "node")
        .fillna({"n_core": 0, "n_outer": 1})
        .where(F.col("n_outer") > 0)
        .select(
            *members.columns,
            slice_id.alias("slice"),
            F.explode(partner_slices).alias("partner")
        )
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .drop("partner", "load")
    )


def min_connected_node(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component within a tile.

    ``src`` and ``dst`` give the edge endpoints as indices into ``nodes``.
    """
    order = np.argsort(nodes)
    rank = np.argsort(order)
    return nodes[order][component_roots(rank[src], rank[dst], len(nodes))][rank]
