"""Second-level partitioning for tables that need more centroids than fit in one task.

Each first-level cell fits its own :class:`Blocks` model in a separate task. The models are saved as
one row per cell, and vectors are shuffled to them for assignment or routing, so the second-level
centroids are never collected in one place. A block id stores its cell id above the low 32 bits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.kernels.batches import (
    to_exact_matrix,
    to_list_column,
    to_matrix,
    with_column,
)
from vicinal.kernels.dense import nearest_centres
from vicinal.plans.blocks import SAMPLE_ROWS_PER_CELL, Blocks, max_cell_count
from vicinal.plans.ordering import top_rows_per_group
from vicinal.plans.scratch import checkpoint_to_parquet
from vicinal.plans.sizing import partition_count
from vicinal.plans.visits import visit
from vicinal.sources.buckets import Buckets
from vicinal.sources.folders import Location

# Takes the rows routed to a cell and the cell's model; returns paired row indices and block ids.
Route = Callable[[pa.Table, Blocks], tuple[np.ndarray, np.ndarray]]

_CELL_SHIFT = 32


def needs_subcells(n_cells: int, dims: int) -> bool:
    """Return whether single-level cells would be more than twice the target size."""
    return n_cells > 2 * max_cell_count(dims)


@dataclass(frozen=True)
class Subcells:
    """The second-level model (``centres`` and ``slices``) of each cell.

    The first level must be unsliced. Input rows carry their first-level cell id in ``block``.
    """

    saved: Buckets
    dims: int

    @classmethod
    def learn(
        cls,
        points: DataFrame,
        dims: int,
        cell_rows: int,
        max_rows: int,
        folder: Location,
    ) -> Self:
        """Fit subcells of about ``cell_rows`` rows on bounded samples of stored, distinct points.

        A subcell that still exceeds ``max_rows`` is hash-partitioned into slices.
        """

        def fit(sample: pa.Table) -> pa.Table:
            n_rows, n_cells = (
                sample[name][0].as_py() for name in ("n_rows", "n_cells")
            )
            model = Blocks.fit(
                to_matrix(sample["vec"]), n_rows / len(sample), n_cells, max_rows
            )
            return pa.table(
                [sample["block"][:1], [model.centres], [model.slices]], schema.names
            )

        schema = StructType.fromDDL(
            "block int, centres array<array<double>>, slices array<long>"
        )
        cell_stats = points.groupBy("block").agg(
            F.count("*").alias("n_rows"),
            F.least(
                F.ceil(F.count("*") / cell_rows), F.lit(max_cell_count(dims))
            ).alias("n_cells"),
            F.min("id").alias("first_id"),
        )
        is_sampled = (
            F.pmod(F.xxhash64("id"), "n_rows") < F.col("n_cells") * SAMPLE_ROWS_PER_CELL
        )
        n_buckets = min(partition_count(points), max_cell_count(dims))
        models = (
            points.select("block", "id", "vec")
            .join(F.broadcast(cell_stats), "block")
            .where(is_sampled | (F.col("id") == F.col("first_id")))
            .repartitionById(n_buckets, "block")
            .groupBy("block")
            .applyInArrow(fit, schema)
        )
        return cls(Buckets.save(models, "block", n_buckets, folder), dims)

    def place(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row to the second-level ``block`` that contains its ``vec``."""

        def assign_blocks(batch: pa.Table, model: Blocks, offset: int) -> pa.Table:
            _, block = model.place(to_exact_matrix(batch["vec"]))
            return with_column(batch, "block", offset + block.astype(np.int64))

        schema = df.withColumn("block", F.col("block").cast("long")).schema
        return self._visit(df, spread_by, self.dims, assign_blocks, schema)

    def routed(self, df: DataFrame, spread_by: str, route: Route) -> DataFrame:
        """Replicate each row to every ``block`` in its cell that ``route`` selects."""

        def select_blocks(batch: pa.Table, model: Blocks, offset: int) -> pa.Table:
            row, block = route(batch, model)
            block_ids = to_list_column(offset + block.astype(np.int64), row, len(batch))
            return with_column(batch, "block", block_ids)

        n_blocks = F.aggregate("slices", F.lit(0).cast("long"), lambda acc, x: acc + x)
        (max_blocks,) = self.saved.rows.agg(F.max(n_blocks)).first()
        schema = df.withColumn("block", F.array().cast("array<long>")).schema
        routed_df = checkpoint_to_parquet(
            self._visit(df, spread_by, self.dims + max_blocks, select_blocks, schema)
        )
        return routed_df.withColumn("block", F.explode("block"))

    def nearest(self, queries: DataFrame, key: str, n_cells: int) -> DataFrame:
        """Return each ``key``'s blocks in its ``n_cells`` nearest subcells of all probed cells."""

        def find_nearest(batch: pa.Table, model: Blocks, offset: int) -> pa.Table:
            row, cell, dist = nearest_centres(
                to_matrix(batch["vec"]), model.positions, n_cells
            )
            edges = offset + np.cumsum([0, *model.slices])
            return pa.table(
                [batch[key].take(row), dist, edges[cell], edges[cell + 1]], schema.names
            )

        extra_fields = StructType.fromDDL("gap double, start long, end long")
        schema = StructType([queries.schema[key], *extra_fields])
        candidates = self._visit(
            queries, key, self.dims + n_cells, find_nearest, schema
        )
        top_df = top_rows_per_group(candidates, [key], ["gap", "start"], n_cells)
        return top_df.select(
            key, F.explode(F.sequence("start", F.col("end") - 1)).alias("block")
        )

    def most_blocks(self) -> int:
        """Return the maximum number of blocks in any cell."""
        n_blocks = F.aggregate("slices", F.lit(0).cast("long"), lambda acc, x: acc + x)
        return self.saved.rows.agg(F.max(n_blocks)).first()[0]

    def _visit(
        self,
        df: DataFrame,
        spread_by: str,
        cost: int,
        func: Callable,
        schema: StructType,
    ) -> DataFrame:
        def apply_model(batch: pa.Table, model_row: pa.Table) -> pa.Table:
            if not batch.num_rows:
                return pa.table({})
            # Rounding can leave a cell without points; rows routed to it share one empty block.
            model = Blocks([[0.0] * dims], [1])
            if model_row.num_rows:
                model = Blocks(
                    model_row["centres"][0].as_py(), model_row["slices"][0].as_py()
                )
            return func(batch, model, batch["block"][0].as_py() << _CELL_SHIFT).select(
                schema.names
            )

        dims = self.dims
        return visit(self.saved, df, spread_by, cost, apply_model, schema.toNullable())
