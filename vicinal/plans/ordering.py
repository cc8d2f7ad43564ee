"""Global sorting and row numbering without moving the table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinal.functions.vectors import long_array_literal
from vicinal.plans.scratch import checkpoint
from vicinal.plans.sizing import partition_count, sample_fraction

SortKeys = Sequence[Column | str]

MIN_RANGE_ROWS = 20_000
MAX_SAMPLED_KEYS = 1_000_000

_SAMPLED_KEYS_PER_RANGE = 200
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# The lower 33 bits of a monotonically increasing id are the 0-based row index in the partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """Sorted rows with a position column, and their row count."""

    rows: DataFrame
    n_rows: int


def sort_globally(
    df: DataFrame, order_by: SortKeys, n_partitions: int | None = None
) -> DataFrame:
    """Sort across partitions. Unlike ``orderBy``, the optimizer never removes this sort."""
    repartition_args = order_by if n_partitions is None else [n_partitions, *order_by]
    return df.repartitionByRange(*repartition_args).sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame, order_by: SortKeys, output_col: str = "position"
) -> NumberedRows:
    """Sort the rows and number them consecutively from 0.

    Each range partition numbers its own rows, offset by the total size of the preceding partitions.
    The checkpoint freezes the sampled range bounds, so both passes see the same partitions.
    End ``order_by`` with a unique column so that a hot key can span partitions.
    """
    checkpointed_df = checkpoint(
        sort_globally(df, order_by).withColumn("_part", F.spark_partition_id())
    )
    partition_sizes = dict(checkpointed_df.groupBy("_part").count().collect())
    position = _partition_offset(
        partition_sizes
    ) + F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return NumberedRows(
        checkpointed_df.withColumn(output_col, position).drop("_part"),
        sum(partition_sizes.values()),
    )


def number_rows_for_write(
    df: DataFrame, order_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Like :func:`number_rows`, but without a checkpoint, for rows that are written immediately.

    The range bounds are sampled once up front, so range sizes are counted without shuffling the
    rows, which are only sorted for the write. Every scan must return the same ``n_rows`` rows.
    """
    n_ranges = min(partition_count(df), n_rows // MIN_RANGE_ROWS + 1)
    ranged_df = df.withColumn("_part", F.lit(0))
    partition_sizes = {0: n_rows}
    if n_ranges > 1:
        bounds = _range_bounds(df.select(*order_by), n_rows, n_ranges)
        sort_key = F.struct(*order_by)
        for bit in reversed(range((n_ranges - 1).bit_length())):
            candidate_id = F.col("_part") + (1 << bit)
            partition_id = F.when(
                F.get(bounds, candidate_id - 1) <= sort_key, candidate_id
            ).otherwise(F.col("_part"))
            ranged_df = ranged_df.withColumn("_part", partition_id)
        partition_sizes = dict(ranged_df.groupBy("_part").count().collect())
    position = _partition_offset(
        partition_sizes
    ) + F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = ranged_df.repartitionById(n_ranges, "_part").sortWithinPartitions(
        *order_by
    )
    return sorted_df.withColumn("position", position).drop("_part")


def _range_bounds(keys_df: DataFrame, n_rows: int, n_ranges: int) -> Column:
    """Return a sorted array of sampled lower bounds, one for each range after the first."""
    fraction = sample_fraction(
        min(n_ranges * _SAMPLED_KEYS_PER_RANGE, MAX_SAMPLED_KEYS), n_rows
    )
    sample = keys_df.sample(fraction=fraction, seed=0).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in keys_df.columns])
    bound_indices = np.arange(1, n_ranges) * len(sample) // n_ranges
    bounds_df = keys_df.sparkSession.createDataFrame(
        sample.take(bound_indices[bound_indices > 0]), keys_df.schema
    )
    return bounds_df.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()


def number_within_groups(
    df: DataFrame, group_col: str, order_by: SortKeys, output_col: str
) -> DataFrame:
    """Number rows from 0 within each group, for groups of any size.

    Rows are numbered within their range partition. Only a partition's first group can have started
    in an earlier one, so one record per partition is enough to compute the offsets. ``group_col``
    must be a non-null integer column.
    """
    ranged_df = df.repartitionByRange(group_col, *order_by).withColumn(
        "_part", F.spark_partition_id()
    )
    row_number = F.row_number().over(
        Window.partitionBy("_part", group_col).orderBy(*order_by)
    )
    checkpointed_df = checkpoint(
        checkpoint(ranged_df).withColumn(output_col, row_number.cast("long") - 1)
    )
    last_rows = (
        checkpointed_df.groupBy("_part")
        .agg(F.max(F.struct(group_col, output_col)))
        .collect()
    )
    n_partitions = max((partition_id for partition_id, _ in last_rows), default=0) + 1
    carryover_groups = [0] * n_partitions
    offsets = [0] * n_partitions
    current_group, n_rows = 0, 0
    for partition_id, (last_group, last_index) in sorted(last_rows):
        carryover_groups[partition_id], offsets[partition_id] = current_group, n_rows
        n_rows = last_index + 1 + (n_rows if last_group == current_group else 0)
        current_group = last_group
    is_carryover = (
        F.col(group_col) == long_array_literal(carryover_groups)[F.col("_part")]
    )
    offset = F.when(
        is_carryover, long_array_literal(offsets)[F.col("_part")]
    ).otherwise(0)
    return checkpointed_df.withColumn(output_col, F.col(output_col) + offset).drop(
        "_part"
    )


def rank_probes_among_rows(
    rows: DataFrame, probes: DataFrame, key: str, tie_break: str
) -> tuple[NumberedRows, NumberedRows]:
    """Number ``rows`` and count the rows with a smaller key than each probe, in a single sort.

    Both DataFrames must have the same columns. Each gets its result in a ``position`` column.
    """
    union_df = rows.withColumn("_counts", F.lit(True)).unionByName(
        probes.withColumn("_counts", F.lit(False))
    )
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = sort_globally(union_df, [key, "_counts", tie_break])
    checkpointed_df = checkpoint(
        sorted_df.withColumns(
            {"_part": F.spark_partition_id(), "_serial": row_in_partition}
        )
    )
    counts = (
        checkpointed_df.groupBy("_part")
        .agg(F.count_if("_counts"), F.count("*"))
        .collect()
    )
    partition_sizes = {partition_id: n_rows for partition_id, n_rows, _ in counts}
    n_rows = sum(partition_sizes.values())
    n_total = sum(n_total for _, _, n_total in counts)

    # After the filter, row_in_partition counts only the rows from one side of the union.
    position = (_partition_offset(partition_sizes) + row_in_partition).alias("position")
    numbered_rows = checkpointed_df.where(F.col("_counts")).select(
        *rows.columns, position
    )
    position = (
        _partition_offset(partition_sizes) + F.col("_serial") - row_in_partition
    ).alias("position")
    ranked_probes = checkpointed_df.where(~F.col("_counts")).select(
        *rows.columns, position
    )
    return NumberedRows(numbered_rows, n_rows), NumberedRows(
        ranked_probes, n_total - n_rows
    )


def _partition_offset(partition_sizes: dict[int, int]) -> Column:
    """Return the total row count of the partitions before each row's ``_part``."""
    preceding_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    return long_array_literal(accumulate(preceding_sizes, initial=0))[F.col("_part")]


def top_rows(
    df: DataFrame, order_by: SortKeys, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps a heap of size ``k``."""
    top_k_df = df.orderBy(*order_by).limit(k)
    return top_k_df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by))
    )


def top_rows_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortKeys,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1, for groups of any size.

    Each input partition is limited to ``k`` rows per group before the final ranking. Spark does
    this automatically for small ``k``; above its window group limit threshold it is done explicitly.
    """

    def keep_top_k(rows: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return rows.withColumn(output_col, rank).where(F.col(output_col) <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = keep_top_k(
            df.withColumn("_part", F.spark_partition_id()), *group_by, "_part"
        ).drop("_part")
    return keep_top_k(df, *group_by)
