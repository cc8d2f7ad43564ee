"""Helpers for sizing search tasks and cogrouping both sides of a search by task id."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from vicinal.plans.sizing import partition_count, task_count

MIN_MATCHES_PER_TASK = 10_000
MAX_MATCHES_PER_TASK = 4_000_000

_TOLERATED_IMBALANCE = 1.5
_PARTITIONS_PER_CORE = 4
_MAX_TASKS_PER_PARTITION = 8


def piece_count(
    n_rows: int, sizes: tuple[int, int], n_matches: float, n_cores: int
) -> int:
    """Return how many partitions of ``sizes[0]`` to ``sizes[1]`` rows to split a table into.

    Within those bounds, the count is large enough to distribute the search's matches and is a
    multiple of ``n_cores``.
    """
    min_count, max_count = (
        max(math.ceil(n_rows / size), 1) for size in reversed(sizes)
    )
    target = max(min_count, _TOLERATED_IMBALANCE * n_matches / MAX_MATCHES_PER_TASK)
    return max(min(math.ceil(target / n_cores) * n_cores, max_count), min_count)


def compute_replica_counts(loads: np.ndarray, n_cores: int) -> np.ndarray:
    """Return how many tasks each partition needs to balance ``loads``, measured in matches."""
    target_load = _TOLERATED_IMBALANCE * loads.sum() / n_cores
    load_per_task = min(max(target_load, MIN_MATCHES_PER_TASK), MAX_MATCHES_PER_TASK)
    return np.ceil(loads / load_per_task).clip(1).astype(np.int64)


def group_by_task(df: DataFrame, n_tasks: int) -> GroupedData:
    """Group by ``_task`` with round-robin partitioning; hashing so few keys would cause skew."""
    min_partitions = math.ceil(n_tasks / _MAX_TASKS_PER_PARTITION)
    limit = max(
        partition_count(df), _PARTITIONS_PER_CORE * task_count(df), min_partitions
    )
    # New attribute ids stop Spark from pruning columns that both sides derive from the same table.
    return (
        df.toDF(*df.columns)
        .repartitionById(min(n_tasks, limit), "_task")
        .groupBy("_task")
    )


def cogroup_by_task(
    left: DataFrame,
    right: DataFrame,
    n_tasks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup both DataFrames by ``_task`` and apply ``func`` to each pair of groups."""
    left_grouped, right_grouped = (group_by_task(df, n_tasks) for df in (left, right))
    return left_grouped.cogroup(right_grouped).applyInArrow(func, schema)
