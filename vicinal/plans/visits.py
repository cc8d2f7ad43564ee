"""Cogroup probe rows with a bucketed table, shuffling the table's rows only for hot keys."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.functions.steps import step_function
from vicinal.plans.tasks import cogroup_by_task, compute_replica_counts
from vicinal.sources.buckets import Buckets, is_in_values

AnswerFn = Callable[[pa.Table, pa.Table], pa.Table]

# Update operations, in the order they are applied to a group: add a row as if it had been saved
# there, delete the row with a given id, or insert a new row.
RESTORE, REMOVE, INSERT = range(3)


def visit(
    buckets: Buckets,
    visitors: DataFrame,
    spread_by: str,
    cost: int,
    answer: AnswerFn,
    schema: StructType,
    amendments: DataFrame | None = None,
) -> DataFrame:
    """Cogroup the probe rows in ``visitors`` with the saved rows by key and apply ``answer``.

    Probe counts per key are collected first, so the key must have low cardinality. Each probe costs
    ``cost`` matches. Saved rows are shuffled only for hot keys, whose load exceeds one task: they
    are replicated, and the probes are salted across the replicas by a hash of ``spread_by``.
    ``amendments`` are table rows with an ``_amendment`` operation that is applied inside the task.
    """
    key = buckets.key
    visitors = visitors.toDF(*visitors.columns)
    key_counts = visitors.groupBy(key).count().toArrow().sort_by(key)
    keys = key_counts[key].to_numpy()
    replicas = compute_replica_counts(key_counts["count"].to_numpy() * cost, n_cores=1)
    cold_keys = keys[replicas == 1]
    hot_keys = keys[replicas > 1]
    replicas = replicas[replicas > 1]
    is_hot = is_in_values(key, hot_keys)
    input_df = visitors
    if amendments is not None:
        input_df = visitors.unionByName(amendments, allowMissingColumns=True)
        answer = partial(_answer_after_updates, answer)
    cold_result = (
        input_df.where(~is_hot)
        .groupBy(key)
        .cogroup(buckets.with_keys(cold_keys).where(~is_hot).groupBy(key))
        .applyInArrow(answer, schema)
    )
    if len(hot_keys) == 0:
        return cold_result
    offset = step_function(key, hot_keys[1:], np.cumsum(replicas) - replicas, "right")
    n_replicas = step_function(key, hot_keys[1:], replicas, "right")
    replica_tasks = F.explode(F.sequence(offset, offset + n_replicas - 1))
    salted = visitors.where(is_hot).withColumn(
        "_task", offset + F.pmod(F.hash(spread_by), n_replicas)
    )
    if amendments is not None:
        hot_amendments = amendments.where(is_hot).withColumn("_task", replica_tasks)
        salted = salted.unionByName(hot_amendments, allowMissingColumns=True)
    saved = buckets.rows.where(is_hot).withColumn("_task", replica_tasks)
    return cold_result.union(
        cogroup_by_task(salted, saved, int(replicas.sum()), answer, schema)
    )


def _answer_after_updates(
    answer: AnswerFn, arriving: pa.Table, saved: pa.Table
) -> pa.Table:
    def get_updates(op: int) -> pa.Table:
        return arriving.filter(pc.equal(arriving["_amendment"], op)).select(
            saved.column_names
        )

    base = pa.concat_tables([saved, get_updates(RESTORE)], promote_options="permissive")
    remaining = base.filter(
        ~np.isin(base["id"].to_numpy(), get_updates(REMOVE)["id"].to_numpy())
    )
    current = pa.concat_tables(
        [remaining, get_updates(INSERT)], promote_options="permissive"
    )
    return answer(arriving.filter(arriving["_amendment"].is_null()), current)
