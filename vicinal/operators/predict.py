"""k-nearest-neighbour classification, regression and imputation of missing coordinates.

Labels can also be propagated over the neighbour graph, to points with no labelled neighbour.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid, axes, is_finite
from vicinal.kernels.graphs import propagate_labels
from vicinal.operators.curves import with_z_value
from vicinal.operators.exact_join import knn_join_exact, knn_self_join_exact
from vicinal.plans.ordering import number_rows, top_rows
from vicinal.plans.scratch import checkpoint, checkpoint_to_parquet
from vicinal.plans.sizing import partition_count, task_count
from vicinal.plans.skew import salted_join

MAX_BLOCK_POINTS = 200_000

_STATE_SCHEMA = "id long, final_class long, step_no long"


def votes(
    neighbours: DataFrame, label: str, ks: Sequence[int], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``predicted`` class and its ``n_votes`` for each query and ``k``.

    The most frequent class among the k nearest neighbours wins, and ties go to the smallest class.
    ``keep`` lists query columns to include in the output.
    """
    vote_counts = neighbours.groupBy("query_id", *keep, label).agg(
        *(F.count_if(F.col("rank") <= k).alias(f"votes{k}") for k in ks)
    )
    winners = [
        F.min(
            F.struct(F.lit(k).alias("k"), (-F.col(f"votes{k}")).alias("against"), label)
        )
        for k in ks
    ]
    n_votes = (-F.col("against")).cast("int").alias("n_votes")
    return (
        vote_counts.groupBy("query_id", *keep)
        .agg(F.array(*winners).alias("winners"))
        .select("query_id", *keep, F.inline("winners"))
        .select("query_id", *keep, "k", F.col(label).alias("predicted"), n_votes)
    )


def knn_classify(
    queries: DataFrame, points: DataFrame, k: int, label: str
) -> DataFrame:
    """Predict each query's class from its ``k`` nearest labelled points, with its ``n_votes``."""
    neighbours = knn_join_exact(
        queries, points.dropna(subset=label), k, point_cols=[label]
    )
    predictions = votes(neighbours, label, [k]).drop("k")
    return (
        queries.select("query_id")
        .join(predictions, "query_id", "left")
        .fillna({"n_votes": 0})
    )


def knn_regress(
    queries: DataFrame, points: DataFrame, k: int, target: str
) -> DataFrame:
    """Return each query's ``prediction``, the inverse-distance weighted mean of neighbour targets.

    Only finite targets are used. If any neighbours are at distance 0, only those are averaged.
    """
    value = F.col(target)
    neighbours = knn_join_exact(
        queries, points.where(is_finite(value)), k, point_cols=[target]
    )
    weight = F.try_divide(F.lit(1.0), F.sqrt("dist_sq"))
    weighted_mean = F.sum(weight * value) / F.sum(weight)
    mean = F.coalesce(F.avg(F.when(F.col("dist_sq") == 0, value)), weighted_mean)
    # Clamp the mean, since rounding error can push a mean of equal values outside their range.
    prediction = F.least(F.greatest(mean, F.min(value)), F.max(value)).alias(
        "prediction"
    )
    predictions = neighbours.groupBy("query_id").agg(prediction)
    return queries.select("query_id").join(predictions, "query_id", "left")


def choose_k(points: DataFrame, ks: Sequence[int], label: str) -> DataFrame:
    """Compute leave-one-out accuracy for each of ``ks``, using a single join at the largest k."""
    labelled = points.dropna(subset=label).withColumn("actual", F.col(label))
    neighbours = knn_self_join_exact(
        labelled, max(ks), query_cols=["actual"], point_cols=[label]
    )
    scores = (
        votes(neighbours, label, ks, ["actual"])
        .groupBy("k")
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(F.col("predicted") == F.col("actual")).alias("n_correct"),
        )
    )
    return top_rows(scores, [F.desc("n_correct"), "k"], len(ks)).select(
        "k",
        "n_points",
        "n_correct",
        (F.col("n_correct") / F.col("n_points")).alias("accuracy"),
        (F.col("rank") == 1).alias("is_best"),
    )


def knn_impute(rows: DataFrame, dims: int, k: int) -> DataFrame:
    """Impute each missing element with the mean of its ``k`` nearest donors.

    Returns one row of ``id``, ``axis_no`` and ``filled_value`` per null, NaN or infinite element.
    Donors are the rows with no missing elements. Distances use only a row's observed axes, so the
    donors are searched once per distinct missingness pattern. Vectors of the wrong length, or
    with every element missing, are skipped.
    """
    coords = axes("vec", dims, "double")
    missing_mask = sum(
        (~is_finite(x)).cast("long") * (1 << axis) for axis, x in enumerate(coords)
    )
    rows = rows.where(F.size("vec") == dims).select(
        "id", "vec", missing_mask.alias("gaps")
    )
    incomplete = rows.where(F.col("gaps").between(1, (1 << dims) - 2))
    patterns = incomplete.agg(F.collect_set("gaps")).first()[0]

    masked_vec = F.array(
        *(
            F.when(F.getbit("gaps", F.lit(a)) == 1, 0.0).otherwise(x)
            for a, x in enumerate(coords)
        )
    )
    queries = incomplete.select(
        F.col("id").alias("query_id"), "gaps", masked_vec.alias("vec")
    )
    donors = (
        rows.where(F.col("gaps") == 0)
        .withColumn("gaps", F.explode(F.lit(patterns).cast("array<long>")))
        .select("id", "gaps", F.col("vec").alias("complete"), masked_vec.alias("vec"))
    )
    nearest = knn_join_exact(queries, donors, k, same="gaps", point_cols=["complete"])
    donor_lists = nearest.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "complete"))).alias("donors")
    )
    total = F.aggregate(
        "donors",
        F.lit(0.0),
        lambda acc, donor: acc + donor["complete"][F.col("axis_no")],
    )
    return (
        queries.join(donor_lists, "query_id", "left")
        .withColumn("axis_no", F.explode(F.sequence(F.lit(0), F.lit(dims - 1))))
        .where(F.getbit("gaps", "axis_no") == 1)
        .withColumn("filled_value", total / F.size("donors"))
        .select(F.col("query_id").alias("id"), "axis_no", "filled_value")
    )


def spread_labels(points: DataFrame, k: int, label: str, grid: Grid) -> DataFrame:
    """Propagate labels, returning each point's ``final_class`` and the ``step_no`` that set it.

    Labelled points keep their integer class, at step 0. In each later step, an unlabelled point
    takes the most frequent class among its ``k`` neighbours, the smallest on ties. Both columns
    are null for points that no label reaches.
    """
    unlabelled = with_z_value(points.where(F.isnull(label)), grid)
    unlabelled = unlabelled.withColumnRenamed("id", "query_id")
    edges = checkpoint(
        knn_join_exact(
            unlabelled,
            points,
            k,
            exclude_self=True,
            query_cols=["z"],
            point_cols=[label],
        )
    )
    first_step = votes(edges.dropna(subset=label), label, [k])
    first_step = checkpoint(
        first_step.select(
            F.col("query_id").alias("id"),
            F.col("predicted").cast("long").alias("final_class"),
            F.lit(1).cast("long").alias("step_no"),
        )
    )
    adjacency = edges.groupBy("query_id", "z").agg(
        F.collect_list("id").alias("sources"), F.count(label).alias("n_labelled")
    )
    later_steps = _propagate_remaining_steps(
        checkpoint(adjacency.where(F.col("n_labelled") == 0)), first_step
    )

    class_type = points.schema[label].dataType
    return points.join(first_step.union(later_steps), "id", "left").select(
        "id",
        F.coalesce(label, F.col("final_class").cast(class_type)).alias("final_class"),
        F.when(F.isnull(label), F.col("step_no").cast("int"))
        .otherwise(0)
        .alias("step_no"),
    )


def _propagate_remaining_steps(pending: DataFrame, first_step: DataFrame) -> DataFrame:
    """Run the propagation steps after the first, in far fewer passes than there are steps.

    Each block of nearby points runs all of its steps locally, given the current labels outside
    it. This repeats until convergence, so the number of passes depends on how many block
    boundaries a label must cross, not on how many steps it takes.
    """
    rows, n_rows = number_rows(pending, ["z", "query_id"])
    block_size = min(n_rows // task_count(pending) + 1, MAX_BLOCK_POINTS)
    block = F.floor(F.col("position") / block_size).alias("block")
    edges = checkpoint(rows.select(block, "query_id", F.explode("sources").alias("id")))
    state = first_step.limit(0)
    while n_rows:
        messages = salted_join(edges, first_step.union(state), "id", "query_id", "left")
        blocks = messages.repartition(partition_count(messages), "block").groupBy(
            "block"
        )
        prev_state = state
        state = checkpoint_to_parquet(
            blocks.applyInArrow(_propagate_in_block, _STATE_SCHEMA)
        )
        if state.exceptAll(prev_state).isEmpty():
            break
    return state


def _propagate_in_block(edges: pa.Table) -> pa.Table:
    ids, target_idx = np.unique(edges["query_id"].to_numpy(), return_inverse=True)
    source_id = edges["id"].to_numpy()
    source_idx = np.searchsorted(ids, source_id)
    in_block = ids.take(source_idx, mode="clip") == source_id
    steps, classes = (
        edges[name].fill_null(0).to_numpy() for name in ("step_no", "final_class")
    )
    external_votes = np.array([target_idx, steps + 1, classes])[
        :, ~in_block & (steps > 0)
    ]
    step, final_class = propagate_labels(
        target_idx[in_block], source_idx[in_block], len(ids), external_votes
    )
    state = pa.table(
        {"id": ids.astype(np.int64), "final_class": final_class, "step_no": step}
    )
    return state.filter(step > 0)
