"""Streaming jobs over points and point changes. Each resumes from its checkpoint on restart.

Late data is never dropped, so results are merged into persisted tables instead of being buffered
until a watermark passes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vicinal.operators.changes import (
    apply_changes,
    effective_changes,
    latest_changes,
    refresh_neighbours,
)
from vicinal.operators.exact_join import knn_join_few
from vicinal.operators.live_index import LiveIndex
from vicinal.plans.ordering import top_rows_per_group
from vicinal.plans.scratch import checkpoint
from vicinal.sources.parts import PartTable
from vicinal.streaming.batches import start_batches, is_snapshot_batch

_SECONDS_PER_DAY = 86_400
_WINDOW_KEYS = ("window_start", "query_id")


def apply_changes_to_index(
    changes: DataFrame,
    index_path: str,
    *,
    max_pending_share: float = 0.25,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch of changes into the :class:`LiveIndex` stored at ``index_path``."""
    index = LiveIndex(changes.sparkSession, index_path)
    return start_batches(
        changes,
        lambda batch, _: index.merge(batch, max_pending_share),
        index_path,
        interval,
    )


def track_standing_queries(
    changes: DataFrame,
    queries: DataFrame,
    points: DataFrame,
    k: int,
    output: str,
    *,
    spare: int = 28,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain each query's exact ``k`` nearest neighbours as ``points`` change.

    Each stored list includes ``spare`` extra candidates to replace neighbours that move or are
    deleted. The points are rescanned only for queries that have exhausted their candidates.
    """
    neighbour_table = PartTable(changes.sparkSession, f"{output}/lists")
    change_log = PartTable(changes.sparkSession, f"{output}/changes")
    if not neighbour_table.parts():
        neighbour_table.add(0, knn_join_few(queries, points, k + spare))

    def update_neighbours(batch: DataFrame, batch_id: int) -> None:
        if neighbour_table.has(batch_id + 1):
            return
        effective = effective_changes(
            batch, change_log.read() if batch_id else batch.limit(0)
        )
        if is_snapshot := is_snapshot_batch(batch_id):
            effective = latest_changes(effective.unionByName(change_log.read()))
        change_log.add(batch_id, effective, whole=is_snapshot)
        current_points = apply_changes(points, latest_changes(change_log.read()))
        previous = neighbour_table.read([batch_id])
        batch_changes = change_log.read([batch_id])
        updated = refresh_neighbours(
            previous, queries, batch_changes, current_points, k, spare, knn_join_few
        )
        neighbour_table.add(batch_id + 1, updated, whole=True)

    return start_batches(changes, update_neighbours, output, interval)


def read_standing_neighbours(spark: SparkSession, output: str, k: int) -> DataFrame:
    """Read the current neighbours from :func:`track_standing_queries`, without spare candidates."""
    return PartTable(spark, f"{output}/lists").read_last().where(F.col("rank") <= k)


def track_sliding_windows(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    time_col: str,
    window_days: int,
    output: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each query's ``k`` nearest neighbours per sliding window of ``window_days`` days.

    A window starts at every UTC midnight. Each batch is reduced to the top ``k`` per query and day
    before being exploded into windows.
    """
    output_table = PartTable(points.sparkSession, output)
    with_day = points.withColumn(
        "day", F.floor(F.unix_seconds(time_col) / _SECONDS_PER_DAY).cast("int")
    )

    def update_windows(batch: DataFrame, batch_id: int) -> None:
        if output_table.has(batch_id):
            return
        candidates = (
            knn_join_few(queries, batch, k, per="day")
            .withColumn(
                "first", F.explode(F.sequence(F.col("day") - (window_days - 1), "day"))
            )
            .select(
                F.date_from_unix_date("first").alias("window_start"),
                "query_id",
                "id",
                "dist_sq",
            )
        )
        if is_snapshot := is_snapshot_batch(batch_id):
            candidates = candidates.union(
                output_table.read().select(candidates.columns)
            )
        elif batch_id:
            candidates = checkpoint(candidates)
            affected = output_table.read().join(
                candidates.select("window_start").distinct(), "window_start"
            )
            candidates = candidates.union(affected.select(candidates.columns))
        top_k = top_rows_per_group(
            candidates.distinct(), _WINDOW_KEYS, ["dist_sq", "id"], k
        )
        output_table.add(batch_id, top_k, whole=is_snapshot)

    return start_batches(
        with_day.select("id", "vec", "day"), update_windows, output, interval
    )


def read_sliding_neighbours(spark: SparkSession, output: str) -> DataFrame:
    """Read the current neighbours per ``window_start`` from :func:`track_sliding_windows`."""
    return PartTable(spark, output).read_latest(_WINDOW_KEYS)
