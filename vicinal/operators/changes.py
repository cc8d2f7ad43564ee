"""Applying inserts, updates and deletes to point tables and their neighbour lists.

Change records have ``id``, ``vec``, ``changed_at`` and ``change_id``; a null ``vec`` is a delete.
Conflicts are resolved by last-write-wins on ``(changed_at, change_id)``, not by arrival order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid
from vicinal.operators.exact_join import knn_join_exact
from vicinal.plans.scratch import checkpoint
from vicinal.plans.skew import salted_join
from vicinal.sources.parts import PartTable

KnnJoinFn = Callable[[DataFrame, DataFrame, int], DataFrame]

CHANGE_COLUMNS = ("id", "changed_at", "change_id", "vec")


def as_changes(feed: DataFrame, grid: Grid) -> DataFrame:
    """Convert a feed with a ``deleted`` flag to change records; off-grid vectors become deletes."""
    vec = F.when(~F.col("deleted") & grid.contains(), F.col("vec"))
    return feed.withColumn("vec", vec).select(*CHANGE_COLUMNS)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per point. Hot keys are partially aggregated before the shuffle."""
    latest = F.max(F.struct("changed_at", "change_id", "vec")).alias("latest")
    return changes.groupBy("id").agg(latest).select("id", "latest.*")


def effective_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each point's latest change, if it is newer than all those already ``applied``."""
    applied_versions = applied.select(
        F.col("id").alias("old_id"),
        F.struct("changed_at", "change_id").alias("old_version"),
    )
    is_stale = F.struct("changed_at", "change_id") <= F.col("old_version")
    is_superseded = (F.col("id") == F.col("old_id")) & is_stale
    return latest_changes(changes).join(applied_versions, is_superseded, "left_anti")


def apply_changes(points: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, at most one per point, and return ``id`` and ``vec``."""
    unchanged = points.select("id", "vec").join(changes.select("id"), "id", "left_anti")
    return unchanged.union(changes.dropna(subset="vec").select("id", "vec"))


def refresh_neighbours(
    old_neighbours: DataFrame,
    queries: DataFrame,
    changes: DataFrame,
    updated_points: DataFrame,
    k: int,
    spare: int = 0,
    join: KnnJoinFn = knn_join_exact,
) -> DataFrame:
    """Incrementally update exact neighbour lists, running a full search only where necessary.

    ``changes`` holds the latest change per point. Up to its previous last entry, a list can only
    gain or lose changed points. If at least ``k`` entries remain in that range, the list is
    complete; only the other queries are recomputed against ``updated_points``. Lists may hold up
    to ``spare`` extra entries, which makes recomputation rare.
    """
    max_rank = k + spare
    new_candidates = join(queries, changes.dropna(subset="vec"), max_rank).drop("rank")
    flagged = salted_join(
        old_neighbours,
        changes.select("id", F.lit(True).alias("gone")),
        "id",
        "query_id",
        "left",
    )
    flagged = flagged.select(
        "query_id",
        "id",
        "dist_sq",
        "gone",
        F.struct("dist_sq", "id").alias("old_entry"),
    )
    query_window = Window.partitionBy("query_id")
    merged = checkpoint(
        flagged.unionByName(new_candidates, allowMissingColumns=True)
        .withColumn("horizon", F.max("old_entry").over(query_window))
        .where(F.col("gone").isNull() & (F.struct("dist_sq", "id") <= F.col("horizon")))
        .withColumn("rank", F.row_number().over(query_window.orderBy("dist_sq", "id")))
        .withColumn("n_proven", F.count("*").over(query_window))
        .where((F.col("rank") <= max_rank) & (F.col("n_proven") >= k))
        .select("query_id", "rank", "id", "dist_sq")
    )
    resolved_ids = merged.where(F.col("rank") == 1).select("query_id")
    pending = queries.join(resolved_ids, "query_id", "left_anti")
    pending = checkpoint(pending.select("query_id", "vec"))
    return (
        merged
        if pending.isEmpty()
        else merged.unionByName(join(pending, updated_points, max_rank))
    )


class NeighbourTable:
    """A persisted table of exact neighbours. A refresh rewrites only the lists that changed."""

    def __init__(self, spark: SparkSession, path: str, k: int) -> None:
        self._parts = PartTable(spark, path)
        self._k = k

    def build(self, queries: DataFrame, points: DataFrame) -> None:
        """Compute the initial neighbour lists and write them as version 0."""
        neighbours = knn_join_exact(queries, points, self._k)
        self._parts.add(0, neighbours.withColumn("since", F.lit(0)))

    def read(self) -> DataFrame:
        """Return the current neighbours; ``since`` is the version in which each was added."""
        return self._parts.read_latest(["query_id"]).dropna(subset="rank")

    def refresh(self, queries: DataFrame, points: DataFrame, changes: DataFrame) -> int:
        """Apply ``changes`` and return the new version number.

        ``points`` must be the snapshot that the current version was computed from.
        """
        version = len(self._parts.parts())
        old = self.read()
        latest = checkpoint(latest_changes(changes))
        new = refresh_neighbours(
            old, queries, latest, apply_changes(points, latest), self._k
        )
        old_pairs = old.select(
            "query_id", "id", F.col("dist_sq").alias("old_dist_sq"), "since"
        )
        has_changed = F.bool_or(~F.col("dist_sq").eqNullSafe(F.col("old_dist_sq")))
        # Removed pairs stay as null-rank tombstones, so a list that becomes empty is also replaced.
        changed_lists = (
            new.join(old_pairs, ["query_id", "id"], "full")
            .withColumn("changed", has_changed.over(Window.partitionBy("query_id")))
            .where(F.col("changed"))
            .fillna({"since": version})
        )
        self._parts.add(version, changed_lists.select(old.columns))
        return version
