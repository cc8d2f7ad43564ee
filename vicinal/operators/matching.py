"""Greedy one-to-one matching of queries to points, closest pairs first.

Greedy matching is sequential, but the result does not change if a guaranteed match is accepted
early or a pair that cannot match is pruned. Both steps repeat until no candidates remain.

Duplicate vectors are never cross-joined with the queries. Instead, a query joins the *queue* of
each location (distinct vector) within its radius. The n-th query in a queue is *offered* the
location's n-th unmatched point, which is its worst-case match there. Queue positions are assigned
across partitions, so queues can be of any length.

In each iteration, every region runs greedy matching in its own task and keeps only the pairs that
no other region could affect. This reduces a large set of conflicts to those on region boundaries.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid
from vicinal.kernels.batches import rebatch
from vicinal.operators.components import connected_components
from vicinal.operators.curves import with_z_value
from vicinal.operators.points import locations
from vicinal.operators.range_join import CellPyramid, radius_join
from vicinal.plans.ordering import (
    number_within_groups,
    sort_globally,
    top_rows_per_group,
)
from vicinal.plans.scratch import checkpoint_to_parquet
from vicinal.plans.skew import salted_join

MAX_TASK_ENTRIES = 500_000

# Per-region matching has stalled if an iteration leaves more than this fraction unresolved.
_STALL_RATIO = 0.75
_PAIR_COLUMNS = ("query_id", "id", "dist_sq")
_PAIR_SCHEMA = "query_id long, id long, dist_sq long"
_PRIORITY_COLUMNS = ("dist_sq", "query_id")


def match_closest_first(
    queries: DataFrame, points: DataFrame, grid: Grid, radius: str = "radius"
) -> DataFrame:
    """Return each ``query_id`` with the ``id`` and ``dist_sq`` of its matched point, or nulls.

    Pairs within the query's ``radius`` are ordered by distance, ``query_id`` and ``id``. A pair is
    accepted unless its query or point is already matched. A null or negative radius matches
    nothing. Equal vectors with different ids are treated as separate queries or points.
    """
    active_queries = queries.where(F.col(radius) >= 0)
    free_points = with_z_value(points, grid).select("z", "id")
    exact_candidates = with_z_value(active_queries, grid).select(
        "z", "query_id", F.lit(0).cast("long").alias("dist_sq")
    )
    exact_matches = _with_offers(
        exact_candidates, _rank_free_points(free_points)
    ).dropna(subset="id")
    match_dfs = [checkpoint_to_parquet(exact_matches.select(*_PAIR_COLUMNS))]

    active_queries = active_queries.join(match_dfs[0], "query_id", "left_anti")
    location_df = locations(points.join(match_dfs[0], "id", "left_anti"), grid)
    candidates = checkpoint_to_parquet(
        radius_join(active_queries, CellPyramid(location_df, grid), F.col(radius))
    )
    waiting = salted_join(
        candidates, location_df.select("id", "z"), "id", "query_id"
    ).select("z", *_PRIORITY_COLUMNS)
    n_unresolved = math.inf
    while True:
        waiting, free_points = _filter_unmatched(waiting, free_points, match_dfs[-1])
        if waiting.isEmpty():
            break
        waiting = _prune_dominated_entries(
            checkpoint_to_parquet(_with_offers(waiting, free_points))
        )
        waiting = checkpoint_to_parquet(_with_offers(waiting, free_points))
        n_previous = n_unresolved
        n_unresolved = waiting.count()
        entries = _with_queue_stats(waiting, free_points)
        confirmed = _undisputed(waiting).union(_match_by_region(entries, n_unresolved))
        if n_unresolved > max(n_previous * _STALL_RATIO, MAX_TASK_ENTRIES):
            confirmed = confirmed.union(
                _match_earliest_entries(checkpoint_to_parquet(entries))
            )
        match_dfs.append(checkpoint_to_parquet(confirmed.distinct()))
    return queries.select("query_id").join(
        reduce(DataFrame.union, match_dfs), "query_id", "left"
    )


def _rank_free_points(free_points: DataFrame) -> DataFrame:
    """Rank each location's unmatched points by ``id``, adding the assignment order as ``place``."""
    return number_within_groups(free_points.select("z", "id"), "z", ["id"], "place")


def _with_offers(waiting: DataFrame, free_points: DataFrame) -> DataFrame:
    """Add each entry's queue position ``place`` and offered ``id``, null if no point is left."""
    return number_within_groups(waiting, "z", _PRIORITY_COLUMNS, "place").join(
        free_points, ["z", "place"], "left"
    )


def _filter_unmatched(
    waiting: DataFrame, free_points: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the entries and points that can still be matched.

    Each entry gains ``first_id``, the smallest unmatched point id at its location.
    """
    waiting = checkpoint_to_parquet(
        waiting.select("z", *_PRIORITY_COLUMNS).join(matches, "query_id", "left_anti")
    )
    candidate_points = salted_join(
        free_points, waiting.select("z").distinct(), "z", "id"
    )
    free_points = _rank_free_points(candidate_points.join(matches, "id", "left_anti"))
    first_ids = free_points.where(F.col("place") == 0).select(
        "z", F.col("id").alias("first_id")
    )
    return salted_join(waiting, first_ids, "z", "query_id"), free_points


def _prune_dominated_entries(waiting: DataFrame) -> DataFrame:
    """Remove a query from queues whose first point is worse than its best offer elsewhere.

    The remaining entries are flagged ``torn`` if their query is still in more than one queue.
    """
    offer = F.when(F.isnotnull("id"), F.struct("dist_sq", "id"))
    best_offers = waiting.groupBy("query_id").agg(F.min(offer).alias("best_offer"))
    best_case = F.struct("dist_sq", F.col("first_id").alias("id"))
    remaining = checkpoint_to_parquet(
        salted_join(waiting, best_offers, "query_id", "z")
        .where(F.isnull("best_offer") | (best_case <= F.col("best_offer")))
        .select("z", *_PRIORITY_COLUMNS)
    )
    multi_queue_flags = remaining.groupBy("query_id").agg(
        (F.count("*") > 1).alias("torn")
    )
    return salted_join(remaining, multi_queue_flags, "query_id", "z")


def _undisputed(waiting: DataFrame) -> DataFrame:
    """Accept every offer that precedes the first multi-queue (``torn``) query in its queue."""
    cutoffs = (
        waiting.where(F.col("torn")).groupBy("z").agg(F.min("place").alias("stop"))
    )
    offers = salted_join(waiting.dropna(subset="id"), cutoffs, "z", "query_id", "left")
    return offers.where(
        F.col("stop").isNull() | (F.col("place") < F.col("stop"))
    ).select(*_PAIR_COLUMNS)


def _with_queue_stats(waiting: DataFrame, free_points: DataFrame) -> DataFrame:
    """Add counts that let a task detect missing entries, and the query's nearest queue as ``home``.

    ``stock`` is the number of unmatched points for a queue. ``n_so_far`` is the cumulative count
    of a query's entries up to and including this distance.
    """
    window = Window.partitionBy("query_id").orderBy("dist_sq")
    capacities = free_points.groupBy("z").agg(F.count("*").alias("stock"))
    nearest_queue = F.min(F.struct("dist_sq", "z")).over(window)
    window_cols = {"n_so_far": F.count("*").over(window), "home": nearest_queue}
    return salted_join(waiting, capacities, "z", "query_id").withColumns(window_cols)


def _match_by_region(waiting: DataFrame, n_entries: int) -> DataFrame:
    """Range-partition the entries along the curve and match each partition in parallel.

    If there is only one partition, every entry is resolved.
    """
    limit = MAX_TASK_ENTRIES

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in rebatch(batches, 2 * limit):
            yield from _match_greedily(region).to_batches()

    sort_cols = ["home.z", "home.dist_sq", "query_id"]
    regions = sort_globally(waiting, sort_cols, math.ceil(n_entries / limit))
    return regions.mapInArrow(match_partition, _PAIR_SCHEMA)


def _match_earliest_entries(waiting: DataFrame) -> DataFrame:
    """Match the first ``MAX_TASK_ENTRIES`` entries of each connected component of queues.

    Queues are connected if they share a query. This makes progress even when every decision
    depends on one in another region.
    """
    multi_queue_entries = waiting.where(F.col("torn")).select("query_id", "z")
    first_queues = multi_queue_entries.groupBy("query_id").agg(F.min("z").alias("dst"))
    edges = (
        salted_join(multi_queue_entries, first_queues, "query_id", "z")
        .select(F.col("z").alias("src"), "dst")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "z")
    entries = salted_join(waiting, components, "z", "query_id")
    earliest = top_rows_per_group(
        entries, ["component"], [*_PRIORITY_COLUMNS, "z"], MAX_TASK_ENTRIES
    )
    return earliest.groupBy("component").applyInArrow(_match_greedily, _PAIR_SCHEMA)


def _match_greedily(entries: pa.Table) -> pa.Table:
    """Assign each query, in priority order, the smallest id offered by its equidistant queues.

    Unused offers remain available to later queries. A queue or query becomes *uncertain* when one
    of its earlier entries is missing from this table. A step that involves either produces no
    match and propagates the uncertainty to its query and available queues.
    """
    entries = entries.sort_by([(name, "ascending") for name in _PRIORITY_COLUMNS])
    columns = (*_PRIORITY_COLUMNS, "n_so_far", "z", "place", "stock", "id")
    rows = zip(*(entries[name].to_pylist() for name in columns), strict=True)
    n_queued = Counter()
    n_assigned = Counter()
    n_seen = Counter()
    offers = defaultdict(deque)
    uncertain_queues = set()
    uncertain_queries = set()
    pairs = {}
    for (dist_sq, query_id, n_expected), query_rows in groupby(
        rows, itemgetter(0, 1, 2)
    ):
        available_queues = []
        for *_, z, position, capacity, offered_id in query_rows:
            if position != n_queued[z]:
                uncertain_queues.add(z)
            n_queued[z] += 1
            n_seen[query_id] += 1
            if offered_id is not None:
                offers[z].append(offered_id)
            if n_assigned[z] < capacity:
                available_queues.append(z)
        if query_id in pairs or not available_queues:
            continue
        is_certain = (
            n_seen[query_id] == n_expected and query_id not in uncertain_queries
        )
        if is_certain and uncertain_queues.isdisjoint(available_queues):
            n_assigned[
                z := min(available_queues, key=lambda queue: offers[queue][0])
            ] += 1
            point_id = offers[z].popleft()
            pairs[query_id] = {"query_id": query_id, "id": point_id, "dist_sq": dist_sq}
        else:
            uncertain_queries.add(query_id)
            uncertain_queues.update(available_queues)
    return pa.Table.from_pylist(
        [*pairs.values()], pa.schema(dict.fromkeys(_PAIR_COLUMNS, pa.int64()))
    )
