"""Exact nearest-neighbour joins.

Spark shuffles points and queries into tiles (see :mod:`vicinal.plans.tiling`), each task finds
its queries' nearest points within its tile, and one aggregation merges each query's partial
results. Tasks emit only these top-k lists. In high dimensions, tiles can only be pruned if the
data is clustered, a case that :mod:`vicinal.operators.coded_join` is optimized for. Without
clusters the computation is quadratic, as it is for any exact method.

:func:`knn_self_join_blocks` minimizes the overhead in the unclustered case: each unordered pair of
blocks is compared once, in one task, with a single matrix product for both directions. Vectors are
shuffled in their original data type, and tasks emit only each row's top-k matches.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinal.functions.vectors import arithmetic_type, raise_on_overflow
from vicinal.kernels.batches import rebatch, split_by_column
from vicinal.kernels.dense import bidirectional_knn, nearest_dense, nearest_others
from vicinal.kernels.layouts import BoxLayout, Layout, PivotLayout
from vicinal.kernels.matches import (
    Matches,
    Points,
    Queries,
    mark_required_duplicates,
    cast_costs,
)
from vicinal.kernels.measures import MEASURES, SQUARED_EUCLIDEAN, Measure
from vicinal.operators.copies import expand_duplicate_results, distinct_queries
from vicinal.operators.curves import validate_k
from vicinal.plans.ordering import top_rows, top_rows_per_group
from vicinal.plans.scratch import checkpoint
from vicinal.plans.sizing import (
    JoinSizes,
    collect_if_small,
    partition_count,
    task_count,
)
from vicinal.plans.tiling import Tiling

MAX_TREE_AXES = 8
MAX_LIST_LENGTH = 1024
MAX_FEW_QUERIES = 8192

_SCAN_BATCH_SIZE = 32_768

MAX_BLOCK_VALUES = 4_000_000


def knn_join_exact(
    queries: DataFrame,
    points: DataFrame,
    k: int | Column,
    *,
    include_equal: bool = True,
    exclude_self: bool = False,
    same: str | None = None,
    as_of: tuple[str, str] | None = None,
    max_dist_sq: float | Column = math.inf,
    factor: float = 1.0,
    query_cols: Sequence[str] = (),
    point_cols: Sequence[str] = (),
    measure: Measure = SQUARED_EUCLIDEAN,
    sizes: JoinSizes | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest points at any distance, for integer or real vectors.

    Args:
        k: A number or a query column. Rows where it is null or less than 1 get no matches.
        include_equal: Whether to include points equal to the query.
        exclude_self: Exclude the point whose ``id`` equals the ``query_id``.
        same: An integer column used as an equi-join key. Nulls never match.
        as_of: The timestamp columns of the queries and the points. Points later than the query
            are excluded, and nulls never match.
        max_dist_sq: A number or a query column. Points beyond this limit are excluded.
        factor: Approximation factor. The distance at any rank may be up to this many times the
            true distance.
        query_cols: Query columns to include in the result.
        point_cols: Point columns to include in the result, which avoids joining them back.
        measure: The cost function used for ``dist_sq``; see :func:`knn_join_by`.
        sizes: Statistics for these tables from :func:`vicinal.measure_tables`. Passing them avoids
            a scan, unless ``k``, ``same`` or ``as_of`` filters out rows.
    """
    if not isinstance(k, Column):
        validate_k(k)
    if factor < 1:
        raise ValueError("factor must be at least 1")
    if measure is not SQUARED_EUCLIDEAN and (factor > 1 or not include_equal):
        raise ValueError("factor and include_equal apply to Euclidean distances only")
    dtype = arithmetic_type(queries, points)
    query_df = queries.select(
        "query_id",
        *query_cols,
        *_position_columns(dtype, same, as_of and as_of[0]),
        (F.lit(k).cast("long") + int(exclude_self)).alias("_k"),
        F.lit(max_dist_sq).cast("double").alias("_limit"),
        F.lit(float(factor) ** 2).alias("_slack"),
    ).where(
        (F.col("_k") > int(exclude_self))
        & (F.col("_limit") >= 0)
        & F.col("_takes_part")
    )
    point_df = points.select(
        "id", *point_cols, *_position_columns(dtype, same, as_of and as_of[1])
    )
    query_df = query_df.drop("_takes_part")
    point_df = point_df.where(F.col("_takes_part")).drop("_takes_part")

    def choose_layout(dims: int) -> type[Layout]:
        needs_boxes = same or measure is not SQUARED_EUCLIDEAN
        return BoxLayout if needs_boxes or dims <= MAX_TREE_AXES else PivotLayout

    key_cols = ["query_id", *query_cols, "_k"]
    match_cols = ["id", *point_cols]

    def build_match_lists(
        query_batch: pa.Table, tile: pa.Table, matches: Matches
    ) -> pa.Table:
        query_rows, starts = np.unique(matches.query, return_index=True)
        dist_sq = cast_costs(matches.dist_sq, dtype)
        pairs = (
            tile.select(match_cols)
            .take(matches.point)
            .add_column(0, "dist_sq", [dist_sq])
        )
        columns = [column.combine_chunks() for column in pairs.columns]
        structs = pa.StructArray.from_arrays(columns, pairs.column_names)
        offsets = np.append(starts, len(structs)).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, structs)
        return (
            query_batch.select(key_cols).take(query_rows).append_column("_found", lists)
        )

    list_col = F.array(
        F.struct(F.lit(0).cast(dtype).alias("dist_sq"), *match_cols)
    ).alias("_found")
    schema = (
        query_df.select(key_cols)
        .schema.add(point_df.select(list_col).schema[0])
        .toNullable()
    )
    if sizes and not (isinstance(k, Column) or k == 0 or same or as_of):
        sizes = sizes._replace(
            max_k=k + int(exclude_self), mean_k=k + int(exclude_self)
        )
    else:
        sizes = None
    tiling = Tiling.plan(
        query_df, point_df, include_equal, measure, choose_layout, sizes
    )
    if tiling is None:
        lists, fits_in_row = queries.sparkSession.createDataFrame([], schema), True
    else:
        lists = tiling.search(query_df, point_df, build_match_lists, schema)
        fits_in_row = tiling.sizes.max_k <= MAX_LIST_LENGTH
    merge = _merge_in_row if fits_in_row else _merge_by_window
    return merge(lists.repartition("query_id"), key_cols, exclude_self).select(
        "query_id",
        *query_cols,
        "rank",
        "_point.id",
        raise_on_overflow("_point.dist_sq", dtype).alias("dist_sq"),
        *(f"_point.{name}" for name in point_cols),
    )


def knn_join_by(
    queries: DataFrame, points: DataFrame, k: int, measure: Measure | str
) -> DataFrame:
    """Find each query's exact top ``k`` points under a measure, with their ``score``.

    The measure is ``"manhattan"``, ``"chebyshev"``, ``"squared_euclidean"``, ``"inner_product"``
    (higher is better), or a custom :class:`Measure`. It provides the bound used to prune tiles and
    boxes. Queries are deduplicated before the search, as all points can tie under an inner product.
    """
    if isinstance(measure, str):
        if measure not in MEASURES:
            raise ValueError(f"{measure} is none of the measures {', '.join(MEASURES)}")
        measure = MEASURES[measure]
    deduplicated = distinct_queries(queries).withColumn(
        "query_id", F.monotonically_increasing_id()
    )
    query_df = checkpoint(deduplicated)
    matches = knn_join_exact(
        query_df, points, k, query_cols=["vector_key"], measure=measure
    )
    top_k = expand_duplicate_results(
        queries, matches.withColumn("ids", F.array("id")), k
    )
    # Adding zero normalizes -0.0 to 0.0.
    return top_k.withColumn("score", F.col("dist_sq") * measure.sign + 0).drop(
        "dist_sq"
    )


def _position_columns(
    dtype: str, group_col: str | None, time: str | None
) -> list[Column]:
    """Build the vector column, optional group and time columns, and a join eligibility flag."""
    columns = [F.col("vec").cast(f"array<{dtype}>").alias("vec")]
    is_eligible = F.lit(True)
    if group_col:
        columns.append(F.col(group_col).cast("long").alias("_group"))
        is_eligible &= F.col(group_col).isNotNull()
    if time:
        columns.append(F.unix_micros(F.col(time).cast("timestamp")).alias("_time"))
        is_eligible &= F.col(time).isNotNull()
    return [*columns, is_eligible.alias("_takes_part")]


def _merge_in_row(
    lists: DataFrame, keys: Sequence[str], exclude_self: bool
) -> DataFrame:
    merged = F.sort_array(F.flatten(F.collect_list("_found")))
    self_pos_expr = (
        F.array_position("_found.id", F.col("query_id")) if exclude_self else F.lit(0)
    )
    pos, self_pos = F.col("_place"), F.col("_own")
    return (
        lists.groupBy(*keys)
        .agg(F.slice(merged, 1, F.col("_k").cast("int")).alias("_found"))
        .withColumn("_own", self_pos_expr)
        .select(*keys, "_own", F.posexplode("_found").alias("_place", "_point"))
        .withColumn("rank", F.when(self_pos.between(1, pos), pos).otherwise(pos + 1))
        .where(
            (pos + 1 != self_pos) & (F.col("rank") <= F.col("_k") - int(exclude_self))
        )
    )


def _merge_by_window(
    lists: DataFrame, keys: Sequence[str], exclude_self: bool
) -> DataFrame:
    """Merge match lists with a window. Slower than merging within a row, but can spill to disk."""
    pairs = lists.select(*keys, F.explode("_found").alias("_point"))
    if exclude_self:
        pairs = pairs.where(F.col("_point.id") != F.col("query_id"))
    window = Window.partitionBy("query_id").orderBy("_point.dist_sq", "_point.id")
    ranked = pairs.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= F.col("_k") - int(exclude_self))


def knn_self_join_exact(
    points: DataFrame, k: int, *, among: Column | None = None, **options: Any
) -> DataFrame:
    """Find each point's ``k`` nearest other points, optionally filtering candidates by ``among``.

    Accepts the same options as :func:`knn_join_exact`.
    """
    queries = points.withColumnRenamed("id", "query_id")
    candidates = points if among is None else points.where(among)
    return knn_join_exact(queries, candidates, k, exclude_self=True, **options)


def knn_join_own_k(queries: DataFrame, points: DataFrame, k_column: str) -> DataFrame:
    """Run the exact join with an unbounded per-query ``k`` read from ``k_column``.

    A join retains as many duplicates of a vector as its largest ``k`` could need. Queries are
    therefore bucketed by the magnitude of ``k``, so that one large value cannot slow down the rest.
    """
    magnitude = F.floor(F.log(float(MAX_LIST_LENGTH), k_column))
    buckets = sorted(queries.agg(F.collect_set(magnitude)).first()[0]) or [0]
    joins = (
        knn_join_exact(queries.where(magnitude == bucket), points, F.col(k_column))
        for bucket in buckets
    )
    return reduce(DataFrame.union, joins)


def knn_join_few(
    queries: DataFrame, points: DataFrame, k: int, *, per: str | None = None
) -> DataFrame:
    """Run the exact join by sending a small query set to every task, without shuffling the points.

    If ``per`` names an integer column of the points, each query gets a separate result for each of
    its values. Falls back to :func:`knn_join_exact` for more than ``MAX_FEW_QUERIES`` queries.
    """
    validate_k(k)
    group_cols = [per] if per else []
    dtype = arithmetic_type(queries, points)
    points = points.select(*group_cols, "id", "vec").dropna(subset=[*group_cols, "id"])
    query_table = collect_if_small(queries.select("query_id", "vec"), MAX_FEW_QUERIES)
    if query_table is None or query_table.num_rows == 0 or k == 0:
        if per:
            queries = queries.withColumn(per, points.agg(F.collect_set(per)).scalar())
            queries = queries.withColumn(per, F.explode(per))
        return knn_join_exact(queries, points, k, same=per, query_cols=group_cols)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batch = Queries.of(query_table, k)
        for chunk in rebatch(batches, _SCAN_BATCH_SIZE):
            for group in split_by_column(
                chunk.sort_by([(c, "ascending") for c in (*group_cols, "id")]), per
            ):
                group = group.filter(mark_required_duplicates(Points.of(group), k))
                matches = nearest_dense(Points.of(group), query_batch)
                pairs = group.drop_columns("vec").take(matches.point)
                pairs = pairs.append_column(
                    "query_id", query_table["query_id"].take(matches.query)
                )
                pairs = pairs.append_column(
                    "dist_sq", [cast_costs(matches.dist_sq, dtype)]
                )
                yield from pairs.to_batches()

    schema = (
        points.drop("vec").schema.add(queries.schema["query_id"]).add("dist_sq", dtype)
    )
    pairs = points.mapInArrow(scan_partition, schema)
    top_k = top_rows_per_group(pairs, ["query_id", *group_cols], ["dist_sq", "id"], k)
    dist_sq = raise_on_overflow("dist_sq", dtype).alias("dist_sq")
    return top_k.select("query_id", *group_cols, "rank", "id", dist_sq)


def nearest_other_class(points: DataFrame, label_col: str) -> DataFrame:
    """Find each labelled point's nearest point of a different class.

    Returns ``id``, ``other_id``, ``other_class`` and ``dist_sq``. Distinct labels differ in at
    least one bit. For each bit that varies across labels, a point searches the points with the
    opposite bit value, so no search has to scan the point's own class.
    """
    points = points.where(F.col(label_col).isNotNull()).select("id", "vec", label_col)
    varying_mask = (
        points.agg(F.bit_or(label_col).bitwiseXOR(F.bit_and(label_col))).first()[0] or 0
    )
    bits = [bit for bit in range(64) if varying_mask >> bit & 1]
    point_df = (
        points.withColumn("_bit", F.explode(F.lit(bits).cast("array<int>")))
        .withColumn(
            "_side", 2 * F.col("_bit") + F.getbit(F.col(label_col).cast("long"), "_bit")
        )
        .drop("_bit")
    )
    # A point's per-bit searches share a query_id, so the join's merge keeps the overall nearest.
    query_df = point_df.select(
        F.col("id").alias("query_id"),
        "vec",
        F.col("_side").bitwiseXOR(1).alias("_side"),
    )
    nearest = (
        knn_join_exact(query_df, point_df, 1, same="_side", point_cols=[label_col])
        .withColumnsRenamed({"id": "other_id", label_col: "other_class"})
        .select(F.col("query_id").alias("id"), "other_id", "other_class", "dist_sq")
    )
    return (
        nearest
        if bits
        else nearest.unionByName(points.select("id"), allowMissingColumns=True)
    )


def closest_pairs(queries: DataFrame, points: DataFrame, n_pairs: int) -> DataFrame:
    """Find the ``n_pairs`` closest query-point pairs overall, excluding pairs of equal vectors.

    A query can only appear in the result if its closest pair does. Only the ``n_pairs`` queries
    with the closest matches therefore need a full search, bounded by the farthest of those matches.
    """
    sort_cols = ["dist_sq", "query_id", "id"]
    nearest = knn_join_exact(queries, points, 1, include_equal=False)
    top_pairs = checkpoint(nearest.orderBy(*sort_cols).limit(n_pairs))
    n_found, max_dist_sq = top_pairs.agg(F.count("*"), F.max("dist_sq")).first()
    limit = max_dist_sq if 0 < n_found == n_pairs else math.inf
    top_queries = checkpoint(
        queries.join(top_pairs.select("query_id"), "query_id", "left_semi")
    )
    pairs = knn_join_exact(
        top_queries, points, n_pairs, include_equal=False, max_dist_sq=limit
    )
    return top_rows(pairs, sort_cols, n_pairs)


def knn_self_join_blocks(points: DataFrame, k: int) -> DataFrame:
    """Find each point's ``k`` nearest other points. Vectors must be finite and of equal length."""
    validate_k(k)
    dtype = arithmetic_type(points)
    n_values = points.agg(F.coalesce(F.sum(F.size("vec")), F.lit(0))).first()[0]
    n_blocks = max(
        math.ceil(n_values / MAX_BLOCK_VALUES), math.isqrt(2 * task_count(points))
    )
    replicated = (
        points.select(
            "id", "vec", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other")
    )

    def to_table(
        query_block: Points, point_block: Points, matches: Matches
    ) -> pa.Table:
        ids = {
            "query_id": query_block.ids[matches.query],
            "id": point_block.ids[matches.point],
        }
        return pa.table(ids | {"dist_sq": cast_costs(matches.dist_sq, dtype)})

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("id")
        if block_pair["low"][0] == block_pair["high"][0]:
            block = Points.of(block_pair)
            return to_table(block, block, nearest_others(block, k))
        is_low = block_pair["block"].to_numpy() == block_pair["low"][0].as_py()
        if is_low.all() or not is_low.any() or k == 0:
            return pa.table({})
        low = Points.of(block_pair.filter(is_low))
        high = Points.of(block_pair.filter(~is_low))
        forward, backward = bidirectional_knn(low, high, k)
        return pa.concat_tables(
            [to_table(low, high, forward), to_table(high, low, backward)]
        )

    schema = points.select(
        F.col("id").alias("query_id"), "id", F.lit(0).cast(dtype).alias("dist_sq")
    ).schema.toNullable()
    grouped = replicated.repartition(partition_count(points), "low", "high").groupBy(
        "low", "high"
    )
    candidates = grouped.applyInArrow(compare_blocks, schema)
    top_k = top_rows_per_group(candidates, ["query_id"], ["dist_sq", "id"], k)
    dist_sq = raise_on_overflow("dist_sq", dtype).alias("dist_sq")
    return top_k.select("query_id", "rank", "id", dist_sq)
