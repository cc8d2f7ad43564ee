"""Approximate kNN graphs of high-dimensional vectors, and a force-directed 2D layout of them.

The layout is initialized from the top two principal components, which set the global structure.
Each kNN edge then acts as a spring: a vector's nearest few neighbours attract it, and the rest
repel it while they are too close. Springs are written once, bucketed by region of similar vectors.
Each pass sends every position to the regions with a spring attached to it, sums the forces, and
moves each vector to its equilibrium. Positions and sums are integers, so the result does not
depend on partitioning.

Space around a point is limited in 2D, so a hub vector loses most of its reverse neighbours.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.functions.vectors import Grid, arithmetic_type, raise_on_overflow
from vicinal.kernels.batches import to_exact_matrix, to_matrix, index_within_group
from vicinal.kernels.bits import pack_rows
from vicinal.kernels.dense import nearest_others
from vicinal.kernels.graphs import refine_knn_graph
from vicinal.kernels.matches import Matches, Points, cast_costs
from vicinal.kernels.patches import nearest_in_patches
from vicinal.operators.audit import MAX_RECALL, recall_lower_bound, audit_sample
from vicinal.operators.curve_join import nearest_candidates
from vicinal.operators.curves import validate_k, with_z_value
from vicinal.operators.transforms import Projection
from vicinal.plans.blocks import Blocks, bucket_count
from vicinal.plans.ordering import number_rows
from vicinal.plans.scratch import checkpoint, scratch_path, checkpoint_to_parquet
from vicinal.plans.sizing import partition_count, task_count
from vicinal.plans.skew import salted_join
from vicinal.sources.buckets import Buckets
from vicinal.sources.folders import Location

RUN_ROWS = 1024
RUNS_PER_ORDERING = 512
MAX_RUN_VALUES = 1 << 19
REGION_ROWS = 16_384
AUDIT_QUERIES = 1000
FIRST_ORDERINGS = 4
MAX_ORDERINGS_PER_BATCH = 32
MAX_MARGIN_ROWS = 100_000

_MAX_BLOCK_ROWS = 16_384
_HYPERPLANES = 128

# The initial spacing per vector and the repulsion cutoff, both in units of the distance at which
# attraction saturates.
_LAYOUT_SCALE = 10
_REPULSION_RANGE = 6
_REPULSION_STRENGTH = 0.1
_STEPS_PER_UNIT = 4096


def _edge_schema(points: DataFrame) -> StructType:
    dist_sq = F.lit(0).cast(arithmetic_type(points)).alias("dist_sq")
    template_df = points.select(
        F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", dist_sq
    )
    return template_df.schema.toNullable()


def _cast_edge_distances(edges: DataFrame, points: DataFrame) -> DataFrame:
    return edges.withColumn(
        "dist_sq", raise_on_overflow("dist_sq", arithmetic_type(points))
    )


def _build_edge_table(ids: pa.ChunkedArray, matches: Matches, dtype: str) -> pa.Table:
    return pa.table(
        {
            "query_id": ids.take(matches.query),
            "rank": index_within_group(matches.query).astype(np.int32) + 1,
            "id": ids.take(matches.point),
            "dist_sq": cast_costs(matches.dist_sq, dtype),
        }
    )


def refined_curve_graph(
    points: DataFrame, grid: Grid, k: int, passes: int
) -> DataFrame:
    """Build a kNN graph from Z-order neighbours and refine it with neighbours of neighbours.

    Each point starts with the ``k`` rows on either side of it on the curve. A pass replaces all
    neighbour lists at once with the best ``k`` rows within two hops, which at most doubles the span
    of an edge along the curve. A block with a wide enough margin can therefore run all passes
    locally, without a shuffle. Raises ``ValueError`` if the margin exceeds ``MAX_MARGIN_ROWS``.
    """
    margin = k * (2 ** (passes + 1) - 1)
    if margin > MAX_MARGIN_ROWS:
        raise ValueError(
            f"{passes} passes reach too far for one task; use high_recall_graph"
        )
    rows, n_rows = number_rows(
        with_z_value(points.select("id", "vec"), grid), ["z", "id"]
    )
    block_size = max(min(n_rows // task_count(points) + 1, _MAX_BLOCK_ROWS), margin)
    first_block = F.floor(
        F.greatest(F.col("position") - margin, F.lit(0)) / block_size
    ).cast("int")
    last_block = F.floor(
        F.least(F.col("position") + margin, F.lit(n_rows - 1)) / block_size
    ).cast("int")
    replicated_df = rows.select(
        "id",
        "vec",
        "position",
        F.explode(F.sequence(first_block, last_block)).alias("block"),
    )
    dtype = arithmetic_type(points)

    def refine_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        position = block["position"].to_numpy()
        matches = refine_knn_graph(
            to_exact_matrix(block["vec"]), np.argsort(position), k, passes
        )
        is_owned = position // block_size == block["block"][0].as_py()
        return _build_edge_table(
            block["id"], matches.where(is_owned[matches.query]), dtype
        )

    blocks = replicated_df.repartitionById(partition_count(points), "block").groupBy(
        "block"
    )
    return _cast_edge_distances(
        blocks.applyInArrow(refine_block, _edge_schema(points)), points
    )


def high_recall_graph(points: DataFrame, k: int, recall: float) -> DataFrame:
    """Build an approximate kNN graph that meets the target ``recall``.

    Recall is the fraction of neighbours that are at least as close as the true k-th neighbour.
    Points are sorted by random-hyperplane signature and split into runs, each searched on its own.
    A run has about ``RUN_ROWS`` rows. In large tables, where short runs separate many neighbours,
    it grows to at most ``MAX_RUN_VALUES`` values. Each ordering thus takes linear work. Orderings
    are added until an exact audit of a random sample meets the target with a wide statistical
    margin. The result depends only on the points, not on their partitioning.
    """
    validate_k(k)
    if not 0 <= recall <= MAX_RECALL:
        raise ValueError(f"A sample can vouch for a recall of {MAX_RECALL} at most")
    points = points.select("id", "vec")
    n_points = points.count()
    if min(k, n_points - 1) < 1:
        return _cast_edge_distances(
            points.sparkSession.createDataFrame([], _edge_schema(points)), points
        )
    audit_queries, exact_neighbours = audit_sample(points, n_points, AUDIT_QUERIES, k)
    kth_distances = checkpoint(
        exact_neighbours.groupBy("query_id").agg(F.max("dist_sq").alias("limit"))
    )
    pivots = to_matrix(audit_queries.toArrow().sort_by("query_id")["vec"])
    graph, attempt = None, 0
    while graph is None or recall_lower_bound(graph, kth_distances, n_points) < recall:
        n_orderings = min(FIRST_ORDERINGS << attempt, MAX_ORDERINGS_PER_BATCH)
        positions = _assign_ordering_positions(
            points, pivots, n_orderings, seed=attempt
        )
        candidates = _search_runs(points, positions, (n_points, pivots.shape[1]), k)
        graph = checkpoint(
            nearest_candidates(candidates.union(graph) if attempt else candidates, k)
        )
        attempt += 1
    return graph


def _assign_ordering_positions(
    points: DataFrame, pivots: np.ndarray, n_orderings: int, seed: int
) -> DataFrame:
    """Return the ``position`` of each ``id`` in several concatenated random orderings."""
    # A hyperplane halfway between two sampled points tends to pass between clusters.
    shape = (2, n_orderings, _HYPERPLANES)
    pivots_a, pivots_b = pivots[
        np.random.default_rng(seed).integers(len(pivots), size=shape)
    ]
    normals = pivots_a - pivots_b
    offsets = (normals * (pivots_a + pivots_b) / 2).sum(axis=2)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vec"])
            for ordering_id in range(n_orderings):
                signatures = pack_rows(
                    vectors @ normals[ordering_id].T > offsets[ordering_id]
                )
                ordering = np.full(len(batch), ordering_id)
                yield pa.record_batch(
                    {"id": batch["id"], "ordering": ordering, "sides": signatures}
                )

    schema = (
        points.select("id")
        .schema.add("ordering", "long")
        .add("sides", "binary")
        .toNullable()
    )
    sort_keys = ["ordering", "sides", F.xxhash64("id", "ordering", F.lit(seed)), "id"]
    return number_rows(
        points.mapInArrow(compute_signatures, schema), sort_keys
    ).rows.drop("sides")


def _search_runs(
    points: DataFrame, places: DataFrame, shape: tuple[int, int], k: int
) -> DataFrame:
    """Find each point's top ``k`` neighbours per run. A short last run merges into the previous."""
    (n_points, dims), dtype = shape, arithmetic_type(points)
    run_size = max(
        RUN_ROWS, 2 * k, min(n_points // RUNS_PER_ORDERING, MAX_RUN_VALUES // dims)
    )
    knn_kernel = nearest_in_patches if run_size > 2 * RUN_ROWS else nearest_others
    run_id = F.least(
        F.floor(F.col("position") % n_points / run_size),
        F.lit(max(n_points // run_size - 1, 0)),
    )
    run_points = places.select("id", "ordering", run_id.alias("run")).join(points, "id")

    def search_run(run: pa.Table) -> pa.Table:
        run = run.sort_by("id")
        return _build_edge_table(run["id"], knn_kernel(Points.of(run), k), dtype)

    runs = run_points.repartition(partition_count(points), "ordering", "run")
    candidates = runs.groupBy("ordering", "run").applyInArrow(
        search_run, _edge_schema(points)
    )
    return _cast_edge_distances(candidates, points)


def layout_2d(
    points: DataFrame,
    dims: int,
    k: int = 4,
    n_listed: int = 16,
    passes: int = 10,
    graph_recall: float = 0.9,
) -> DataFrame:
    """Compute ``x`` and ``y`` for each point, mostly within the unit circle.

    Duplicate vectors get the same coordinates. Of a vector's ``n_listed`` nearest distinct vectors,
    those that account for its ``k`` nearest points attract it. An audit verifies that the neighbour
    lists meet ``graph_recall``.
    """
    distinct_df = checkpoint_to_parquet(
        points.groupBy("vec").agg(
            F.min("id").alias("id"), F.count("*").alias("n_points")
        )
    )
    n_distinct = distinct_df.count()
    springs = _bucket_springs_by_region(
        _build_spring_edges(distinct_df, k, n_listed, graph_recall),
        distinct_df,
        n_distinct,
        dims,
    )
    endpoints = springs.select(
        "region", F.explode(F.array_append("ids", F.col("query_id"))).alias("id")
    )
    regions = (
        endpoints.distinct()
        .groupBy("id")
        .agg(F.collect_list("region").alias("regions"))
    )
    regions = checkpoint_to_parquet(regions)
    radius = _LAYOUT_SCALE * _STEPS_PER_UNIT * math.sqrt(max(n_distinct, 1))
    positions = checkpoint_to_parquet(_compute_pca_positions(distinct_df, dims, radius))
    for _ in range(passes):
        positions = checkpoint_to_parquet(_relaxed(positions, springs, regions))
    layout_df = checkpoint(distinct_df.join(positions, "id").select("vec", "x", "y"))
    return salted_join(points.select("id", "vec"), layout_df, "vec", "id").select(
        "id", *((F.col(axis) / radius).alias(axis) for axis in "xy")
    )


def _build_spring_edges(
    distinct_df: DataFrame, k: int, n_neighbours: int, recall: float
) -> DataFrame:
    """Return kNN edges weighted by ``pull``: how many of the ``k`` nearest points each covers."""
    graph = high_recall_graph(distinct_df, n_neighbours, recall)
    edges = salted_join(graph, distinct_df.select("id", "n_points"), "id", "query_id")
    running_count = F.sum("n_points").over(
        Window.partitionBy("query_id").orderBy("rank")
    )
    attraction = F.least(running_count, F.lit(k)) - F.least(
        running_count - F.col("n_points"), F.lit(k)
    )
    return edges.select("query_id", "id", attraction.alias("pull"))


def _bucket_springs_by_region(
    edges: DataFrame, distinct_df: DataFrame, n_distinct: int, dims: int
) -> DataFrame:
    """Collect ``ids`` and ``pulls`` per ``query_id`` and save them bucketed by ``region``."""
    n_regions = max(n_distinct // REGION_ROWS, task_count(distinct_df))
    blocks = Blocks.learn(distinct_df, (n_distinct, dims), n_regions, 2 * REGION_ROWS)
    region = F.arrow_udf(lambda vec: pa.array(blocks.place(to_matrix(vec))[1]), "int")(
        "vec"
    )
    query_regions = checkpoint_to_parquet(
        distinct_df.select(F.col("id").alias("query_id"), region.alias("region"))
    )
    adjacency_df = edges.groupBy("query_id").agg(
        F.collect_list(F.struct("id", "pull")).alias("ends")
    )
    springs = adjacency_df.join(query_regions, "query_id").select(
        "region",
        "query_id",
        F.col("ends.id").alias("ids"),
        F.col("ends.pull").alias("pulls"),
    )
    folder = Location(edges.sparkSession, scratch_path(edges.sparkSession, "springs"))
    n_buckets = bucket_count(distinct_df, n_distinct, 2 * REGION_ROWS)
    return Buckets.save(springs, "region", n_buckets, folder).rows


def _compute_pca_positions(
    distinct_df: DataFrame, dims: int, radius: float
) -> DataFrame:
    projection = Projection.fit(distinct_df, dims, 2)
    scale = radius / (math.sqrt(2 * max(sum(projection.variances), 0)) or 1.0)
    # A direction's sign is arbitrary, so its largest component is made positive.
    scales = [
        math.copysign(scale, max(direction, key=abs))
        for direction in projection.directions
    ]
    x, y = (
        F.round(F.col("projected")[axis] * scales[axis]).cast("long") for axis in (0, 1)
    )
    return projection.transform(distinct_df).select("id", x.alias("x"), y.alias("y"))


def _compute_spring_forces(springs: pa.Table, places: pa.Table) -> pa.Table:
    """Sum the force and stiffness of one region's springs per endpoint."""
    ids = places["id"].combine_chunks()
    x = places["x"].to_numpy()
    y = places["y"].to_numpy()
    out_degrees = pc.list_value_length(springs["ids"]).to_numpy()
    src = np.repeat(pc.index_in(springs["query_id"], ids).to_numpy(), out_degrees)
    dst = pc.index_in(pc.list_flatten(springs["ids"]), ids).to_numpy()
    attraction = pc.list_flatten(springs["pulls"]).to_numpy()
    dx, dy = x[dst] - x[src], y[dst] - y[src]
    length = np.maximum(np.hypot(dx, dy), 1) / _STEPS_PER_UNIT
    stiffness = np.where(
        attraction > 0,
        attraction / np.hypot(1.0, length),
        _REPULSION_STRENGTH * (length < _REPULSION_RANGE),
    )
    tension = np.where(
        attraction > 0, stiffness, stiffness * (1 - _REPULSION_RANGE / length)
    )

    def sum_by_endpoint(values: np.ndarray, dst_sign: int) -> np.ndarray:
        sums = np.zeros(len(ids), np.int64)
        int_values = values.astype(np.int64)
        np.add.at(sums, src, int_values)
        np.add.at(sums, dst, dst_sign * int_values)
        return sums

    forces = {
        "force_x": sum_by_endpoint(tension * dx, -1),
        "force_y": sum_by_endpoint(tension * dy, -1),
    }
    return pa.table(
        {
            "id": ids,
            **forces,
            "stiffness": sum_by_endpoint(np.ceil(stiffness * _STEPS_PER_UNIT), 1),
        }
    )


def _relaxed(places: DataFrame, springs: DataFrame, regions: DataFrame) -> DataFrame:
    """Run one relaxation step, moving each vector by its net force over its total stiffness."""
    region_positions = places.join(regions, "id").select(
        F.explode("regions").alias("region"), "id", "x", "y"
    )
    force_fields = StructType.fromDDL("force_x long, force_y long, stiffness long")
    schema = StructType([places.schema["id"], *force_fields])
    forces = (
        springs.groupBy("region")
        .cogroup(region_positions.groupBy("region"))
        .applyInArrow(_compute_spring_forces, schema)
    )
    updated_coords = []
    for axis in "xy":
        step = (
            F.try_divide(F.sum(f"force_{axis}"), F.sum("stiffness")) * _STEPS_PER_UNIT
        )
        updated_coords.append(
            (F.max(axis) + F.coalesce(step.cast("long"), F.lit(0))).alias(axis)
        )
    return (
        forces.unionByName(places, allowMissingColumns=True)
        .groupBy("id")
        .agg(*updated_coords)
    )
