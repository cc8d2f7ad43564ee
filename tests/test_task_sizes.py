"""Tests that per-task data size stays bounded regardless of table size and core count."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import vicinal
from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, get_query_plan, rows
from vicinal.functions import steps
from vicinal.operators import components, exact_join
from vicinal.operators.curves import random_shifts
from vicinal.plans import sections, tasks, tiling


class PlanningComplete(Exception):
    """Raised to abort a search as soon as its chunk size has been computed."""


def make_random_points(spark, n_rows, dims):
    coordinates = (
        F.pmod(F.xxhash64("id", F.lit(axis)), F.lit(256)) for axis in range(dims)
    )
    return spark.range(n_rows).withColumn("vec", F.array(*coordinates))


def sample_queries(points_df):
    return points_df.where(F.col("id") < 10).withColumnRenamed("id", "query_id")


def add_time_axis(points_df):
    return points_df.withColumn("vec", F.array_append("vec", F.col("id") + 10**12))


def add_group_column(points_df):
    return points_df.withColumn("group", F.col("id") % 3)


def curves(dims, n_rounds, hilbert=False):
    return vicinal.Curves(
        vicinal.Grid(dims, 255), random_shifts(dims, n_rounds), hilbert
    )


def get_planned_chunk_size(monkeypatch, planner_module, run_search):
    def abort_with_chunk_size(n_rows, sizes, n_matches, _):
        raise PlanningComplete(
            n_rows / tasks.piece_count(n_rows, sizes, n_matches, n_cores=1)
        )

    monkeypatch.setattr(planner_module, "piece_count", abort_with_chunk_size)
    with pytest.raises(PlanningComplete) as exc_info:
        run_search()
    return exc_info.value.args[0]


CURVE_SEARCH_CASES = {
    "wide graph": (32, lambda df, _: vicinal.knn_self_join(df, 4, curves(32, 4))),
    "join": (
        3,
        lambda df, _: vicinal.knn_join(sample_queries(df), df, 4, curves(3, 4)),
    ),
    "eight curves": (
        3,
        lambda df, _: vicinal.WindowSearch(curves(3, 8), 4).candidates(
            sample_queries(df), df
        ),
    ),
    "until stable": (
        3,
        lambda df, _: vicinal.knn_join_until_stable(
            sample_queries(df), df, 4, curves(3, 8)
        ),
    ),
    "live index": (
        3,
        lambda df, path: vicinal.LiveIndex.create(df, curves(3, 1), path),
    ),
    "wide audit": (
        32,
        lambda df, _: vicinal.WindowSearch(curves(32, 8), 4).candidates(
            sample_queries(df), df
        ),
    ),
    "graph": (3, lambda df, _: vicinal.knn_self_join(df, 1, curves(3, 4))),
    "candidates": (
        3,
        lambda df, _: vicinal.WindowSearch(curves(3, 4), 4).candidates(
            sample_queries(df), df
        ),
    ),
}


@pytest.mark.parametrize("search", CURVE_SEARCH_CASES)
def test_section_size_is_bounded(spark, monkeypatch, tmp_path, search):
    dims, run_search = CURVE_SEARCH_CASES[search]
    points_df = make_random_points(spark, 500_000, dims)
    n_rows = get_planned_chunk_size(
        monkeypatch, sections, lambda: run_search(points_df, f"{tmp_path}/saved")
    )
    assert n_rows * 8 * (3 + dims) <= 16 << 20


def test_key_encoding_and_routing_use_one_python_worker_each(spark, monkeypatch):
    monkeypatch.setattr(steps, "MAX_INLINE_CUTS", 0)
    graph_df = vicinal.knn_self_join(
        make_random_points(spark, 3000, 32), 4, curves(32, 4)
    )
    assert get_query_plan(graph_df).count("+- ArrowEvalPython") == 2


def test_tasks_per_partition_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(tasks, "task_count", lambda _: 1)
    tasks_df = spark.range(160).select(F.col("id").cast("int").alias("_task"))
    result_df = tasks.group_by_task(tasks_df, 160).applyInArrow(
        lambda _: pa.table({"n": [1]}), "n long"
    )
    partition_ids_df = result_df.select(F.spark_partition_id().alias("partition"))
    assert (
        max(
            n_tasks
            for _, n_tasks in partition_ids_df.groupBy("partition").count().collect()
        )
        <= 8
    )


def test_duplicate_queries_are_split_across_tasks_by_candidate_size(spark, monkeypatch):
    def spy_cogroup_by_task(probes_df, *args):
        probe_counts.extend(n for _, n in probes_df.groupBy("_task").count().collect())
        return tasks.cogroup_by_task(probes_df, *args)

    probe_counts = []
    monkeypatch.setattr(sections, "cogroup_by_task", spy_cogroup_by_task)
    monkeypatch.setattr(tasks, "MAX_MATCHES_PER_TASK", 20_000)
    queries_df = spark.range(3000).toDF("query_id").withColumn("vec", F.lit([9, 9, 9]))
    search = vicinal.WindowSearch(curves(3, 1, hilbert=True), 4)
    assert (
        search.candidates(queries_df, make_random_points(spark, 100, 3)).count()
        == 8 * 3000
    )
    # Each probe has eight candidates, each with three coordinates and four other values.
    assert max(probe_counts) * 8 * 7 <= 20_000


TILED_SEARCH_CASES = {
    "saved table": lambda df, path: vicinal.NeighbourTable(
        df.sparkSession, path, 4
    ).build(sample_queries(df), df),
    "large coordinates": lambda df, _: vicinal.knn_join_exact(
        sample_queries(add_time_axis(df)), add_time_axis(df), 4
    ),
    "groups": lambda df, _: vicinal.knn_join_exact(
        sample_queries(add_group_column(df)), add_group_column(df), 4, same="group"
    ),
}


@pytest.mark.parametrize("search", TILED_SEARCH_CASES)
def test_tile_size_is_bounded(spark, monkeypatch, tmp_path, search):
    run_search = TILED_SEARCH_CASES[search]
    points_df = make_random_points(spark, 500_000, 3)
    assert (
        get_planned_chunk_size(
            monkeypatch, tiling, lambda: run_search(points_df, f"{tmp_path}/saved")
        )
        <= 200_000
    )


@pytest.mark.parametrize(("layout", "dims"), [("BoxLayout", 3), ("PivotLayout", 9)])
def test_high_fan_out_queries_are_routed_in_small_batches(
    spark, monkeypatch, layout, dims
):
    class SizeCheckingLayout(getattr(exact_join, layout)):
        max_tile_rows = 40

        def visits(self, queries, equal):
            probes = super().visits(queries, equal)
            n_values = len(probes.tile) * (dims + 1)
            assert n_values <= 8000
            return probes

    monkeypatch.setattr(exact_join, layout, SizeCheckingLayout)
    monkeypatch.setattr(tiling, "MANY_TILES", 4)
    monkeypatch.setattr(tiling, "MAX_ROUTED_VALUES", 8000)
    points = {
        i: (*vec, i % 1000) for i, vec in make_skewed_vectors(1000, 1, dims).items()
    }
    queries = {i: (*vec, 10**9) for i, vec in make_skewed_vectors(300, 2, dims).items()}
    queries_df = make_vectors_df(spark, queries, "query_id").coalesce(1)
    # k exceeds the sample size, so the sample cannot be used to prune any tile.
    result_df = vicinal.knn_join_exact(queries_df, make_vectors_df(spark, points), 250)
    assert rows(result_df) == brute_force.brute_force_knn(queries, points, 250)


def test_per_task_sample_size_is_capped():
    assert (
        tiling.sample_rows(8)
        < tiling.sample_rows(400)
        == tiling.sample_rows(4000)
        <= 300_000
    )


def test_edges_are_processed_in_chunks_unless_whole_is_set(spark):
    def count_rows(chunk):
        return pa.table({"n": [len(chunk)]})

    def get_chunk_sizes(**options):
        return [
            row.n
            for row in components._map_edge_chunks(
                edges_df, count_rows, "n long", **options
            ).collect()
        ]

    edges_df = spark.range(600_000, numPartitions=1)
    assert get_chunk_sizes() == [500_000, 100_000]
    assert get_chunk_sizes(whole=True) == [600_000]
