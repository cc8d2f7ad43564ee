"""Tests that persisted indexes and tables stay correct across updates, replays and interruptions."""

import re
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, get_query_plan, rows
from vicinal import Curves, Grid, LiveIndex, NeighbourTable, random_shifts
from vicinal.plans import sections, stretches, tasks
from vicinal.plans.sizing import create_small_df

CURVES = Curves(Grid(3, 1000), random_shifts(3, 2))


def make_changes_df(spark, *changes):
    """Build a DataFrame of changes from (id, day, change_id, vector) tuples."""
    records = [
        (i, datetime(2025, 3, day, tzinfo=UTC), *rest) for i, day, *rest in changes
    ]
    schema = "id long, changed_at timestamp, change_id long, vec array<long>"
    return create_small_df(spark, records, schema)


@pytest.mark.parametrize("pending_share", [0, 9])
def test_merge_ignores_stale_and_replayed_changes(spark, tmp_path, pending_share):
    initial_df = make_vectors_df(spark, {1: (0, 0, 1), 2: (0, 0, 2), 3: (0, 0, 3)})
    index = LiveIndex.create(initial_df, CURVES, str(tmp_path / "index"))
    updates = [(2, 5, 11, (9, 9, 9)), (2, 5, 12, (0, 1, 2))]
    newer_df = make_changes_df(spark, (1, 5, 10, None), *updates, (8, 5, 13, None))
    older_df = make_changes_df(
        spark, (1, 4, 20, (5, 5, 5)), (2, 4, 21, None), (4, 1, 22, (0, 0, 0))
    )
    index.merge(newer_df, pending_share)
    index.merge(older_df, pending_share)
    files_before_replay = set(tmp_path.rglob("*"))
    index.merge(newer_df, pending_share)
    assert set(tmp_path.rglob("*")) == files_before_replay
    saved_df = LiveIndex(spark, str(tmp_path / "index")).read()
    expected = [(2, 10, 12), (3, 9, None), (4, 0, 22)]
    assert (
        rows(saved_df.where(F.col("round_no") == 0), "id", "z", "change_id") == expected
    )
    assert saved_df.count() == 6


def test_search_merges_pending_changes_on_read_and_prunes_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sections, "MIN_MARK_SPACING", 4)
    monkeypatch.setattr(sections, "MIN_SECTION_ROWS", 1)
    points = make_skewed_vectors(1500, 1)
    upserts = make_skewed_vectors(200, 2)
    deletes = dict.fromkeys(sorted(points)[:600])
    index = LiveIndex.create(
        make_vectors_df(spark, points), CURVES, str(tmp_path / "index")
    )
    index.merge(
        make_changes_df(
            spark, *((i, 1, 1, vec) for i, vec in (deletes | upserts).items())
        ),
        1,
    )
    current_points = {i: vec for i, vec in (points | deletes | upserts).items() if vec}
    for queries in make_skewed_vectors(300, 3), {1: (500, 500, 500)}:
        result_df = index.knn_join(make_vectors_df(spark, queries, "query_id"), 2)
        assert rows(result_df) == brute_force.curve_knn(
            queries, current_points, 2, CURVES.shifts
        )
    assert re.search(
        r"SelectedBucketsCount: [12] out of [3-9]", get_query_plan(result_df)
    )


@pytest.mark.parametrize(("dims", "most_matches"), [(3, 4_000_000), (9, 60)])
def test_overlaps_are_repaired_after_deletes_without_shuffling_snapshot(
    spark, tmp_path, monkeypatch, many_partitions, dims, most_matches
):
    monkeypatch.setattr(sections, "MIN_MARK_SPACING", 8)
    monkeypatch.setattr(sections, "MIN_SECTION_ROWS", 1)
    monkeypatch.setattr(tasks, "MAX_MATCHES_PER_TASK", most_matches)
    curves = Curves(Grid(dims, 1000), random_shifts(dims, 2))
    points = make_skewed_vectors(1500, 1, dims)
    queries = make_skewed_vectors(400, 3, dims)
    index = LiveIndex.create(
        make_vectors_df(spark, points), curves, str(tmp_path / "index")
    )
    # Delete contiguous Z-order ranges, including the ends of the duplicated vector's range.
    z_sorted_ids = sorted(points, key=lambda i: (brute_force.z_value(points[i]), i))
    changes = {
        i: None for position, i in enumerate(z_sorted_ids) if position % 300 < 270
    }
    changes |= dict(
        zip(z_sorted_ids[::20], make_skewed_vectors(75, 2, dims).values(), strict=True)
    )
    index.merge(
        make_changes_df(spark, *((i, 1, 1, vec) for i, vec in changes.items())), 9
    )
    current_points = {i: vec for i, vec in (points | changes).items() if vec}
    for k, include_equal in (3, True), (20, False):
        result_df = index.knn_join(
            make_vectors_df(spark, queries, "query_id"), k, include_equal=include_equal
        )
        if most_matches > 60:
            assert re.findall(
                r"hashpartitioning\((\w+)", get_query_plan(result_df)
            ) == ["section", "query_id"]
        assert rows(result_df) == brute_force.curve_knn(
            queries, current_points, k, curves.shifts, include_equal=include_equal
        )


@pytest.mark.parametrize("most_amendments", [10, 10_000])
def test_merge_into_empty_index(spark, tmp_path, monkeypatch, most_amendments):
    monkeypatch.setattr(stretches, "MAX_AMENDMENTS_PER_SECTION", most_amendments)
    points = make_skewed_vectors(200, 1)
    queries = make_skewed_vectors(30, 2)
    queries_df = make_vectors_df(spark, queries, "query_id")
    index = LiveIndex.create(
        make_vectors_df(spark, {}), CURVES, str(tmp_path / "index")
    )
    assert index.knn_join(queries_df, 2).collect() == []
    index.merge(make_changes_df(spark, *((i, 1, 1, vec) for i, vec in points.items())))
    index.merge(
        make_changes_df(spark, *((i, 2, 2, vec) for i, vec in queries.items())), 1
    )
    expected = brute_force.curve_knn(queries, points | queries, 2, CURVES.shifts)
    assert rows(index.knn_join(queries_df, 2)) == expected


def test_refresh_rewrites_only_changed_results(spark, tmp_path):
    points = make_skewed_vectors(300, 1)
    queries = make_skewed_vectors(60, 2)
    knn_before = brute_force.brute_force_knn(queries, points, 3)
    deleted_id = knn_before[0][2]
    updated_id = knn_before[-1][2]
    updated_points = points | {updated_id: (1, 1, 1), 7: queries[knn_before[30][0]]}
    del updated_points[deleted_id]
    knn_after = brute_force.brute_force_knn(queries, updated_points, 3)

    table = NeighbourTable(spark, str(tmp_path), 3)
    queries_df = make_vectors_df(spark, queries, "query_id")
    table.build(queries_df, make_vectors_df(spark, points))
    changes_df = make_changes_df(
        spark, *((i, 1, i, updated_points.get(i)) for i in (deleted_id, updated_id, 7))
    )
    assert table.refresh(queries_df, make_vectors_df(spark, points), changes_df) == 1
    assert rows(table.read().drop("since")) == knn_after
    rewritten_df = spark.read.parquet(f"{tmp_path}/data/part_no=1")
    changed_query_ids = {row[:1] for row in set(knn_before) ^ set(knn_after)}
    assert set(rows(rewritten_df, "query_id")) == changed_query_ids
