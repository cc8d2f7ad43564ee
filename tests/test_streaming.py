"""Streaming tests. The job is started again after each input batch, so they also cover restarts."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_vectors_df, rows
from vicinal import Curves, Grid, LiveIndex, as_changes, locations
from vicinal.functions import steps
from vicinal.operators import live_index
from vicinal.plans import sections
from vicinal.plans.sizing import create_small_df
from vicinal.sources.tables import SCHEMAS
from vicinal.streaming import batches, points, requests
from vicinal.streaming.batches import read_feed

GRID = Grid(2, 1000)
CURVES = Curves.unshifted(GRID)
POINTS = {i: (10 * i, 0) for i in range(1, 8)}


def march_timestamp(day, hour=0):
    return datetime(2025, 3, day, hour, tzinfo=UTC)


FIRST_REQUESTS = [
    (1, (12, 0), march_timestamp(9, 5)),
    (2, (900, 900), march_timestamp(9, 5)),
    (3, None, march_timestamp(9)),
]
NEW_REQUESTS = [
    (4, (70, 5), march_timestamp(1)),
    (5, (70, 6), None),
    (6, (0, 0), march_timestamp(9, 5)),
]
LATER_REQUESTS = FIRST_REQUESTS + NEW_REQUESTS
REQUEST_BATCHES = [
    [(*row, march_timestamp(10)) for row in batch]
    for batch in (FIRST_REQUESTS * 2, LATER_REQUESTS)
]


def make_change_row(change_id, point_id, day, vec):
    return (
        change_id,
        point_id,
        vec is None,
        vec,
        march_timestamp(day),
        march_timestamp(20),
    )


CHANGE_BATCHES = [
    [
        make_change_row(1, 1, 5, None),
        make_change_row(2, 2, 5, (999, 0)),
        make_change_row(3, 3, 5, (1, -1)),
    ],
    [
        make_change_row(4, 1, 4, (0, 0)),
        make_change_row(1, 1, 5, None),
        make_change_row(5, 9, 1, (0, 45)),
    ],
]
UPDATED_POINTS = {i: v for i, v in POINTS.items() if i > 3} | {2: (999, 0), 9: (0, 45)}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batches(table, input_batches, start_stream):
        for batch in input_batches:
            create_small_df(spark, batch, SCHEMAS[table]).write.parquet(
                f"{tmp_path}/inbox", "append"
            )
            start_stream(
                read_feed(spark, f"{tmp_path}/inbox", table)
            ).awaitTermination()

    return run_batches


@pytest.fixture(params=[1, 32])
def any_compaction(request, monkeypatch):
    monkeypatch.setattr(batches, "MAX_PARTS_TO_READ", request.param)


def parse_change_feed(stream_df):
    return as_changes(stream_df.withColumnRenamed("point_id", "id"), GRID)


def test_late_requests_are_counted_by_event_time(spark, deliver, output):
    deliver(
        "query_feed",
        REQUEST_BATCHES,
        lambda stream_df: requests.count_cell_traffic(stream_df, GRID, 9, output),
    )
    counts_df = requests.read_cell_traffic(spark, output)
    assert rows(counts_df.withColumn("hour_start", F.unix_seconds("hour_start"))) == [
        (march_timestamp(1).timestamp(), 0, 1),
        (march_timestamp(9, 5).timestamp(), 0, 2),
        (march_timestamp(9, 5).timestamp(), 3, 1),
    ]


def test_index_handles_out_of_order_changes(spark, deliver, output):
    index = LiveIndex.create(make_vectors_df(spark, POINTS), CURVES, output)
    deliver(
        "point_changes",
        CHANGE_BATCHES,
        lambda stream_df: points.apply_changes_to_index(
            parse_change_feed(stream_df), output
        ),
    )
    expected = sorted(
        (i, brute_force.z_value(vector)) for i, vector in UPDATED_POINTS.items()
    )
    assert rows(index.read(), "id", "z") == expected


def make_forty_batch_stream(spark, input_dir, table, make_row):
    input_df = create_small_df(spark, map(make_row, range(40)), SCHEMAS[table])
    input_df.write.option("maxRecordsPerFile", 1).parquet(input_dir)
    return read_feed(spark, input_dir, table, files_per_batch=1)


def test_long_running_stream_limits_retained_parts_and_snapshots(
    spark, output, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_index, "MAX_PENDING_PARTS", 3)
    index = LiveIndex.create(make_vectors_df(spark, POINTS), CURVES, output)
    stream_df = make_forty_batch_stream(
        spark,
        f"{tmp_path}/inbox",
        "point_changes",
        lambda n: make_change_row(n, 100 + n, 1, (n, 9)),
    )
    points.apply_changes_to_index(
        parse_change_feed(stream_df), output, max_pending_share=0.5
    ).awaitTermination()
    assert rows(index.read(), "id") == [(i,) for i in [*POINTS, *range(100, 140)]]
    assert len(list(tmp_path.glob("output/snapshots/data/*/*"))) == 3
    assert len(list(tmp_path.glob("output/changes/data/*/*"))) <= 9


@pytest.mark.usefixtures("any_compaction")
@pytest.mark.parametrize("spare", [1, 4])
def test_next_nearest_replaces_deleted_or_moved_neighbour(
    spark, deliver, output, spare
):
    queries = {100: (0, 0), 101: (990, 0)}
    queries_df = make_vectors_df(spark, queries, "query_id")
    points_df = make_vectors_df(spark, POINTS)

    def start_stream(stream_df):
        return points.track_standing_queries(
            parse_change_feed(stream_df), queries_df, points_df, 2, output, spare=spare
        )

    deliver("point_changes", CHANGE_BATCHES, start_stream)
    result_df = points.read_standing_neighbours(spark, output, 2)
    assert rows(result_df) == brute_force.brute_force_knn(queries, UPDATED_POINTS, 2)


@pytest.mark.usefixtures("any_compaction")
def test_late_point_updates_past_windows(spark, deliver, output):
    def make_point_row(point_id, x, seen_at):
        return point_id, (x, 0), None, None, None, seen_at, None

    def start_stream(stream_df):
        valid_df = stream_df.where(GRID.contains()).withColumnRenamed("point_id", "id")
        queries_df = make_vectors_df(spark, {0: (0, 0)}, "query_id")
        return points.track_sliding_windows(
            valid_df, queries_df, 1, "seen_at", 2, output
        )

    first_batch = [
        make_point_row(1, 5, march_timestamp(3, 23)),
        make_point_row(2, 9, march_timestamp(4)),
        make_point_row(3, 0, None),
    ]
    deliver(
        "points",
        [first_batch, [make_point_row(4, 1, march_timestamp(2, 12))]],
        start_stream,
    )
    assert rows(
        points.read_sliding_neighbours(spark, output), "window_start", "id"
    ) == [
        (date(2025, 3, day), point_id)
        for day, point_id in [(1, 4), (2, 4), (3, 1), (4, 2)]
    ]
