from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from tests import brute_force
from tests.support import make_skewed_vectors, rows
from vicinal import Grid, events_nearby
from vicinal.operators import proximity
from vicinal.plans.scratch import checkpoint
from vicinal.plans.sizing import create_small_df

GRID = Grid(3, 1000)
START = datetime(2025, 3, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def make_timestamped_rows(n_rows, seed, n_minutes):
    rng = Random(seed)
    vectors = make_skewed_vectors(n_rows, seed)
    return [
        (i, vec, START + rng.randrange(n_minutes) * MINUTE)
        for i, vec in vectors.items()
    ]


def brute_force_matches(queries, events, radius):
    """Return (query_id, match count, nearest event id, squared distance) for each query."""
    results = []
    for q, query, query_time in queries:
        in_window = [
            (brute_force.dist_sq(query, v), i)
            for i, v, t in events
            if abs(t - query_time) <= HOUR
        ]
        in_radius = [pair for pair in in_window if pair[0] <= radius**2]
        results.append((q, len(in_radius), *min(in_radius, default=(None, None))[::-1]))
    return sorted(results)


def collect_nearby_events(spark, queries, events, radius):
    queries_df = create_small_df(
        spark, queries, "query_id long, vec array<long>, time timestamp"
    )
    events_df = create_small_df(
        spark, events, "id long, vec array<long>, time timestamp"
    )
    return rows(events_nearby(queries_df, events_df, GRID, radius, HOUR))


@pytest.mark.parametrize("radius", [0, 5])
def test_events_nearby_matches_brute_force_with_inclusive_bounds(
    spark, many_partitions, radius
):
    queries = make_timestamped_rows(300, 1, 400)
    events = make_timestamped_rows(1500, 2, 400)
    expected = brute_force_matches(queries, events, radius)
    null_time_row = (2**50, events[0][1], None)
    actual = collect_nearby_events(
        spark, [*queries, null_time_row], [*events, null_time_row], radius
    )
    assert actual == [*expected, (2**50, 0, None, None)]


def test_hot_location_does_not_cause_join_explosion(spark, monkeypatch):
    def spy_checkpoint(pairs_df):
        pair_counts.append(pairs_df.count())
        return checkpoint(pairs_df)

    pair_counts = []
    monkeypatch.setattr(proximity, "checkpoint", spy_checkpoint)
    events = [(i, (5, 5, 5), START + i * MINUTE / 20) for i in range(4000)]
    queries = [(i, (5, 5, 5 + i % 3), time) for i, _, time in events[::41]]
    assert collect_nearby_events(spark, queries, events, 2) == brute_force_matches(
        queries, events, 2
    )
    assert pair_counts[0] <= (proximity.STEPS_PER_PERIOD + 2) * len(queries)
