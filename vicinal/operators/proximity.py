"""Spatio-temporal join of queries with nearby events.

Time is split into periods as long as a query's window, so a window spans the end of one period
and the start of the next. In either *half*, an event matches if its ``lag`` is at most the
query's. Events are pre-aggregated by half, location and lag bucket (``step``), and queries join
those aggregates on a grid. Only the bucket that a window partially overlaps is resolved further,
with a running total. This avoids joining queries to individual events at heavily skewed locations.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid
from vicinal.operators.range_join import pairs_within
from vicinal.plans.scratch import checkpoint

STEPS_PER_PERIOD = 16


def events_nearby(
    queries: DataFrame,
    events: DataFrame,
    grid: Grid,
    radius: int,
    max_gap: timedelta,
    event_cols: Sequence[str] = (),
) -> DataFrame:
    """Count each query's events within ``radius`` and ``max_gap``, and return the nearest one.

    Both tables have ``vec`` and a timestamp ``time``; a null time matches nothing. Returns one row
    per query with ``query_id``, ``n_events``, and the ``id``, ``event_cols`` and ``dist_sq`` of
    the nearest match, or nulls if there is none. Ties go to the smallest id.
    """
    gap_us = max_gap // timedelta(microseconds=1)
    if gap_us < 1 or radius < 0:
        raise ValueError("max_gap must be positive, and radius must not be negative")
    period = 2 * gap_us
    time_us = F.unix_micros("time")
    query_halves = queries.dropna(subset="time").select(
        F.col("query_id").alias("id"),
        "vec",
        _explode_period_halves(time_us - gap_us, period, ahead=period),
    )
    event = F.struct("id", *event_cols).alias("event")
    event_halves = events.dropna(subset="time").select(
        event, "vec", _explode_period_halves(time_us, period, ahead=0)
    )
    event_halves = event_halves.withColumn(
        "step", F.floor(F.col("lag") * STEPS_PER_PERIOD / period)
    )
    keys = ["half", "vec", "step"]
    bucket_stats = event_halves.groupBy(keys).agg(
        F.count("*").alias("n_events"),
        F.min("event").alias("event"),
        F.min("lag").alias("least_lag"),
        F.max("lag").alias("most_lag"),
    )
    matches = checkpoint(
        pairs_within(query_halves, bucket_stats, radius, grid, same="half")
        .where(F.col("other_least_lag") <= F.col("lag"))
        .select(
            F.col("id").alias("query_id"),
            *("dist_sq", "lag"),
            (F.col("other_most_lag") <= F.col("lag")).alias("whole"),
            *(
                F.col(f"other_{name}").alias(name)
                for name in (*keys, "n_events", "event")
            ),
        )
    )
    window = Window.partitionBy(keys).orderBy("lag")
    running_aggs = {
        "n_events": F.count("event").over(window),
        "event": F.min("event").over(window),
    }
    partial_matches = matches.where(~F.col("whole")).drop(*running_aggs)
    resolved = partial_matches.unionByName(
        event_halves, allowMissingColumns=True
    ).withColumns(running_aggs)
    nearest = F.min(F.when(F.isnotnull("event"), F.struct("dist_sq", "event")))
    return (
        matches.where(F.col("whole"))
        .unionByName(resolved.dropna(subset="query_id"))
        .unionByName(queries.select("query_id"), allowMissingColumns=True)
        .groupBy("query_id")
        .agg(
            F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"),
            nearest.alias("nearest"),
        )
        .select("query_id", "n_events", "nearest.event.*", "nearest.dist_sq")
    )


def _explode_period_halves(time_us: Column, period: int, ahead: int) -> Column:
    """Explode a timestamp into two rows of ``half`` and ``lag``.

    One is for the end of the timestamp's own period, and the other is for the start of the period
    that lies ``ahead`` microseconds later.
    """
    offset = F.pmod(time_us, F.lit(period))
    end_half = F.struct((time_us - offset).alias("half"), (-offset).alias("lag"))
    start_half = F.struct(
        (time_us - offset + ahead - 1).alias("half"), offset.alias("lag")
    )
    return F.inline(F.array(end_half, start_half))
