"""Stream-stream join of search requests with the point changes near them in space and time.

Rows are buffered in Spark's state store. The state key includes the row itself, which deduplicates
redeliveries and avoids hot keys, and a time bucket (``slot``). A row is stored once for each bucket
whose requests it could affect. Once the watermarks of both streams pass a bucket, its rows are
emitted together and joined as one batch. State therefore covers little more than the allowed delay
and is restored from the checkpoint on restart.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vicinal.functions.vectors import Grid
from vicinal.operators.proximity import events_nearby
from vicinal.plans.sizing import create_small_df
from vicinal.sources.parts import PartTable
from vicinal.streaming.batches import start_batches

_RESULT_SCHEMA = (
    "request_id long, n_changes long, change_id long, point_id long, dist_sq long"
)
_MICROSECOND = timedelta(microseconds=1)


def match_requests_with_changes(
    requests: DataFrame,
    changes: DataFrame,
    grid: Grid,
    radius: int,
    output: str,
    *,
    max_gap: timedelta = timedelta(hours=1),
    max_delay: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Write each request's count of changes within ``radius`` and ``max_gap``, and the nearest one.

    Each stream must be ordered by ``arrived_at``, though one may lag behind the other. A result is
    written once to a :class:`PartTable`, when no later row can change it. Duplicate deliveries are
    counted once. Deletes, malformed vectors, and rows whose event time is null, after their arrival
    or more than ``max_delay`` before it only advance the watermark, as ``send_heartbeat`` does.
    """
    gap_us = max_gap // _MICROSECOND
    delay_us = max_delay // _MICROSECOND
    # A bucket can start up to one gap after an arrival, or up to three before the most delayed row.
    watermark_delay = f"{(delay_us + 4 * gap_us) // 1000 + 1} milliseconds"

    def assign_buckets(
        stream: DataFrame, event: Column, is_valid: Column, offsets: list[int]
    ) -> DataFrame:
        event_us = F.unix_micros(event["time"])
        arrival_us = F.unix_micros("arrived_at")
        is_valid &= grid.contains() & (arrival_us - event_us).between(0, delay_us)
        times_us = F.when(
            is_valid, F.array(*(event_us + offset for offset in offsets))
        ).otherwise(F.array(arrival_us))
        bucket_start = F.timestamp_micros(
            F.col("moment") - F.pmod("moment", F.lit(2 * gap_us))
        )
        return (
            stream.select(
                F.when(is_valid, event).alias("row"),
                F.explode(times_us).alias("moment"),
            )
            .select(bucket_start.alias("slot"), "row")
            .withWatermark("slot", watermark_delay)
        )

    def build_event(
        id_col: str, point_id: Column, time_col: str, is_request: bool
    ) -> Column:
        fields = {
            "id": F.col(id_col),
            "point_id": point_id,
            "vec": F.col("vec"),
            "time": F.col(time_col),
        }
        fields["is_request"] = F.lit(is_request)
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    request_event = build_event(
        "request_id", F.lit(None).cast("long"), "asked_at", True
    )
    change_event = build_event("change_id", F.col("point_id"), "changed_at", False)
    events = assign_buckets(requests, request_event, F.lit(True), [0]).union(
        assign_buckets(changes, change_event, ~F.col("deleted"), [-gap_us, gap_us])
    )
    output_table = PartTable(requests.sparkSession, output)

    def join_closed_buckets(batch: DataFrame, batch_id: int) -> None:
        if output_table.has(batch_id):
            return
        rows = batch.select("row.*")
        results = create_small_df(batch.sparkSession, [], _RESULT_SCHEMA)
        batch_requests = rows.where(F.col("is_request")).withColumnRenamed(
            "id", "query_id"
        )
        if not batch_requests.isEmpty():
            batch_changes = rows.where(~F.col("is_request")).distinct()
            nearby = events_nearby(
                batch_requests, batch_changes, grid, radius, max_gap, ["point_id"]
            )
            results = nearby.toDF(*results.columns)
        output_table.add(batch_id, results)

    return start_batches(
        events.groupBy("slot", "row").count(), join_closed_buckets, output, interval
    )
