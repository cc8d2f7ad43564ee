"""Streaming jobs over search requests with ``request_id``, ``vec`` and ``asked_at`` columns.

Requests are deduplicated no matter how late they are redelivered, so by default Spark's state store
retains request IDs indefinitely. Malformed vectors are dropped. Every job writes a
:class:`vicinal.sources.parts.PartTable` to ``output`` and resumes when restarted on the same path.

``max_lag`` bounds that state with a watermark, for feeds in which every delivery carries the
request's original ``arrived_at``. It requires each *first* delivery to lag the latest arrival by
less than ``max_lag``. IDs are evicted after that period, and any older row is treated as a
duplicate. A first delivery that exceeds the limit is lost and reported in the query progress under
``numRowsDroppedByWatermark``. ``max_lag`` cannot be added or removed when resuming a job.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vicinal.functions.vectors import Grid
from vicinal.operators.cells import cell_key
from vicinal.operators.curve_index import CurveIndex
from vicinal.operators.range_join import CellPyramid, far_queries
from vicinal.sources.parts import PartTable
from vicinal.streaming.batches import start_batches, is_snapshot_batch

_TRAFFIC_KEYS = ["hour_start", "cell_z"]


def _deduplicate_requests(
    requests: DataFrame, grid: Grid, max_lag: timedelta | None
) -> DataFrame:
    valid = requests.where(grid.contains()).withColumnRenamed("request_id", "query_id")
    if max_lag is None:
        return valid.dropDuplicates(["query_id"])
    watermarked = valid.withWatermark(
        "arrived_at", f"{max_lag.total_seconds():f} seconds"
    )
    return watermarked.dropDuplicates(["query_id", "arrived_at"])


def answer_requests(
    requests: DataFrame,
    index: CurveIndex,
    k: int,
    output: str,
    *,
    include_equal: bool = True,
    max_lag: timedelta | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each request's approximate ``k`` nearest neighbours, using a persisted index."""
    output_table = PartTable(requests.sparkSession, output)

    def write_results(batch: DataFrame, batch_id: int) -> None:
        if not output_table.has(batch_id):
            output_table.add(
                batch_id, index.answer(batch, k, include_equal=include_equal)
            )

    # Every batch is materialised anyway, so keys derived on the stream are computed only once.
    probes = index.probes(_deduplicate_requests(requests, index.curves.grid, max_lag))
    return start_batches(probes, write_results, output, interval)


def alert_on_far_requests(
    requests: DataFrame,
    pyramid: CellPyramid,
    radius: int,
    output: str,
    *,
    max_lag: timedelta | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Write the requests with no point within ``radius``. The pyramid should cache its levels."""
    output_table = PartTable(requests.sparkSession, output)

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        if not output_table.has(batch_id):
            output_table.add(batch_id, far_queries(batch, pyramid, radius))

    deduplicated = _deduplicate_requests(requests, pyramid.grid, max_lag)
    return start_batches(deduplicated, write_alerts, output, interval)


def count_cell_traffic(
    requests: DataFrame,
    grid: Grid,
    cell_bits: int,
    output: str,
    *,
    max_lag: timedelta | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Count requests per UTC hour and cell, upserting the updated counts after each batch.

    The aggregation state never expires, so late requests still update the count for their hour.
    """
    counts = (
        _deduplicate_requests(requests.dropna(subset="asked_at"), grid, max_lag)
        .groupBy(
            F.window("asked_at", "1 hour"), cell_key(grid, cell_bits).alias("cell_z")
        )
        .count()
        .select(
            F.col("window.start").alias("hour_start"),
            "cell_z",
            F.col("count").alias("n_requests"),
        )
    )
    output_table = PartTable(requests.sparkSession, output)

    def upsert_counts(updates: DataFrame, batch_id: int) -> None:
        if is_snapshot := is_snapshot_batch(batch_id):
            unchanged = output_table.read_latest(_TRAFFIC_KEYS).join(
                updates, _TRAFFIC_KEYS, "left_anti"
            )
            updates = updates.unionByName(unchanged)
        output_table.add(batch_id, updates, whole=is_snapshot)

    return start_batches(counts, upsert_counts, output, interval, "update")


def read_cell_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts from :func:`count_cell_traffic`."""
    return PartTable(spark, output).read_latest(_TRAFFIC_KEYS)
