"""Helpers for processing a stream in micro-batches."""

from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vicinal.plans.scratch import checkpoint
from vicinal.sources.tables import SCHEMAS

MAX_PARTS_TO_READ = 16


def is_snapshot_batch(batch_id: int) -> bool:
    """Return whether this batch writes a full snapshot, letting later reads skip older parts."""
    return batch_id > 0 and batch_id % MAX_PARTS_TO_READ == 0


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the schema of a standard table."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def send_heartbeat(spark: SparkSession, folder: str, arrived_at: datetime) -> None:
    """Append a heartbeat row to a feed, signalling that no more rows will have an earlier arrival.

    This advances the watermark, flushing rows that an idle or finished stream would buffer forever.
    """
    spark.range(1).select(F.lit(arrived_at).alias("arrived_at")).write.parquet(
        folder, "append"
    )


def start_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its ID, checkpointing under ``output``.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes the available data
    and stops. The last batch may be replayed after a crash, so the handler must be idempotent.
    """
    spark = stream.sparkSession
    database = spark.conf.get("spark.sql.globalTempDatabase")
    view = f"batch_{uuid4().hex}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialising the batch exactly once commits its state. The global temp view then moves
        # it out of the stream's own session, where adaptive query execution is disabled.
        checkpoint(batch).createOrReplaceGlobalTempView(view)
        try:
            batch_handler(spark.table(f"{database}.{view}"), batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(mode)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=f"{output}/progress")
