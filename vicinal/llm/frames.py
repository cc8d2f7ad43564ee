"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.llm.buffers import SLICE_BYTES, slices
from vicinal.llm.expressions import column, text_digest, text_or_empty
from vicinal.plans.scratch import scratch_path
from vicinal.plans.skew import salted_join
from vicinal.sources.folders import Location

MAX_BROADCAST_BYTES = 32 << 20

_LOW_FOOTPRINT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

BatchConverter = Callable[[pa.Array], list[pa.Array]]


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce memory and disk use without affecting results.

    Arrow batches are kept small because each is copied several times off-heap and Spark's default
    is tuned for narrow rows. Shuffle files are deleted as soon as their action finishes; otherwise
    they accumulate on the executors until a later garbage collection.
    """
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class ScratchTableTracker:
    """Track the scratch tables that :func:`materialise` creates inside a ``with`` block."""

    def __init__(self) -> None:
        self.folders: list[Location] = []

    def __enter__(self) -> Self:
        self._token = _active_tracker.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _active_tracker.reset(self._token)

    def remove(self) -> None:
        """Delete the tracked tables. They must not be read afterwards."""
        while self.folders:
            file_system, path = self.folders.pop().resolve()
            file_system.delete(path, True)


_active_tracker: ContextVar[ScratchTableTracker | None] = ContextVar(
    "scratch_tables", default=None
)


def materialise(df: DataFrame, output: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    Writes Parquet to ``output``, which must not exist yet, or to a scratch directory by default.
    """
    spark = df.sparkSession
    path = output or scratch_path(df.sparkSession, "corpus")
    if not output and (tracker := _active_tracker.get()):
        tracker.folders.append(Location(spark, path))
    with lean_execution(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.select(
        *map(column, df.drop(*field_names).columns), F.inline(F.array(struct))
    )


def fits_broadcast(df: DataFrame, row_bytes: int) -> bool:
    """Return whether a materialised table is small enough to broadcast at ``row_bytes`` per row."""
    return df.count() * row_bytes <= MAX_BROADCAST_BYTES


def skew_safe_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, row_bytes: int = 128
) -> DataFrame:
    """Left-join ``rows``, which may be skewed, to a materialised lookup table unique on ``key``.

    ``lookup_df`` is broadcast if its row count times ``row_bytes``, the maximum row size, is within
    ``MAX_BROADCAST_BYTES``. Otherwise hot keys are salted with the hash of ``salt_col``.
    """
    if fits_broadcast(lookup_df, row_bytes):
        return rows.join(F.broadcast(lookup_df), key, "left")
    return salted_join(rows, lookup_df, key, salt_col, "left")


def convert_column(
    df: DataFrame,
    col_name: str,
    values: Column,
    added_ddl: str,
    start: Callable[[], BatchConverter],
) -> DataFrame:
    """Replace ``col_name`` with the columns in ``added_ddl``, computed in Python from ``values``.

    Each task calls ``start`` once to create a converter and applies it to size-bounded Arrow
    batches. Other columns pass through whatever their names, unless an added column replaces them.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_schema = df.drop(col_name, *added_schema.names).schema
    schema = StructType([*passthrough_schema, *added_schema])
    input_df = df.select(values, *map(column, passthrough_schema.names))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        converter = start()
        for batch in slices(batches, "c0"):
            input_array, *passthrough = batch.columns
            yield pa.record_batch(
                [*passthrough, *converter(input_array)], names=schema.names
            )

    return input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns)))).mapInArrow(
        convert_batches, schema
    )


def filter_documents_by_keys(
    docs: DataFrame, keys_df: DataFrame, how: str, id_col: str, text_col: str
) -> DataFrame:
    """Semi- or anti-join documents to a materialised table of ``doc_id`` and ``text_key``.

    The text digest distinguishes rows with null or duplicate ids. ``keys_df`` is broadcast if it
    fits in ``MAX_BROADCAST_BYTES``, so the documents are shuffled only when it is larger.
    """
    keys_df = keys_df.select("doc_id", "text_key")
    if fits_broadcast(keys_df, row_bytes=64):
        keys_df = F.broadcast(keys_df)
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        column(id_col).alias("own_id"),
        text_digest(text_or_empty(text_col)).alias("own_key"),
    )
    join_condition = F.col("own_id").eqNullSafe(F.col("doc_id")) & (
        F.col("own_key") == F.col("text_key")
    )
    return keyed_df.join(keys_df, join_condition, how).select("row.*")
