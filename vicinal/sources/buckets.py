"""Hash-bucketed Parquet tables that can be joined and grouped by their key without a shuffle.

Spark only supports bucketing through its catalog, so a table is registered as an external table
just long enough to write or resolve it. All persistent metadata is stored in the table's folder.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.plans.sizing import collect_if_small
from vicinal.sources.folders import Location

MAX_LISTED_KEYS = 20_000

_LAYOUT_FILE = "_buckets.json"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"vicinal_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def is_in_values(key: str, values: Collection[int]) -> Column:
    """Build an ``IN`` predicate on the integer column ``key``.

    ``Column.isin`` makes a JVM call per value, which takes seconds for the thousands of keys in a
    micro-batch. A SQL expression is parsed in a single call.
    """
    return F.expr(
        f"{key} IN ({', '.join(map(str, values))})" if len(values) else "false"
    )


@dataclass(frozen=True)
class Buckets:
    """A saved table whose ``rows`` are bucketed by the integer column ``key``."""

    rows: DataFrame
    key: str
    n_buckets: int

    @classmethod
    def save(
        cls, df: DataFrame, key: str, n_buckets: int, folder: Location
    ) -> "Buckets":
        """Write one file per bucket into a new folder."""
        spark = df.sparkSession
        folder.require_absent()
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        n_buckets = min(max(n_buckets, 1), max_buckets)
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        with _temp_table_name(spark) as name:
            writer.saveAsTable(name, "parquet", path=folder.qualified())
            rows = spark.table(name)
        layout = {"columns": rows.schema.toDDL(), "key": key, "n_buckets": n_buckets}
        (folder / _LAYOUT_FILE).write_json(layout)
        return cls(rows, key, n_buckets)

    @classmethod
    def open(cls, folder: Location) -> "Buckets":
        spark = folder.spark
        layout = (folder / _LAYOUT_FILE).read_json()
        path = folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({layout['columns']}) USING parquet LOCATION '{path}'"
                f" CLUSTERED BY ({layout['key']}) INTO {layout['n_buckets']} BUCKETS"
            )
            return cls(spark.table(name), layout["key"], layout["n_buckets"])

    def with_keys(self, keys: Collection[int]) -> DataFrame:
        """Return a superset of the rows with these keys, pruning buckets if the list is short."""
        if len(keys) > MAX_LISTED_KEYS:
            return self.rows
        return self.rows.where(is_in_values(self.key, keys))

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the rows with a key in ``batch``, pruning buckets if it is small."""
        keys = collect_if_small(batch.select(self.key).distinct(), MAX_LISTED_KEYS)
        return (
            self.rows
            if keys is None
            else self.with_keys(keys[0].drop_null().to_pylist())
        )
