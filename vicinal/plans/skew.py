"""Salted joins for skewed join keys."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 20_000
_SAMPLED_ROWS_PER_SALT = 100


def find_hot_keys(rows: DataFrame, key: str, fan_out: int = 1) -> pa.Table:
    """Sample ``rows`` and return the keys too frequent for one task, with their salt counts."""
    rows_per_salt = max(ROWS_PER_SALT // fan_out, 1)
    fraction = min(_SAMPLED_ROWS_PER_SALT / rows_per_salt, 1.0)
    return (
        rows.select(key)
        .sample(fraction=fraction, seed=0)
        .groupBy(key)
        .agg(F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
        .withColumnRenamed(key, "_hot")
        .toArrow()
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    fan_out: int = 1,
    hot_keys: pa.Table | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Hot keys are detected by sampling ``rows``, so checkpoint it first if it is expensive. A hot
    key's rows are salted by the hash of ``salt_by``, and the matching ``lookup_df`` rows are
    replicated for each salt. Only the hot key list is broadcast. A key left off the list joins
    unsalted and accounts for at most about one in ``MAX_HOT_KEYS`` rows. Set ``fan_out`` above 1
    if each row has many matches; it divides the number of rows per salt. To join the same rows
    repeatedly, pass the result of :func:`find_hot_keys` as ``hot_keys``.
    """
    hot_keys = find_hot_keys(rows, key, fan_out) if hot_keys is None else hot_keys
    if hot_keys.num_rows == 0:
        return rows.join(lookup_df, key, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salt_counts = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
        joined_df = df.join(
            salt_counts, F.col(key).eqNullSafe(F.col("_hot")), "left"
        ).fillna({"_salts": 1})
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_df = add_salt(rows, F.pmod(F.xxhash64(salt_by), "_salts"))
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
