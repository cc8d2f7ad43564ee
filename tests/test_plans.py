from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import get_query_plan, rows
from vicinal.plans import skew
from vicinal.plans.ordering import number_rows, rank_probes_among_rows
from vicinal.plans.scratch import scratch_path, get_checkpoint_dir
from vicinal.plans.sizing import collect_if_small


def make_skewed_df(spark, n_rows=6000):
    return spark.range(n_rows).select(
        "id",
        F.when(F.col("id") % 3 == 0, 250).otherwise(F.col("id") % 500).alias("key"),
    )


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_number_rows_splits_hot_key_across_partitions(spark, many_partitions):
    numbered_df, n_rows = number_rows(make_skewed_df(spark), ["key", "id"])
    assert n_rows == 6000
    assert [row[2] for row in rows(numbered_df, "key", "id", "position")] == list(
        range(6000)
    )
    assert largest_partition_fraction(numbered_df) < 0.25
    assert rows(numbered_df.where(F.col("id") == 2), "position") == [(16,)]


def test_probe_position_counts_rows_with_smaller_keys(spark, many_partitions):
    keys = [key for (key,) in rows(make_skewed_df(spark), "key")]
    probes_df = make_skewed_df(spark, 900).select(
        "id", (2 * F.col("key") - 250).alias("key")
    )
    (_, n_rows), (ranked_df, n_probes) = rank_probes_among_rows(
        make_skewed_df(spark), probes_df, "key", "id"
    )
    assert (n_rows, n_probes) == (6000, 900)
    for key, position in rows(ranked_df, "key", "position"):
        assert position == sum(other < key for other in keys)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, many_partitions, monkeypatch, how
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    fact_df = make_skewed_df(spark).withColumn("key", F.nullif("key", F.lit(7)))
    dim_df = spark.range(5, 490).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = skew.salted_join(fact_df, dim_df, "key", "id", how)
    assert rows(joined_df, "id", "value") == rows(
        fact_df.join(dim_df, "key", how), "id", "value"
    )
    assert (
        "SortMergeJoin" in get_query_plan(joined_df)
        and largest_partition_fraction(joined_df) < 0.25
    )


def test_large_tables_are_not_collected(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "a").startswith(get_checkpoint_dir(spark).rstrip("/"))
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
