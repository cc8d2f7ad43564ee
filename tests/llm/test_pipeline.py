from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, sort_by_training_order, main
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from vicinal.llm.bpe import tokenizer_path
from vicinal.llm.frames import materialise
from vicinal.llm.mixing import RECIPE, mix_sources
from vicinal.plans.scratch import scratch_path


def test_each_stage_produces_expected_output(spark):
    clean_rows = [
        (i, generate_text(300, i), "en", "src1" if i < 3 else "web") for i in range(30)
    ]
    # This password is a dummy test value.
    secret_row = (40, f"{generate_text(50, 40)} password: hunter22", "en", "src1")
    rejected_rows = [
        (50, "12 34 !!"),
        (51, clean_rows[7][1]),
        (52, replace_random_words(clean_rows[8][1], 2, 1)),
    ]
    docs_df = make_documents_df(spark, [*clean_rows, secret_row, *rejected_rows])
    stage_outputs = []
    for _, stage in STAGES:
        docs_df = materialise(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df)
    identified_df, deduplicated_df, redacted_df, mixed_df, encoded_df = stage_outputs
    assert set(collect_by_id(identified_df)) == {*range(30), 40, 51, 52}
    assert set(collect_by_id(deduplicated_df)) == {*range(30), 40}
    redacted_text = f"{generate_text(50, 40)} password: [REDACTED]"
    expected = {
        row[0]: (row[1], len(row[1])) for row in [*clean_rows, (40, redacted_text)]
    }
    assert {
        i: (row.text, row.n_chars) for i, row in collect_by_id(redacted_df).items()
    } == expected
    assert mixed_df.where(F.col("source") == "src1").count() == 8
    assert mixed_df.where(F.col("source") == "web").count() < 27
    assert encoded_df.where(F.col("lossless")).count() == mixed_df.count()
    assert (
        collect_by_id(encoded_df)[40].ids
        == Tokenizer.from_file(tokenizer_path()).encode(redacted_text).ids
    )
    sort_columns = ["epoch", "place", "doc_id"]
    expected_sort_keys = mix_sources(redacted_df, RECIPE).select(sort_columns).collect()
    assert sort_by_training_order(encoded_df).select(sort_columns).collect() == sorted(
        expected_sort_keys
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "kept", "epoch", "ids", "secrets"
    )
    result_df = stage(spark, docs_df, "")
    expected_counts = {
        "language_id": 6,
        "near_dedup": 6,
        "secret_scan": 9,
        "bpe_encoding": 9,
    }
    assert (
        result_df.count() == expected_counts[name]
        if name in expected_counts
        else result_df.count() > 0
    )
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS or name == STAGES[-1][0]
    assert stage(spark, docs_df.limit(0), "").collect() == []


def test_end_to_end_run_writes_output_and_cleans_up(spark, odd_data_dir, tmp_path):
    scratch_dir = Path(scratch_path(spark, "")).parent
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    existing_tables = set(scratch_dir.glob("corpus-*"))
    original_batch_bytes = spark.conf.get(config_key)
    main([odd_data_dir, "--output", f"{tmp_path}/tokens"])
    # Only the last stage's word count table remains in the scratch directory.
    assert len(set(scratch_dir.glob("corpus-*")) - existing_tables) == 1
    assert spark.conf.get(config_key) == original_batch_bytes
    encoded_df = spark.read.parquet(f"{tmp_path}/tokens")
    n_rows, n_lossless = encoded_df.agg(F.count("*"), F.count_if("lossless")).first()
    assert n_rows == n_lossless > 500
