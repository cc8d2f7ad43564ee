import hashlib
import re
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, run_sql
from vicinal.llm.infill import (
    INFILL_DIGESTS,
    UNIT_PATTERN,
    InfillSettings,
    fill_in_middle,
    piece_table_infill,
    restore_texts,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_infill(doc_id, text):
    """Return the expected (n_units, form, prefix_chars, middle_chars, output) for a document."""
    units = re.findall(UNIT_PATTERN, text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    start, end = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    outputs = {"spm": f"<S>{suffix}<P>{prefix}", "psm": f"<P>{prefix}<S>{suffix}"}
    form = "spm" if h4 % 100 < 80 else "psm"
    return len(units), form, len(prefix), len(middle), f"{outputs[form]}<M>{middle}"


def get_infill_fields(row):
    return row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output


def test_outputs_match_brute_force_and_round_trip(spark):
    rng = Random(0)
    fragments = ["a", "é😀", " ", "\n\t", "<", "P>", "<S", ">", "M", " ", "word ", "\0"]
    texts = ["".join(rng.choices(fragments, k=i % 25)) for i in range(600)]
    restored = restore_texts(
        fill_in_middle(make_documents_df(spark, enumerate(texts, -300)))
    )
    assert "Exchange" not in get_query_plan(restored)
    actual = restored.collect()
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    for row in actual:
        assert (get_infill_fields(row), row.restored) == (
            brute_force_infill(row.doc_id, row.text),
            row.text,
        )
        buffers = row.text.encode(), b"<P><M><S>"
        pieces = (
            buffers[buffer][start:][:length] for buffer, start, length in row.pieces
        )
        assert b"".join(pieces).decode() == row.output


def test_supports_custom_sentinels_and_unit_pattern(spark):
    settings = InfillSettings(100, 0, ("«pre»", "«mid»", "«suffix»"), unit="(?s).")
    docs = make_documents_df(spark, ((i, "<P>é😀xyz") for i in range(30)))
    actual = restore_texts(fill_in_middle(docs, settings), settings).collect()
    assert {(row.n_units, row.form, row.restored) for row in actual} == {
        (8, "psm", "<P>é😀xyz")
    }
    assert all(re.fullmatch("«pre».*«suffix».*«mid».*", row.output) for row in actual)


@pytest.mark.parametrize(
    "sentinels", [("a", "ab", "c"), ("ab", "bc", "x"), ("|p|", "m", "s")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillSettings(sentinels=sentinels)


def test_handles_edge_case_rows(spark):
    records = [
        *EDGE_CASE_ROWS,
        *((i, EDGE_CASE_ROWS[3][1] + " " * 50_000) for i in range(10, 14)),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, records), "form", "output", "pieces"
    )
    actual = restore_texts(fill_in_middle(docs)).collect()
    assert len(actual) == len(records)
    for row in actual:
        assert get_infill_fields(row) == brute_force_infill(row.doc_id, row.text or "")
        assert (row.restored, row["a.b"]) == (row.text or "", "mine")
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_job_digests_match_brute_force_and_sql(spark, any_data_dir):
    digests = piece_table_infill(spark, any_data_dir)
    assert_same_rows(digests.toArrow(), run_sql(INFILL_DIGESTS, any_data_dir))
    actual = collect_by_id(digests)
    docs = spark.read.parquet(f"{any_data_dir}/documents.parquet").collect()
    assert len(actual) == len(docs)
    for doc in docs:
        *metadata, output = brute_force_infill(doc.doc_id, doc.text or "")
        assert actual[doc.doc_id][1:] == (
            *metadata,
            sha256(output),
            sha256(doc.text or ""),
        )
