import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows, run_sql
from vicinal.llm import frames
from vicinal.llm.url_filter import (
    URL_RULE_MATCHES,
    URL_RULES,
    UrlRule,
    calibrate_block_threshold,
    filter_urls,
    url_model_filter,
)
from vicinal.plans import skew
from vicinal.plans.sizing import create_small_df

# All URLs in this module are synthetic test data.
LABELLED_URLS_SCHEMA = "page_id long, url string, label string"


def brute_force_log_likelihood(url, examples, order):
    def extract_ngrams(text):
        padded = "\x02" * (order - 1) + text.lower() + "\x03"
        return [
            (padded[i - order + 1 : i], padded[i])
            for i in range(order - 1, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for example in set(examples) for ngram in extract_ngrams(example)
    ):
        for start in range(order):
            counts_by_context[context[start:]][symbol] += 1
    log_likelihood = 0.0
    for context, symbol in extract_ngrams(url):
        prob = 1 / 70
        for counts in (
            counts_by_context[context[start:]] for start in reversed(range(order))
        ):
            if counts.total() >= 3:
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(prob)
    return log_likelihood / (len(url) + 1)


def make_example_urls(n):
    allowed_urls = [
        f"https://{generate_text(1, i)}.Library.net/{generate_text(1, -i)}"
        for i in range(n)
    ]
    return allowed_urls, [
        f"http://win-{i * 7919 % 1000}-casino.net/?id={i}" for i in range(n)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "x://Ö.com/de/?u=http://b.org/": ("Ö.com", "/de/", "com/de/"),
        "http://telecom/fr/": ("telecom", "/fr/", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "example.org/es/": ("", "", None),
    }
    pages_df = create_small_df(spark, enumerate(cases), "page_id long, url string")
    actual = rows(
        filter_urls(pages_df, URL_RULES), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:4] for row in actual] == list(cases.values())
    assert [row[4] for row in actual[:4]] == ["block", "block", "allow", "allow"]


@pytest.mark.parametrize("salted", [False, True])
def test_scores_match_brute_force(spark, monkeypatch, salted):
    if salted:
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    allowed_urls, blocked_urls = make_example_urls(15)
    records = [(url, "allow") for url in allowed_urls] + [
        (url, "block") for url in blocked_urls
    ]
    records += [("https://casino.library.net/~q", None), ("", None)]
    pages_df = create_small_df(
        spark, [(i, *row) for i, row in enumerate(records)], LABELLED_URLS_SCHEMA
    )
    result_df = filter_urls(pages_df, label_col="label", order=4, calibration_share=0)
    for i, score in rows(result_df, "page_id", "score"):
        block_score, allow_score = (
            brute_force_log_likelihood(records[i][0], urls, 4)
            for urls in (blocked_urls, allowed_urls)
        )
        assert score == pytest.approx(block_score - allow_score, abs=1e-5)


def test_classifies_held_out_urls_correctly(spark):
    allowed_urls, blocked_urls = make_example_urls(200)
    records = [
        (url, label)
        for urls, label in ((allowed_urls, "allow"), (blocked_urls, "block"))
        for url in urls
    ]
    pages = [
        (i, url, label if i % 2 else None) for i, (url, label) in enumerate(records)
    ]
    result_df = filter_urls(
        create_small_df(spark, pages, LABELLED_URLS_SCHEMA), label_col="label"
    )
    assert rows(result_df, "page_id", "verdict") == [
        (i, row[1]) for i, row in enumerate(records)
    ]


def test_calibration_bounds_false_positive_rate(spark):
    records = [("allow", i / 100) for i in range(101)] + [("block", 0.9)]
    holdout_df = create_small_df(spark, records, "label string, score double")
    assert calibrate_block_threshold(holdout_df, 0.05) == pytest.approx(0.95, abs=0.002)
    assert calibrate_block_threshold(holdout_df, 0.5) == pytest.approx(0.7)
    assert (
        calibrate_block_threshold(holdout_df.where(F.col("label") == "allow"), 0.05)
        is None
    )


def test_handles_edge_case_rows(spark):
    records = [
        (1, None),
        (2, ""),
        (3, "http://a.net/" + "é😀x" * 50_000),
        (None, "http://b.org/"),
    ]
    records += [(4, "http://c.org/")] * 2
    pages_df = create_small_df(spark, records, "page_id long, url string")
    pages_df = add_conflicting_columns(
        pages_df, "host", "rule", "label", "verdict", "row_no"
    )
    result_df = filter_urls(
        pages_df, [UrlRule("allow", "c.org"), UrlRule("block", "c.org")]
    )
    assert not uses_python_udf(result_df) and result_df.count() == len(records)
    actual = collect_by_id(result_df, "page_id")
    assert actual[1][1:5] == actual[2][1:5] == ("", "", None, "allow")
    assert (len(actual[3].path), actual[4].verdict, actual[4].threshold) == (
        150_001,
        "block",
        None,
    )
    assert filter_urls(pages_df.limit(0), URL_RULES).collect() == []


def test_job_matches_sql(spark, any_data_dir):
    expected = run_sql(URL_RULE_MATCHES, any_data_dir)
    result_df = url_model_filter(spark, any_data_dir)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
