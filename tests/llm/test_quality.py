import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows, run_sql
from vicinal.llm import frames
from vicinal.llm.expressions import extract_registered_domain, extract_host
from vicinal.llm.quality import (
    TEXT_METRICS,
    Rule,
    fit_priors,
    host_quality_rules,
    judge_by_host,
)
from vicinal.plans import skew
from vicinal.plans.sizing import create_small_df

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SPAM_TEXT = "buy this now " * 20


def brute_force_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r",
        "\x0b",
        "é#",
        "😀 ",
        "\u00a0",
        "<|> ",
        "  ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 12)], k=n)) for n in range(150)
    ]
    texts += [
        "a a a a a",
        "a a a a a a",
        generate_text(3000, 1) + " " + generate_text(500, 1),
    ]
    actual = rows(
        judge_by_host(make_documents_df(spark, enumerate(texts))), "doc_id", *METRICS
    )
    assert actual == [(i, *brute_force_metrics(text)) for i, text in enumerate(texts)]


@pytest.mark.parametrize("salted", [False, True])
def test_rejects_host_only_with_sufficient_evidence(spark, monkeypatch, salted):
    if salted:
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    hosts = {f"site{n}.org": (30, n % 4) for n in range(20)}
    hosts |= {
        "https://A.spam.co.uk:80/x": (60, 50),
        "b.spam.co.uk": (2, 0),
        "unlucky.net": (3, 2),
    }
    records = [
        (SPAM_TEXT if i < n_spam else generate_text(30, i), "en", host)
        for host, (n_docs, n_spam) in hosts.items()
        for i in range(n_docs)
    ]
    results = judge_by_host(
        make_documents_df(spark, [(i, *row) for i, row in enumerate(records)])
    ).collect()
    assert len(results) == len(records)
    assert {(r.host, r.host_broken_rules) for r in results if r.host_broken_rules} == {
        ("spam.co.uk", "repetitive")
    }
    assert all(
        r.kept == (not r.base_failed and r.host != "spam.co.uk") for r in results
    )
    assert (
        0.1
        < next(r.host_rates.repetitive for r in results if r.host == "unlucky.net")
        < 0.5
    )


def test_extracts_registered_domain_from_url(spark):
    cases = {
        " HTTP://me@www.News.Example.com.:8080/a?b ": "example.com",
        "shop.example.co.uk/x": "example.co.uk",
        "http://192.0.2.7/": "192.0.2.7",
        "books": "books",
    }
    result_df = spark.range(1).select(
        *(extract_registered_domain(extract_host(F.lit(url))) for url in cases)
    )
    assert list(result_df.first()) == list(cases.values())


def test_fit_priors_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 3000)
    failures = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    records = zip(doc_counts.tolist(), failures[:, None].tolist(), strict=True)
    [prior] = fit_priors(
        create_small_df(spark, records, "n_docs long, failures array<long>"), 1
    )
    assert prior == pytest.approx((3, 12), rel=0.15)


def test_handles_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "kept", "host", "n_words", "host_key"
    )
    result_df = judge_by_host(docs_df)
    assert not uses_python_udf(result_df)
    expected = Counter(
        (row[0], *brute_force_metrics(row[1] or "")) for row in EDGE_CASE_ROWS
    )
    assert (
        Counter(map(tuple, result_df.select("doc_id", *METRICS).collect())) == expected
    )
    results = collect_by_id(result_df)
    assert [results[i].kept for i in (1, 2, 3, 4, 5, None)] == [False] * 3 + [True] * 3
    assert (results[1].host, results[3].host_docs, results[5].host_docs) == (
        None,
        None,
        6,
    )
    assert judge_by_host(docs_df.limit(0)).collect() == []


def test_job_matches_sql(spark, any_data_dir):
    expected = run_sql(TEXT_METRICS, any_data_dir)
    result_df = host_quality_rules(spark, any_data_dir)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)


def test_custom_rule_rejects_hosts_but_not_individual_documents(spark):
    host_texts = [("a.org", "#sale")] * 9 + [("a.org", "fine"), ("b.org", "#sale")]
    host_texts += [("b.org", "fine")] * 9
    records = [(doc_id, *row) for doc_id, row in enumerate(host_texts)]
    docs_df = create_small_df(spark, records, "doc_id long, source string, text string")
    result_df = judge_by_host(
        docs_df, [Rule("tagged", F.col("n_symbols") > 0, max_host_rate=0.5)]
    )
    actual = {(row.host, row.base_failed, row.kept) for row in result_df.collect()}
    assert actual == {("a.org", False, False), ("b.org", False, True)}


def test_job_rejects_valid_documents_from_low_quality_host(spark, tmp_path):
    records = [(i, generate_text(60, i), "en", f"site{i % 8}.org") for i in range(400)]
    records += [
        (1000 + i, "buy now" if i else generate_text(60, -1), "en", "spam.org")
        for i in range(80)
    ]
    make_documents_df(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    results = collect_by_id(host_quality_rules(spark, str(tmp_path)))
    assert (results[1000].base_failed, results[1000].kept) == (False, False)
    assert all(results[i].kept for i in range(400))


def test_domains_under_public_suffix_are_separate_hosts(spark):
    hostnames = ["x.ann.github.io", "bob.github.io", "a.b.ne.jp", "a.b.example.com"]
    docs_df = make_documents_df(
        spark, [(i, "", "en", hostname) for i, hostname in enumerate(hostnames)]
    )
    results = collect_by_id(
        judge_by_host(docs_df, public_suffixes=["github.io", "ne.jp"])
    )
    expected_hosts = ["ann.github.io", "bob.github.io", "b.ne.jp", "example.com"]
    assert [results[i].host for i in range(len(hostnames))] == expected_hosts
