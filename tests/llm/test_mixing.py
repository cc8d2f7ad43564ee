from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_query_plan, rows
from vicinal.llm import mixing
from vicinal.llm.mixing import (
    RECIPE,
    Level,
    Recipe,
    hierarchical_mix,
    allocate_leaf_budgets,
    mix_sources,
)
from vicinal.plans.sizing import create_small_df

MIX_LEVELS = [
    Level("domain", {"web": 3}),
    Level("lang", {"books/fr": 3, "xx": 0}),
    Level("source"),
]


def compute_budgets(spark, token_counts, **options):
    records = [(path.split("/"), n_tokens) for path, n_tokens in token_counts.items()]
    leaves_df = create_small_df(spark, records, "path array<string>, supply long")
    budget_rows = allocate_leaf_budgets(
        leaves_df, Recipe(MIX_LEVELS, **options)
    ).collect()
    budget_by_path = {"/".join(row.path): row.budget for row in budget_rows}
    return [budget_by_path.get(path) for path in token_counts]


@pytest.mark.parametrize(
    ("short", "expected"),
    [
        ({}, [150, 150, 300, 50, 150, None]),
        ({"web/en/a": 10}, [10, 290, 300, 50, 150, None]),
        ({"web/en/a": 10, "web/en/b": 20}, [10, 20, 570, 50, 150, None]),
        (
            {"web/en/a": 10, "web/en/b": 20, "web/fr/a": 170},
            [10, 20, 170, 150, 450, None],
        ),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, short, expected
):
    paths = [
        "web/en/a",
        "web/en/b",
        "web/fr/a",
        "books/en/c",
        "books/fr/c",
        "books/xx/c",
    ]
    assert (
        compute_budgets(spark, dict.fromkeys(paths, 1000) | short, total_tokens=800)
        == expected
    )


def test_max_epochs_scales_capacity_and_caps_budget(spark):
    token_counts = {"web/en/a": 10, "books/en/c": 100}
    assert compute_budgets(spark, token_counts, total_tokens=100, max_epochs=2.5) == [
        25,
        75,
    ]
    assert compute_budgets(spark, token_counts, share=9, max_epochs=2) == [20, 200]


def test_each_leaf_selects_shortest_prefix_that_meets_budget(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCHES_PER_PASS", 16)
    doc_lengths = {i: 1 + i % 23 for i in range(400)}
    records = [
        (i, generate_text(n, i), "en", "rare" if i % 10 == 0 else "hot")
        for i, n in doc_lengths.items()
    ]
    docs_df = make_documents_df(spark, records)
    recipe = Recipe([Level("source")], total_tokens=2400, max_epochs=3, seed=5)
    columns = ("source", "epoch", "place", "doc_id")
    all_rows = rows(mix_sources(docs_df, replace(recipe, total_tokens=10**9)), *columns)
    assert len(all_rows) == 3 * len(doc_lengths)
    epoch_orders = [
        [row[3] for row in all_rows if row[:2] == ("hot", epoch)] for epoch in (0, 1)
    ]
    assert epoch_orders[0] != epoch_orders[1]

    expected, tokens_used = [], Counter()
    for row in all_rows:
        if tokens_used[row[0]] < 1200:
            expected.append(row)
            tokens_used[row[0]] += doc_lengths[row[3]]
    mixed_df = mix_sources(docs_df, recipe)
    assert rows(mixed_df, *columns) == expected
    assert "hashpartitioning" not in get_query_plan(mixed_df)
    assert rows(mix_sources(docs_df.repartition(7), recipe), *columns) == expected
    assert rows(mix_sources(docs_df, replace(recipe, seed=6)), "doc_id") != rows(
        mixed_df, "doc_id"
    )


def test_handles_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "epoch", "leaf", "path", "n_tokens"
    )
    recipe = Recipe([Level("lang")], share=2, max_epochs=2)
    mixed_df = mix_sources(docs_df, recipe)
    assert mixed_df.columns == [*docs_df.columns, "place"]
    actual = Counter((r.doc_id, r.epoch, r.leaf, r["a.b"]) for r in mixed_df.collect())
    assert actual == Counter(
        (row[0], epoch, "mine", "mine") for row in EDGE_CASE_ROWS for epoch in (0, 1)
    )
    assert (
        mix_sources(docs_df, replace(recipe, share=0), tokens_col="n_chars").collect()
        == []
    )
    assert mix_sources(docs_df.limit(0), recipe).collect() == []


def test_duplicate_rows_exceed_budget_by_less_than_one_row(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(10, 1))] * 1000)
    assert mix_sources(docs_df, Recipe([Level("lang")], total_tokens=45)).count() == 5


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Level("lang", {"en": -1})


def test_job_upsamples_curated_sources_and_downsamples_web(spark, larger_data_dir):
    counts = Counter(rows(hierarchical_mix(spark, larger_data_dir), "domain", "epoch"))
    assert counts["books", 1] > 0
    assert counts["web", 0] > 10 * counts["web", 1]


def brute_force_budgets(budget, token_counts, depth=0):
    """Recursively split the budget by weight at each level, redistributing any excess over capacity."""
    if depth == len(RECIPE.levels):
        return dict.fromkeys(token_counts, int(budget + 0.5))
    level, budgets = RECIPE.levels[depth], {}
    nodes = {path[depth] for path in token_counts}
    subtree_counts = {
        node: {p: n for p, n in token_counts.items() if p[depth] == node}
        for node in nodes
    }
    capacity = {
        node: RECIPE.max_epochs * sum(subtree_counts[node].values()) for node in nodes
    }
    weights = {node: level.weights.get(node, level.default) for node in nodes}
    for node in sorted(nodes, key=lambda node: capacity[node] / weights[node]):
        allocation = min(
            capacity[node], budget / sum(weights.values()) * weights.pop(node)
        )
        budgets |= brute_force_budgets(allocation, subtree_counts[node], depth + 1)
        budget -= allocation
    return budgets


def test_job_matches_brute_force(spark, larger_data_dir):
    docs_df = spark.read.parquet(f"{larger_data_dir}/documents.parquet")
    row_hash = F.xxhash64("doc_id", "text")
    hashes = [
        F.xxhash64(F.lit(RECIPE.seed), F.lit(epoch).cast("long"), row_hash)
        for epoch in (0, 1)
    ]
    token_counts, candidates = Counter(), []
    for doc in docs_df.withColumn("hashes", F.array(*hashes)).collect():
        path = mixing.SOURCE_DOMAINS.get(doc.source, "web"), doc.lang, doc.source
        token_counts[path] += (n_words := len(doc.text.encode().split()))
        candidates += [
            (e, h % 2**64, path, doc.doc_id, n_words) for e, h in enumerate(doc.hashes)
        ]
    remaining_budget = brute_force_budgets(
        RECIPE.share * token_counts.total(), token_counts
    )
    expected = []
    for epoch, _, path, doc_id, n_words in sorted(candidates):
        if remaining_budget[path] > 0:
            expected.append((doc_id, epoch))
            remaining_budget[path] -= n_words
    assert rows(hierarchical_mix(spark, larger_data_dir), "doc_id", "epoch") == sorted(
        expected
    )
