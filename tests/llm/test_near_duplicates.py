import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows
from vicinal.llm import near_duplicates
from vicinal.llm.buffers import hash_words, is_non_whitespace, lowercase_and_pad
from vicinal.llm.near_duplicates import (
    MinHashSettings,
    WeightedMinHashSampler,
    drop_near_duplicates,
    near_duplicate_classes,
    weighted_minhash_classes,
)
from vicinal.llm.tiles import TILE_COLUMNS, covering_tiles
from vicinal.plans import skew


def brute_force_duplicate_groups(texts: dict, threshold: float = 0.8) -> list[tuple]:
    """Pair each ID with the smallest ID in its connected component under weighted Jaccard similarity."""

    def count_shingles(text):
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts = {text: count_shingles(text) for text in texts.values()}
    doc_frequency = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    idf = {
        s: 1 + math.log((1 + len(counts)) / n, 1 + len(counts))
        for s, n in doc_frequency.items()
    }
    total_weight = {
        text: sum(n * idf[s] for s, n in shingle_counts.items())
        for text, shingle_counts in counts.items()
    }
    components = {text: {text} for text in counts}
    for a, b in combinations(counts, 2):
        shared_shingles = counts[a].keys() & counts[b].keys()
        overlap = sum(min(counts[a][s], counts[b][s]) * idf[s] for s in shared_shingles)
        if (
            overlap / (total_weight[a] + total_weight[b] - overlap) >= threshold
            and components[a] is not components[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, min(j for j in texts if texts[j] in components[t]))
        for i, t in texts.items()
    )


def test_minhash_collision_rate_matches_weighted_jaccard():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=900, dtype=np.uint64)
    a, b = rng.uniform(0.1, 20, (2, 900))
    sampler = WeightedMinHashSampler(2000, seed=1)
    collision_rate = np.mean(
        sampler.sample(hashes, a) == sampler.sample(hashes[:700], b[:700])
    )
    b[700:] = 0
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.035
    )


def test_word_hashes_match_only_for_equal_words():
    words = ["a" * n + suffix for n in range(40) for suffix in ("\0", "b", "é")]
    words += ["abcdefgh12345678", "12345678abcdefgh"]
    data, offsets = lowercase_and_pad(
        pa.array([" ".join(words), "", "\n".join(words).upper()])
    )
    hashes, offsets = hash_words(data, offsets, is_non_whitespace(data))
    assert np.diff(offsets).tolist() == [len(words), 0, len(words)]
    assert hashes[: len(words)].tolist() == hashes[len(words) :].tolist()
    assert len(set(hashes)) == len(words)


@pytest.mark.parametrize("tiny_limits", [False, True])
def test_classes_match_brute_force(spark, monkeypatch, many_partitions, tiny_limits):
    if tiny_limits:
        monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
        monkeypatch.setattr(near_duplicates, "SLICE_TEXTS", 6)
        monkeypatch.setattr(near_duplicates, "FAN_OUT", 3)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 30)
    shared_prefix = generate_text(70, 500)
    texts = [
        replace_random_words(generate_text(150, i % 20), i % 5, i) for i in range(80)
    ]
    texts += [
        replace_random_words(generate_text(200, 100), 1 + i % 3, i) for i in range(70)
    ]
    texts += [f"{shared_prefix} {generate_text(40, 200 + i)}" for i in range(30)]
    texts += [generate_text(30, 300)] * 90 + [
        "ha " * 50,
        "HA " * 55,
        "ha " * 20,
        "two words",
        "Two  words",
    ]
    texts = dict(enumerate(texts))
    expected = brute_force_duplicate_groups(texts)
    assert 60 < len({class_id for _, class_id in expected}) < 150
    results = near_duplicate_classes(make_documents_df(spark, texts.items())).collect()
    assert sorted(row[:2] for row in results) == expected
    class_sizes = Counter(class_id for _, class_id in expected)
    assert all(
        (r.class_size, r.kept) == (class_sizes[r.class_id], r.doc_id == r.class_id)
        for r in results
    )


def test_deduplicates_large_cluster_and_keeps_templated_texts_with_linear_cost(
    spark, monkeypatch
):
    def covering_tiles_spy(members_df):
        tiles_df = covering_tiles(members_df)
        row_counts.extend([members_df.count(), tiles_df.count()])
        return tiles_df

    row_counts = []
    monkeypatch.setattr(near_duplicates, "SLICE_TEXTS", 16)
    monkeypatch.setattr(near_duplicates, "covering_tiles", covering_tiles_spy)
    similar_texts = [
        replace_random_words(generate_text(200, 0), 1, i) for i in range(300)
    ]
    templated_texts = [
        f"{generate_text(100, 1)} {generate_text(13, 2 + i)}" for i in range(300)
    ]
    classes_df = near_duplicate_classes(
        make_documents_df(spark, enumerate(similar_texts + templated_texts))
    )
    assert rows(classes_df.where(F.col("kept")), "doc_id") == [
        (0,),
        *((i,) for i in range(300, 600)),
    ]
    n_member_rows, n_tile_rows = row_counts
    assert n_tile_rows < n_member_rows and n_member_rows >= 600


@pytest.mark.parametrize("bridged", [False, True])
def test_bounds_prune_comparisons_between_large_similar_classes(
    spark, monkeypatch, bridged
):
    def covering_tiles_spy(members_df):
        tiles_df = covering_tiles(members_df)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    tile_row_counts = []
    monkeypatch.setattr(near_duplicates, "SLICE_TEXTS", 12)
    monkeypatch.setattr(near_duplicates, "covering_tiles", covering_tiles_spy)
    base_texts = [
        f"{generate_text(300, 0)} {generate_text(33, seed)}" for seed in (1, 2)
    ]
    suffixes = [f"own{i}" for i in range(150)] + [generate_text(42, 3)] * bridged
    texts = [f"{base_text} {suffix}" for base_text in base_texts for suffix in suffixes]
    expected = brute_force_duplicate_groups(dict(enumerate(texts)))
    assert len({class_id for _, class_id in expected}) == 2 - bridged
    classes_df = near_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    assert rows(classes_df, "doc_id", "class_id") == expected
    # An all-pairs comparison of the classes would replicate every text to at least 13 tiles.
    assert tile_row_counts[0] < 5 * len(texts)


def test_rows_emitted_per_block_stay_small_with_many_blocks(spark):
    block_df = spark.range(1).select(
        F.col("id").alias("block"), F.lit(generate_text(30_000, 0)).alias("text")
    )
    frequencies_df = near_duplicates._compute_document_frequencies(
        block_df, 1_000_000, width=5
    )
    n_rows, n_bytes = frequencies_df.agg(
        F.count("*"), F.sum(F.length("frequencies"))
    ).first()
    assert (n_rows, n_bytes) == (1000, 4 * 29_996)


def test_similarity_threshold_is_inclusive(spark):
    docs_df = make_documents_df(spark, [(1, "ha " * 8), (2, "ha " * 9)])
    assert rows(near_duplicate_classes(docs_df), "class_id") == [(1,), (1,)]
    assert rows(
        near_duplicate_classes(docs_df, MinHashSettings(0.801)), "class_id"
    ) == [(1,), (2,)]


def test_tiles_are_bounded_cover_ungrouped_nodes_and_skip_same_group_pairs(spark):
    members_df = spark.range(1000).select(
        F.lit(0).cast("long").alias("cell"),
        F.col("id").alias("node"),
        F.lit(0.05).alias("load"),
        F.when(F.col("id") < 30, None).otherwise(F.lit(7).cast("long")).alias("clan"),
    )
    tiles = (
        covering_tiles(members_df)
        .groupBy(*TILE_COLUMNS)
        .agg(F.collect_set("node"))
        .collect()
    )
    assert max(len(tile[-1]) for tile in tiles) < 80
    assert sum(len(tile[-1]) for tile in tiles) < 4 * 1000
    for ungrouped_node in range(30):
        assert (
            len(
                {
                    node
                    for *_, nodes in tiles
                    if ungrouped_node in nodes
                    for node in nodes
                }
            )
            == 1000
        )
    assert covering_tiles(members_df.where(F.col("clan") == 7)).count() == 0


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (9, replace_random_words(EDGE_CASE_ROWS[3][1], 20, 1)),
        (10, generate_text(40, 6)),
        (10, generate_text(40, 11)),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + extra_rows),
        "class_id",
        "kept",
        "block",
    )
    classes_df = near_duplicate_classes(docs_df)
    results = collect_by_id(classes_df)
    assert [results[i].class_id for i in (1, 2, 3, 4, 9, 5)] == [1, 1, 1, 4, 4, 5]
    assert (results[5].n_rows, results[5].class_size) == (2, 1)
    null_id_rows = (
        classes_df.where(F.col("doc_id").isNull()).select("class_id", "kept").collect()
    )
    assert set(map(tuple, null_id_rows)) == {(10, False), (None, True)}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(r.doc_id for r in deduplicated_df.collect()) == Counter(
        [1, 4, 5, None, -(2**63), 10, 10]
    )
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    classes_df = weighted_minhash_classes(spark, data_dir)
    assert rows(classes_df, "doc_id", "class_id") == brute_force_duplicate_groups(texts)
