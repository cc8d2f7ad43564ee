from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from vicinal.llm.language import (
    LanguageModel,
    extract_declared_language,
    drop_rejected_languages,
    fused_language_id,
    identify_languages,
)
from vicinal.plans.sizing import create_small_df

# This word is equally frequent in every language's training data, so it carries no signal.
NEUTRAL_TEXT = "vvv"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (generate_text(200, i, lang).encode()[:600], lang)
        for lang in SYLLABLES
        for i in range(20)
    ]
    records = [
        (0, f"{text.decode(errors='ignore')} {NEUTRAL_TEXT}", lang)
        for text, lang in texts
    ]
    return LanguageModel.fit(make_documents_df(spark, records))


def make_html_page(text, declared_lang=None):
    attribute = f' lang="{declared_lang}"' if declared_lang else ""
    return (
        f"<html{attribute}><script>{generate_text(50, 0)}</script><p>{text}</p></html>"
    )


def identify_page_languages(spark, model, records):
    pages_df = create_small_df(
        spark, records, "doc_id long, text string, source string"
    )
    return collect_by_id(identify_languages(pages_df, model, markup=True))


def test_each_signal_determines_language_of_neutral_text(spark, model):
    hosts = {"de": "blog.haus.com", "fr": "maison.com", "en": "house.com"}
    records = [
        (100, make_html_page(generate_text(30, i, lang), lang), f"https://{host}/{i}")
        for lang, host in hosts.items()
        for i in range(40)
    ]
    records += [
        (1, make_html_page(NEUTRAL_TEXT, "FR-ca"), None),
        (2, make_html_page(NEUTRAL_TEXT), "http://unseen.de/"),
        (3, make_html_page(NEUTRAL_TEXT), "https://maison.com/new"),
        (4, make_html_page(NEUTRAL_TEXT), "https://shop.haus.com/"),
        (5, make_html_page(generate_text(40, 99), "de"), "https://blog.haus.com/"),
        (6, make_html_page(NEUTRAL_TEXT), None),
        (7, make_html_page("это совсем другой язык которого модель не знает"), None),
    ]
    results = identify_page_languages(spark, model, records)
    assert [results[i].language for i in (1, 2, 3, 4, 5, 7)] == [
        "fr",
        "de",
        "fr",
        "de",
        "en",
        "und",
    ]
    assert [results[i].kept for i in range(1, 8)] == [True] * 5 + [False] * 2


def test_lang_tag_used_across_all_languages_is_downweighted(spark, model):
    records = [
        (9, make_html_page(generate_text(30, i, lang), "en"), None)
        for lang in SYLLABLES
        for i in range(60)
    ]
    results = identify_page_languages(
        spark, model, [*records, (1, make_html_page(NEUTRAL_TEXT, "en"), None)]
    )
    assert results[1].confidence < 0.5


def test_sites_under_public_suffix_get_separate_priors(spark, model):
    # These hostnames are fictitious.
    records = [
        (9, generate_text(30, i, "fr"), "blog.small.pages.example") for i in range(40)
    ]
    records += [
        (9, generate_text(30, i, "de"), "large.pages.example") for i in range(200)
    ]
    records += [(1, NEUTRAL_TEXT, "shop.small.pages.example")]
    docs_df = create_small_df(spark, records, "doc_id long, text string, source string")
    assert collect_by_id(identify_languages(docs_df, model))[1].language == "de"
    per_site_df = identify_languages(docs_df, model, public_suffixes=["pages.example"])
    assert collect_by_id(per_site_df)[1].language == "fr"


def test_fit_ignores_duplicate_texts(spark):
    records = [(i, generate_text(50, i)) for i in range(20)]
    baseline_model, duplicated_model = (
        LanguageModel.fit(make_documents_df(spark, records + records[:1] * n))
        for n in (0, 2000)
    )
    assert (baseline_model.log_ratios == duplicated_model.log_ratios).all()


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.npz")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model.npz")
    assert (
        loaded.languages == model.languages
        and (loaded.log_ratios == model.log_ratios).all()
    )


def test_extracts_declared_language(spark):
    cases = {
        "<HTML class=x LANG=de-AT>": "de",
        "<html xml:lang='fr'>": "fr",
        '<meta http-equiv="Content-Language" content="es">': "es",
        '<html><p lang="en">': None,
        '<html lang="english">': None,
    }
    result_df = spark.range(1).select(
        *(extract_declared_language(F.lit(markup)) for markup in cases)
    )
    assert list(result_df.first()) == list(cases.values())


def test_handles_edge_case_rows(spark, model):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "language", "kept", "host", "own_id"
    )
    predictions_df = identify_languages(docs_df, LanguageModel.fit(docs_df))
    results = collect_by_id(predictions_df)
    assert [results[i][1:4] for i in (1, 2, 3)] == [("und", 0.0, False)] * 3
    filtered_df = drop_rejected_languages(docs_df, predictions_df)
    assert (filtered_df.columns, filtered_df.count(), predictions_df.count()) == (
        docs_df.columns,
        6,
        9,
    )
    german_df = identify_languages(docs_df, model, wanted=["de"]).where(F.col("kept"))
    assert list(collect_by_id(german_df)) == [-(2**63)]


def test_handles_empty_or_unlabeled_input(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(20, 1), None)])
    with pytest.raises(ValueError, match="No text has a language"):
        LanguageModel.fit(docs_df)
    empty_model = LanguageModel.fit(
        make_documents_df(spark, [(1, None, None), (2, "12 !", "en")])
    )
    assert (
        empty_model.languages
        == LanguageModel.fit(docs_df.limit(0)).languages
        == ("und",)
    )
    assert identify_languages(docs_df, empty_model).first()[1:4] == ("und", 0.0, False)
    assert identify_languages(docs_df.limit(0), empty_model).collect() == []


def test_fit_ignores_millions_of_empty_or_duplicate_rows(spark):
    records = [
        (i, generate_text(20, i, lang), lang)
        for lang in ("de", "en")
        for i in range(50)
    ]
    docs_df = make_documents_df(spark, records).select("text", "lang")
    noise_text = F.get(F.lit(["", records[0][1]]), (F.col("id") % 3).cast("int"))
    noise_text = F.coalesce(noise_text, F.col("id").cast("string"))
    noise_df = spark.range(3_000_000).select(noise_text, F.lit("de"))
    baseline_model = LanguageModel.fit(docs_df)
    noisy_model = LanguageModel.fit(docs_df.union(noise_df))
    assert noisy_model.languages == ("und", "de", "en")
    assert (noisy_model.log_ratios == baseline_model.log_ratios).all()


def normalize_weights(weights):
    return weights / weights.sum()


def brute_force_language_probs(model, text):
    data = b"\0\0" + text.encode().replace(b" ", b"\0") + b"\0\0"
    trigrams = (int.from_bytes(data[i : i + 3]) for i in range(len(data) - 2))
    buckets = [trigram * 0x9E3779B1 % 2**32 >> 16 for trigram in trigrams]
    return normalize_weights(
        np.exp(model.log_ratios[:, buckets].sum(axis=1, dtype=float) / 3)
    )


def test_posteriors_match_brute_force(spark, model):
    rng = Random(0)
    hosts = [
        "a.haus.de",
        "b.haus.de",
        "hof.de",
        "maison.fr",
        "x.shop.com",
        "y.shop.com",
    ]
    texts = [generate_text(1, i, rng.choice([*SYLLABLES])) for i in range(60)]
    page_metadata = [
        (rng.choice([None, "de", "en", "xx"]), rng.choice(hosts)) for _ in texts
    ]
    text_probs = np.array([brute_force_language_probs(model, text) for text in texts])
    corpus_prior = normalize_weights(text_probs.sum(axis=0) + 1)

    def interpolate_prior(language, weight):
        return (1 - weight) * corpus_prior + weight * (
            np.array(model.languages) == language
        )

    records = [
        (i, make_html_page(texts[i], tag), f"http://{host}/")
        for i, (tag, host) in enumerate(page_metadata)
    ]
    results = identify_page_languages(spark, model, records)
    for i, (tag, host) in enumerate(page_metadata):
        host_labels, self_mask = host.split("."), np.arange(len(page_metadata)) == i
        suffix_masks = [
            np.array([h.split(".")[-n:] == host_labels[-n:] for _, h in page_metadata])
            for n in (1, 2, 3)
        ]
        prior = (
            corpus_prior
            if host_labels[-1] == "com"
            else interpolate_prior(host_labels[-1], 0.6)
        )
        for parent_mask, child_mask in pairwise([*suffix_masks, self_mask]):
            prior = normalize_weights(
                text_probs[parent_mask & ~child_mask].sum(axis=0) + 10 * prior
            )
        if tag:
            same_tag_counts = text_probs[
                np.array([other_tag == tag for other_tag, _ in page_metadata])
                & ~self_mask
            ].sum(axis=0)
            prior *= (
                normalize_weights(
                    same_tag_counts
                    + 10 * interpolate_prior(tag.replace("xx", "und"), 0.8)
                )
                / corpus_prior
            )
        posterior = normalize_weights(prior * text_probs[i])
        assert results[i].language == model.languages[posterior.argmax()]
        assert results[i].confidence == pytest.approx(posterior.max(), abs=1e-5)


def test_held_out_accuracy(spark, larger_data_dir):
    docs_df = spark.read.parquet(f"{larger_data_dir}/documents.parquet")
    held_out_df = docs_df.where(F.col("doc_id") % 2 == 1)
    predictions_df = identify_languages(
        held_out_df, LanguageModel.fit(docs_df.where(F.col("doc_id") % 2 == 0))
    )
    correct_df = predictions_df.join(held_out_df, "doc_id").where(
        F.col("kept") & (F.col("language") == F.col("lang"))
    )
    assert correct_df.count() >= 0.97 * held_out_df.count()


def test_job_covers_documents_and_pages(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    result_df = fused_language_id(spark, data_dir)
    counts_df = result_df.agg(
        F.count("doc_id"),
        F.count("page_id"),
        F.count_if(F.col("language") == F.col("declared")),
    )
    n_docs, n_pages, n_matching_declared = counts_df.first()
    assert (n_docs, n_pages) == (docs_df.count(), pages_df.count())
    assert n_matching_declared >= 0.9 * n_pages
