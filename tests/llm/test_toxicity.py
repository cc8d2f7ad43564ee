import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows
from vicinal.llm import toxicity
from vicinal.llm.expressions import uniform
from vicinal.llm.toxicity import (
    NetworkSettings,
    calibrate_thresholds,
    convolutional_toxicity,
    fit_toxicity,
    flag_toxicity,
    compute_gradients,
    score_toxicity,
    train,
    hash_word_buckets,
)
from vicinal.plans.sizing import create_small_df

# Made-up words used as toxic terms in the tests.
INSULTS = ["grobnik", "Zlurp!", "VEXMOK"]
TEXTS = [
    f"{generate_text(30, i)} {INSULTS[i % 3] * (i % 4 == 0)} {generate_text(9, -i)}"
    for i in range(600)
]
LABELS = [(i, int(i % 4 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(1, None), (None, 1), (0, 0)]
    return create_small_df(
        spark, LABELS[:400] + edge_case_labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(make_documents_df(spark, enumerate(TEXTS)), labels)


def test_classifies_held_out_texts_correctly(spark, model, labels):
    flagged_df = flag_toxicity(
        make_documents_df(spark, enumerate(TEXTS)), model, labels
    )
    assert rows(flagged_df, "doc_id", "flagged")[400:] == LABELS[400:]


def test_wider_filters_learn_word_order():
    phrases = ["zlurp vex", "vex zlurp"]
    texts = [
        f"{generate_text(9, i)} {phrases[i % 2]} {generate_text(9, -i)}"
        for i in range(2200)
    ]
    targets = np.arange(2200) % 2
    word_buckets = hash_word_buckets(pa.array(texts[:2000]))
    settings = NetworkSettings(steps=1500)
    network = train(word_buckets, targets[:2000], np.ones(2000), settings)
    assert (
        np.mean((network.score(pa.array(texts[2000:])) >= 0.5) == targets[2000:])
        >= 0.95
    )


def test_gradients_match_finite_differences():
    texts = pa.array(TEXTS[:16])
    targets = np.array(LABELS)[:16, 1]
    network = train(
        hash_word_buckets(texts), targets, np.ones(16), NetworkSettings(steps=1)
    )

    def estimate_gradient(params, index):
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            params[index] += delta
            losses.append(-np.log(np.abs(1 - targets - network.score(texts))).mean())
        return (losses[0] - losses[1]) / 2e-3

    word_indices = network.look_up(hash_word_buckets(texts))
    dense_grads, pooled_rows, row_grads = compute_gradients(
        network, word_indices, targets, np.ones(16)
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, pooled_rows, row_grads)
    layers = [network.kernels, network.biases, network.output, network.embeddings]
    for params, gradient in zip(
        layers, [*dense_grads[:3], embedding_grads], strict=True
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert estimate_gradient(params, index) == pytest.approx(
            gradient[index], rel=0.05
        )


def test_scores_are_independent_of_batching_and_chunking(model, monkeypatch):
    texts = ["", *TEXTS[:9], "", "grobnik"]
    unbatched_scores = [model.network.score(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(toxicity, "_POSITIONS_AT_ONCE", 7)
    assert model.network.score(pa.array(texts)) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, labels):
    docs_df = make_documents_df(spark, enumerate(TEXTS))
    baseline_model, repartitioned_model = (
        fit_toxicity(df, labels, max_rows=50)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert 30 < baseline_model.fitted_on.count() <= 50
    assert (
        baseline_model.network.embeddings == repartitioned_model.network.embeddings
    ).all()
    byte_limited_sample = collect_by_id(
        fit_toxicity(docs_df, labels, max_bytes=2000).fitted_on
    )
    assert 1500 < sum(len(TEXTS[i]) for i in byte_limited_sample) <= 2000


def test_oversized_text_does_not_evict_others_from_training_sample(spark, labels):
    first_id = (
        labels.dropna().orderBy(uniform(F.lit(0), F.col("doc_id"))).first().doc_id
    )
    texts = dict(enumerate(TEXTS))

    def get_training_ids(texts):
        docs_df = make_documents_df(spark, texts.items())
        settings = NetworkSettings(steps=1)
        return set(
            collect_by_id(
                fit_toxicity(docs_df, labels, settings, max_bytes=200_000).fitted_on
            )
        )

    baseline_ids = get_training_ids(texts)
    assert first_id in baseline_ids and len(baseline_ids) > 300
    for n_bytes in 199_999, 900_000:
        assert get_training_ids(texts | {first_id: "x" * n_bytes}) == baseline_ids - {
            first_id
        }
    with pytest.raises(ValueError, match="fits"):
        get_training_ids({first_id: "x" * 900_000})


def test_scores_match_reference_forward_pass(model):
    network = model.network
    embedding_by_bucket = dict(
        zip(network.buckets, network.embeddings[1:], strict=True)
    )
    width = len(network.kernels)
    padding_vector = network.embeddings[0]

    def forward(text):
        word_vectors = [
            embedding_by_bucket.get(bucket, padding_vector)
            for bucket in hash_word_buckets(pa.array([text])).values
        ]
        padded = [padding_vector] * width + word_vectors + [padding_vector] * width
        logit = network.intercept[0]
        for filter_index, (bias, weight) in enumerate(
            zip(network.biases, network.output, strict=True)
        ):
            conv_outputs = (
                sum(
                    network.kernels[i, filter_index] @ padded[start + i]
                    for i in range(width)
                )
                for start in range(len(word_vectors) + width)
            )
            logit += weight * max(max(conv_outputs) + bias, 0)
        return 1 / (1 + np.exp(-logit))

    texts = [*TEXTS[396:408], "", "vexmok", "unheard of"]
    assert network.score(pa.array(texts)) == pytest.approx(
        list(map(forward, texts)), rel=1e-3
    )


def test_calibrates_threshold_per_language(spark):
    scores = {"low": (0.1, 0.2), "high": (0.7995, 0.9), "plain": (0.1, 0.9)}
    records = [
        (lang, class_scores[label], label)
        for lang, class_scores in scores.items()
        for label in (0, 1)
    ] * 990
    scored_df = create_small_df(
        spark, [*records, ("few", 0.9, 0)], "lang string, score double, toxic int"
    )
    thresholds = dict(calibrate_thresholds(scored_df).collect())
    assert 0.1 < thresholds["low"] <= 0.2 and 0.7995 < thresholds["high"] <= 0.9
    assert thresholds["plain"] == thresholds["few"] == 0.5


def test_handles_edge_case_rows(spark, model, labels):
    records = [*EDGE_CASE_ROWS, (9, f"{EDGE_CASE_ROWS[3][1]} grobnik")]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, records), "score", "toxic", "threshold", "draw"
    )
    flagged_df = flag_toxicity(docs_df, model, labels.limit(0))
    results = collect_by_id(flagged_df)
    assert results[1].score == results[2].score == results[3].score < 0.1
    assert (flagged_df.count(), [i for i, row in results.items() if row.flagged]) == (
        len(records),
        [9],
    )
    assert score_toxicity(docs_df, model.network).first().draw == "mine"
    empty_model = fit_toxicity(docs_df.limit(0), labels.limit(0))
    assert (
        flag_toxicity(docs_df, empty_model, labels.limit(0))
        .where(F.col("flagged"))
        .collect()
        == []
    )
    assert (
        flag_toxicity(
            docs_df.limit(0), fit_toxicity(docs_df.limit(3), labels), labels
        ).collect()
        == []
    )


def test_job_accuracy_and_recall_on_held_out_split(spark, larger_data_dir):
    held_out_df = convolutional_toxicity(spark, larger_data_dir).where(
        F.col("held_out")
    )
    labeled_df = held_out_df.join(
        spark.read.parquet(f"{larger_data_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labeled_df.where(F.col("predicted") == F.col("toxic")).count()
        >= 0.92 * labeled_df.count()
    )
    toxic_df = labeled_df.where(F.col("toxic") == 1)
    assert toxic_df.where(F.col("predicted") == 1).count() >= toxic_df.count() / 2
