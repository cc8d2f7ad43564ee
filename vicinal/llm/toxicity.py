"""Score toxicity with a convolutional classifier and flag documents using per-language thresholds.

The network is trained on a bounded sample and uses only words as features. Executors score full
texts without a shuffle. Thresholds are calibrated on all labelled rows not used for training.

The architecture follows Kim (EMNLP 2014). Words are hashed into 2^32 buckets, of which only those
seen in training are stored; all others have zero embeddings. Filters of several widths are
convolved over the embeddings, followed by global max pooling and a logistic output layer.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vicinal.kernels.batches import concat_ranges
from vicinal.llm.buffers import (
    ArrayModel,
    sizes_to_offsets,
    hash_words,
    is_letter,
    lowercase_and_pad,
    pack_binary,
    slices,
    unpack_binary,
)
from vicinal.llm.expressions import column, text_digest, text_or_empty, uniform
from vicinal.llm.frames import (
    skew_safe_left_join,
    convert_column,
    lean_execution,
    materialise,
)
from vicinal.plans.sizing import create_small_df

_POSITIONS_AT_ONCE = 16_384
# Standard Adam decay rates.
_ADAM_BETAS = (0.9, 0.999)
_EMBEDDING_LR_MULTIPLIER = 30.0
# Pseudo-count of texts used to smooth each word's initial log-odds towards the base rate.
_SMOOTHING_TEXTS = 6

DEFAULT_THRESHOLD = 0.5
# Prior weight of the default threshold, in labelled rows of a language's minority class.
DEFAULT_THRESHOLD_ROWS = 10

_SCORE_BINS = 1000
# Texts larger than this fraction of the sample's byte budget are considered last.
_LARGE_TEXT_SHARE = 0.125


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    dims: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_texts_per_word: int = 2
    steps: int = 800
    batch_size: int = 32
    learning_rate: float = 0.02
    seed: int = 0


class Words(NamedTuple):
    """A ragged array of word ids: the flat values and the offsets that delimit each text."""

    values: np.ndarray
    bounds: np.ndarray

    def take(self, texts: np.ndarray) -> "Words":
        sizes = np.diff(self.bounds)[texts]
        return Words(
            self.values[concat_ranges(self.bounds[texts], sizes)],
            sizes_to_offsets(sizes),
        )


def hash_word_buckets(texts: pa.Array) -> Words:
    """Return the case-insensitive hash bucket of each word, defined as a run of letters."""
    data, offsets = lowercase_and_pad(texts)
    hashes, offsets = hash_words(data, offsets, is_letter(data))
    return Words((hashes >> np.uint64(32)).astype(np.uint32), offsets)


@dataclass
class Network(ArrayModel):
    """A convolutional text classifier.

    Row ``i + 1`` of ``embeddings`` corresponds to ``buckets[i]``, and row 0 is all zeros.
    ``kernels`` is indexed by offset, filter and dimension; narrower filters are padded with
    trailing zeros.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        rows, offsets = self.padded(self.look_up(hash_word_buckets(texts)))
        pooled = np.full((len(self.biases), len(texts)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _POSITIONS_AT_ONCE):
            end = min(start + _POSITIONS_AT_ONCE, offsets[-1])
            first_text = np.searchsorted(offsets, start, "right") - 1
            chunk_texts = slice(first_text, np.searchsorted(offsets, end))
            feature_maps = self.convolve(rows[start : end + len(self.kernels) - 1])
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[chunk_texts] - start, 0), axis=1
            )
            pooled[:, chunk_texts] = np.maximum(pooled[:, chunk_texts], chunk_max)
        return self.decide(pooled)[1]

    def look_up(self, words: Words) -> Words:
        """Map hash buckets to row indices of ``embeddings``."""
        indices = pc.index_in(pa.array(words.values), pa.array(self.buckets)).fill_null(
            -1
        )
        return Words(indices.to_numpy() + 1, words.bounds)

    def padded(self, words: Words) -> Words:
        """Zero-pad the texts so that no filter spans two texts and no text is empty."""
        padding = len(self.kernels)
        sizes = np.diff(words.bounds)
        offsets = sizes_to_offsets(sizes + padding)
        rows = np.zeros(offsets[-1] + padding - 1, np.intp)
        rows[concat_ranges(offsets[:-1] + padding, sizes)] = words.values
        return Words(rows, offsets)

    def convolve(self, rows: np.ndarray) -> np.ndarray:
        """Return each filter's output at every position where the widest filter fits."""
        embedded = self.embeddings.take(rows, axis=0)
        n_positions = len(rows) - len(self.kernels) + 1
        windows = np.hstack(
            [embedded[i : i + n_positions] for i in range(len(self.kernels))]
        )
        return np.hstack(self.kernels) @ windows.T

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations, indexed by filter and text, and the probabilities."""
        activations = np.maximum(pooled + self.biases[:, None], 0)
        logits = self.output.astype(np.float64) @ activations + self.intercept
        return activations, (1 + np.tanh(logits / 2)) / 2


def train(
    words: Words, labels: np.ndarray, weights: np.ndarray, settings: NetworkSettings
) -> Network:
    """Minimise weighted binary cross-entropy. With no training data, every score is low."""
    rng = np.random.default_rng(settings.seed)
    network = _initialise_network(words, labels, settings, rng)
    if len(labels) == 0:
        return network
    words = network.look_up(words)
    weights = weights / weights.mean()
    kernel_mask = network.kernels != 0
    dense_params = [network.kernels, network.biases, network.output, network.intercept]
    moments = [np.zeros((2, *param.shape)) for param in dense_params]
    for step in range(1, settings.steps + 1):
        batch = rng.choice(
            len(labels), min(settings.batch_size, len(labels)), replace=False
        )
        lr = settings.learning_rate * (1 - (step - 1) / settings.steps)
        texts = words.take(batch)
        gradients, rows, embedding_grads = compute_gradients(
            network, texts, labels[batch], weights[batch]
        )
        _adam_step(dense_params, gradients, moments, step, lr)
        network.kernels *= kernel_mask
        # Plain SGD updates a word in proportion to its evidence; Adam would overfit rare words.
        np.subtract.at(
            network.embeddings, rows, _EMBEDDING_LR_MULTIPLIER * lr * embedding_grads
        )
        network.embeddings[0] = 0
    return network


def compute_gradients(
    network: Network, words: Words, labels: np.ndarray, weights: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the mean loss's dense gradients, the affected embedding rows and their gradients.

    Max pooling backpropagates only through each filter's argmax window.
    """
    rows, offsets = network.padded(words)
    feature_maps = network.convolve(rows)
    text_ranges = zip(offsets, offsets[1:], strict=False)
    max_positions = np.stack(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in text_ranges
        ],
        1,
    )
    activations, scores = network.decide(
        np.take_along_axis(feature_maps, max_positions, axis=1)
    )
    logit_grads = (scores - labels) * weights / len(labels)
    pooled_grads = network.output[:, None] * logit_grads * (activations > 0)
    max_window_rows = rows[
        max_positions + np.arange(len(network.kernels))[:, None, None]
    ]
    kernel_grads = np.einsum(
        "ft,oftd->ofd", pooled_grads, network.embeddings[max_window_rows]
    )
    embedding_grads = np.einsum("ft,ofd->oftd", pooled_grads, network.kernels).astype(
        np.float32
    )
    return (
        [
            kernel_grads,
            pooled_grads.sum(axis=1),
            activations @ logit_grads,
            logit_grads.sum(),
        ],
        max_window_rows,
        embedding_grads,
    )


def _adam_step(
    parameters: Sequence[np.ndarray],
    gradients: Sequence[np.ndarray],
    moments: Sequence[np.ndarray],
    step: int,
    lr: float,
) -> None:
    for param, gradient, moment in zip(parameters, gradients, moments, strict=True):
        for i, decay in enumerate(_ADAM_BETAS):
            moment[i] = decay * moment[i] + (1 - decay) * gradient ** (i + 1)
        m_hat, v_hat = (
            moment[i] / (1 - decay**step) for i, decay in enumerate(_ADAM_BETAS)
        )
        param -= lr * m_hat / (np.sqrt(v_hat) + 1e-8)


def _initialise_network(
    words: Words,
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> Network:
    """Initialise small random weights, with each word's log-odds ratio in embedding dimension 0.

    With fully random initialisation, max pooling would rarely select the few predictive words.
    """
    text_ids = np.repeat(np.arange(len(labels), dtype=np.uint64), np.diff(words.bounds))
    word_text_pairs = np.sort(
        words.values.astype(np.uint64) << np.uint64(32) | text_ids
    )
    word_text_pairs = word_text_pairs[
        np.diff(word_text_pairs, prepend=word_text_pairs[:1] + np.uint64(1)) != 0
    ]
    buckets, bucket_starts, n_texts = np.unique(
        word_text_pairs >> np.uint64(32), True, return_counts=True
    )
    n_positive = np.add.reduceat(
        labels[word_text_pairs.astype(np.uint32)], bucket_starts, dtype=np.int64
    )
    base_rate = (n_positive.sum() + 1) / (n_texts.sum() + 2)
    positive_rate = (n_positive + _SMOOTHING_TEXTS * base_rate) / (
        n_texts + _SMOOTHING_TEXTS
    )
    log_odds_ratio = np.log(positive_rate / (1 - positive_rate)) - np.log(
        base_rate / (1 - base_rate)
    )
    in_vocab = n_texts >= settings.min_texts_per_word

    embeddings = rng.normal(0, 0.02, (in_vocab.sum() + 1, settings.dims))
    embeddings[0], embeddings[1:, 0] = 0, log_odds_ratio[in_vocab]
    widths = np.repeat(settings.widths, settings.filters_per_width)
    kernels = rng.normal(0, 0.2, (widths.max(), len(widths), settings.dims))
    kernels[:, :, 0] = rng.uniform(0.5, 1, kernels.shape[:2])
    kernels[np.arange(widths.max())[:, None] >= widths] = 0
    biases = rng.uniform(-2, 0, len(widths))
    output = np.full(len(widths), 0.1)
    weights = (
        np.float32(param) for param in (embeddings, kernels, biases, output, [-2.0])
    )
    return Network(buckets[in_vocab].astype(np.uint32), *weights)


class ToxicityModel(NamedTuple):
    """A trained network and the ``doc_id`` values of its training rows."""

    network: Network
    fitted_on: DataFrame


def _clean_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Deduplicate to one binary ``toxic`` label per ``doc_id``; conflicts resolve to toxic."""
    toxic = (column(label_col).cast("int") != 0).cast("int")
    valid_labels = labels.select(
        column(id_col).alias("doc_id"), toxic.alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
    calibration_share: float = 0.1,
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled ids whose full texts total at most ``max_bytes``.

    Sampling is stratified: each class gets up to half of the rows, and sample weights restore the
    true class balance. At least ``calibration_share`` of the labels are held out for
    :func:`calibrate_thresholds`. Labels that are null or match no document are ignored, and texts
    are deduplicated. Texts that exceed the remaining byte budget are skipped; ``ValueError`` is
    raised if that leaves a class with no examples.
    """
    valid_labels = _clean_labels(labels, id_col, label_col)
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    fractions = [
        min(1 - calibration_share, max_rows / 2 / class_counts.get(label, 1))
        for label in (0, 1)
    ]
    draw = (
        uniform(F.lit(settings.seed), F.col("doc_id"))
        / F.lit(fractions)[F.col("toxic")]
    )
    sampled_labels = (
        valid_labels.withColumn("draw", draw)
        .where(F.col("draw") < 1)
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    sample = materialise(texts.join(F.broadcast(sampled_labels), "doc_id").distinct())
    sample = sample.join(
        F.broadcast(_select_draws_within_budget(sample, max_bytes)), "draw"
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = pack_binary(*hash_word_buckets(batch["text"]))
            yield batch.select(["draw", "toxic"]).append_column("words", words)

    deduplicated = sample.groupBy("text", "toxic").agg(F.min("draw").alias("draw"))
    with lean_execution(docs.sparkSession):
        rows = deduplicated.mapInArrow(
            hash_batches, "draw double, toxic int, words binary"
        ).toArrow()
    rows = rows.sort_by([("draw", "ascending"), ("words", "ascending")])
    toxic = rows["toxic"].to_numpy()
    words = Words(*unpack_binary(rows["words"], np.uint32))
    network = train(words, toxic, 1 / np.array(fractions)[toxic], settings)
    return ToxicityModel(network, sample.select("doc_id"))


def _select_draws_within_budget(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily select ``draw`` values within the byte budget, in order, with large texts last."""
    sizes = sample.groupBy("draw", "toxic").agg(F.sum(F.octet_length("text"))).collect()
    sizes.sort(key=lambda row: (row[2] > _LARGE_TEXT_SHARE * max_bytes, row.draw))
    selected, remaining_bytes = [], max_bytes
    for draw, toxic, n_bytes in sizes:
        if n_bytes <= remaining_bytes:
            selected.append((draw, toxic))
            remaining_bytes -= n_bytes
    if missing_labels := {row.toxic for row in sizes} - {
        toxic for _, toxic in selected
    }:
        raise ValueError(
            f"No text with the label {min(missing_labels)} fits into {max_bytes} bytes"
        )
    return create_small_df(
        sample.sparkSession, selected, "draw double, toxic int"
    ).select("draw")


def score_toxicity(
    docs: DataFrame, network: Network, *, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with a ``score`` from 0 to 1, passing other columns through.

    Null and empty texts get the same low score as a text with no predictive words, and texts are
    never truncated. Each row is scored independently, including duplicates. An existing ``score``
    column is overwritten, and empty input gives an empty result.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(vars(network))

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(Network(**broadcast_weights.value).score(texts).round(6))]

    return convert_column(
        docs, text_col, text_or_empty(text_col), "score double", lambda: score_batch
    )


def calibrate_thresholds(labelled_scores: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximises F1 for ``toxic``, per ``lang``.

    Scores are first aggregated into 1,000 bins, so a language may have any number of rows. The
    default threshold is kept if it is optimal. Otherwise the midpoint of the best gap between
    scores is used, shrunk towards the default if the language has few rows of either class.
    """
    histogram = labelled_scores.groupBy(
        "lang", F.floor(F.col("score") * _SCORE_BINS).alias("step")
    ).agg(F.sum("toxic").alias("n_toxic"), F.count("*").alias("n_rows"))
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    n_toxic, n_rows = (F.sum(name).over(lang_window) for name in ("n_toxic", "n_rows"))
    f1 = (
        2
        * F.sum("n_toxic").over(desc_window)
        / (F.sum("n_rows").over(desc_window) + n_toxic)
    )
    # Every threshold down to just above the next non-empty bin flags the same rows.
    low = (F.lead("step", default=-1).over(desc_window) + 1) / _SCORE_BINS
    high = F.col("step") / _SCORE_BINS
    support = F.least(n_toxic, n_rows - n_toxic)
    shift = (
        ((low + high) / 2 - DEFAULT_THRESHOLD)
        * support
        / (support + DEFAULT_THRESHOLD_ROWS)
    )
    shift = F.when(F.lit(DEFAULT_THRESHOLD).between(low, high), 0.0).otherwise(shift)
    candidates = histogram.select("lang", f1.alias("f1"), shift.alias("shift"))
    best_shift = F.max_by("shift", F.struct("f1", -F.abs("shift"), "shift"))
    return candidates.groupBy("lang").agg(
        F.round(DEFAULT_THRESHOLD + best_shift, 6).alias("threshold")
    )


def flag_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "toxic",
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for each input row.

    Texts are handled as in :func:`score_toxicity`, and a score equal to the threshold is flagged.
    Null languages form a single group, and a language with no calibration labels uses the default
    threshold. Ids may be null, and other columns are ignored regardless of their names.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"),
        column(lang_col).alias("lang"),
        column(text_col).alias("text"),
    )
    scored = materialise(score_toxicity(texts, model.network))
    calibration_labels = _clean_labels(labels, id_col, label_col).join(
        model.fitted_on, "doc_id", "left_anti"
    )
    thresholds = calibrate_thresholds(
        scored.distinct().join(calibration_labels, "doc_id")
    )
    thresholds = materialise(thresholds.select(_language_key(), "threshold"))
    return (
        skew_safe_left_join(
            scored.select("*", _language_key()), thresholds, "key", "doc_id"
        )
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .select(*scored.columns, "threshold")
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )


def _language_key() -> Column:
    return text_digest(text_or_empty("lang")).alias("key")


def convolutional_toxicity(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation.

    ``predicted`` uses a fixed threshold of 0.5, and ``flagged`` uses the per-language threshold.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scores = flag_toxicity(docs, fit_toxicity(docs, labels), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )
    return materialise(scores, output)
