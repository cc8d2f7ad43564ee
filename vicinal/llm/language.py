"""Language identification that combines evidence from text, markup, top-level domain and host.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the corpus itself by summing the text-only probabilities.
A host's distribution is smoothed towards its domain's, the domain's towards its TLD's, and the
TLD's towards the corpus distribution, biased by the TLD's country. The text likelihood therefore
dominates for long texts and the priors for short ones. Texts are read once and never shuffled.

The text likelihood is naive Bayes over hashed trigrams of UTF-8 bytes.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.kernels.batches import to_vector_column
from vicinal.llm.buffers import ArrayModel, is_letter, lowercase_and_pad, slices
from vicinal.llm.expressions import (
    column,
    text_digest,
    extract_registered_domain,
    sampling_threshold,
    extract_host,
    let,
    mapped,
    extract_tld,
    text_or_empty,
    uniform,
)
from vicinal.llm.frames import (
    skew_safe_left_join,
    convert_column,
    lean_execution,
    filter_documents_by_keys,
    materialise,
)

# ISO 639 code for an undetermined language; also used for languages missing from the model.
UNDETERMINED = "und"
MAX_LANGUAGES = 255

_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
# Probability mass that each language spreads uniformly, to smooth over unseen trigrams.
_UNSEEN_TRIGRAM_WEIGHT = 0.05
# Each byte appears in three trigrams, so their evidence is far from independent.
_TRIGRAM_OVERLAP = 3

# Weight of the parent level's distribution, as a pseudo-count of documents.
SMOOTHING_DOCS = 10.0
# Priors, refined by corpus counts: how often markup is correct, and a country's main language used.
MARKUP_PRIOR_WEIGHT = 0.8
COUNTRY_PRIOR_WEIGHT = 0.6
# Maps each country-code TLD to the country's main language.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
    "us": "en",
}

_LANGUAGE_TAG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
_GROUPING_COLUMNS = ("declared", "suffix", "domain", "host")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's trigram bucket and the text offsets. Letterless trigrams hash to 0."""
    data, offsets = lowercase_and_pad(texts)
    letters = np.concatenate([data * is_letter(data), np.zeros(2, np.uint8)]).astype(
        np.uint32
    )
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
    return (codes * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)).astype(
        np.intp
    ), offsets


@dataclass(frozen=True)
class LanguageModel(ArrayModel):
    """Naive Bayes language classifier over hashed byte trigrams.

    ``log_ratios`` has one row per language, with each bucket's log probability relative to uniform.
    The first language is ``UNDETERMINED``, a uniform baseline predicted when no other one fits.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_col: str = "text",
        label_col: str = "lang",
        rows_per_language: int = 5000,
    ) -> Self:
        """Train on a sample of about ``rows_per_language`` distinct, untruncated texts per label.

        Texts are deduplicated, and rows without a label or without letters are ignored. If no text
        has letters, the model contains only ``UNDETERMINED``. Raises ``ValueError`` if there are
        usable texts but none is labelled, since that model would reject them all, or if there are
        more than ``MAX_LANGUAGES`` labels.
        """
        valid_df = docs.select(
            F.lower(text_or_empty(label_col)).alias("label"),
            text_or_empty(text_col).alias("text"),
        ).where(F.col("text").rlike(r"\p{L}"))
        labelled_df = valid_df.where(~F.col("label").isin("", UNDETERMINED))
        sample_key = uniform("text")
        thresholds_df = labelled_df.groupBy("label").agg(
            sampling_threshold(sample_key, rows_per_language)
        )
        thresholds = dict(thresholds_df.orderBy("label").take(MAX_LANGUAGES + 1))
        if len(thresholds) > MAX_LANGUAGES:
            raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")
        if not thresholds and not valid_df.isEmpty():
            raise ValueError(
                f"No text has a language in {label_col}; fit on a labelled table"
            )
        label_ids = {label: index for index, label in enumerate(thresholds)}
        sample_df = labelled_df.where(
            sample_key <= mapped(F.col("label"), thresholds, 0.0)
        )
        sample_df = sample_df.select(
            mapped(F.col("label"), label_ids, 0).alias("number"), "text"
        )
        counts = _count_trigrams(sample_df.distinct(), len(thresholds))
        has_trigrams = counts.any(axis=1)
        ratios = counts[has_trigrams] / counts[has_trigrams].mean(axis=1, keepdims=True)
        log_ratios = np.log(
            (1 - _UNSEEN_TRIGRAM_WEIGHT) * ratios + _UNSEEN_TRIGRAM_WEIGHT
        )
        log_ratios[:, 0] = 0
        languages = (
            UNDETERMINED,
            *(label for label in thresholds if has_trigrams[label_ids[label]]),
        )
        return cls(
            languages, np.vstack([np.zeros(_N_BUCKETS), log_ratios], dtype=np.float32)
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language matrix of log likelihoods relative to ``UNDETERMINED``."""
        buckets, offsets = _hash_trigrams(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for index, weights in enumerate(self.log_ratios[1:], 1):
            totals[:, index] = np.add.reduceat(weights.take(buckets), offsets[:-1])
        return totals / _TRIGRAM_OVERLAP


def _count_trigrams(sample_df: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_languages * _N_BUCKETS, np.int64)
        for batch in slices(batches, "text"):
            buckets, offsets = _hash_trigrams(batch["text"])
            row_starts = np.repeat(
                batch["number"].to_numpy() * _N_BUCKETS, np.diff(offsets)
            )
            np.add.at(counts, row_starts + buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    with lean_execution(sample_df.sparkSession):
        cells = (
            sample_df.mapInArrow(count_partition, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
    counts = np.zeros((n_languages, _N_BUCKETS))
    counts.ravel()[cells[0].to_numpy()] = cells[1].to_numpy()
    counts[:, 0] = 0
    return counts


def extract_declared_language(markup: Column) -> Column:
    """Return the primary language tag from ``<html>``, falling back to ``<meta>``, or null."""
    matches = (
        F.regexp_extract(markup, pattern, 1) for pattern in _LANGUAGE_TAG_PATTERNS
    )
    return F.lower(F.coalesce(*(F.nullif(tag, F.lit("")) for tag in matches)))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    address_col: str | None = "source",
    markup: bool = False,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.65,
    public_suffixes: Collection[str] = (),
) -> DataFrame:
    """Predict each document's language, marking it ``kept`` if wanted and confident enough.

    With ``markup``, texts are treated as HTML: tags are stripped before scoring, and the declared
    language is used as evidence. ``address_col`` holds URLs, host names or plain source names. Each
    input row yields one row of ``doc_id``, ``language``, ``confidence``, ``kept``,
    ``text_language`` (the text-only prediction), ``declared``, ``host`` and ``text_key``. Sites
    under one of the ``public_suffixes``, such as ``github.io``, are separate domains with their
    own priors.

    Null, empty and letterless texts get ``und`` with confidence 0; ``und`` is never kept. Long
    texts are not truncated. A missing address or declaration contributes no evidence. Ties are
    broken by the model's language order. Duplicate rows are each counted, ids may be null, other
    columns are ignored whatever their names, and empty input gives an empty result.
    """
    content = text_or_empty(text_col)
    features_df = docs.select(
        column(id_col).alias("doc_id"),
        text_digest(content).alias("text_key"),
        F.nullif(extract_host(text_or_empty(address_col)), F.lit("")).alias("host"),
        F.lit(extract_declared_language(content) if markup else None)
        .cast("string")
        .alias("declared"),
        (F.regexp_replace(content, _MARKUP_PATTERN, " ") if markup else content).alias(
            "text"
        ),
    )
    fused_df = _fuse_evidence(
        materialise(_with_text_likelihoods(features_df, model)),
        model.languages,
        public_suffixes,
    )

    def predict_language(probs_col: str) -> Column:
        best_index = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        language = F.element_at(F.lit(list(model.languages)), best_index)
        return F.when(F.col("has_letters"), language).otherwise(UNDETERMINED)

    allowed_languages = [
        name for name in model.languages[1:] if wanted is None or name in wanted
    ]
    confidence = F.when(
        F.col("has_letters"), F.round(F.array_max("fused"), 6)
    ).otherwise(0.0)
    return fused_df.select(
        "doc_id",
        predict_language("fused").alias("language"),
        confidence.alias("confidence"),
        (
            predict_language("fused").isin(allowed_languages)
            & (confidence >= min_confidence)
        ).alias("kept"),
        predict_language("by_text").alias("text_language"),
        "declared",
        "host",
        "text_key",
    )


def drop_rejected_languages(
    docs: DataFrame,
    predictions_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents rejected by :func:`identify_languages`, preserving all columns.

    Rows with the same id and text are all dropped if any one of them is rejected.
    """
    rejected_df = materialise(
        predictions_df.where(~F.col("kept")).select("doc_id", "text_key").distinct()
    )
    return filter_documents_by_keys(docs, rejected_df, "left_anti", id_col, text_col)


def _with_text_likelihoods(features_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``by_text`` (likelihoods normalised to sum to 1) and ``has_letters``."""
    broadcast_ratios = features_df.sparkSession.sparkContext.broadcast(model.log_ratios)
    languages = model.languages

    def score(texts: pa.Array) -> list[pa.Array]:
        logits = LanguageModel(languages, broadcast_ratios.value).log_likelihoods(texts)
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return [
            to_vector_column(odds / odds.sum(axis=1, keepdims=True)),
            pa.array(logits.any(axis=1)),
        ]

    added_ddl = "by_text array<double>, has_letters boolean"
    return convert_column(features_df, "text", F.col("text"), added_ddl, lambda: score)


def _fuse_evidence(
    evidence_df: DataFrame, languages: tuple[str, ...], public_suffixes: Collection[str]
) -> DataFrame:
    """Add ``fused``, the posterior probability of each language given all the evidence."""
    n_languages = len(languages)
    suffix = F.nullif(extract_tld(F.col("host")), F.lit(""))
    domain = extract_registered_domain(F.col("host"), public_suffixes)
    df = evidence_df.withColumns({"suffix": suffix, "domain": domain})
    soft_counts = F.array(*(F.sum(F.col("by_text")[i]) for i in range(n_languages)))
    scored_df = df.where(F.col("has_letters"))
    corpus_counts = (
        np.array([total or 0.0 for total in scored_df.agg(soft_counts).first()[0]]) + 1
    )
    group_counts_df = materialise(
        scored_df.unpivot("by_text", list(_GROUPING_COLUMNS), "grouping", "name")
        .where(F.col("name").isNotNull())
        .groupBy("grouping", text_digest(F.col("name")).alias("key"))
        .agg(soft_counts.alias("counts"))
    )
    doc_probs = F.when(F.col("has_letters"), F.col("by_text")).otherwise(
        F.lit([0.0] * n_languages)
    )
    for grouping in _GROUPING_COLUMNS:
        lookup_df = group_counts_df.where(F.col("grouping") == grouping).drop(
            "grouping"
        )
        df = df.withColumn("key", text_digest(F.col(grouping)))
        df = skew_safe_left_join(df, lookup_df, "key", "doc_id", 64 + 8 * n_languages)
        df = df.withColumn(f"in_{grouping}", F.col("counts")).drop("key", "counts")

    corpus_prior = F.lit((corpus_counts / corpus_counts.sum()).tolist())
    prior = _url_prior(corpus_prior, doc_probs, languages)
    factors = _elementwise_product(
        prior, _declaration_likelihood(corpus_prior, doc_probs, languages)
    )
    return df.withColumn(
        "fused", _normalise(_elementwise_product(factors, F.col("by_text")))
    )


def _url_prior(
    corpus_prior: Column, doc_probs: Column, languages: tuple[str, ...]
) -> Column:
    """Return P(language | address). Each level excludes its child's counts to avoid double counting."""
    country_language = mapped(F.col("suffix"), COUNTRY_LANGUAGES, None)
    in_model = country_language.isin(list(languages))
    prior = F.when(
        in_model,
        _bias_towards_language(
            corpus_prior, country_language, COUNTRY_PRIOR_WEIGHT, languages
        ),
    ).otherwise(corpus_prior)
    host = F.coalesce("in_host", doc_probs)
    domain = F.coalesce("in_domain", host)
    for counts, child_counts in (
        (F.coalesce("in_suffix", domain), domain),
        (domain, host),
        (host, doc_probs),
    ):
        prior = _smooth_counts(counts, child_counts, prior)
    return prior


def _declaration_likelihood(
    corpus_prior: Column, doc_probs: Column, languages: tuple[str, ...]
) -> Column:
    """Return P(declared | language) up to a constant, as P(language | declared) / P(language).

    This down-weights boilerplate tags that templates put on pages of every language.
    """
    declared = F.col("declared")
    language = F.when(declared.isin(list(languages)), declared).otherwise(UNDETERMINED)
    markup_prior = _bias_towards_language(
        corpus_prior, language, MARKUP_PRIOR_WEIGHT, languages
    )
    posterior = _smooth_counts(
        F.coalesce("in_declared", doc_probs), doc_probs, markup_prior
    )
    return F.zip_with(
        F.when(declared.isNull(), corpus_prior).otherwise(posterior),
        corpus_prior,
        F.try_divide,
    )


def _bias_towards_language(
    probs: Column, language: Column, weight: float, languages: tuple[str, ...]
) -> Column:
    return F.zip_with(
        probs,
        F.lit(list(languages)),
        lambda prob, name: (1 - weight) * prob
        + F.when(name == language, weight).otherwise(0.0),
    )


def _smooth_counts(counts: Column, excluded_counts: Column, prior: Column) -> Column:
    remaining = F.zip_with(
        counts,
        excluded_counts,
        lambda count, excluded: F.greatest(count - excluded, F.lit(0.0)),
    )
    return _normalise(
        F.zip_with(remaining, prior, lambda n, prob: n + SMOOTHING_DOCS * prob)
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _normalise(weights: Column) -> Column:
    def scale(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(weights, scale)


def fused_language_id(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on the document labels and predict the language of every document and page.

    Each row has either a ``doc_id`` or a ``page_id``. Pages provide markup and URLs as evidence;
    documents only have a source, which is used as the host.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    model = LanguageModel.fit(docs)
    doc_predictions = identify_languages(docs, model)
    page_predictions = identify_languages(
        pages, model, id_col="page_id", text_col="html", address_col="url", markup=True
    ).withColumnRenamed("doc_id", "page_id")
    predictions_df = doc_predictions.unionByName(
        page_predictions, allowMissingColumns=True
    ).drop("text_key")
    return materialise(predictions_df, output)
