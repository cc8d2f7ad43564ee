"""Host-level quality filtering based on document failure rates.

Failure rates are noisy for hosts with few documents. Each host's rate is therefore shrunk towards
a beta prior estimated from all hosts (empirical Bayes), and only the smoothed rate is compared
with a rule's threshold. The text column is read once and never shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.llm.expressions import (
    WORD_PATTERN,
    column,
    text_digest,
    extract_registered_domain,
    extract_host,
    let,
    text_or_empty,
)
from vicinal.llm.frames import skew_safe_left_join, materialise

WINDOW_WORDS = 5
# Lower and upper bounds on the prior strength (alpha + beta), in documents.
PRIOR_STRENGTHS = (2.0, 1000.0)

_SYMBOL_PATTERN = "[#*$%&|<>]"


class Rule(NamedTuple):
    """A document failure condition defined on the columns of :func:`text_metrics`.

    A host is rejected if its smoothed failure rate exceeds ``max_host_rate``. Failing a ``base``
    rule also rejects the document itself, regardless of its host.
    """

    name: str
    fails: Column
    max_host_rate: float
    base: bool = False


def default_rules() -> list[Rule]:
    """Return the default rules. Only ``short`` and ``repetitive`` reject individual documents."""
    n_words = F.col("n_words")
    return [
        Rule("short", n_words < 10, 0.8, base=True),
        Rule(
            "repetitive", 100 * F.col("n_repeat_words") > 20 * n_words, 0.5, base=True
        ),
        Rule("symbols", 10 * F.col("n_symbols") > n_words, 0.5),
        Rule("repeated_lines", 50 * F.col("n_dup_lines") > n_words, 0.5),
        Rule(
            "word_length", ~F.col("word_chars").between(2 * n_words, 12 * n_words), 0.5
        ),
    ]


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, expressed as pseudo-counts of failures and passes."""

    alpha: float
    beta: float

    def shrink(self, failures: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.alpha) / (n_docs + self.alpha + self.beta)


def text_metrics(text: Column) -> Column:
    """Return a struct of five counts for a text, tokenised on ASCII whitespace.

    The fields are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the markup
    characters; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words covered by any 5-gram that occurs more than once.
    """

    def compute_metrics(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        text,
        lambda t: let(
            F.regexp_extract_all(t, F.lit(WORD_PATTERN), 0),
            lambda w: compute_metrics(t, w),
        ),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, which keeps the cost at O(n log n) for long texts.
    """

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda s, i: F.least(s - F.get(starts, i - 1), width)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        n_covered = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(_count_duplicates(ngrams) > 0, n_covered).otherwise(0)

    width = F.lit(WINDOW_WORDS)
    ngrams = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), ngram_at)
    return F.when(F.size(words) > width, let(ngrams, count_from_ngrams)).otherwise(0)


def fit_priors(hosts: DataFrame, n_rules: int) -> list[BetaPrior]:
    """Fit a prior per rule by beta-binomial moment matching on ``n_docs`` and ``failures``.

    Hosts are weighted equally so that a very large one cannot dominate the prior. The mean includes
    one pseudo-host with no failures, so that a single host is not shrunk towards its own rate.
    """
    rates = [F.col("failures")[i] / F.col("n_docs") for i in range(n_rules)]
    n_hosts, sampling_noise, means, variances = hosts.agg(
        F.count("*"),
        F.avg(1 / F.col("n_docs")),
        F.array(*map(F.avg, rates)),
        F.array(*map(F.var_samp, rates)),
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS

    def fit_prior(mean: float, variance: float | None) -> BetaPrior:
        strength = min_strength
        if variance is not None and 0 < mean < 1 and sampling_noise < 1:
            # Overdispersion: the share of between-host variance not explained by sampling noise.
            dispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
                1 - sampling_noise
            )
            strength = (
                min(max(1 / dispersion - 1, min_strength), max_strength)
                if dispersion > 0
                else max_strength
            )
        prior_mean = mean * n_hosts / (n_hosts + 1)
        return BetaPrior(prior_mean * strength, (1 - prior_mean) * strength)

    return [
        fit_prior(mean or 0.0, variance)
        for mean, variance in zip(means, variances, strict=True)
    ]


def evaluate_host_rules(doc_metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the document count, smoothed failure rates and violated rules per ``host_key``."""
    failures = F.array(*(F.count_if(rule.fails) for rule in rules))
    hosts = materialise(
        doc_metrics.where(F.col("host_key").isNotNull())
        .groupBy("host_key")
        .agg(F.count("*").alias("n_docs"), failures.alias("failures"))
    )
    rates = {
        rule.name: F.round(prior.shrink(F.col("failures")[i], F.col("n_docs")), 9)
        for i, (rule, prior) in enumerate(
            zip(rules, fit_priors(hosts, len(rules)), strict=True)
        )
    }
    violations = (
        F.when(rates[rule.name] > rule.max_host_rate, rule.name) for rule in rules
    )
    return hosts.select(
        "host_key",
        F.col("n_docs").alias("host_docs"),
        F.struct(*(rate.alias(name) for name, rate in rates.items())).alias(
            "host_rates"
        ),
        F.concat_ws(",", *violations).alias("host_broken_rules"),
    )


def judge_by_host(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    address_col: str = "source",
    pool_subdomains: bool = True,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Mark each document as kept unless it fails a base rule or its host is rejected.

    ``address_col`` holds URLs, host names or plain source names. With ``pool_subdomains``, hosts
    are grouped by registered domain, and names under ``public_suffixes`` such as ``github.io``
    remain separate. Returns one row per input row with ``doc_id``, ``host``, the
    :func:`text_metrics`, ``base_failed``, ``kept``, ``host_docs``, ``host_rates`` and
    ``host_broken_rules``. ``rules`` defaults to :func:`default_rules`.

    Null text is treated as empty and therefore too short; texts are never truncated. A row without
    an address has null host columns and is checked against the base rules only. Duplicate rows are
    counted separately, ids may be null, and a rate equal to its threshold passes. Other columns
    are ignored regardless of their names, and empty input gives an empty result.
    """
    rules = default_rules() if rules is None else rules
    if not rules:
        raise ValueError("At least one rule is needed")
    host = extract_host(text_or_empty(address_col))
    if pool_subdomains:
        host = let(host, lambda name: extract_registered_domain(name, public_suffixes))
    host = F.nullif(host, F.lit(""))
    doc_metrics = materialise(
        docs.select(
            column(id_col).alias("doc_id"),
            host.alias("host"),
            F.inline(F.array(text_metrics(text_or_empty(text_col)))),
        )
    )
    keyed = doc_metrics.withColumn("host_key", text_digest(F.col("host")))
    joined = skew_safe_left_join(
        keyed,
        evaluate_host_rules(keyed, rules),
        "host_key",
        "doc_id",
        64 + 32 * len(rules),
    )
    base_failed = reduce(or_, (rule.fails for rule in rules if rule.base), F.lit(False))
    return joined.select(
        *doc_metrics.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (F.coalesce("host_broken_rules", F.lit("")) == "")).alias(
            "kept"
        ),
        "host_docs",
        "host_rates",
        "host_broken_rules",
    )


def host_quality_rules(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the default quality rules to every document, using its source as the host."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    results = judge_by_host(docs, default_rules(), address_col="source")
    return materialise(results, output)


# DuckDB reference query for validating the metrics and base rules of host_quality_rules.
TEXT_METRICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
