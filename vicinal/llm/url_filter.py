"""Classify URLs by rules, falling back to two character-level language models.

One model is trained on allowed URLs and the other on blocked URLs. Both use Witten-Bell
interpolation across all n-gram orders and prune rare contexts, so the effective order varies by
character. A URL's score is the log-likelihood ratio per character. The models are n-gram tables
that stay distributed; only three statistics for the threshold are collected to the driver.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vicinal.llm.expressions import column, let, text_or_empty, uniform
from vicinal.llm.frames import skew_safe_left_join, materialise
from vicinal.plans.skew import salted_join

VERDICTS = ("allow", "block")

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\x02", "\x03"
# Alphabet size: printable ASCII minus uppercase, a space for all other characters, and _END.
_N_SYMBOLS = 94 - len(_ASCII_UPPERCASE) + 2
# Log ratios are summed as fixed-point integers so that scores do not depend on summation order.
_LOG_RATIO_SCALE = 1_000_000


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path after the first ``://``; empty if absent."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict must be one of {VERDICTS}")

    def match_rule(rule: UrlRule) -> Column:
        rule_host = rule.host.lower()
        matches = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.path)
        fields = F.lit(rule_host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(matches, F.struct(*fields))

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    no_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_rule)


def _extract_ngrams(url: Column, order: int) -> Column:
    """Return the URL's character n-grams as binary, which can be sliced in constant time."""
    normalised = F.lower(F.regexp_replace(url, "[^!-~]", " "))
    padded = F.concat(F.lit(_START * (order - 1)), normalised, F.lit(_END)).cast(
        "binary"
    )

    def slice_ngrams(padded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(padded) - order + 1)
        return F.transform(starts, lambda start: F.substring(padded, start, order))

    return let(padded, slice_ngrams)


def ngram_log_ratios(
    counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Return the block-to-allow ``log_ratio`` of the last symbol of each ``gram``.

    ``counts`` holds each n-gram's frequency under ``allow`` and ``block``, which may be zero. Each
    order is interpolated with the next lower one. The number of rows per window partition or join
    key is bounded by the alphabet size.
    """
    lower_order = None
    for length in range(1, order + 1):
        ngrams = counts.groupBy(F.substring("gram", -length, length).alias("gram")).agg(
            *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
        )
        if lower_order is None:
            ngrams = ngrams.withColumns(
                {f"p_{v}": F.lit(1 / _N_SYMBOLS) for v in VERDICTS}
            )
        else:
            ngrams = ngrams.withColumn("shorter", F.substring("gram", 2, length))
            ngrams = ngrams.join(
                lower_order.withColumnRenamed("gram", "shorter"), "shorter"
            )
        ngrams = ngrams.withColumn("context", F.substring("gram", 1, length - 1))
        lower_order = ngrams.select(
            "gram", *(_interpolated_probability(v, min_context_count) for v in VERDICTS)
        )
    return lower_order.select(
        "gram", F.log(F.col("p_block") / F.col("p_allow")).alias("log_ratio")
    )


def _interpolated_probability(verdict: str, min_context_count: int) -> Column:
    """Return the Witten-Bell interpolated probability.

    The lower-order weight grows with the number of distinct symbols that follow the context.
    """
    count = F.col(verdict)
    backoff_prob = F.col(f"p_{verdict}")
    context_window = Window.partitionBy("context")
    total = F.sum(count).over(context_window)
    n_distinct = F.count_if(count > 0).over(context_window)
    interpolated = F.when(
        total >= min_context_count,
        (count + n_distinct * backoff_prob) / (total + n_distinct),
    )
    return interpolated.otherwise(backoff_prob).alias(f"p_{verdict}")


def calibrate_block_threshold(
    held_out: DataFrame, max_false_blocks: float
) -> float | None:
    """Return the ``score`` above which to block, calibrated on held-out URLs with a ``label``.

    The threshold is the midpoint of the two classes' mean scores, raised if needed so that at most
    a ``max_false_blocks`` fraction of allowed URLs is blocked. Returns None if a class is missing
    or the models do not separate the classes.
    """
    allow_score, block_score = (
        F.when(F.col("label") == v, F.col("score")) for v in VERDICTS
    )
    # Rounding bounds the number of distinct values the exact percentile holds in memory.
    allow_quantile = (
        F.percentile(F.ceil(allow_score * 1000), 1 - max_false_blocks) / 1000
    )
    allow_mean, block_mean, min_threshold = held_out.agg(
        F.avg(allow_score), F.avg(block_score), allow_quantile
    ).first()
    if allow_mean is None or block_mean is None or block_mean <= allow_mean:
        return None
    return round(max((allow_mean + block_mean) / 2, min_threshold), 6)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    label_col: str | None = None,
    order: int = 5,
    min_context_count: int = 3,
    calibration_share: float = 0.2,
    max_false_blocks: float = 0.01,
) -> DataFrame:
    """Allow or block each URL by its longest matching rule, falling back to the models.

    The models are trained on all URLs that match a rule or that ``label_col`` marks as ``allow``
    or ``block``, except for a ``calibration_share`` held out to set the threshold. Returns one row
    per input row with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` in nats
    per character, and ``threshold``.

    A null URL is treated as empty, and URLs are never truncated. URLs are deduplicated for
    training and labelled as blocked if any duplicate is. A score equal to the threshold is allowed,
    as is every URL without a matching rule if :func:`calibrate_block_threshold` returns None. Ids
    may be null, other columns are ignored regardless of their names, and empty input gives an
    empty result.
    """
    if order < 1 or min_context_count < 1:
        raise ValueError("order and min_context_count must be positive")
    labelled_pages = _label_urls(pages, rules, id_col, url_col, label_col)
    distinct_urls = labelled_pages.groupBy("url").agg(
        F.bool_or(F.col("label") == "block").alias("blocked")
    )
    label = (
        F.when(F.col("blocked"), "block")
        .when(~F.col("blocked"), "allow")
        .alias("label")
    )
    # Materialise the URLs so that their generated ids stay stable.
    urls = materialise(
        distinct_urls.select(
            "url", label, F.monotonically_increasing_id().alias("url_no")
        )
    )
    held_out = uniform(F.col("url")) < calibration_share
    ngrams = urls.select(
        "url_no",
        F.when(~held_out, F.col("label")).alias("teaches"),
        F.explode(_extract_ngrams(F.col("url"), order)).alias("gram"),
    )
    counts = ngrams.groupBy("gram").agg(
        *(
            F.count_if(F.col("teaches") == verdict).alias(verdict)
            for verdict in VERDICTS
        )
    )
    log_ratios = materialise(
        ngram_log_ratios(materialise(counts), order, min_context_count)
    )
    scaled_sum = F.sum((F.col("log_ratio") * _LOG_RATIO_SCALE).cast("long"))
    scores = materialise(
        skew_safe_left_join(ngrams, log_ratios, "gram", "url_no", row_bytes=48 + order)
        .groupBy("url_no")
        .agg((scaled_sum / F.count("*") / _LOG_RATIO_SCALE).alias("score"))
    )
    scored = urls.join(scores, "url_no")
    threshold = calibrate_block_threshold(
        scored.where(held_out & F.isnotnull("label")), max_false_blocks
    )
    threshold_lit = F.lit(threshold).cast("double")
    model_verdict = F.when(F.col("score") > threshold_lit, "block").otherwise("allow")
    verdict = F.coalesce("fit.verdict", model_verdict).alias("verdict")
    return salted_join(
        labelled_pages, scored.select("url", "score"), "url", "page_id"
    ).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict,
        "score",
        threshold_lit.alias("threshold"),
    )


def _label_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    id_col: str,
    url_col: str,
    label_col: str | None,
) -> DataFrame:
    """Parse each URL and add its matching rule as ``fit`` and a nullable ``label``."""
    host, path = split_url(text_or_empty(url_col))
    parsed = pages.select(
        column(id_col).alias("page_id"),
        text_or_empty(url_col).alias("url"),
        host.alias("host"),
        path.alias("path"),
        F.when(
            text_or_empty(label_col).isin(*VERDICTS), text_or_empty(label_col)
        ).alias("label"),
    )
    with_rule = parsed.withColumn(
        "fit", longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    return with_rule.withColumn("label", F.coalesce("fit.verdict", "label"))


URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_model_filter(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to models trained on the matches."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    verdicts = filter_urls(pages, URL_RULES)
    return materialise(verdicts, output)


# DuckDB reference query for validating the rule that url_model_filter matches to each page.
URL_RULE_MATCHES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
           ('com', '/de/')
), parts AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""
