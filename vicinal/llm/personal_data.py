"""Detect and redact personal data (PII), along with terms that could re-identify it once masked.

Regular expressions detect the protected *entities*: e-mail and IP addresses, card and phone
numbers, and any names that the caller lists. Masking them is not enough if a text also contains a
term that is strongly correlated with the entity across the corpus. Following Sanchez and Batet,
"C-sanitized" (2016), the *disclosure* of an entity c by a term t is the fraction of c's information
content that t reveals:

    disclosure = PMI(c; t) / IC(c) = log(P(c | t) / P(c)) / -log P(c)

All probabilities are estimated from document frequencies over the whole corpus. A term above the
threshold is replaced by its most specific generalisation within the threshold, scored in the same
way, or removed if there is none. Only built-in Spark expressions are used, and only texts that
contain entities are shuffled.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.llm.expressions import column, text_digest, let, text_or_empty
from vicinal.llm.frames import skew_safe_left_join, fits_broadcast, materialise
from vicinal.llm.spans import (
    format_spans,
    match_end_offsets,
    filter_by_kind,
    replace_spans,
    drop_covered_spans,
)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_SPAN_BYTES = 96


class EntityType(NamedTuple):
    """A type of personal data, defined by the ``regex`` matches that pass the ``valid`` check.

    Only texts containing the ``hint`` substring are searched. Matches that ``identity`` normalises
    to the same value are treated as one entity.
    """

    kind: str
    regex: str
    hint: str = ""
    valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
        checksum = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of characters.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    EntityType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address),
    EntityType(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number, _extract_digits
    ),
    EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
    ),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for which entities to protect and how much disclosure to allow.

    Attributes:
        max_disclosure: Maximum fraction of an entity's information content that a term may reveal.
        min_texts: Minimum number of distinct texts in which a term and an entity must co-occur.
            Based on a single text, every rare word would appear to identify the entity.
        names: Additional entities of kind ``name``, matched case-insensitively as whole words.
        taxonomy: Maps lower-case terms to their generalisations, from most to least specific.
        stem_chars: Prefix length of a term's fallback generalisation, which ends in ``*``.
    """

    max_disclosure: float = 0.95
    min_texts: int = 2
    names: Sequence[str] = ()
    taxonomy: Mapping[str, Sequence[str]] = field(default_factory=dict)
    stem_chars: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.max_disclosure <= 1 or min(self.min_texts, self.stem_chars) < 1:
            raise ValueError(
                "max_disclosure must lie in (0, 1], and counts must be positive"
            )

    @property
    def entities(self) -> tuple[EntityType, ...]:
        if not any(self.names):
            return ENTITY_TYPES
        names = "|".join(
            map(re.escape, sorted(filter(None, self.names), key=len, reverse=True))
        )
        return (*ENTITY_TYPES, EntityType("name", rf"(?iU)(?<!\w)(?:{names})(?!\w)"))

    def ladder(self, term: Column) -> Column:
        """Return the lower-cased term followed by its generalisations, most specific first."""

        def build_hierarchy(term: Column) -> Column:
            stem = F.concat(F.substring(term, 1, self.stem_chars), F.lit("*"))
            if not self.taxonomy:
                return F.array(term, stem)
            items = ((name, list(broader)) for name, broader in self.taxonomy.items())
            hypernyms = F.try_element_at(
                F.create_map(*(F.lit(x) for item in items for x in item)), term
            )
            return F.concat(
                F.array(term), F.coalesce(hypernyms, F.array()), F.array(stem)
            )

        return let(F.lower(term), build_hierarchy)


def _make_span(kind: str, start: Column, end: Column, replacement: Column) -> Column:
    fields = {
        "kind": F.lit(kind),
        "start": start,
        "end": end,
        "replacement": replacement,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_matches(text: Column, entity: EntityType) -> Column:
    """Return the leftmost non-overlapping matches, with null for each that fails validation."""
    matches = F.when(
        text.contains(entity.hint), F.regexp_extract_all(text, F.lit(entity.regex), 0)
    )
    return F.transform(
        matches.otherwise(F.array()), lambda value: F.when(entity.valid(value), value)
    )


def find_entity_spans(
    text: Column, entities: Sequence[EntityType] = ENTITY_TYPES
) -> Column:
    """Return entity spans (``kind``, ``start``, ``end``, ``replacement``), grouped by kind."""

    def find_spans(text: Column, entity: EntityType) -> Column:
        def to_span(value: Column, end: Column) -> Column:
            return _make_span(
                entity.kind,
                end - F.length(value),
                end,
                F.lit(f"[{entity.kind.upper()}]"),
            )

        def locate_matches(matches: Column) -> Column:
            spans = F.zip_with(matches, match_end_offsets(text, entity.regex), to_span)
            valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
            return F.when(F.array_max(matches).isNotNull(), valid_spans).otherwise(
                F.array()
            )

        return let(_find_matches(text, entity), locate_matches)

    return let(
        text, lambda text: F.concat(*(find_spans(text, entity) for entity in entities))
    )


def _entity_keys(text: Column, entities: Sequence[EntityType]) -> Column:
    def hash_matches(entity: EntityType) -> Column:
        valid_matches = F.array_compact(_find_matches(text, entity))
        return F.transform(
            valid_matches, lambda v: F.xxhash64(F.lit(entity.kind), entity.identity(v))
        )

    return F.array_distinct(F.concat(*map(hash_matches, entities)))


def _explode_terms(
    texts: DataFrame, policy: DisclosurePolicy, *passthrough_cols: str
) -> DataFrame:
    """Explode each text into one hashed ``term`` row per distinct term or generalisation."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0))
    forms = F.array_distinct(F.flatten(F.transform(words, policy.ladder)))
    exploded = texts.select(*passthrough_cols, F.explode(forms).alias("form"))
    return exploded.select(*passthrough_cols, F.xxhash64("form").alias("term"))


def _group_entities_by_text_set(
    pii_texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the entity groups of each ``text_key``, with each group's document count.

    Entities that occur in exactly the same set of texts form a group, identified by ``circle``.
    They have identical counts, so a directory of thousands of addresses is joined to its terms only
    once.
    """
    text_entities = pii_texts.select(
        "text_key", "n_rows", F.explode("entities").alias("entity")
    )
    entity_stats = text_entities.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("text_key")).alias("circle"),
        F.sum("n_rows").alias("n_entity"),
        F.count("*").alias("n_texts"),
    )
    frequent_entities = materialise(
        entity_stats.where(F.col("n_texts") >= policy.min_texts)
    )
    members = skew_safe_left_join(
        text_entities, frequent_entities, "entity", "text_key"
    ).dropna(subset="circle")
    return members.select("text_key", "n_rows", "circle", "n_entity").distinct()


def _count_term_documents(
    texts: DataFrame, text_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the corpus-wide document frequency ``n_term`` of each candidate ``term``.

    Candidates are the terms that occur at least ``policy.min_texts`` times in ``text_terms``.
    """
    candidates = (
        text_terms.groupBy("term").count().where(F.col("count") >= policy.min_texts)
    )
    candidates = materialise(candidates.select("term"))
    terms = _explode_terms(texts, policy)
    n_term = F.count("*").alias("n_term")
    if fits_broadcast(candidates, row_bytes=32):
        return terms.join(F.broadcast(candidates), "term").groupBy("term").agg(n_term)
    return terms.groupBy("term").agg(n_term).join(candidates, "term")


def _find_revealing_terms(
    texts: DataFrame, pii_texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``text_key`` and ``term`` above the threshold for an entity in that text."""
    n_docs = float(texts.count())
    threshold = policy.max_disclosure
    entity_groups = materialise(_group_entities_by_text_set(pii_texts, policy))
    candidate_texts = materialise(
        pii_texts.join(entity_groups, "text_key", "left_semi").select(
            "text_key", "text"
        )
    )
    text_terms = _explode_terms(candidate_texts, policy, "text_key")
    text_terms = skew_safe_left_join(
        text_terms,
        materialise(_count_term_documents(texts, text_terms, policy)),
        "term",
        "text_key",
    )

    def exceeds_threshold(n_both: Column) -> Column:
        prior = F.col("n_entity") / n_docs
        return (
            F.log(n_both / F.col("n_term") / prior) > -threshold * F.log(prior) + 1e-9
        )

    # Prune terms too common to exceed the threshold even if every document with the entity had them.
    pairs = text_terms.join(entity_groups, "text_key").where(
        exceeds_threshold(F.col("n_entity"))
    )
    pairs = materialise(
        pairs.withColumn("pair", F.xxhash64("circle", "term")).drop("circle")
    )
    cooccurrences = pairs.groupBy("pair", "n_entity", "n_term").agg(
        F.sum("n_rows").alias("n_both"), F.count("*").alias("n_texts")
    )
    unsafe_pairs = cooccurrences.where(
        (F.col("n_texts") >= policy.min_texts) & exceeds_threshold(F.col("n_both"))
    )
    flagged_pairs = skew_safe_left_join(
        pairs,
        materialise(unsafe_pairs.select("pair", "n_both")),
        "pair",
        "text_key",
        32,
    )
    return flagged_pairs.dropna(subset="n_both").select("text_key", "term").distinct()


def _find_term_spans(
    pii_texts: DataFrame, revealing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the ``term_spans`` of each ``text_key``: its revealing terms and their replacements."""
    unsafe_terms = materialise(
        revealing_terms.select("text_key", F.xxhash64("text_key", "term").alias("use"))
    )
    unsafe_flags = unsafe_terms.select("use", F.lit(True).alias("unsafe"))

    def flag_unsafe(df: DataFrame, form: Column) -> DataFrame:
        keyed_df = df.withColumn("use", F.xxhash64("text_key", F.xxhash64(form)))
        return skew_safe_left_join(keyed_df, unsafe_flags, "use", "end", 32).drop("use")

    text = F.col("text")
    words = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0),
        match_end_offsets(text, TERM_PATTERN),
    )
    affected_texts = pii_texts.join(
        unsafe_terms.select("text_key").distinct(), "text_key"
    )
    occurrences = affected_texts.select(
        "text_key", F.inline(words).alias("word", "end")
    )
    unsafe_words = (
        flag_unsafe(occurrences, F.lower("word")).where(F.col("unsafe")).drop("unsafe")
    )
    generalisations = unsafe_words.select(
        "*", F.posexplode(policy.ladder(F.col("word"))).alias("rung", "form")
    )
    first_safe_form = F.min_by("form", F.when(F.isnull("unsafe"), F.col("rung")))
    replacements = (
        flag_unsafe(generalisations, F.col("form"))
        .groupBy("text_key", (F.col("end") - F.length("word")).alias("start"), "end")
        .agg(
            F.coalesce(first_safe_form, F.lit(REDACTION_PLACEHOLDER)).alias(
                "replacement"
            )
        )
    )
    span = _make_span(TERM_KIND, F.col("start"), F.col("end"), F.col("replacement"))
    return replacements.groupBy("text_key").agg(
        F.collect_list(span).alias("term_spans")
    )


def find_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` column with the entity and revealing-term spans of each full text.

    Each span has ``kind``, ``start``, ``end`` and ``replacement``. Offsets are zero-based code
    points with exclusive ends, and spans are sorted by start, longest first. Entity types are
    matched independently, so spans of different kinds may overlap. A term gets a span of kind
    ``term`` only if the text contains the entity it reveals and no other span covers it. Texts
    without entities therefore have no spans.

    Null and empty texts have no spans, and a disclosure equal to the threshold is allowed.
    Duplicate rows each count towards the probabilities, but only once towards ``min_texts``. Ids
    may be null. Other columns pass through, except that an existing ``personal_data`` column is
    overwritten. An empty input returns an empty result.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    entity_keys = let(F.col("text"), lambda text: _entity_keys(text, policy.entities))
    text_counts = (
        texts.where(F.size(entity_keys) > 0)
        .groupBy("text")
        .agg(F.count("*").alias("n_rows"))
    )
    pii_texts = materialise(
        text_counts.withColumns(
            {"text_key": text_digest(F.col("text")), "entities": entity_keys}
        )
    )
    term_spans = materialise(
        _find_term_spans(
            pii_texts, _find_revealing_terms(texts, pii_texts, policy), policy
        )
    )
    (mean_spans,) = term_spans.agg(F.ceil(F.avg(F.size("term_spans")))).first()

    text = text_or_empty(text_col)
    rows = docs.select(
        F.struct("*").alias("row"),
        column(id_col).alias("doc_id"),
        text_digest(text).alias("text_key"),
        find_entity_spans(text, policy.entities).alias("spans"),
    )
    rows = skew_safe_left_join(
        rows, term_spans, "text_key", "doc_id", _SPAN_BYTES * (1 + (mean_spans or 0))
    )
    spans = _sort_by_start(F.concat("spans", F.coalesce("term_spans", F.array())))
    row = F.col("row").withField("personal_data", drop_covered_spans(spans, TERM_KIND))
    return rows.select(row.alias("row")).select("row.*")


def _sort_by_start(spans: Column) -> Column:
    def add_sort_key(span: Column, index: Column) -> Column:
        fields = {
            "start": span["start"],
            "shortness": -span["end"],
            "place": index,
            "span": span,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def sanitise_texts(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Redact every span from :func:`find_personal_data`; overlapping spans share a replacement.

    Texts without entities, including null texts, are unchanged, as are all other columns. No rows
    are added or dropped.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        column(id_col).alias("doc_id"),
        column(text_col).alias("text"),
    )
    redacted_text = replace_spans(
        text_or_empty("text"), F.col("personal_data"), lambda span: span["replacement"]
    )
    row = F.col("row").withField(f"`{text_col}`", F.coalesce(redacted_text, "text"))
    return find_personal_data(rows, policy).select(row.alias("row")).select("row.*")


def disclosure_scan(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Report each document's personal data spans as ``kind:start:end``, with counts by kind.

    ``base_sha256`` hashes only the built-in entity spans, which do not depend on other documents.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    entity_spans = {
        entity.kind: filter_by_kind("personal_data", entity.kind)
        for entity in ENTITY_TYPES
    }
    term_spans = filter_by_kind("personal_data", TERM_KIND)
    report = find_personal_data(docs).select(
        "doc_id",
        *(
            F.size(spans).cast("long").alias(f"n_{kind}")
            for kind, spans in entity_spans.items()
        ),
        F.sha2(format_spans(F.concat(*entity_spans.values())), 256).alias(
            "base_sha256"
        ),
        format_spans(F.concat(*entity_spans.values(), term_spans)).alias("spans"),
        F.size(term_spans).cast("long").alias(f"n_{TERM_KIND}"),
    )
    return materialise(report, output)
