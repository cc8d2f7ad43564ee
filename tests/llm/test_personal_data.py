import hashlib
import math
import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)
from vicinal.llm import frames
from vicinal.llm.personal_data import (
    DisclosurePolicy,
    disclosure_scan,
    find_personal_data,
    sanitise_texts,
)

# All addresses, numbers, names and diagnoses in this module are synthetic test data.
CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def is_card(value):
    luhn_terms = (
        int(digit) << position % 2
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def brute_force_sensitive_terms(texts, max_disclosure=0.95):
    """Return the (start, end, replacement) spans of the sensitive terms in each text."""

    def get_generalizations(word):
        return [word.lower(), f"{word.lower()[:3]}*"]

    def normalize_entity(kind, value):
        return kind, (
            extract_digits(value) if kind in ("card", "phone") else value.lower()
        )

    words = {text: list(re.finditer(r"[^\W_]+", text)) for text in texts}
    terms = {
        text: {form for word in words[text] for form in get_generalizations(word[0])}
        for text in words
    }
    entities = {
        t: {normalize_entity(kind, t[a:b]) for kind, a, b in brute_force_pii_spans(t)}
        for t in words
    }
    doc_counts = Counter(
        item for text in texts for item in terms[text] | entities[text]
    )
    pair_counts = Counter(
        pair for text in texts for pair in product(entities[text], terms[text])
    )
    distinct_text_counts = Counter(
        pair for text in words for pair in product(entities[text], terms[text])
    )

    def discloses(entity, term):
        prior = doc_counts[entity] / len(texts)
        pmi = math.log(pair_counts[entity, term] / doc_counts[term] / prior)
        return (
            distinct_text_counts[entity, term] > 1
            and pmi > -max_disclosure * math.log(prior) + 1e-9
        )

    def find_term_spans(text):
        for word in words[text] if entities[text] else ():
            safe_forms = [
                f
                for f in get_generalizations(word[0])
                if not any(discloses(e, f) for e in entities[text])
            ]
            within_entity = (
                a <= word.start() and word.end() <= b
                for _, a, b in brute_force_pii_spans(text)
            )
            if word[0].lower() not in safe_forms and not any(within_entity):
                yield *word.span(), [*safe_forms, "[REMOVED]"][0]

    return [list(find_term_spans(text)) for text in texts]


def scan_texts(spark, texts, policy=DisclosurePolicy()):
    results = collect_by_id(
        find_personal_data(make_documents_df(spark, enumerate(texts)), policy)
    )
    return [results[i].personal_data for i in range(len(texts))]


def test_entity_spans_match_brute_force(spark):
    rng = Random(0)
    fragments = [
        *"a@b.c _ @ . 1.2 255 256 0 +1".split(),
        " ",
        "-",
        "(55)",
        CARD_NUMBER,
        "😀",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 30)) for i in range(900)]
    texts += [
        "a@b.c_d@e.f",
        "00000000000000000001.2.3.4.5.6.7.8",
        f"{CARD_NUMBER} 0",
        "+1 (017) 555-7713",
    ]
    for text, spans in zip(texts, scan_texts(spark, texts), strict=True):
        assert sorted(s[:3] for s in spans if s.kind != "term") == sorted(
            brute_force_pii_spans(text)
        )


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000 + ".",
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
    ]
    assert [[s[:3] for s in spans] for spans in scan_texts(spark, texts)] == [
        *([], [], []),
        [("email", 0, 200_003)],
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_sensitive_terms_match_brute_force(
    spark, monkeypatch, many_partitions, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(1)

    def describe_person(person_id):
        quasi_identifiers = f"Quirk{person_id} {person_id}x{person_id} club{person_id // 2} town{person_id % 3}".split()
        return " ".join(
            [*rng.sample(quasi_identifiers, 3), f"user{person_id}@example.com"]
        )

    texts = [
        f"{generate_text(12, i)} {describe_person(i % 12) * (i % 5 < 2)}"
        for i in range(150)
    ]
    texts += [texts[0]] * 20 + ["quirk3 alone"]
    expected = brute_force_sensitive_terms(texts, 0.75)
    replacements = {span[2] for spans in expected for span in spans}
    assert {"[REMOVED]", "qui*", "clu*"} <= replacements
    results = scan_texts(spark, texts, DisclosurePolicy(max_disclosure=0.75))
    assert [[s[1:] for s in spans if s.kind == "term"] for spans in results] == expected


def test_generalizes_terms_to_first_safe_taxonomy_level(spark):
    taxonomy = {"zorbitis": ["zorbosis", "illness"], "flu": ["illness"]}
    texts = [
        "Ann Lee has zorbitis",
        "ANN LEE has zorbitis in 90210",
        "ann lee in 90210",
    ]
    texts += [f"Joann Leeds has flu in 902{i}" for i in range(30, 50)]
    policy = DisclosurePolicy(names=["Ann Lee"], taxonomy=taxonomy)
    results = collect_by_id(
        sanitise_texts(make_documents_df(spark, enumerate(texts)), policy)
    )
    redacted_texts = [
        "[NAME] has illness",
        "[NAME] has illness in 902*",
        "[NAME] in 902*",
    ]
    assert [results[i].text for i in range(len(texts))] == redacted_texts + texts[3:]


def test_handles_edge_case_rows(spark):
    records = [*EDGE_CASE_ROWS, *[(None, f"{EDGE_CASE_ROWS[3][1]} {CARD_NUMBER}")] * 2]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, records), "personal_data", "spans", "term"
    )
    pii_df = find_personal_data(docs_df)
    assert not uses_python_udf(pii_df)
    assert sorted(len(row.personal_data) for row in pii_df.collect()) == [0] * 9 + [
        1,
        1,
    ]
    redacted_df = sanitise_texts(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert Counter(
        (row.text, row.personal_data) for row in redacted_df.collect()
    ) == Counter(
        (row[1] and row[1].replace(CARD_NUMBER, "[CARD]"), "mine") for row in records
    )
    assert sanitise_texts(docs_df.limit(0)).collect() == []


def test_job_lists_sensitive_terms_after_entities(spark, tmp_path):
    texts = [
        f"the {CARD_NUMBER} of zorblat a@b.cc",
        "a@b.cc is the Zorblat",
        "the end of it is",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = collect_by_id(disclosure_scan(spark, str(tmp_path)))
    expected_spans = ["email:35:41,card:4:23,term:27:34", "email:0:6,term:14:21", ""]
    assert [results[i].spans for i in range(len(texts))] == expected_spans


def test_job_matches_brute_force(spark, any_data_dir):
    results = collect_by_id(disclosure_scan(spark, any_data_dir))
    docs = spark.read.parquet(f"{any_data_dir}/documents.parquet").collect()
    for doc, terms in zip(
        docs, brute_force_sensitive_terms([doc.text or "" for doc in docs]), strict=True
    ):
        spans, row = brute_force_pii_spans(doc.text or ""), results[doc.doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(
            formatted_spans + [f"term:{start}:{end}" for start, end, _ in terms]
        )
