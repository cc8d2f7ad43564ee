"""Test helpers for synthetic text, small document tables and edge-case rows."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_query_plan
from vicinal.plans.sizing import create_small_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh ly".split(),
    "de": "sch ei ung keit ü ö ach pf tz zu ge ß".split(),
    "fr": "eau oi é è eux ou qu ç elle aux ê ai".split(),
}


def generate_text(n_words: int, seed: int, lang: str = "en") -> str:
    rng = Random(f"{lang}{seed}")
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_small_df(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \n\t ", "en", ""),
    (4, generate_text(60_000, 4), "en", "web"),
    (5, generate_text(40, 5), "en", "web"),
    (5, generate_text(40, 5), "en", "web"),
    (None, generate_text(40, 6), "en", None),
    (None, generate_text(40, 7), None, "web"),
    (-(2**63), generate_text(40, 8, "de") + " 𝒳\u00a0😀", "de", "web"),
]


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output and common internal column names, set to ``mine``."""
    internal_names = ("row", "key", "node", "text_key", "count", "_salt", "_hot", "a.b")
    return df.withColumns({name: F.lit("mine") for name in (*names, *internal_names)})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        marker in get_query_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
