"""From raw documents to the token ids of a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema; extra columns are dropped. Texts are never truncated,
and empty input produces empty output at every stage.

    python corpus_pipeline.py data/ --output tokens/
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.llm.bpe import compile_lexicon, encode_texts, tokenizer_path
from vicinal.llm.frames import ScratchTableTracker, materialise
from vicinal.llm.language import (
    LanguageModel,
    drop_rejected_languages,
    identify_languages,
)
from vicinal.llm.mixing import RECIPE, identity, mix_sources, with_reading_order
from vicinal.llm.near_duplicates import drop_near_duplicates
from vicinal.llm.secret_scan import SecretModel, labelled_samples, redact_secrets
from vicinal.session import get_session
from vicinal.sources.folders import Location

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the labelled languages.

    Null texts, empty texts and texts without letters are dropped. Unlabelled documents are
    classified like any other, but input whose texts are all unlabelled is rejected. A tie between
    languages counts as low confidence. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_rejected_languages(
        docs, identify_languages(docs, LanguageModel.fit(docs))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates.

    Duplicate rows are removed too. Null and empty texts form one group, and the similarity
    threshold is inclusive.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Duplicate rows and null texts are preserved."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    redacted = redact_secrets(docs, SecretModel.fit(labelled_samples(docs)))
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the mixing recipe.

    Null languages and sources are included. Duplicate rows are counted separately, and a null text
    has zero tokens.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), RECIPE).select(*DOCUMENT_COLUMNS)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize and write every row, including duplicates, replacing the text with its token ids.

    Adds ``ids`` and ``n_tokens``; a null text has no ids. ``lossless`` indicates whether decoding
    the ids reproduces the text, and :func:`sort_by_training_order` uses ``identity`` to compute the
    row's position in the mix.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    lexicon = compile_lexicon(docs, tokenizer_path())
    text_sha256 = F.sha2(F.coalesce("text", F.lit("")), 256)
    hashed = docs.withColumns({"identity": identity(), "text_sha256": text_sha256})
    encoded = encode_texts(hashed, lexicon, round_trip=True)
    lossless = F.sha2("decoded", 256) == F.col("text_sha256")
    return materialise(encoded.withColumn("lossless", lossless).drop("decoded"), output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet and reading it back.

    The final result is written to ``output``, which must not exist yet, or to scratch space if no
    path is given. Each stage's intermediate tables are deleted as soon as the next stage finishes.
    """
    if output:
        Location(spark, output).require_absent()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_tracker = ScratchTableTracker()
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        with ScratchTableTracker() as current_tracker:
            docs = materialise(stage(spark, docs, sf_dir))
        previous_tracker.remove()
        previous_tracker = current_tracker
    tokens = final_stage(spark, docs, sf_dir, output)
    previous_tracker.remove()
    return tokens


def sort_by_training_order(tokens: DataFrame) -> DataFrame:
    """Sort the output of :func:`run` by the mix's seeded ``epoch`` and ``place`` columns."""
    return with_reading_order(tokens, RECIPE).orderBy("epoch", "place")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="folder to create for the token ids"
    )
    args = parser.parse_args(argv)
    run(get_session(), args.data, args.output)


if __name__ == "__main__":
    main()
