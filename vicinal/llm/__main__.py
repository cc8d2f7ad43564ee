"""Command-line entry point for the corpus jobs: ``python -m vicinal.llm --help``."""

import argparse
from collections.abc import Sequence

from vicinal.llm.bpe import lexicon_bpe_round_trip
from vicinal.llm.chat import chat_round_trip
from vicinal.llm.clustering import approximation_file_clusters
from vicinal.llm.embedding_duplicates import quantised_embedding_links
from vicinal.llm.infill import piece_table_infill
from vicinal.llm.language import fused_language_id
from vicinal.llm.mixing import hierarchical_mix
from vicinal.llm.near_duplicates import weighted_minhash_classes
from vicinal.llm.personal_data import disclosure_scan
from vicinal.llm.quality import host_quality_rules
from vicinal.llm.secret_scan import markov_secret_scan
from vicinal.llm.toxicity import convolutional_toxicity
from vicinal.llm.url_filter import url_model_filter
from vicinal.session import get_session
from vicinal.sources.folders import Location

JOBS = (
    host_quality_rules,
    fused_language_id,
    weighted_minhash_classes,
    chat_round_trip,
    hierarchical_mix,
    markov_secret_scan,
    convolutional_toxicity,
    url_model_filter,
    quantised_embedding_links,
    lexicon_bpe_round_trip,
    piece_table_infill,
    disclosure_scan,
    approximation_file_clusters,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    summaries = (
        f"{name:29}{job.__doc__.splitlines()[0]}" for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "python -m vicinal.llm",
        description="Run a corpus job on a folder of Parquet tables.",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the names below"
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and the other tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder to create for the result"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    Location(spark, args.output).require_absent()
    jobs_by_name[args.job](spark, args.data, args.output)


if __name__ == "__main__":
    main()
