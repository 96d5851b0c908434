"""Command-line interface: `python -m shelfrank.llm JOB --input FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfrank.llm import queries
from shelfrank.session import build_session

_JOBS = (
    queries.exact_duplicates,
    queries.near_duplicate_classes,
    queries.embedding_components,
    queries.document_languages,
    queries.personal_data,
    queries.page_verdicts,
    queries.archived_pages,
    queries.token_round_trip,
    queries.packed_documents,
    queries.language_model_scores,
    queries.benchmark_matches,
    queries.repeated_passages,
    queries.tokenizer_alignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="shelfrank.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if job is queries.page_verdicts:
            subparser.add_argument(
                "--blocklist", required=True, help="text files with one url a line"
            )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    extra_args = (
        [spark.read.text(options.blocklist).toDF("url")]
        if "blocklist" in options
        else []
    )
    options.job(spark, options.input, *extra_args).write.parquet(options.output)


if __name__ == "__main__":
    main()
