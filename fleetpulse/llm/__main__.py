"""Command-line interface: ``python -m fleetpulse.llm JOB --source FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from fleetpulse.llm import queries
from fleetpulse.session import build_session
from fleetpulse.sources.scratch import scratch_space
from fleetpulse.sources.stored import VersionedFolder

JOBS = (
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.near_dedup,
    queries.decontamination,
    queries.toxicity,
    queries.secret_scan,
    queries.language_id,
    queries.token_counts,
    queries.sequence_packing,
    queries.retrieval_packing,
    queries.tokenizer_alignment,
    queries.nearest_neighbours,
    queries.merkle_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result as Parquet and print the output path."""
    parser = argparse.ArgumentParser(
        prog="fleetpulse.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--source", required=True, help="the corpus folder")
        subparser.add_argument(
            "--output", required=True, help="the folder to write under"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    output_folder = VersionedFolder(spark, f"{options.output}/{options.job.__name__}")
    with output_folder.new_version() as version, scratch_space(spark):
        options.job(spark, options.source).write.parquet(version.path)
    print(version.path)


if __name__ == "__main__":
    main()
