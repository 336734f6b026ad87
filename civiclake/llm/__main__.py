"""Run a predefined corpus job and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from civiclake.llm import queries
from civiclake.session import build_session

JOBS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.license_matches,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.token_counts,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m civiclake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    arguments.job(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
