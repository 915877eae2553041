"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from snaptrail.llm import queries
from snaptrail.session import open_session

JOBS = (
    queries.archive_round_trip,
    queries.quality_verdicts,
    queries.unique_lines,
    queries.near_copy_groups,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.document_shards,
    queries.chat_segments,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m snaptrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("data_dir", help="the folder of the input tables")
        job_parser.add_argument("output", help="a folder that does not exist yet")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(open_session(), args.data_dir).write.parquet(args.output)
