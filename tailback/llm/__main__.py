"""Apply a corpus operator to the tables in a folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tailback.llm import queries
from tailback.session import build_session

QUERY_FUNCTIONS = (
    queries.quality_scores,
    queries.token_counts,
    queries.line_dedup,
    queries.language_model_scores,
    queries.packed_sequences,
    queries.near_duplicates,
    queries.embedding_neighbours,
    queries.benchmark_contamination,
    queries.substring_dedup,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv`` (default: ``sys.argv``)."""
    parser = argparse.ArgumentParser(prog="python -m tailback.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERY_FUNCTIONS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of input tables, each named <table>.parquet",
        )
        subparser.add_argument("--target", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
