"""CLI entry point: `python -m regionmart.llm <query> --data <folder> [--output <folder>]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from regionmart.llm import queries
from regionmart.session import build_session

QUERIES = (
    queries.token_counts,
    queries.source_mixing,
    queries.exact_dedup,
    queries.packing,
    queries.ngram_jaccard_join,
    queries.sharding,
    queries.suffix_dedup,
    queries.toxicity,
    queries.embedding_dedup,
    queries.license_scan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and print the result or write it to Parquet."""
    parser = argparse.ArgumentParser(
        "regionmart.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )

    args = parser.parse_args(argv)
    result_df = args.query(
        build_session(f"regionmart {args.query.__name__}"), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
