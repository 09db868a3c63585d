"""CLI for the corpus queries: ``python -m feedmill.llm <query> --tables ... --output ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedmill.llm import queries
from feedmill.session import build_session
from feedmill.sinks.datasets import write_parquet

_QUERIES = (
    queries.toxicity_scores,
    queries.document_secrets,
    queries.exact_duplicate_documents,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.training_mixture,
    queries.unigram_token_counts,
    queries.byte_pair_round_trip,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="feedmill.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--tables",
            help="the folder of documents.parquet and its companions",
            required=True,
        )
        subparser.add_argument(
            "--output", help="where to write the result as Parquet", required=True
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_parquet(args.query(spark or build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
