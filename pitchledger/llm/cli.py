"""Apply a corpus operator to the tables of a data folder, and show its result or save it as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pitchledger.llm import queries
from pitchledger.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.exact_copies,
    queries.near_duplicate_classes,
    queries.document_licenses,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.quality_sample,
    queries.source_mix,
    queries.token_round_trips,
    queries.token_alignments,
    queries.conversation_prefixes,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchledger.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; default: that of spark-submit, or all local cores",
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--data",
            required=True,
            help="folder of tables named <name>.parquet; it is only read",
        )
        command.add_argument(
            "--save",
            help="new folder for the whole result; default: show the first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.query(build_session(args.master), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
