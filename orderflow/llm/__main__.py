"""Command-line entry point for the corpus plans: ``python -m orderflow.llm PLAN DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderflow.llm import plans

PLANS = (
    plans.language_model_scores,
    plans.url_verdicts,
    plans.license_report,
    plans.nearest_neighbours,
    plans.near_duplicate_documents,
    plans.near_duplicate_embeddings,
    plans.toxicity_scores,
    plans.source_mixture,
    plans.packed_pieces,
    plans.secret_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus operator over a data folder, and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="orderflow.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder that holds documents.parquet and the other tables",
        )
        subparser.add_argument("output_dir", help="a new folder for the result")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(SparkSession.builder.getOrCreate(), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
