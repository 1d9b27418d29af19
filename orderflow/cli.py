"""Command-line interface: ``orderflow job NAME ...`` and ``orderflow plan NAME DATA_DIR ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import orderflow
from orderflow.jobs.catalog import JOBS
from orderflow.options import add_options
from orderflow.plans.catalog import PLANS
from orderflow.streaming.runtime import await_streams


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or plan in the session that ``spark-submit`` configures."""
    arguments = build_parser(os.environ).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(orderflow.__name__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"orderflow {arguments.name}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    result = arguments.run(spark, arguments)
    if result is not None and arguments.save_as:
        result.write.parquet(arguments.save_as)
    elif result is not None:
        result.show(arguments.show_rows, truncate=False)


def build_parser(environment: Mapping[str, str]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and plan. Jobs also read settings from ``environment``."""
    parser = argparse.ArgumentParser(prog="orderflow", description=orderflow.__doc__)
    subparsers = parser.add_subparsers(required=True)

    job_description = "Every setting can also be given as an environment variable: its name in capitals."
    job_parser = subparsers.add_parser(
        "job",
        help="run a stream or batch job on your topics and folders",
        description=job_description,
    )
    job_subparsers = job_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, job in JOBS.items():
        command = _add_subcommand(job_subparsers, name, job.run)
        command.set_defaults(
            run=_run_job, options=add_options(command, job.settings, environment)
        )

    plan_parser = subparsers.add_parser(
        "plan",
        help="run a report, model or bounded stream over a folder of stored tables",
    )
    plan_subparsers = plan_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, plan in PLANS.items():
        command = _add_subcommand(plan_subparsers, name, plan)
        command.add_argument(
            "data_dir",
            help="the folder that holds order_topic.parquet and the other tables",
        )
        command.set_defaults(
            run=_run_plan, options=add_options(command, plan, {}, skip=2)
        )
    return parser


def get_provided_options(arguments: argparse.Namespace) -> dict[str, Any]:
    """Return the job or plan options set on the command line or in the environment."""
    return {
        name: value
        for name, value in vars(arguments).items()
        if name in arguments.options
    }


def _add_subcommand(
    subparsers: Any, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    output_group = command.add_argument_group("the result, if there is one")
    output_group.add_argument(
        "--save-as", metavar="PATH", help="write it whole to a new Parquet folder"
    )
    output_group.add_argument(
        "--show-rows",
        metavar="N",
        type=int,
        default=20,
        help="else print this many rows",
    )
    return command


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame | None:
    job = JOBS[arguments.name]
    settings = job.settings(**get_provided_options(arguments))
    result = job.run(spark, settings)
    if not isinstance(result, StreamingQuery):
        return result
    await_streams(result, health=settings.health_log(spark))
    return None


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return PLANS[arguments.name](
        spark, arguments.data_dir, **get_provided_options(arguments)
    )
