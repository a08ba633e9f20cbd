"""Command-line interface: `regionmart <job> --data <folder> [--warehouse <folder>] [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from enum import EnumType

from pyspark.sql import DataFrame

from regionmart.errors import MissingRelationError
from regionmart.jobs import Job, all_jobs
from regionmart.session import build_session

logger = logging.getLogger(__name__)

# Parsers for option values, keyed by the job parameter's type annotation.
OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}

EXIT_TESTS_FAILED = 3
EXIT_MISSING_INPUT = 4


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "regionmart", description="Housing-market data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(subparser, job)
        subparser.add_argument("--output", help="a new folder to write the result to")
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="fail if a data test failed"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--data", dest="data_dir", required=True, help="the folder of the inputs"
    )
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        option = "--" + name.replace("_", "-")
        param_type = parameter.annotation
        required = parameter.default is parameter.empty
        if name == "location":
            subparser.add_argument(
                "--warehouse",
                dest=name,
                required=required,
                help="the folder to keep tables in",
            )
        elif param_type is bool:
            action = argparse.BooleanOptionalAction
            subparser.add_argument(option, action=action, default=parameter.default)
        elif isinstance(param_type, EnumType):
            subparser.add_argument(
                option, type=param_type, choices=list(param_type), required=required
            )
        elif param_type in OPTION_PARSERS:
            default = date.today() if name == "run_date" else parameter.default
            subparser.add_argument(
                option,
                type=OPTION_PARSERS[param_type],
                default=default,
                help="default: %(default)s",
            )


def _has_failed_tests(result: DataFrame) -> bool:
    return "passed" in result.columns and not result.where("NOT passed").isEmpty()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print or write its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("regionmart").setLevel(logging.INFO)

    job = all_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    settings = dict(setting.partition("=")[::2] for setting in args.conf)
    try:
        result = job(
            build_session(f"regionmart {args.job}", settings=settings), **job_kwargs
        )
    except MissingRelationError as error:
        logger.error("%s", error)
        return EXIT_MISSING_INPUT

    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.show, truncate=40)
    return EXIT_TESTS_FAILED if args.strict and _has_failed_tests(result) else 0
