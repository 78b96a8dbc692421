"""The command line: ``python -m pricelens <job> --data-dir <folder> [--output-dir <folder>]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pricelens import jobs
from pricelens.plans.scraping import ScrapeError
from pricelens.session import build_session
from pricelens.sources.editions import publish
from pricelens.sources.tables import InputError


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: dict[str, Callable] | None = None,
) -> int:
    """Run a job from ``offered`` (default: the price jobs), print its first rows, and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    offered = offered or jobs.discover_jobs()
    args = _build_parser(offered).parse_args(argv)
    job = offered[args.job]
    options = {option.name: getattr(args, option.name) for option in jobs.options(job)}
    spark = spark or build_session(f"pricelens {args.job}", dict(args.conf))
    try:
        result = job(spark, args.data_dir, **options)
    except (InputError, ScrapeError) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.output_dir and "output_dir" not in options:
        result = publish(result, f"{args.output_dir}/{args.job}")
    if args.show:
        result.show(args.show, truncate=40)
    return 0


def _build_parser(offered: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricelens", description="Extract, clean and compare product prices."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in offered.items():
        command = subparsers.add_parser(
            name,
            help=jobs.get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output-dir", help="folder to write to; without it nothing is kept"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option in jobs.options(job):
            if option.name != "output_dir":
                arg_type = int if option.annotation in (int, int | None) else str
                command.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=arg_type,
                    default=option.default,
                )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
