"""Command-line interface: ``python -m shelfrank JOB --source ADDRESS [--target ADDRESS] [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from shelfrank.jobs import JOBS
from shelfrank.session import start_session
from shelfrank.sources.store import Store
from shelfrank.staging import staging_scope

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session and clean up its staging tables."""
    args = build_parser().parse_args(argv)
    with start_session(args.job) as spark, staging_scope(spark):
        run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Product ratings and recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--source", metavar="ADDRESS", help="the folder or database to read from"
        )
        subparser.add_argument(
            "--target",
            metavar="ADDRESS",
            help="where to write; without it nothing is kept",
        )
        kv_kwargs = {"action": "append", "default": [], "type": _parse_key_value}
        subparser.add_argument(
            "--table",
            metavar="NAME=ADDRESS",
            help="read one table from elsewhere",
            **kv_kwargs,
        )
        subparser.add_argument(
            "--option",
            metavar="NAME=VALUE",
            help="an option of the format or connector",
            **kv_kwargs,
        )
        _add_job_options(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. Reports are saved under the job name; a dry run (no target) prints the first rows."""
    job, options = JOBS[args.job], dict(args.option)
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    source = Store(spark, args.source, dict(args.table), options)
    target = Store(spark, args.target, options=options)
    if args.target is None:
        job(spark, source, **job_kwargs).show(_PREVIEW_ROWS)
    elif "target" in inspect.signature(job).parameters:
        job(spark, source, target, **job_kwargs)
    else:
        target.replace(args.job, job(spark, source, **job_kwargs))


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return [
        parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "source", "target")
    ]


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for parameter in _get_job_parameters(job):
        hint = hints[parameter.name]
        arg_type = (get_args(hint) or [hint])[0]
        value_kwargs = {
            "type": datetime.fromisoformat if arg_type is datetime else arg_type,
            "nargs": "+" if get_origin(hint) is Sequence else None,
        }
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            **(
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else value_kwargs
            ),
            default=parameter.default,
            help="default: %(default)s",
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value
