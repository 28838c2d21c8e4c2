"""Run any job from the command line: ``clinilake <job> <source> [--output FOLDER] [options]``."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clinilake import (
    analytics,
    drilldowns,
    exports,
    loading,
    models,
    quality,
    reports,
    streaming,
)
from clinilake.session import build_session
from clinilake.sources.formats import FORMATS
from clinilake.sources.scratch import cleanup_staging
from clinilake.sources.tables import Table
from clinilake.streaming.runtime import TriggerConfig

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        reports,
        loading,
        quality,
        analytics,
        models,
        exports,
        streaming,
        drilldowns,
    )
    for name in package.__all__
}


def _options(job: Callable) -> dict[str, object]:
    """Return a job's keyword-only parameters mapped to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _writes_tables(job: Callable) -> bool:
    return "output" in inspect.signature(job).parameters


def _add_option(subparser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = "default: %(default)s"
    match default:
        case TriggerConfig():
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all new files"
            )
            subparser.add_argument("--interval", help='keep running, e.g. "1 minute"')
        case bool():
            subparser.add_argument(
                flag, default=default, action=argparse.BooleanOptionalAction
            )
        case tuple():
            subparser.add_argument(flag, default=default, nargs="+")
        case datetime.date():
            subparser.add_argument(
                flag, default=default, type=datetime.date.fromisoformat, help=help_text
            )
        case _:
            subparser.add_argument(
                flag, default=default, type=type(default), help=help_text
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clinilake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source", help="the folder that holds the tables")
        subparser.add_argument("--output", help="the folder to write to")
        subparser.add_argument(
            "--master", help="such as local[8]; default: as spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        if not _writes_tables(job):
            subparser.add_argument("--format", choices=FORMATS, default="parquet")
        for option, default in _options(job).items():
            _add_option(subparser, option, default)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    if "interval" in args:
        args.pace = TriggerConfig(args.files_per_batch, args.interval)
    options = {name: getattr(args, name) for name in _options(job)}
    if _writes_tables(job):
        return job(spark, args.source, args.output, **options)
    result_df = job(spark, args.source, **options)
    if not args.output:
        return result_df
    return (
        Table(spark, f"{args.output}/{args.job}")
        .replace(result_df, file_format=args.format)
        .read()
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        run_job(build_session(args.master), args).show(args.show, truncate=60)
    finally:
        cleanup_staging()
