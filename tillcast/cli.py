"""Command-line interface: ``python -m tillcast JOB --data-dir FOLDER``, with one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType
from typing import Any, get_args, get_origin

from tillcast.catalog import Job, get_all_jobs
from tillcast.errors import DataQualityError
from tillcast.session import get_session


def _get_optional_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add a CLI option for a job parameter. A dataclass expands to one option per field."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    flag = "--" + name.replace("_", "-")
    if NoneType in get_args(annotation):
        annotation = get_args(annotation)[0]
    is_list = get_origin(annotation) is Sequence
    value_type = get_args(annotation)[0] if is_list else annotation
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=date.fromisoformat if value_type is date else value_type,
        nargs="*" if is_list else None,
        default=default,
        help="optional" if default in (None, ()) else "default: %(default)s",
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to all retail jobs."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--result-dir",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        for param in _get_optional_parameters(job):
            _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build keyword arguments for the selected job. Invalid settings fail here, before Spark starts."""

    def resolve_value(param: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(param.default):
            return getattr(args, param.name)
        fields = dataclasses.fields(param.default)
        return dataclasses.replace(
            param.default, **{field.name: getattr(args, field.name) for field in fields}
        )

    return {
        param.name: resolve_value(param) for param in _get_optional_parameters(args.job)
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        job_kwargs = build_job_kwargs(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        result_df = args.job(get_session(args.master), args.data_dir, **job_kwargs)
    except (FileNotFoundError, FileExistsError, DataQualityError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.result_dir:
        result_df.write.parquet(args.result_dir)
    else:
        result_df.show(args.rows, truncate=False)
