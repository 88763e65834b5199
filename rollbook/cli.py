"""Command-line interface: ``python -m rollbook JOB SOURCE [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import datetime

from rollbook.catalog import JOBS, Job
from rollbook.session import build_session
from rollbook.sources.registry import open_registries
from rollbook.streaming import Feed


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options["job"]]
    job_kwargs = _select_kwargs(job, options)
    if "feed" in inspect.signature(job).parameters:
        job_kwargs["feed"] = Feed(**_select_kwargs(Feed, options))
    spark = build_session(options["master"])
    source = options["source"]
    if options["load"] is not None:
        source = open_registries(spark, source).within(options["load"])
    result = job(spark, source, **job_kwargs)
    if options["save"]:
        result.write.save(options["save"], options["format"], header=True)
    else:
        result.show(options["show"], truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "rollbook", description="Run a registry job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("source", help="the folder that holds the tables")
        _add_options(command, job)
        command.add_argument(
            "--load", type=int, help="the load to use, if the source has several"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="a new folder to write the result to"
        )
        command.add_argument(
            "--format", default="parquet", help="the file format for --save"
        )
        command.add_argument(
            "--show", type=int, default=20, help="the number of rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _get_optional_parameters(function: Job | type) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_options(command: argparse.ArgumentParser, function: Job | type) -> None:
    for parameter in _get_optional_parameters(function):
        annotation = parameter.annotation
        if annotation is Feed:
            _add_options(command, Feed)
            continue
        value_type = (typing.get_args(annotation) or [annotation])[0]
        command.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=datetime.fromisoformat if value_type is datetime else value_type,
            nargs="+" if typing.get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def _select_kwargs(
    function: Job | type, options: dict[str, object]
) -> dict[str, object]:
    return {
        p.name: options[p.name]
        for p in _get_optional_parameters(function)
        if p.name in options
    }
