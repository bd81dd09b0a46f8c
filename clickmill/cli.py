"""Command-line interface. Arguments, defaults and help are derived from each job function."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.catalog import JOBS, named_queries
from clickmill.session import build_session
from clickmill.storage.versions import publish_tables
from clickmill.streaming.runner import await_termination

Jobs = Mapping[str, Callable[..., Any]]


def _argparse_options(annotation: Any, default: Any) -> dict[str, Any]:
    """Return a parameter's argparse options. Mappings and settings overrides are parsed as JSON."""

    def settings(overrides: str) -> Any:
        return dataclasses.replace(default, **json.loads(overrides))

    origin = get_origin(annotation)
    if origin is UnionType:
        return _argparse_options(get_args(annotation)[0], default)
    if origin is Sequence:
        return {**_argparse_options(get_args(annotation)[0], default), "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if dataclasses.is_dataclass(annotation):
        return {"type": settings, "metavar": "JSON"}
    return {"type": json.loads if origin is Mapping else annotation}


def _docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    signature = inspect.signature(job)
    for parameter in list(signature.parameters.values())[1:]:
        options = _argparse_options(parameter.annotation, parameter.default)
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **options)
        else:
            options.update(default=parameter.default, help="default: %(default)s")
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **options)
    if "target" not in signature.parameters and signature.return_annotation is not str:
        subparser.add_argument(
            "--target",
            dest="publish_to",
            metavar="TARGET",
            help="publish the resulting tables",
        )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="clickmill")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
    if "query" in jobs:
        query_help = (
            f"  {name}\n      {_docstring_summary(query)}"
            for name, query in named_queries().items()
        )
        subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help])
    return parser


def _display_result(name: str, result: Any) -> None:
    if isinstance(result, StreamingQuery):
        await_termination(result)
    elif isinstance(result, DataFrame):
        print(f"{name}: {result.schema.simpleString()}")
        result.show(truncate=60)
    elif isinstance(result, list):
        for entry in result:
            print(entry)
    else:
        print(f"{name}: {result}")


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job and preview its results, or wait for its streaming query to terminate."""
    parser = build_parser(jobs)
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    target = arguments.pop("publish_to", None)
    if job == "query" and arguments["name"] not in named_queries():
        parser.error(f"unknown query {arguments['name']}; 'query --help' lists them")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(f"clickmill {job}")
    result = jobs[job](spark, **arguments)
    outputs = result._asdict() if isinstance(result, tuple) else {"result": result}
    if target is not None:
        tables = {
            name: output
            for name, output in outputs.items()
            if isinstance(output, DataFrame)
        }
        outputs.update(publish_tables(spark, target, tables))
    for name, output in outputs.items():
        _display_result(name, output)
