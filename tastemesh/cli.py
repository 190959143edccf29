"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tastemesh.plans import (
    catalog,
    ingest,
    learning,
    onboarding,
    pools,
    recommendations,
    reports,
    requests,
    similarity,
)
from tastemesh.session import session_builder
from tastemesh.sources.outputs import Output
from tastemesh.sources.schemas import SchemaError
from tastemesh.streaming import feed, sessions

_JOB_MODULES = (
    ingest,
    catalog,
    reports,
    onboarding,
    pools,
    similarity,
    recommendations,
    requests,
    learning,
    sessions,
    feed,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job and print the table paths of the latest output version."""
    parser = _build_parser(discover_jobs(modules))
    options = vars(parser.parse_args(argv))
    name, source, output_path, export_path = map(
        options.pop, ("job", "source", "output", "export")
    )
    job = discover_jobs(modules)[name]
    spark = session_builder(f"tastemesh {name}").getOrCreate()
    try:
        if "output" in inspect.signature(job).parameters:
            result = job(spark, source, output_path, **options)
        else:
            result = Output(spark, output_path).replace(
                name, job(spark, source, **options)
            )
    except SchemaError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    for version in Output(spark, output_path).versions[-1:]:
        print(*map(version.path, sorted(version.names)), sep="\n")
    if export_path:
        result.write.parquet(export_path)
        print(export_path)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemesh", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--source", required=True, help="folders of the input tables"
        )
        command.add_argument("--output", required=True, help="folder to publish to")
        command.add_argument(
            "--export", help="new folder for the whole, merged result as Parquet"
        )
        for param in inspect.signature(job).parameters.values():
            if param.name not in ("spark", "source", "output"):
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help="default: %(default)s",
                    **_get_argument_options(param.annotation),
                )
    return parser


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Literal:
        return {"choices": type_args}
    if origin is tuple:
        return {"type": type_args[0], "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}
