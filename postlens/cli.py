"""Run a job from the command line: `postlens <job> <data_dir> [options]`."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from postlens import jobs
from postlens.scale.scratch import clear_scratch
from postlens.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Import the modules in `postlens.jobs` and return their jobs, keyed by name."""
    module_infos = pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    return get_module_jobs(
        *(importlib.import_module(info.name) for info in module_infos if not info.ispkg)
    )


def get_module_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


def _parse_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job parameter as a command-line option of the same name."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif typing.get_origin(parameter.annotation) is Sequence:
        parser.add_argument(flag, type=arg_type, nargs="*", default=default)
    elif arg_type is datetime:
        parser.add_argument(
            flag, type=_parse_time, default=datetime.now(UTC), help="default: now"
        )
    elif parameter.name == "output_dir" or default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("postlens", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (offered or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, input_parameter, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument(input_parameter.name, help="the folder to read")
        subparser.add_argument(
            "--result", help="save the result as Parquet instead of showing it"
        )
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    spark = build_session(f"postlens {job.__name__}")
    try:
        result = job(spark, **options)
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show(truncate=40)
    finally:
        clear_scratch(spark)
