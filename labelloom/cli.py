"""Command-line interface: `labelloom JOB DATA_DIR [options]`, with options derived from each job's signature."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from labelloom import plans
from labelloom.session import build_session


def discover_jobs(modules: Sequence[str] = ()) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `modules` (default: `labelloom.plans`) that take `spark` and `data_dir` first."""
    module_names = modules or (
        info.name
        for info in pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, name: str, arg_type, default) -> None:
    flag = "--" + name.replace("_", "-")
    required = default is inspect.Parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": default, "help": "default: %(default)s"}
    )
    nullable = isinstance(arg_type, types.UnionType)
    arg_type = typing.get_args(arg_type)[0] if nullable else arg_type
    if arg_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif typing.get_origin(arg_type) is Sequence:
        parser.add_argument(
            flag, type=typing.get_args(arg_type)[0], nargs="+", **kwargs
        )
    elif typing.get_origin(arg_type) is Mapping:
        parser.add_argument(flag, type=json.loads, metavar="JSON", **kwargs)
    elif nullable:
        parser.add_argument(
            flag, type=lambda text: None if text == "none" else arg_type(text), **kwargs
        )
    else:
        parser.add_argument(flag, type=arg_type, **kwargs)


def build_parser(modules: Sequence[str] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass parameters expand to one option per field."""
    parser = argparse.ArgumentParser(prog="labelloom")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(function=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the result, which is otherwise shown in part",
        )
        subparser.add_argument(
            "--local",
            metavar="CORES",
            help="run on this machine instead of through spark-submit",
        )
        for param in _get_job_parameters(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job specified by the parsed `args`."""
    job, options = args.function, vars(args)

    def resolve_value(param: inspect.Parameter):
        if dataclasses.is_dataclass(param.default):
            return param.annotation(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(param.default)
                }
            )
        return options[param.name]

    result_df = job(
        spark,
        args.data_dir,
        **{param.name: resolve_value(param) for param in _get_job_parameters(job)},
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None, modules: Sequence[str] = ()) -> None:
    """Parse the command line, start a session and run the job. If it raises ValueError, exit with the error message."""
    parser = build_parser(modules)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("labelloom").setLevel(logging.INFO)
    with build_session(args.local) as spark:
        try:
            run_job(spark, args)
        except ValueError as error:
            parser.exit(1, f"labelloom {args.job}: {error}\n")
