"""Command-line interface: `waitmark JOB FOLDER [options]`.

Each job is a function that takes a SparkSession and a folder path. Its keyword-only parameters become CLI options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import waitmark
from waitmark.sources.csv_files import CSV_OPTIONS

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analyses",
    "ingest",
    "models",
    "plans",
    "quality",
    "reporting",
    "sources",
    "streaming",
)

# The Spark configuration that the jobs are tuned for. They also work without it.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A report pack or micro-batch overflows the default 100-entry codegen cache, evicting classes the next run needs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a short query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Help text for a job's folder argument, keyed by parameter name.
FOLDER_ARGUMENTS = {
    "warehouse": "the warehouse folder",
    "landing": "the folder of landing files",
    "folder": "the input folder",
}
SHARED_OPTIONS = {
    "target": "folder for what the job stores (default: a new one in the checkpoint folder)",
    "namespace": "catalog namespace of the tables and views",
    "queue": "Parquet file or folder of submissions (default: the one in the warehouse folder)",
    "index": "folder for derived tables, which later jobs reuse (default: the checkpoint folder)",
    "every": "keep running at this interval, such as '1 minute', instead of stopping when caught up",
}


def discover_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Return the public functions in `packages` that have a job signature, keyed by name."""
    jobs = {}
    for package in (import_module(f"waitmark.{name}") for name in packages):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run a job and print its result, or write it to the output folder."""
    options = vars(_build_parser(discover_jobs(packages)).parse_args(argv))
    job, folder, master = map(options.pop, ("job", "folder", "master"))
    output, file_format, num_rows = map(options.pop, ("output", "format", "show"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("waitmark").setLevel(logging.INFO)

    builder = SparkSession.builder.appName(f"waitmark {job.__name__}").config(
        map=SPARK_CONF
    )
    result = job(
        (builder.master(master) if master else builder).getOrCreate(), folder, **options
    )
    if not output:
        result.show(num_rows, truncate=False)
    elif file_format == "csv":
        result.write.options(**CSV_OPTIONS).csv(
            f"{output}/{job.__name__}.csv", mode="overwrite"
        )
    else:
        result.write.parquet(f"{output}/{job.__name__}.parquet", mode="overwrite")


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    positional = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.kind != parameter.KEYWORD_ONLY
    ]
    return signature.return_annotation == "DataFrame" and positional in [
        ["spark", folder] for folder in FOLDER_ARGUMENTS
    ]


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("waitmark", description=waitmark.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, folder, *parameters = inspect.signature(
            job, eval_str=True
        ).parameters.values()
        subparser.add_argument("folder", help=FOLDER_ARGUMENTS[folder.name])
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="store the result in this folder instead of printing it"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="format of the output",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print (default 50)",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter of a primitive type or a sequence of one. Other types are Python API only."""
    hint = parameter.annotation
    if type(None) in typing.get_args(hint):
        hint, _ = typing.get_args(hint)
    arg_type = next(
        (t for t in (bool, int, float, str) if hint in (t, Sequence[t])), None
    )
    flag = "--" + parameter.name.replace("_", "-")
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif arg_type:
        required = parameter.default is parameter.empty
        default_help = (
            None
            if required or parameter.default is None
            else f"default: {parameter.default}".replace("%", "%%")
        )
        parser.add_argument(
            flag,
            type=arg_type,
            nargs="+" if typing.get_origin(hint) is Sequence else None,
            required=required,
            default=argparse.SUPPRESS,
            help=SHARED_OPTIONS.get(parameter.name, default_help),
        )
