"""Command-line interface: ``python -m vecgroups JOB INPUT OUTPUT [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vecgroups.plans import (
    analysis,
    exact,
    learning,
    listed,
    loading,
    profiling,
    selection,
    sketching,
    store,
    streams,
)
from vecgroups.sources.output import OutputWriter

Job = Callable[..., DataFrame]

_MODULES = (
    analysis,
    loading,
    exact,
    sketching,
    profiling,
    listed,
    selection,
    store,
    learning,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a job, write its results to the output directory and print the first rows."""
    options = vars(_build_parser(discover_jobs(modules)).parse_args(argv))
    name, data_dir, output_dir, n_rows = (
        options.pop(key) for key in ("job", "input", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vecgroups").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"vecgroups {name}").getOrCreate()
    try:
        _run_job(
            spark, discover_jobs(modules)[name], data_dir, output_dir, options
        ).show(n_rows, truncate=60)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"vecgroups {name}: error: {error}") from error


def number(text: str) -> float:
    """Parse a numeric argument, keeping integers as ``int`` because thresholds appear in column names."""
    return int(text) if text.lstrip("+-").isdigit() else float(text)


def _run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    output_dir: str,
    options: dict[str, Any],
) -> DataFrame:
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir, **options)
    return OutputWriter(spark, job.__name__, output_dir).write(
        "result", job(spark, data_dir, **options)
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vecgroups", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "input", help="folder of input tables, or the path of vector files"
        )
        subparser.add_argument("output", help="folder for the results")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    value_type = next(iter(get_args(annotation)), annotation)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=number if value_type is float else value_type,
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )
