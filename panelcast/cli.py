"""Command line: ``python -m panelcast <job> --input <folder> [--output <folder>] [--result <folder>]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from panelcast.plans import (
    evaluation,
    features,
    forecasts,
    ingest,
    outliers,
    profiling,
    requests,
    scoring,
    selection,
    studies,
    training,
    training_data,
    weather,
)
from panelcast.session import build_session
from panelcast.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    features,
    weather,
    requests,
    profiling,
    outliers,
    training_data,
    training,
    scoring,
    selection,
    studies,
    forecasts,
    evaluation,
    streams,
)

# Maps job-specific parameters to their CLI flag and argparse options.
_JOB_CLI_OPTIONS = {
    "output_dir": (
        "--output",
        {
            "help": "folder for the files, tables and models delivered; else they are not kept"
        },
    ),
    "model_dir": ("--model", {"help": "folder of a saved model"}),
    "recipe": ("--recipe", {"help": "name of the model to train"}),
    "weather": ("--weather", {"help": "source of the weather"}),
    "sources": ("--sources", {"help": "sources of weather to compare", "nargs": "+"}),
    "country": ("--country", {"help": "exact country code"}),
    "since": ("--since", {"help": "first start date", "type": date.fromisoformat}),
    "before": (
        "--before",
        {"help": "start date after the last", "type": date.fromisoformat},
    ),
}


def available_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs keyed by name. Every public function defined in a job module is a job."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run a batch or streaming job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in available_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "--input",
            required=True,
            help="folder of input tables, a feature table, or CSV files",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _JOB_CLI_OPTIONS:
                flag, arg_options = _JOB_CLI_OPTIONS[parameter.name]
                is_required = parameter.default is parameter.empty
                job_parser.add_argument(
                    flag, dest=parameter.name, required=is_required, **arg_options
                )
        job_parser.add_argument(
            "--result",
            help="new Parquet folder for the returned table; else a preview is printed",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    options = {
        name: value
        for name, value in vars(args).items()
        if name in _JOB_CLI_OPTIONS and value is not None
    }
    job = available_jobs(modules)[args.job]
    result_df = job(build_session(f"panelcast {args.job}"), args.input, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
