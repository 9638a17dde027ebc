"""Command-line interface: ``python -m formline JOB DATA_DIR [options]``.

Each job's options are generated from its function signature, and its help text from the docstring.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from formline.plans import (
    checks,
    cleaning,
    collection,
    collection_run,
    crawl_run,
    end_to_end,
    features,
    horses,
    market,
    race_day,
    rank_study,
    streams,
    upkeep,
    win_model,
)
from formline.session import build_session
from formline.sources.storage import exists, snapshot
from formline.sources.tsv import export_tsv

_JOB_MODULES = (
    collection,
    collection_run,
    cleaning,
    checks,
    features,
    horses,
    win_model,
    market,
    rank_study,
    race_day,
    end_to_end,
    crawl_run,
    upkeep,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``job(spark, data_dir, ...)`` functions in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif default is None:
        parser.add_argument(
            flag, type=int if parameter.annotation.startswith("int") else str
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        help_text = "default: " + " ".join(map(str, default))
        parser.add_argument(
            flag, nargs="*", type=type(default[0]), default=default, help=help_text
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "formline", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of raw tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="such as local[8]; leave out under spark-submit"
        )
        subparser.add_argument(
            "--save-as", help="a new folder for the result: Parquet, or *.tsv"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print; default: 20"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job_name, master, save_as, show_rows = map(
        options.pop, ("job", "master", "save_as", "show")
    )
    spark = build_session(master)
    if save_as and exists(spark, save_as):
        raise SystemExit(f"{save_as} exists already")
    result_df = discover_jobs(modules)[job_name](spark, **options)
    if save_as:
        result_df = (export_tsv if save_as.endswith(".tsv") else snapshot)(
            result_df, save_as
        )
    if show_rows:
        result_df.show(show_rows, truncate=40)
