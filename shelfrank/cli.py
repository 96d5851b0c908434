"""Command-line interface: `python -m shelfrank JOB --input FOLDER [--output FOLDER] [options]`."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    buyers,
    cleaning,
    crawl,
    csv_folders,
    learning,
    market,
    prices,
    ranking,
    refresh,
    searches,
    storage,
    streams,
    top_up,
)
from shelfrank.plans.steps import cleaning as cleaning_steps
from shelfrank.plans.steps import extraction, scoring, tables
from shelfrank.preferences import FILTER_NAMES, POPULATION_FILTERS, Filters, Preferences
from shelfrank.session import build_session
from shelfrank.sources.workspace import Workspace

_TABLE_MODULES = (refresh, top_up, crawl, storage, cleaning, streams)
_ANALYSIS_MODULES = (ranking, searches, csv_folders, buyers, prices, market, learning)
_STEP_MODULES = (extraction, tables, cleaning_steps, scoring)
_COMMON_PARAMETERS = ["spark", "data_dir", "out_dir"]


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, reports and individual steps, keyed by name."""
    return {
        name: function
        for module in (*_TABLE_MODULES, *_ANALYSIS_MODULES, *_STEP_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:3] == _COMMON_PARAMETERS
    }


def _unwrap_optional_type(annotation: object) -> type:
    """Return the underlying type of an annotation, e.g. `int` for both `int` and `int | None`."""
    return next(iter(typing.get_args(annotation)), annotation)


def _add_preference_options(
    parser: argparse.ArgumentParser, defaults: Preferences
) -> None:
    parser.set_defaults(usual=defaults)
    parser.add_argument(
        "--preferences",
        type=Path,
        help="JSON file with any of price_basis, rules and filters",
    )
    parser.add_argument("--price-basis", choices=POPULATION_FILTERS)
    parser.add_argument(
        "--weight",
        action="append",
        default=[],
        metavar="FEATURE=W[,W]",
        help="one weight per rule",
    )
    parser.add_argument(
        "--filter",
        action="append",
        default=[],
        metavar="NAME=[VALUE]",
        help="no value switches it off",
    )
    parser.add_argument(
        "--where",
        action="append",
        default=[],
        metavar="FORMULA",
        help="a further condition",
    )


def _build_preferences(
    defaults: Preferences,
    path: Path | None,
    price_basis: str | None,
    weights: Sequence[str],
    filters: Sequence[str],
) -> Preferences:
    settings = json.loads(path.read_text(encoding="utf-8")) if path else {}
    if price_basis:
        settings["price_basis"] = price_basis
    preferences = defaults.updated(settings)
    for feature, _, values in (weight.partition("=") for weight in weights):
        preferences = preferences.with_weights(feature, *map(float, values.split(",")))
    filter_types = {
        field.name: _unwrap_optional_type(field.type)
        for field in fields(Filters)
        if field.name in FILTER_NAMES
    }
    for name, _, value in (filter_arg.partition("=") for filter_arg in filters):
        if name not in filter_types:
            raise ValueError(
                f"Unknown filter {name!r}; choose from {', '.join(filter_types)}."
            )
        preferences = preferences.with_filters(
            **{name: filter_types[name](value) if value else None}
        )
    return preferences


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Extract, clean, score and rank product catalogs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", dest="out_dir", help="folder of the saved tables"
        )
        subparser.add_argument(
            "--save-as",
            metavar="TABLE",
            help="also write the whole result as this saved table",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[
            len(_COMMON_PARAMETERS) :
        ]:
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is Preferences:
                _add_preference_options(subparser, parameter.default)
            elif parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            elif typing.get_origin(parameter.annotation) is Mapping:
                subparser.add_argument(
                    flag, type=json.loads, default=parameter.default, metavar="JSON"
                )
            elif typing.get_origin(parameter.annotation) is Sequence:
                subparser.add_argument(
                    flag,
                    type=_unwrap_optional_type(parameter.annotation),
                    default=parameter.default,
                    nargs="*",
                )
            else:
                subparser.add_argument(
                    flag,
                    type=_unwrap_optional_type(parameter.annotation),
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, num_rows, table_name = map(options.pop, ("job", "show", "save_as"))
    if table_name and not options["out_dir"]:
        parser.error("--save-as needs --output")
    if "preferences" in options:
        try:
            preference_args = map(
                options.pop, ("usual", "preferences", "price_basis", "weight", "filter")
            )
            options["preferences"] = _build_preferences(*preference_args).with_formulas(
                *options.pop("where")
            )
        except (OSError, TypeError, ValueError) as error:
            parser.error(str(error))
    spark = SparkSession.getActiveSession() or build_session()
    result_df = job(spark, **options)
    if table_name:
        result_df = Workspace(spark, options["data_dir"], options["out_dir"]).save(
            table_name, result_df
        )
    (
        result_df.orderBy("position") if "position" in result_df.columns else result_df
    ).show(num_rows, truncate=60)
