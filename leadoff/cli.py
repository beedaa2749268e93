"""Command-line interface: `python -m leadoff JOB DATA_DIR [options]`.

Each job is exposed as a subcommand, with its parameters as options. Model hyperparameters are
also exposed as options, such as `--forest-depth`.
"""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType, NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from leadoff.plans import (
    audits,
    backfill,
    backtest,
    enriched,
    evaluation,
    experiments,
    feature_studies,
    form,
    full_run,
    ingest,
    keyless,
    preparation,
    publishing,
    reports,
    responses,
    schedule,
    serving,
    team_refresh,
    training,
    training_table,
    venues,
)
from leadoff.session import build_session
from leadoff.sources.feeds import Feeds, Source
from leadoff.sources.schemas import TABLE_NAMES
from leadoff.streaming import labels, linescores, pitcher_form, scoreboard

_JOB_MODULES = (
    *(
        backfill,
        ingest,
        responses,
        schedule,
        venues,
        form,
        team_refresh,
        training_table,
    ),
    *(
        preparation,
        training,
        experiments,
        serving,
        full_run,
        backtest,
        reports,
        evaluation,
        audits,
    ),
    *(
        publishing,
        feature_studies,
        enriched,
        keyless,
        labels,
        pitcher_form,
        linescores,
        scoreboard,
    ),
)
_PARSERS = {str: str, int: int, float: float, dt.date: dt.date.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` whose first parameters are `spark` and `data_dir`."""
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadoff", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        if inspect.signature(job).parameters["data_dir"].annotation is Source:
            _add_source_options(subparser)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    arguments = build_job_arguments(job, options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def build_job_arguments(job: Callable[..., DataFrame], options: dict) -> dict:
    """Convert parsed options to job keyword arguments, including the source and model settings."""
    parameters = inspect.signature(job).parameters
    arguments = {name: value for name, value in options.items() if name in parameters}
    for option, value in options.items():
        model, _, setting = option.partition(".")
        if setting:
            settings = arguments.get(model, parameters[model].default)
            arguments[model] = replace(settings, **{setting: value})
    return arguments | {"data_dir": _build_source(options)}


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    for flag, metavars, help_text in (
        ("--table", ("TABLE", "PATH"), "read a table from a path of its own"),
        (
            "--rename",
            ("TABLE", "HEADER", "COLUMN"),
            "read a header as a declared column",
        ),
    ):
        repeatable = {"action": "append", "default": argparse.SUPPRESS}
        parser.add_argument(
            flag, nargs=len(metavars), metavar=metavars, help=help_text, **repeatable
        )


def _build_source(options: dict) -> Source:
    renames = {}
    for table, header, column in options.get("rename", ()):
        renames.setdefault(table, {})[header] = column
    paths = dict(options.get("table", ()))
    if unknown := {*paths, *renames} - TABLE_NAMES:
        raise SystemExit(f"no such tables: {', '.join(sorted(unknown))}")
    return (
        Feeds(options["data_dir"], paths, renames)
        if paths or renames
        else options["data_dir"]
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add the options for a job parameter. Unsupported types, such as callables, are Python-only."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    flag = f"--{parameter.name.replace('_', '-')}"
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in _PARSERS:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=_PARSERS[param_type], default=parameter.default, help=help_text
        )
    elif param_type == Sequence[str]:
        parser.add_argument(flag, nargs="+", default=parameter.default)
    elif is_dataclass(param_type):
        for setting in fields(param_type):
            numeric_kwargs = {"type": _PARSERS.get(setting.type), "metavar": "N"}
            parser.add_argument(
                f"{flag}-{setting.name.replace('_', '-')}",
                dest=f"{parameter.name}.{setting.name}",
                default=argparse.SUPPRESS,
                help=f"default: {getattr(parameter.default, setting.name)}",
                **(
                    {"action": "store_true"} if setting.type is bool else numeric_kwargs
                ),
            )
