"""Command-line interface: ``python -m sproutline <group> <command> --data-dir ... --out-dir ...``.

Each command maps to a library function, and its options are generated from that function's
parameters.
"""

from __future__ import annotations

import argparse
import configparser
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from sproutline.plans import build
from sproutline.plans.census import jobs as census_jobs
from sproutline.plans.census import reports as census
from sproutline.plans.dedup import jobs as dedup_jobs
from sproutline.plans.dedup import reports as dedup
from sproutline.plans.enrollment import jobs as enrollment_jobs
from sproutline.plans.enrollment import refresh
from sproutline.plans.enrollment import reports as enrollment
from sproutline.plans.exchange import databases, files, pending, raw_files, services
from sproutline.plans.geography import jobs as geography_jobs
from sproutline.plans.geography import reports as geography
from sproutline.plans.history import jobs as history_jobs
from sproutline.plans.history import reports as history
from sproutline.plans.models import jobs as model_jobs
from sproutline.plans.models import reports as models
from sproutline.plans.supply import access
from sproutline.plans.supply import jobs as supply_jobs
from sproutline.plans.supply import reports as supply
from sproutline.plans.survey import jobs as survey_jobs
from sproutline.plans.survey import reports as survey
from sproutline.session import build_session
from sproutline.sources.database import Database
from sproutline.sources.services import Service
from sproutline.streaming import enrollment as enrollment_streams
from sproutline.streaming import feeds as feed_streams
from sproutline.streaming import history as history_streams

COMMAND_GROUPS = {
    "dashboard": (build,),
    "enrollment": (enrollment_jobs, refresh, enrollment),
    "dedup": (dedup_jobs, dedup),
    "survey": (survey_jobs, survey),
    "geography": (geography_jobs, geography),
    "history": (history_jobs, history),
    "census": (census_jobs, census),
    "supply": (supply_jobs, access, supply),
    "models": (model_jobs, models),
    "exchange": (files, raw_files, databases, services, pending),
    "stream": (enrollment_streams, feed_streams, history_streams),
}


def discover_commands(module: types.ModuleType) -> dict[str, Callable]:
    """Return a module's public functions that take ``data_dir`` or ``out_dir``, by command name."""
    return {
        name.replace("_", "-"): function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and {"data_dir", "out_dir"} & set(inspect.signature(function).parameters)
    }


def _read_config_sections(path: str) -> dict[str, Mapping[str, str]]:
    config = configparser.ConfigParser(interpolation=None)
    if not config.read(path):
        raise argparse.ArgumentTypeError(f"cannot read {path}")
    return {name: config[name] for name in config.sections()}


def _read_config_section(text: str) -> Mapping[str, str]:
    """Read the INI section given as ``FILE:SECTION``, keeping passwords off the command line."""
    path, _, name = text.rpartition(":")
    sections = _read_config_sections(path)
    if name not in sections:
        raise argparse.ArgumentTypeError(f"{path} has no section [{name}]")
    return sections[name]


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: _moment,
    Database: lambda text: Database.from_settings(_read_config_section(text)),
    Service: lambda text: Service.from_settings(_read_config_section(text)),
    Mapping[str, Service]: lambda path: {
        feed: Service.from_settings(section)
        for feed, section in _read_config_sections(path).items()
    },
}


def _argparse_type_options(kind) -> dict:
    """Return the ``add_argument`` options for parsing a parameter of the given type."""
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(kind, types.UnionType):
        return _argparse_type_options(typing.get_args(kind)[0])
    if typing.get_origin(kind) is Sequence:
        return _argparse_type_options(typing.get_args(kind)[0]) | {"nargs": "*"}
    return {"type": _ARGUMENT_PARSERS.get(kind, kind)}


def _argparse_default_options(value) -> dict:
    display_value = " ".join(map(str, value)) if isinstance(value, tuple) else value
    return {
        "default": value,
        "help": None if value is None else f"default: {display_value}",
    }


def _configure_subparser(parser: argparse.ArgumentParser, function: Callable) -> None:
    type_hints = typing.get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        # Always require out_dir, or the job would write to a temp directory that is deleted on exit.
        is_required = parameter.default is parameter.empty or name == "out_dir"
        options = (
            {"required": True}
            if is_required
            else _argparse_default_options(parameter.default)
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **options,
            **_argparse_type_options(type_hints[name]),
        )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet table"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, help="print the first rows of the result"
    )
    parser.set_defaults(function=function)


def make_parser(
    command_groups: Mapping[str, Sequence[types.ModuleType]] = COMMAND_GROUPS,
    description: str = "Child-care analytics on Spark.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sproutline", description=description)
    group_parsers = parser.add_subparsers(required=True, metavar="group")
    for group, modules in command_groups.items():
        commands = {
            name: function
            for module in modules
            for name, function in discover_commands(module).items()
        }
        command_parsers = group_parsers.add_parser(
            group, help=", ".join(commands)
        ).add_subparsers(required=True, metavar="command")
        for name, function in commands.items():
            docstring = inspect.getdoc(function)
            summary = docstring.splitlines()[0].replace("%", "%%")
            _configure_subparser(
                command_parsers.add_parser(name, help=summary, description=docstring),
                function,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command. Rows may contain PII, so they are only printed with ``--show``."""
    options = vars((parser or make_parser()).parse_args(argv))
    function, save_path, show_rows = (
        options.pop(name) for name in ("function", "save", "show")
    )
    result_df = function(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    if show_rows:
        result_df.show(show_rows, truncate=False)
    if not (save_path or show_rows):
        print(f"{result_df.count()} rows")
