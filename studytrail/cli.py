"""Command-line interface for jobs and queries. Options are derived from function signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from studytrail.registry import DAILY_REPORTS, JOBS, QUERIES
from studytrail.session import build_session
from studytrail.sources.sinks import publish_table

Commands = Mapping[str, Callable]

COMMANDS = {command.__name__: command for command in (*JOBS, *DAILY_REPORTS, *QUERIES)}


def main(argv: Sequence[str] | None = None, commands: Commands = COMMANDS) -> None:
    """Parse the command line, run the command and show its result."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("studytrail").setLevel(logging.INFO)
    options = vars(build_parser(commands).parse_args(argv))
    name = options.pop("command")
    save_dir = options.pop("save", None)
    spark = SparkSession.getActiveSession() or build_session(f"studytrail {name}")
    for parameter in _get_command_parameters(commands[name]):
        if parameter.annotation is DataFrame:
            options[parameter.name] = spark.read.csv(
                options[parameter.name], header=True
            )

    result = commands[name](spark, **options)
    if isinstance(result, DataFrame):
        if save_dir is not None:
            result = publish_table(result, f"{save_dir}/{name}")
        result.show(truncate=40)
    else:
        for stage, n_rows, n_cols in result:
            print(f"{stage}: {n_rows} rows, {n_cols} columns")


def build_parser(commands: Commands = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and query."""
    parser = argparse.ArgumentParser(prog="studytrail")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in commands.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_command_parameters(command):
            _add_option(subparser, parameter)
        if inspect.signature(command).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help=f"store the result as Parquet in SAVE/{name}"
            )
    return parser


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    _, *option_parameters = inspect.signature(command).parameters.values()
    return option_parameters


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    converter = {date: date.fromisoformat, DataFrame: str}.get(value_type, value_type)
    flag = f"--{parameter.name.replace('_', '-')}"
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif get_origin(parameter.annotation) is Sequence:
        parser.add_argument(flag, type=converter, nargs="*", default=parameter.default)
    elif parameter.default is parameter.empty:
        help_text = "a CSV file with a header" if value_type is DataFrame else None
        parser.add_argument(flag, type=converter, required=True, help=help_text)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )
