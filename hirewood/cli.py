"""Command-line interface. `hirewood COMMAND --help` describes each command."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from hirewood.commands import COMMANDS
from hirewood.session import build_session

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and display its result or write it as Parquet."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hirewood").setLevel(logging.INFO)
    try:
        report: DataFrame | None = command(spark or build_session(master), **options)
    except (FileExistsError, LookupError, ValueError) as error:
        sys.exit(f"hirewood: {error}")
    if report is None:
        return
    if output:
        report.write.parquet(output)
    else:
        report.show(MAX_DISPLAY_ROWS, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirewood",
        description="Ingest applicant records, train a forest per batch and serve predictions.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_command_arguments(subparser, command)
        subparser.add_argument(
            "--output", help="a new folder for the whole report, as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        subparser.set_defaults(command=command)
    return parser


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a CLI argument for each parameter after `spark`; those with defaults become options."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        annotation = parameter.annotation
        default = parameter.default
        if annotation is bool:
            kwargs = {"action": "store_true"}
        elif get_origin(annotation) is Literal:
            kwargs = {"choices": get_args(annotation)}
        else:
            kwargs = {"type": (get_args(annotation) or [annotation])[0]}
        if default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            help_text = f"default: {default}" if default else None
            option = f"--{_to_kebab_case(parameter.name)}"
            parser.add_argument(option, default=default, help=help_text, **kwargs)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
