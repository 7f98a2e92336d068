"""Command-line argument parsing and command dispatch."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tickflow.cli import batches, streams
from tickflow.cli.options import OPTIONS, PERIODS
from tickflow.session import build_session
from tickflow.streaming.progress import ProgressLogger


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per command function."""
    parser = ArgumentParser(
        prog="tickflow", description="Market-data analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*streams.COMMANDS, *batches.COMMANDS):
        summary = command.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickflow").setLevel(logging.INFO)
    if not inspect.signature(args.command).parameters:
        args.command()
        return 0
    spark = build_session(f"tickflow-{_to_kebab_case(args.command.__name__)}")
    run_command = partial(args.command, **_resolve_options(spark, args))
    if args.command in batches.COMMANDS:
        return 1 if run_command() is False else 0
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        run_command()
    finally:
        spark.streams.removeListener(listener)
    return 0


def _add_options(parser: ArgumentParser, command: Callable) -> None:
    parameters = inspect.signature(command).parameters
    for name, parameter in parameters.items():
        if name == "spark":
            continue
        option = OPTIONS[name]
        flag = f"--{_to_kebab_case(name)}"
        default = parameter.default
        if default is False:
            parser.add_argument(flag, action="store_true", help=option.help)
        elif default is parameter.empty:
            parser.add_argument(
                flag, type=option.parse, required=True, help=option.help
            )
        else:
            help_suffix = "" if default is None else f" (default: {default})"
            parser.add_argument(
                flag, type=option.parse, default=default, help=option.help + help_suffix
            )
    if "store" in parameters:
        partition_help = (
            "width of the store's partitions, the same for all its jobs (default: hour)"
        )
        parser.add_argument(
            "--partition-by", choices=PERIODS, default="hour", help=partition_help
        )


def _resolve_options(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    def resolve_option(name: str) -> Any:
        value = getattr(args, name)
        return None if value is None else OPTIONS[name].open(spark, value, args)

    parameters = inspect.signature(args.command).parameters
    return {
        name: spark if name == "spark" else resolve_option(name) for name in parameters
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
