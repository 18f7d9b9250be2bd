"""Command-line interface with one subcommand per query, lookup, job and stream.

Each subcommand is named after its function and exposes the function's parameters as options. Pass
tables by name or Parquet path, and conditions or factors as SQL expressions.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import ConstraintViolation, TallyhouseError
from tallyhouse.plans.steps import Step
from tallyhouse.registry import JOBS, LOOKUPS, STREAMS, all_queries
from tallyhouse.session import start_session
from tallyhouse.sources.exports import stream_export
from tallyhouse.sources.record_files import write_records
from tallyhouse.sources.tables import open_folder
from tallyhouse.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 20
_INJECTED_PARAMETERS = ("spark", "folder", "warehouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session(args.master)
    try:
        _handle_result(_run_command(spark, args.function, args), args)
    except (TallyhouseError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*all_queries().values(), *LOOKUPS):
        subparser = _add_command(subparsers, function)
        subparser.add_argument(
            "--input", required=True, help="export folder or warehouse to read"
        )
        subparser.add_argument(
            "--save", help="new folder for the whole result; else it is shown"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    for function in (*JOBS, *STREAMS):
        subparser = _add_command(subparsers, function)
        has_streaming_input = (
            function in STREAMS and DataFrame in function.__annotations__.values()
        )
        subparser.add_argument(
            "--input",
            required=has_streaming_input,
            help="export folder for tables not stored yet",
        )
        subparser.add_argument(
            "--output", required=True, help="warehouse folder, made if absent"
        )
    return parser


def _add_command(
    subparsers: argparse.Action, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    subparser.set_defaults(function=function, output=None, save=None)
    for name, parameter in inspect.signature(function).parameters.items():
        if name not in _INJECTED_PARAMETERS:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_get_argument_kwargs(parameter)
            )
    return subparser


def _get_accepted_types(parameter: inspect.Parameter) -> tuple[type, ...]:
    return get_args(parameter.annotation) or (parameter.annotation,)


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter."""
    accepted_types = _get_accepted_types(parameter)
    if bool in accepted_types:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if DataFrame in accepted_types or Column in accepted_types:
        return kwargs | {"metavar": "TABLE" if DataFrame in accepted_types else "SQL"}
    if get_origin(parameter.annotation) is tuple:
        kwargs["nargs"] = "+"
    parsers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Decimal: _decimal,
    }
    return kwargs | {"type": parsers.get(accepted_types[0], accepted_types[0])}


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except ArithmeticError:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _run_command(
    spark: SparkSession, function: Callable, args: argparse.Namespace
) -> object:
    if args.output:
        warehouse = Warehouse(spark, args.output, args.input)
    else:
        warehouse = open_folder(spark, args.input)
    injected_args = {"spark": spark, "folder": args.input, "warehouse": warehouse}

    def read_table(text: str) -> DataFrame:
        if function in STREAMS:
            return stream_export(spark, warehouse.source, text)
        return spark.read.parquet(text) if "/" in text else warehouse.read(text)

    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.name in injected_args:
            return injected_args[parameter.name]
        value = getattr(args, parameter.name)
        accepted_types = _get_accepted_types(parameter)
        if DataFrame in accepted_types and value is not None:
            return (
                int(value)
                if int in accepted_types and value.lstrip("-").isdigit()
                else read_table(value)
            )
        return F.expr(value) if Column in accepted_types else value

    return function(
        *map(resolve_argument, inspect.signature(function).parameters.values())
    )


def _handle_result(result: object, args: argparse.Namespace) -> None:
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case Step() if result.refusal:
            raise ConstraintViolation(result.refusal)
        case Step():
            result.counts().show(truncate=False)
        case DataFrame() if args.save:
            write_records(result, args.save, args.format)
        case DataFrame():
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        case list():
            print(*result, sep="\n")
        case int() | dict():
            print(result)
        case None:
            print(f"done: {args.output} is up to date")
