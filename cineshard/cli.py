"""Command-line interface: ``python -m cineshard --help``.

Every public function in ``commands`` and every query is exposed as a subcommand, with arguments
derived from its signature.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cineshard import commands
from cineshard.catalog import all_queries, public_functions
from cineshard.errors import DataError
from cineshard.sources.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, optionally save its full result, and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="cineshard", description="Spark jobs on movie ratings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in (public_functions(commands) | all_queries()).items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_arguments(subparser, command)
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    save_to = arguments.pop("save_to", None)

    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        result = command(spark, **arguments)
    except (DataError, ValueError) as error:
        parser.exit(1, f"{type(error).__name__}: {error}\n")
    if save_to is not None:
        table = Table(spark, save_to)
        table.replace(result)
        result = table.read()
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result:
        print(result)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a command's required parameters as positional arguments and the rest as options."""
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to", help="replace the table at this path with the result"
        )
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            nargs = "+" if isinstance(parameter.default, tuple) else None
            help_text = f"default: {parameter.default}"
            parser.add_argument(
                flag,
                type=arg_type,
                nargs=nargs,
                default=parameter.default,
                help=help_text,
            )
