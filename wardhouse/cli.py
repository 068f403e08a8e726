"""Command-line interface. Each entry point is a subcommand of the same name, with its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from wardhouse import schedule
from wardhouse.governance import queries as governance_queries
from wardhouse.learning import queries as learning_queries
from wardhouse.maintenance import jobs as maintenance_jobs
from wardhouse.maintenance import queries as maintenance_queries
from wardhouse.plans import jobs as plan_jobs
from wardhouse.plans import queries as plan_queries
from wardhouse.quality import queries as quality_queries
from wardhouse.quality.data_tests import suite_passed
from wardhouse.reports import queries as report_queries
from wardhouse.session import get_session
from wardhouse.streaming import jobs as streaming_jobs

Command = Callable[..., DataFrame]

_ENTRY_POINT_MODULES = (
    schedule,
    plan_jobs,
    streaming_jobs,
    maintenance_jobs,
    plan_queries,
    quality_queries,
    governance_queries,
    maintenance_queries,
    report_queries,
    learning_queries,
)

# These commands report test failures through the exit status, so that a scheduler can stop on bad data.
_TEST_SUITES = (quality_queries.source_tests, quality_queries.mart_tests)

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def list_commands() -> list[Command]:
    """Return the public functions of the entry point modules, in definition order."""
    return [
        member
        for module in _ENTRY_POINT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as a positional argument, or as an option if it has a default. Skip keyword-only parameters."""
    if parameter.kind is parameter.KEYWORD_ONLY:
        return
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    option = f"--{parameter.name.replace('_', '-')}"
    converter = _ARGUMENT_PARSERS.get(arg_type, arg_type)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    elif arg_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif get_origin(parameter.annotation) is Sequence:
        parser.add_argument(
            option, type=converter, nargs="+", default=parameter.default
        )
    else:
        parser.add_argument(
            option,
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with the global options and all subcommands."""
    parser = argparse.ArgumentParser(
        prog="wardhouse", description="Run one job of the hospital data warehouse."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=50,
        help="the rows to print without --save",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in list_commands():
        summary = inspect.getdoc(command).partition("\n")[0]
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=inspect.getdoc(command)
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 for a failed data test suite, otherwise 0."""
    arguments = vars(build_parser().parse_args(argv))
    command, master, spark_conf, output_path, num_rows = map(
        arguments.pop, ("command", "master", "conf", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)

    result = command(
        SparkSession.getActiveSession() or get_session(master, dict(spark_conf)),
        **arguments,
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
    return int(command in _TEST_SUITES and not suite_passed(result))
