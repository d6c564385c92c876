"""Command-line interface with one subcommand per job; paths and settings are arguments."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from itertools import combinations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from loanflow.cli import applications, calls, customers, messages, reports, streams
from loanflow.cli.arguments import Command
from loanflow.errors import LoanflowError, MissingInputError
from loanflow.session import build_session
from loanflow.sources.filesystem import require_disjoint_paths

_LOG = logging.getLogger("loanflow")


def get_all_commands() -> list[Command]:
    """Return the commands registered by all CLI modules."""
    modules = (applications, messages, calls, customers, streams, reports)
    return [command for module in modules for command in module.COMMANDS]


def parse_arguments(
    argv: Sequence[str] | None = None,
    program: str = "loanflow",
    offered: Sequence[Command] = (),
) -> Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid.

    Another ``program`` can pass its own commands as ``offered`` to replace ``get_all_commands()``.
    """
    parser = ArgumentParser(prog=program, description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler, options in offered or get_all_commands():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, reads=[], writes=[])
        for add_option in options:
            add_option(subparser)
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command after checking that no output path overlaps its other paths."""
    paths = {
        name: path for name in args.reads + args.writes if (path := getattr(args, name))
    }
    for other, target in combinations(paths, 2):
        if target in args.writes:
            require_disjoint_paths(spark, paths[other], paths[target])
    try:
        args.handler(spark, args)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(
            f"{error.getMessageParameters()['path']} does not exist"
        ) from error


def main(
    argv: Sequence[str] | None = None,
    program: str = "loanflow",
    offered: Sequence[Command] = (),
) -> int:
    """Run one command in its own Spark session and return the exit code."""
    args = parse_arguments(argv, program, offered)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _LOG.setLevel(logging.INFO)
    with build_session(f"{program} {args.command}", args.master) as spark:
        try:
            run_command(spark, args)
        except LoanflowError as error:
            _LOG.error("%s", error)
            return 1
    return 0
