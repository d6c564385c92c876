"""CLI command for running a named query against a data directory."""

from argparse import Namespace

from pyspark.sql import SparkSession

from loanflow.catalog import discover_queries
from loanflow.cli.arguments import CommandGroup, input_path, option, output_path
from loanflow.sources.files import write_parquet

COMMANDS = CommandGroup()


@COMMANDS.add(
    "query",
    option("name", "one of: %(choices)s", choices=discover_queries(), metavar="NAME"),
    input_path("--data", "folder of the input tables, each as <name>.parquet"),
    output_path(
        "--output",
        "Parquet folder for the result; without it, a preview",
        required=False,
    ),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report or job against a data directory."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show()
