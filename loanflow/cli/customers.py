"""CLI commands for customer data across all feeds."""

from argparse import Namespace
from datetime import date, datetime, time, timezone

from pyspark.sql import SparkSession

from loanflow import schemas
from loanflow.cli.arguments import CommandGroup, input_path, option, output_path
from loanflow.plans.calls.table import read_calls
from loanflow.plans.customers.retention import RetentionPurge
from loanflow.sources.files import read_parquet

COMMANDS = CommandGroup()


@COMMANDS.add(
    "people-purge",
    input_path("--applications", "Parquet table of raw applications"),
    input_path("--updates", "Parquet table of application updates"),
    input_path("--messages", "Parquet archive of the topic"),
    input_path("--calls", "call table or a plain copy"),
    option(
        "--cutoff",
        "first UTC day that keeps a person",
        type=date.fromisoformat,
        required=True,
    ),
    output_path("--output", "folder for this cutoff's purged tables and counts"),
)
def _people_purge(spark: SparkSession, args: Namespace) -> None:
    """Write verified copies of the four tables, excluding people inactive since the cutoff date."""
    tables = {
        "applications": read_parquet(
            spark, args.applications, schemas.APPLICATION_COLUMNS
        ),
        "updates": read_parquet(spark, args.updates, schemas.APPLICATION_UPDATE.names),
        "messages": read_parquet(spark, args.messages, schemas.MESSAGE_LOG.names),
        "calls": read_calls(spark, args.calls),
    }
    purge = RetentionPurge(
        spark, args.output, datetime.combine(args.cutoff, time(), timezone.utc)
    )
    purge.run(tables)
    purge.read("counts").show(truncate=False)
