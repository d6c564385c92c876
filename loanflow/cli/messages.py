"""CLI commands that publish to the topic or read it in full as a batch."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from loanflow import schemas
from loanflow.cli.arguments import (
    CommandGroup,
    topic_from_args,
    input_path,
    option,
    output_path,
    topic_options,
)
from loanflow.errors import ConfigurationError
from loanflow.plans.messages import jobs
from loanflow.plans.messages.audits import dead_letters
from loanflow.plans.messages.history import decision_history
from loanflow.plans.messages.replay import run_replay
from loanflow.sources.files import read_parquet, write_parquet

COMMANDS = CommandGroup()

_OUTBOX_OPTIONS = (
    input_path("--outbox", "Parquet table of applications waiting to be published"),
    output_path(
        "--ledger", "record of published loans, which later runs skip", required=False
    ),
)


def _read_outbox(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.outbox, schemas.OUTBOX.names)


@COMMANDS.add("messages-publish", *_OUTBOX_OPTIONS, topic_options)
def _messages_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the outbox to the topic as nested JSON."""
    jobs.run_publish(_read_outbox(spark, args), topic_from_args(args), args.ledger)


@COMMANDS.add("messages-flatten", topic_options, output_path("--output", "flat table"))
def _messages_flatten(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the flat table from the whole topic."""
    jobs.run_flatten(spark, topic_from_args(args), args.output)


@COMMANDS.add(
    "messages-analytics",
    input_path("--flat", "flat table"),
    output_path("--mart", "mart folder"),
    output_path("--report", "quality report folder"),
)
def _messages_analytics(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the message mart and quality report from the flat table."""
    jobs.run_analytics(spark, args.flat, args.mart, args.report)


@COMMANDS.add(
    "messages-flow",
    *_OUTBOX_OPTIONS,
    topic_options,
    output_path("--output", "outputs' folder")
)
def _messages_flow(spark: SparkSession, args: Namespace) -> None:
    """Publish, flatten and analyse messages in one run."""
    jobs.run_flow(
        _read_outbox(spark, args), topic_from_args(args), args.output, args.ledger
    )


@COMMANDS.add(
    "messages-dead-letters", topic_options, output_path("--output", "folder to replace")
)
def _messages_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Dead-letter messages that flattening drops or corrupts, with the raw payload and reason."""
    write_parquet(dead_letters(topic_from_args(args).read(spark)), args.output)


@COMMANDS.add(
    "messages-history", topic_options, output_path("--output", "folder to replace")
)
def _messages_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the history of each application's decisions and their validity intervals."""
    write_parquet(decision_history(topic_from_args(args).read(spark)), args.output)


@COMMANDS.add(
    "messages-replay",
    topic_options,
    option(
        "--target-topic", "Kafka topic for the mended messages, on the same servers"
    ),
    output_path(
        "--target-folder", "Parquet standing in for that topic", required=False
    ),
    output_path(
        "--output", "folder for the parked letters and the record of what was sent"
    ),
)
def _messages_replay(spark: SparkSession, args: Namespace) -> None:
    """Repair dead letters with numeric type errors and replay them once; quarantine the rest."""
    if bool(args.target_topic) == bool(args.target_folder):
        raise ConfigurationError("name either --target-topic or --target-folder")
    target_args = vars(args) | {
        "topic": args.target_topic,
        "topic_folder": args.target_folder,
    }
    run_replay(
        topic_from_args(args).read(spark),
        topic_from_args(Namespace(**target_args)),
        args.output,
    )
