"""CLI commands for streaming jobs, which process new data and exit, or run continuously."""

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
from loanflow.sources.deliveries import stream_deliveries
from loanflow.sources.files import stream_parquet
from loanflow.streaming.calls import CallDashboard, TagLastCall
from loanflow.streaming.deliveries import IngestDeliveries
from loanflow.streaming.job import StreamJob
from loanflow.streaming.messages import CurrentDecisions, FlattenMessages, MessageMart
from loanflow.streaming.monitoring import HourlySubmissions, TopicHealth
from loanflow.streaming.resends import DropResends
from loanflow.streaming.reviews import ReviewTimeouts

COMMANDS = CommandGroup()

_TOPIC_STREAM_JOBS = {
    "flatten": FlattenMessages,
    "mart": MessageMart,
    "current-decisions": CurrentDecisions,
    "drop-resends": DropResends,
    "hourly-submissions": HourlySubmissions,
    "topic-health": TopicHealth,
    "review-timeouts": ReviewTimeouts,
}
_STREAM_OPTIONS = (
    output_path("--output", "the job's folder for tables, state and checkpoints"),
    option("--interval", "keep running, with a batch this often, such as '1 minute'"),
    option(
        "--files-per-batch",
        "work off a folder's backlog in batches this large",
        type=int,
    ),
    option(
        "--max-disorder",
        "seconds by which the input of drop-resends and review-timeouts may be out of time order",
        type=int,
        default=StreamJob.max_disorder,
    ),
)


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return topic_from_args(args, args.files_per_batch).stream(spark)


def _create_stream_job(
    job: type[StreamJob], spark: SparkSession, args: Namespace
) -> StreamJob:
    return job(spark, args.output, args.interval, args.max_disorder)


@COMMANDS.add(
    "stream-messages",
    option("job", "what to keep current", choices=_TOPIC_STREAM_JOBS),
    topic_options,
    *_STREAM_OPTIONS,
)
def _stream_messages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update one of the message tables from the topic."""
    _create_stream_job(_TOPIC_STREAM_JOBS[args.job], spark, args).run(
        _read_topic_stream(spark, args)
    )


@COMMANDS.add(
    "stream-last-call",
    topic_options,
    input_path("--calls", "Parquet of calls"),
    *_STREAM_OPTIONS,
)
def _stream_last_call(spark: SparkSession, args: Namespace) -> None:
    """Enrich each incoming message with the last answered call that preceded it."""
    call_stream = stream_parquet(spark, args.calls, schemas.CALL, args.files_per_batch)
    _create_stream_job(TagLastCall, spark, args).run(
        _read_topic_stream(spark, args), call_stream
    )


@COMMANDS.add(
    "stream-deliveries",
    input_path("--input", "folder that CSV files arrive in"),
    *_STREAM_OPTIONS,
)
def _stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Ingest each incoming application file into the cleaned layer exactly once."""
    file_stream = stream_deliveries(spark, args.input, args.files_per_batch)
    _create_stream_job(IngestDeliveries, spark, args).run(file_stream)


@COMMANDS.add(
    "stream-dashboard",
    input_path("--input", "Parquet folder of import lines"),
    *_STREAM_OPTIONS,
)
def _stream_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Update the five dashboard charts from incoming call records."""
    call_stream = stream_parquet(
        spark, args.input, schemas.CALL_IMPORT, args.files_per_batch
    )
    _create_stream_job(CallDashboard, spark, args).run(call_stream)
