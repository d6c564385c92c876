"""Entry points that run the streaming jobs against a data directory.

Each reads its input tables as streams, processes all available data into a new scratch directory,
and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from loanflow.sources.tables import message_topic, stream_table
from loanflow.sources.workspace import new_scratch_path
from loanflow.streaming.calls import CallDashboard, TagLastCall
from loanflow.streaming.deliveries import IngestDeliveries
from loanflow.streaming.job import StreamJob
from loanflow.streaming.messages import CurrentDecisions, FlattenMessages, MessageMart
from loanflow.streaming.monitoring import HourlySubmissions, TopicHealth
from loanflow.streaming.resends import DropResends
from loanflow.streaming.reviews import ReviewTimeouts


def _run(
    job_cls: type[StreamJob], spark: SparkSession, *streams: DataFrame
) -> DataFrame:
    return job_cls(spark, new_scratch_path(spark, job_cls.__name__)).run(*streams)


def stream_message_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten messages as they arrive, instead of replaying the whole topic."""
    return _run(FlattenMessages, spark, message_topic(data_dir).stream(spark))


def stream_message_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the region, risk and decision mart as messages arrive."""
    return _run(MessageMart, spark, message_topic(data_dir).stream(spark))


def stream_current_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a keyed table with the current state of every application."""
    return _run(CurrentDecisions, spark, message_topic(data_dir).stream(spark))


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated messages and return them without the raw payload."""
    return _run(DropResends, spark, message_topic(data_dir).stream(spark)).drop("value")


def stream_hourly_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions per region and hour, quarantining late messages."""
    return _run(HourlySubmissions, spark, message_topic(data_dir).stream(spark))


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor how many messages flattening would drop in each sliding window."""
    return _run(TopicHealth, spark, message_topic(data_dir).stream(spark))


def stream_review_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on manual reviews that get no decision within 48 hours."""
    job = ReviewTimeouts(
        spark, new_scratch_path(spark, "ReviewTimeouts"), max_disorder=0
    )
    return job.run(message_topic(data_dir).stream(spark))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered file into the cleaned layer exactly once."""
    return _run(
        IngestDeliveries, spark, stream_table(spark, data_dir, "application_files")
    )


def stream_call_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five call charts from a stream of import lines."""
    return _run(CallDashboard, spark, stream_table(spark, data_dir, "call_imports"))


def stream_message_last_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each message with the answered call that preceded it."""
    calls_df = stream_table(spark, data_dir, "campaign_calls")
    return _run(TagLastCall, spark, message_topic(data_dir).stream(spark), calls_df)
