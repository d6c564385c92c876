"""Entry points that run the message jobs and reports against a data directory.

The directory's message table serves as the topic. Any output is written to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from loanflow.plans.messages import analytics, audits, history, jobs, replay, reviews
from loanflow.plans.messages.flatten import flatten_lossless, flatten_messages
from loanflow.schemas import LOG_POSITION
from loanflow.sources.files import overwrite_parquet, overwrite_report
from loanflow.sources.tables import message_topic, read_log, read_table
from loanflow.sources.topics import FolderTopic
from loanflow.sources.workspace import new_scratch_path


def message_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the applications in the outbox as nested JSON messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    return jobs.run_publish(read_table(spark, data_dir, "message_outbox"), topic)


def message_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole topic as a flat table with one row per document."""
    return jobs.run_flatten(
        spark, message_topic(data_dir), new_scratch_path(spark, "flat")
    )


def message_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat table, then its quality report and mart, and return the mart."""
    folder = new_scratch_path(spark, "message_analytics")
    jobs.run_flatten(spark, message_topic(data_dir), f"{folder}/flat")
    return jobs.run_analytics(
        spark, f"{folder}/flat", f"{folder}/mart", f"{folder}/quality_report"
    )


def message_flow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from outbox to mart through a new topic and return the flat table."""
    folder = new_scratch_path(spark, "message_flow")
    outbox = read_table(spark, data_dir, "message_outbox")
    return jobs.run_flow(outbox, FolderTopic(f"{folder}/topic"), folder)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat table's row count and four exact distinct counts as a CSV report."""
    flat_df = flatten_messages(read_log(spark, data_dir), analytics.REPORT_INPUTS)
    return overwrite_report(
        analytics.quality_report(flat_df), new_scratch_path(spark, "quality_report")
    )


def approx_message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the message quality report with approximate distinct counts, for very large topics."""
    flat_df = flatten_messages(read_log(spark, data_dir), analytics.REPORT_INPUTS)
    return analytics.estimated_quality_report(flat_df)


def message_flatten_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten messages with their log position, keeping at least one row per message."""
    return flatten_lossless(read_log(spark, data_dir))


def message_mart_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the message mart from the latest message of each application."""
    log = read_log(spark, data_dir)
    return analytics.message_mart(history.latest_messages(log, *analytics.MART_INPUTS))


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each application's decisions with their validity periods."""
    periods = history.decision_history(read_log(spark, data_dir))
    return overwrite_parquet(periods, new_scratch_path(spark, "decision_history"))


def review_resolution_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each region's manual reviews resolved by elapsed hours."""
    wait_times = reviews.review_waits(read_log(spark, data_dir))
    return reviews.resolution_curve(wait_times)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending manual reviews per region and hour, for staff planning."""
    return reviews.backlog(reviews.review_waits(read_log(spark, data_dir)))


def document_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot verification status counts by document type and decision."""
    return history.document_states(read_log(spark, data_dir))


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that flattening drops or leaves incomplete; return their failure reasons."""
    dead_letters = audits.dead_letters(read_log(spark, data_dir))
    stored = overwrite_parquet(dead_letters, new_scratch_path(spark, "dead_letters"))
    return stored.select(*LOG_POSITION, "reason", "application_id", "value_bytes")


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the topic to detect schema drift."""
    return audits.profile_json_fields(read_log(spark, data_dir))


def message_risk_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reported risk levels against the risk bands derived from scores."""
    return audits.risk_band_matrix(read_log(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range, gaps, volume and time span of each topic partition."""
    return audits.offset_audit(read_table(spark, data_dir, "loan_messages"))


def message_repair_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters with mistyped numbers, replay to a new topic, and quarantine the rest."""
    folder = new_scratch_path(spark, "message_replay")
    return replay.run_replay(
        read_log(spark, data_dir), FolderTopic(f"{folder}/topic"), folder
    )
