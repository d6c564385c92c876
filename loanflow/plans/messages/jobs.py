"""Message pipeline jobs: outbox to topic, topic to flat table, flat table to mart and report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanflow.concurrency import run_concurrently
from loanflow.plans.messages.analytics import message_mart, quality_report
from loanflow.plans.messages.codec import encode_outbox
from loanflow.plans.messages.flatten import FLAT_COLUMNS, flatten_messages
from loanflow.sources.files import overwrite_parquet, overwrite_report, read_parquet
from loanflow.sources.filesystem import require_disjoint_paths
from loanflow.sources.topics import Topic
from loanflow.sources.versioned import VersionedFolder
from loanflow.sources.workspace import materialize


def run_publish(
    outbox: DataFrame, topic: Topic, ledger_path: str | None = None
) -> DataFrame:
    """Publish one JSON message per outbox row and return the messages.

    With a ledger, loans published by a completed run are skipped. Delivery is at-least-once: loans
    are recorded after publishing, so a failure in between causes duplicates but no data loss.
    """
    if ledger_path is None:
        messages = encode_outbox(outbox)
        topic.publish(messages)
        return messages
    ledger = VersionedFolder(outbox.sparkSession, ledger_path, "loan_no BIGINT")
    pending = materialize(
        outbox.join(ledger.read(), "loan_no", "left_anti"), "waiting-loans"
    )
    messages = run_publish(pending, topic)
    ledger.write(pending.select("loan_no"), ledger.next_version())
    return messages


def run_flatten(spark: SparkSession, topic: Topic, flat_path: str) -> DataFrame:
    """Flatten the whole topic, overwrite the flat table and return the written table."""
    return overwrite_parquet(flatten_messages(topic.read(spark)), flat_path)


def run_analytics(
    spark: SparkSession, flat_path: str, mart_path: str, report_path: str
) -> DataFrame:
    """Rebuild the mart and CSV quality report from a flat table and return the written mart."""
    for path in (mart_path, report_path):
        require_disjoint_paths(spark, flat_path, path)
    flat_df = read_parquet(spark, flat_path, FLAT_COLUMNS)
    writes = {
        "mart": partial(overwrite_parquet, message_mart(flat_df), mart_path),
        "report": partial(overwrite_report, quality_report(flat_df), report_path),
    }
    return run_concurrently(spark, writes)["mart"]


def run_flow(
    outbox: DataFrame, topic: Topic, output_path: str, ledger_path: str | None = None
) -> DataFrame:
    """Run the three jobs in order, writing ``flat``, ``mart`` and ``quality_report`` under
    ``output_path``, and return the written flat table."""
    spark = outbox.sparkSession
    flat_path = f"{output_path}/flat"
    run_publish(outbox, topic, ledger_path)
    flat_df = run_flatten(spark, topic, flat_path)
    run_analytics(
        spark, flat_path, f"{output_path}/mart", f"{output_path}/quality_report"
    )
    return flat_df
