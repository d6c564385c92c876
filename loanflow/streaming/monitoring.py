"""Windowed aggregations over the message topic.

Both jobs upsert a window whenever it changes instead of waiting for it to close, so the latest
windows are always visible. They need no watermark, as state grows by only 96 windows per day,
or 24 per region. A message is therefore counted no matter how late it is consumed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, window
from pyspark.sql.streaming import DataStreamWriter

from loanflow.functions.lending import APPROVED, status_flag
from loanflow.functions.parsing import parse_iso_time
from loanflow.functions.times import HOUR, add_seconds
from loanflow.operators.projection import with_column_once
from loanflow.operators.rules import Rule, first_violation
from loanflow.plans.messages.codec import (
    document_count,
    parse_messages,
    parseable_messages,
)
from loanflow.schemas import MESSAGE_LOG
from loanflow.sources.versioned import KeyedTable
from loanflow.streaming.job import StreamJob, foreach_batch

MAX_DELAY = 2 * HOUR
ALERT_ABOVE_PERCENT = 10

_HOUR_SCHEMA = """
    window_start TIMESTAMP, region_code STRING, message_count BIGINT, approved_count BIGINT,
    total_amount BIGINT
"""
_HEALTH_SCHEMA = """
    window_start TIMESTAMP, message_count BIGINT, unreadable_count BIGINT,
    no_documents_count BIGINT, is_alert BOOLEAN
"""


class HourlySubmissions(StreamJob):
    """Count on-time messages by region and submission hour, and quarantine the rest.

    A streaming aggregation cannot also emit individual rows, so each output is a separate query.
    """

    def writers(self, log_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        hourly_df = (
            _with_timeliness(log_df, "region_code", "decision_status", "amount")
            .filter(isnull("reason"))
            .groupBy(window("submitted_ts", "1 hour"), "region_code")
            .agg(
                count("*").alias("message_count"),
                F.sum(status_flag(col("decision_status"), APPROVED)).alias(
                    "approved_count"
                ),
                F.sum("amount").alias("total_amount"),
            )
        )
        quarantined_df = _with_timeliness(log_df).dropna(subset="reason")
        return {
            "windows": foreach_batch(
                _flatten_window_start(hourly_df), self._table().upsert, "update"
            ),
            "untimely": self._append_to(
                "untimely", quarantined_df.select(*MESSAGE_LOG.names, "reason")
            ),
        }

    def read(self) -> DataFrame:
        return self._table().read()

    def read_set_aside(self) -> DataFrame:
        """Read quarantined (undated, future-dated or late) messages with payload and ``reason``."""
        return self._appended("untimely", f"{MESSAGE_LOG.toDDL()}, reason STRING")

    def _table(self) -> KeyedTable:
        return self._keyed("windows", _HOUR_SCHEMA, "window_start", "region_code")


class TopicHealth(StreamJob):
    """Count messages that flattening would drop per one-hour sliding window; flag high rates."""

    def writers(self, log_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        is_readable = col("is_readable")
        dropped_count = col("unreadable_count") + col("no_documents_count")
        windows_df = (
            parse_messages(log_df, "documents")
            .select("broker_ts", is_readable, (document_count() == 0).alias("is_empty"))
            .groupBy(window("broker_ts", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("message_count"),
                count_if(~is_readable).alias("unreadable_count"),
                count_if(is_readable & col("is_empty")).alias("no_documents_count"),
            )
            .withColumn(
                "is_alert",
                dropped_count * 100 > col("message_count") * ALERT_ABOVE_PERCENT,
            )
        )
        return {
            "windows": foreach_batch(
                _flatten_window_start(windows_df), self._table().upsert, "update"
            )
        }

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return self._keyed("windows", _HEALTH_SCHEMA, "window_start")


def _with_timeliness(log_df: DataFrame, *fields: str) -> DataFrame:
    """Return parseable messages with ``submitted_ts`` and a ``reason`` that is null if on time.

    The reason depends only on a message's own two timestamps, so replays are deterministic.
    """
    submitted_ts = col("submitted_ts")
    broker_ts = col("broker_ts")
    rules = [
        Rule("undated", submitted_ts.isNull()),
        Rule("future_dated", broker_ts < submitted_ts),
        Rule("late", broker_ts > add_seconds(submitted_ts, MAX_DELAY)),
    ]
    messages_df = parseable_messages(log_df, "submitted_at", *fields)
    timestamped_df = with_column_once(
        messages_df, "submitted_ts", parse_iso_time(col("submitted_at"))
    )
    return timestamped_df.withColumn("reason", first_violation(rules))


def _flatten_window_start(windows_df: DataFrame) -> DataFrame:
    return windows_df.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )
