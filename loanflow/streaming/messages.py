"""Streaming jobs that maintain the flat table, the mart and application state from the topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from loanflow.plans.messages.analytics import MART_INPUTS, MART_KEYS, message_mart
from loanflow.plans.messages.codec import document_count, messages_with_id
from loanflow.plans.messages.flatten import (
    DOCUMENT_POSITION,
    FLAT_COLUMNS,
    flatten_messages,
)
from loanflow.schemas import FLAT_MESSAGE, LOG_ORDER
from loanflow.sources.versioned import KeyedTable
from loanflow.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob, foreach_batch

_POSITION_SCHEMA = "topic_partition INT, log_offset BIGINT, document_no INT"
_MART_SCHEMA = """
    region_code STRING, risk_level STRING, decision_status STRING, applications_count BIGINT,
    avg_amount DOUBLE, total_amount BIGINT, avg_score DOUBLE, avg_term_months DOUBLE
"""
_APPLICATION_SCHEMA = """
    application_id STRING, customer_id STRING, amount INT, score INT, decision_status STRING,
    document_count INT, updated_at TIMESTAMP, first_seen_at TIMESTAMP, message_count BIGINT
"""


class FlattenMessages(StreamJob):
    """Append the documents of new messages to the flat table, with their partition and offset."""

    def writers(self, log_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        flat_df = flatten_messages(log_df, (*DOCUMENT_POSITION, *FLAT_COLUMNS))
        return {"flat": self._append_to("flat", flat_df)}

    def read(self) -> DataFrame:
        return self._appended("flat", f"{_POSITION_SCHEMA}, {FLAT_MESSAGE.toDDL()}")


class MessageMart(StreamJob):
    """Incrementally update the region, risk and decision mart, keeping sums and counts as state."""

    def writers(self, log_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        mart_df = message_mart(flatten_messages(log_df, MART_INPUTS))
        return {"mart": foreach_batch(mart_df, self._table().upsert, "update")}

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return self._keyed("mart", _MART_SCHEMA, *MART_KEYS)


class CurrentDecisions(StreamJob):
    """Upsert the latest state of each application, regardless of message arrival order."""

    settings = {**StreamJob.settings, **ROCKSDB_STATE_SETTINGS}

    def writers(self, log_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        fields = ("customer_id", "amount", "score", "decision_status")
        message_struct = struct(
            *LOG_ORDER, *fields, document_count().alias("document_count")
        )
        latest = col("latest")
        applications_df = (
            messages_with_id(log_df, *fields, "documents")
            .select("application_id", "broker_ts", message_struct.alias("message"))
            .groupBy("application_id")
            .agg(
                F.max("message").alias("latest"),
                F.min("broker_ts").alias("first_seen_at"),
                count("*").alias("message_count"),
            )
            .select(
                "application_id",
                *(latest[name].alias(name) for name in (*fields, "document_count")),
                latest["broker_ts"].alias("updated_at"),
                "first_seen_at",
                "message_count",
            )
        )
        return {
            "applications": foreach_batch(
                applications_df, self._table().upsert, "update"
            )
        }

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return self._keyed("applications", _APPLICATION_SCHEMA, "application_id")
