"""Timeout alerts for manual reviews that are not decided by their deadline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from loanflow.functions.lending import APPROVED, MANUAL_REVIEW, REJECTED
from loanflow.functions.times import HOUR, add_seconds, to_epoch_period
from loanflow.operators.keyed import first_per_key
from loanflow.plans.messages.codec import parse_messages
from loanflow.schemas import LOG_ORDER
from loanflow.sources.workspace import cached
from loanflow.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob, foreach_batch

REVIEW_TIMEOUT = 48 * HOUR

_CLOCK = "clock"
_REVIEW = "review"
_DECISIONS = "decisions"
_ALERT_SCHEMA = """
    application_id STRING, region_code STRING, review_started_at TIMESTAMP, deadline_at TIMESTAMP
"""


class ReviewTimeouts(StreamJob):
    """Alert once on each application whose first manual review is undecided after 48 hours.

    Timeouts use event time (the topic's latest ``broker_ts``), so a replay raises the same alerts.
    Alerts are never retracted, so they are delayed by ``max_disorder`` to allow for late decisions.
    Spark's state store holds every application's first review, which prevents a later review
    message from resetting the timeout. Only open reviews and recent decisions are carried over
    between batches.
    """

    settings = {**StreamJob.settings, **ROCKSDB_STATE_SETTINGS}

    def writers(self, log: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"alerts": foreach_batch(_summarize_messages(log), self._step, "update")}

    def read(self) -> DataFrame:
        return self._keyed("alerts", _ALERT_SCHEMA).read()

    def _step(self, summaries: DataFrame, batch_id: int) -> None:
        kind = col("kind")
        started_at = col("first.broker_ts")
        deadline = add_seconds(started_at, REVIEW_TIMEOUT)
        pending_state = self._carried(
            "pending", summaries.withColumn("is_due", lit(False)).schema
        )
        with cached(summaries):
            batch_times = (started_at, col("last.broker_ts"), col("first.read_at"))
            batch_times = (
                summaries.filter(kind == _CLOCK)
                .select(*map(unix_micros, batch_times))
                .collect()
            )
            earliest, latest, read_at = (
                batch_times[0] if batch_times else (None, None, None)
            )
            watermark = self._horizon().advance(batch_id, earliest, latest)

            is_new_review = (kind == _REVIEW) & (
                unix_micros("first.read_at") == lit(read_at)
            )
            previous_pending = (
                pending_state.left_for(batch_id).filter(~col("is_due")).drop("is_due")
            )
            combined = summaries.filter(
                is_new_review | (kind == _DECISIONS)
            ).unionByName(previous_pending)
            reviews = first_per_key(
                combined.filter(kind == _REVIEW), ["application_id"], ["first"]
            )
            decisions = combined.filter(kind == _DECISIONS)
            recent_decisions = decisions.filter(col("last.broker_ts") >= watermark)
            pending = _find_undecided_reviews(reviews, decisions).unionByName(
                recent_decisions
            )
            is_due = (kind == _REVIEW) & (deadline < watermark)
            pending = pending_state.save(pending.withColumn("is_due", is_due), batch_id)
        alerts = pending.filter("is_due").select(
            "application_id",
            "first.region_code",
            started_at.alias("review_started_at"),
            deadline.alias("deadline_at"),
        )
        self._keyed("alerts", _ALERT_SCHEMA).upsert(alerts, batch_id)


def _summarize_messages(log: DataFrame) -> DataFrame:
    """Aggregate the ``first`` and ``last`` message per group over the whole stream.

    There are three kinds of group: a micro-batch, an application's reviews, and its decisions in
    a period of length ``REVIEW_TIMEOUT``. The first and last decision of each period are enough
    to determine whether a review was decided in time.
    """
    status = col("decision_status")
    kind = col("kind")
    now = current_timestamp()
    message_kind = when(status == MANUAL_REVIEW, _REVIEW)
    message_kind = message_kind.when(status.isin(APPROVED, REJECTED), _DECISIONS)
    kinds = array_compact(
        array(lit(_CLOCK), when(isnotnull("application_id"), message_kind))
    )
    period = when(kind == _CLOCK, unix_micros(now))
    period = period.when(
        kind == _DECISIONS, to_epoch_period("broker_ts", REVIEW_TIMEOUT)
    )
    return (
        parse_messages(log, "application_id", "region_code", "decision_status")
        .withColumn("kind", explode(kinds))
        .groupBy(
            when(kind != _CLOCK, col("application_id")).alias("application_id"),
            kind,
            period.alias("period"),
        )
        .agg(
            F.min(struct(*LOG_ORDER, now.alias("read_at"), "region_code")).alias(
                "first"
            ),
            F.max(struct(*LOG_ORDER)).alias("last"),
        )
    )


def _find_undecided_reviews(reviews: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the reviews with no subsequent decision in the log by their deadline."""
    first_sort_key = col("first").dropFields("read_at", "region_code")
    decisions = decisions.select(
        col("application_id").alias("decided_id"),
        explode(array(first_sort_key, "last")).alias("decision"),
    )
    is_decided_in_time = (
        (col("decided_id") == col("application_id"))
        & (col("decision") > first_sort_key)
        & (col("decision.broker_ts") <= add_seconds("first.broker_ts", REVIEW_TIMEOUT))
    )
    return reviews.join(decisions, is_decided_in_time, "left_anti")
