"""Deduplicate producer resends in the topic while preserving genuine revisions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from loanflow.functions.times import MINUTE, add_seconds, to_epoch_period
from loanflow.operators.keyed import key_window
from loanflow.plans.messages.codec import parseable_messages
from loanflow.schemas import LOG_ORDER, LOG_POSITION
from loanflow.sources.files import overwrite_parquet
from loanflow.sources.workspace import cached
from loanflow.streaming.job import StreamJob, foreach_batch

DEDUP_WINDOW = 10 * MINUTE

_POSITION_COLUMNS = list(LOG_POSITION)
_DEDUPLICATED_SCHEMA = """
    topic_partition INT, log_offset BIGINT, broker_ts TIMESTAMP, application_id STRING,
    decision_status STRING, value BINARY
"""


class DropResends(StreamJob):
    """Keep parseable messages whose payload was not also sent in the previous ten minutes.

    ``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary duplicate in a batch
    rather than the first, and a resend does not extend its window. Instead, each micro-batch is
    deduplicated as a static table, together with the digests and timestamps of recent messages.
    This never shuffles the payloads. If duplicates arrive out of order in different batches, the
    one read first is kept.
    """

    def writers(self, log: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"kept": foreach_batch(log, self._step)}

    def read(self) -> DataFrame:
        return self._keyed("kept", _DEDUPLICATED_SCHEMA).read()

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        recent_state = self._carried("recent", "digest BINARY, broker_ts TIMESTAMP")
        digest = unhex(sha2("value", 256))
        broker_micros = unix_micros("broker_ts")
        with cached(batch.select(digest.alias("digest"), *LOG_ORDER)) as batch_digests:
            time_range = batch_digests.agg(
                F.min(broker_micros), F.max(broker_micros)
            ).first()
            watermark = self._horizon().advance(batch_id, *time_range)
            occurrences = batch_digests.unionByName(
                recent_state.left_for(batch_id), allowMissingColumns=True
            )
            with cached(_aggregate_bursts(occurrences)) as bursts:
                resends = batch_digests.select(*_POSITION_COLUMNS).join(
                    _get_original_positions(bursts), _POSITION_COLUMNS, "anti"
                )
                # Materialize the resends so Spark knows their size and can broadcast them if small.
                resends = overwrite_parquet(resends, self.folder("resends"))
                burst_bounds = array_distinct(array("first_seen", "last_seen"))
                digest_timestamps = bursts.select(
                    "digest", explode(burst_bounds).alias("broker_ts")
                )
                is_unexpired = col("broker_ts") >= add_seconds(watermark, -DEDUP_WINDOW)
                recent_state.save(digest_timestamps.filter(is_unexpired), batch_id)

        fields = ("application_id", "decision_status")
        deduplicated = parseable_messages(
            batch.join(resends, _POSITION_COLUMNS, "anti"), *fields
        )
        deduplicated = deduplicated.select(
            *_POSITION_COLUMNS, "broker_ts", *fields, "value"
        )
        self._keyed("kept", _DEDUPLICATED_SCHEMA).upsert(deduplicated, batch_id)


def _aggregate_bursts(occurrences: DataFrame) -> DataFrame:
    """Aggregate message occurrences into bursts, one per digest and ten-minute period.

    Only the first message of a burst can be an original, so partial aggregation can collapse
    heavy duplication before the shuffle. An occurrence from an earlier batch has no log position
    and sets its burst's ``known`` timestamp.
    """
    period = to_epoch_period("broker_ts", DEDUP_WINDOW).alias("period")
    return occurrences.groupBy("digest", period).agg(
        F.min(struct(*LOG_ORDER)).alias("first"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
        F.min(when(isnull("log_offset"), col("broker_ts"))).alias("known"),
    )


def _get_original_positions(bursts: DataFrame) -> DataFrame:
    """Return the log position of each new burst's first message, unless it is itself a resend."""
    digest_window = key_window("digest").orderBy("period")
    first_seen = col("first_seen")
    follows_duplicate = first_seen <= add_seconds(
        lag("last_seen").over(digest_window), DEDUP_WINDOW
    )
    is_late_duplicate = lead("known").over(digest_window) <= add_seconds(
        first_seen, DEDUP_WINDOW
    )
    is_resend = isnotnull("known") | coalesce(
        follows_duplicate | is_late_duplicate, lit(False)
    )
    return (
        bursts.withColumn("is_resend", is_resend)
        .filter(~col("is_resend"))
        .select("first.*")
    )
