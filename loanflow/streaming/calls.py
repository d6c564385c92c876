"""Streaming jobs that update the live call dashboard and tag messages with the preceding call."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from loanflow.functions.lending import customer_person
from loanflow.functions.times import DAY, HOUR, add_seconds, to_epoch_period
from loanflow.operators.asof import asof_join
from loanflow.plans.calls import dashboard
from loanflow.plans.calls.activity import answered_calls
from loanflow.plans.calls.table import newest_calls
from loanflow.plans.messages.codec import parseable_messages
from loanflow.schemas import LOG_POSITION
from loanflow.sources import filesystem
from loanflow.sources.files import create_empty_df
from loanflow.sources.versioned import KeyedTable
from loanflow.sources.workspace import cached
from loanflow.streaming.job import StreamJob, foreach_batch

CALL_LOOKBACK = DAY

_DIMENSIONS = ", ".join(f"{name} STRING" for name in dashboard.DIMENSIONS)
_CALL_SCHEMA = f"call_id STRING, import_seq BIGINT, duration_sec BIGINT, {_DIMENSIONS}"
_AGGREGATE_SCHEMA = (
    f"{_DIMENSIONS}, calls BIGINT, durations BIGINT, duration_sum DECIMAL(38, 0)"
)
_TAGGED_SCHEMA = """
    topic_partition INT, log_offset BIGINT, application_id STRING, call_id STRING,
    campaign_type STRING
"""


class CallDashboard(StreamJob):
    """Incrementally update the five charts from import lines, using each call's latest version.

    Each batch adds its calls to the running aggregates and retracts the versions they supersede,
    so the charts never need a full recompute. Calls are stored sorted by ID, and a batch reads
    only the key ranges it affects. Lines may arrive out of order.
    """

    def writers(self, imports_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"charts": foreach_batch(imports_df, self._step)}

    def read(self) -> DataFrame:
        if filesystem.exists(self.spark, self.folder("charts")):
            charts = dashboard.read_charts(self.spark, self.folder("charts"))
        else:
            charts = dashboard.compute_charts(
                create_empty_df(self.spark, _AGGREGATE_SCHEMA)
            )
        return dashboard.union_charts(charts).filter(col("calls_count") > 0)

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        state_store = self._carried("tallies", _AGGREGATE_SCHEMA)
        upserted_df = self._revise_calls(batch_df, batch_id)
        superseded_df = upserted_df.dropna(subset="replaces").select("replaces.*")
        totals_df = dashboard.aggregate_counters(
            dashboard.tallies(upserted_df)
            .unionByName(dashboard.tallies(superseded_df, sign=-1))
            .unionByName(state_store.left_for(batch_id))
        )
        state_df = state_store.save(totals_df.filter(col("calls") > 0), batch_id)
        dashboard.write_charts(state_df, self.folder("charts"))

    def _revise_calls(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return new or updated calls, with the previous version in ``replaces``."""
        columns = ("call_id", "import_seq", "duration_sec", *dashboard.DIMENSIONS)
        calls_table = self._keyed("calls", _CALL_SCHEMA, "call_id", sort_by="call_id")
        is_newer = isnull("replaces") | (col("import_seq") > col("replaces.import_seq"))
        with cached(newest_calls(batch_df).select(*columns)) as latest_df:
            existing_df = calls_table.read(before=batch_id, only=latest_df)
            existing_df = existing_df.select(
                "call_id", struct(*columns).alias("replaces")
            )
            return calls_table.upsert(
                latest_df.join(existing_df, "call_id", "left").filter(is_newer),
                batch_id,
            )


class TagLastCall(StreamJob):
    """Tag each message with the same person's latest answered call in the preceding 24 hours.

    A stream-stream join would pair every message of a high-volume account with all of its calls.
    Instead, both streams are appended to one event table sorted by time. Each batch runs an as-of
    join for its new messages and for stored messages that its new calls may precede. It reads only
    the hours in their lookback windows, so either stream may lag, idle or arrive out of order.
    """

    def writers(
        self, log_df: DataFrame, calls_df: DataFrame
    ) -> Mapping[str, DataStreamWriter]:
        messages_df = parseable_messages(
            log_df, "application_id", "customer_id"
        ).select(
            *LOG_POSITION,
            "application_id",
            "broker_ts",
            customer_person(col("customer_id")).alias("person_no"),
        )
        answered_df = answered_calls(calls_df, "call_id", "campaign_type")
        events_df = messages_df.unionByName(answered_df, allowMissingColumns=True)
        hour = to_epoch_period(coalesce("broker_ts", "call_ts"), HOUR)
        return {"tagged": foreach_batch(events_df.withColumn("hour", hour), self._step)}

    def read(self) -> DataFrame:
        return self._tagged().read()

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        events_table = self._keyed(
            "events", batch_df.schema.toNullable().toDDL(), sort_by="hour"
        )
        new_df = events_table.upsert(batch_df, batch_id)
        history_df = events_table.read(before=batch_id)
        is_call = isnotnull("call_ts")
        hour = col("hour")
        call_hours, message_hours = new_df.agg(
            collect_set(when(is_call, hour)), collect_set(when(~is_call, hour))
        ).first()
        affected_hours = _expand_hours_by_lookback(call_hours, 1)
        lookback_hours = _expand_hours_by_lookback(
            [*message_hours, *affected_hours], -1
        )

        affected_messages_df = history_df.filter(
            ~is_call & hour.isin(affected_hours)
        ).join(
            new_df.filter(is_call).select("person_no").distinct(),
            "person_no",
            "left_semi",
        )
        candidate_calls_df = history_df.filter(is_call & hour.isin(lookback_hours))
        self._tagged().upsert(
            _tag_with_last_call(
                new_df.unionByName(affected_messages_df).unionByName(candidate_calls_df)
            ),
            batch_id,
        )

    def _tagged(self) -> KeyedTable:
        return self._keyed("tagged", _TAGGED_SCHEMA, *LOG_POSITION)


def _expand_hours_by_lookback(hours: Iterable[int], direction: int) -> list[int]:
    offsets = range(CALL_LOOKBACK // HOUR + 1)
    return sorted({hour + direction * offset for hour in hours for offset in offsets})


def _tag_with_last_call(events_df: DataFrame) -> DataFrame:
    tag_cols = ("call_id", "campaign_type")
    message_cols = (*LOG_POSITION, "application_id")
    joined_df = asof_join(
        events_df.dropna(subset="broker_ts").select(
            *message_cols, "person_no", "broker_ts"
        ),
        events_df.select("person_no", "call_ts", *tag_cols),
        ["person_no"],
        row_time="broker_ts",
        event_time="call_ts",
        prefer=desc("call_id"),
        look_back=CALL_LOOKBACK,
    )
    # The join compares whole seconds; a message's fractional seconds can exceed the lookback.
    in_lookback = col("broker_ts") <= add_seconds("call_ts", CALL_LOOKBACK)
    return joined_df.select(
        *message_cols, *(when(in_lookback, col(name)).alias(name) for name in tag_cols)
    )
