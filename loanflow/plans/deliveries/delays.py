"""Arrival delay metrics, used to choose daily batch cutoffs and streaming watermarks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from loanflow.functions.parsing import parse_event_time, parse_iso_time
from loanflow.functions.times import seconds_between, utc_date
from loanflow.operators.ordered import exact_percentiles
from loanflow.operators.projection import select_once
from loanflow.plans.messages.codec import parse_messages

DELAY_LEVELS = (50, 90, 99)


def message_delays(log: DataFrame) -> DataFrame:
    """Compute the delay from each message's submission time to its broker timestamp."""
    submitted_at = parse_iso_time(col("submitted_at"))
    return _compute_delays(
        parse_messages(log, "submitted_at"), submitted_at, "broker_ts"
    )


def update_delays(updates: DataFrame) -> DataFrame:
    """Compute the delay from event time to delivery for corrections and late applications."""
    return _compute_delays(updates, parse_event_time(col("event_time")), "delivered_at")


def call_delays(calls: DataFrame) -> DataFrame:
    """Compute the delay from call time to import time for each call record."""
    return _compute_delays(calls, parse_iso_time(col("call_time")), "imported_at")


def profile_delays(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact delay percentiles per feed and arrival date.

    Records without a valid timestamp are excluded. Future-dated records have negative delays.
    """
    feed_dfs = (delays.withColumn("feed", lit(name)) for name, delays in feeds.items())
    delays = reduce(DataFrame.unionByName, feed_dfs)
    return exact_percentiles(
        delays, ["feed", "arrival_date"], "delay", DELAY_LEVELS, unit="sec"
    )


def _compute_delays(
    df: DataFrame, event_time: Column, arrival_column: str
) -> DataFrame:
    delay = seconds_between(event_time, arrival_column)
    return select_once(
        df, utc_date(arrival_column).alias("arrival_date"), delay.alias("delay")
    )
