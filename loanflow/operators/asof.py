"""As-of join that matches each row to the nearest event in time with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    last,
    sequence,
    struct,
    unix_seconds,
    when,
)

from loanflow.functions.times import DAY
from loanflow.operators.keyed import first_per_key, key_window


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    event_time: str,
    prefer: Column,
    look_back: int,
    look_ahead: int = 0,
) -> DataFrame:
    """Left join each row to the nearest event with the same key.

    An event can match from ``look_back`` seconds before the row to ``look_ahead`` seconds after
    it, inclusive. Timestamps are compared in whole seconds. Ties go to the earlier event and,
    within one second, to the first in ``prefer`` order. Null keys and timestamps never match.

    To avoid a range join, both sides are deduplicated per key and second, then scanned in time
    order in buckets of one day or the match range, whichever is longer. Even for a hot key, a task
    sorts at most two records per second of a bucket and its overlap. The matches are then joined
    back to the rows, and adaptive query execution (AQE) handles any skew in that join.
    """
    second = col("_second")
    bucket_seconds = max(look_back + look_ahead, DAY)
    payload_columns = [name for name in events_df.columns if name not in keys]

    def time_bucket(offset: int) -> Column:
        return floor((second + offset) / bucket_seconds)

    df = df.withColumn("_second", unix_seconds(row_time))
    probes_df = (
        df.select(*keys, "_second")
        .dropna()
        .distinct()
        .withColumn("_period", time_bucket(0))
    )
    valid_events_df = events_df.dropna(subset=[*keys, event_time])
    bucketed_events_df = (
        first_per_key(valid_events_df, [*keys, event_time], [prefer])
        .withColumns(
            {"_second": unix_seconds(event_time), "_own": struct(*payload_columns)}
        )
        .withColumn(
            "_period",
            explode(sequence(time_bucket(-look_ahead), time_bucket(look_back))),
        )
        .select(*probes_df.columns, "_own")
    )

    def last_seen_event(sort_order: Column) -> Column:
        window = key_window(*keys, "_period").orderBy(sort_order)
        frame = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return last("_own", ignorenulls=True).over(frame)

    candidates = {"_past": last_seen_event(second.asc())}
    seconds_since = second - unix_seconds(col("_past")[event_time])
    match = when(seconds_since <= look_back, col("_past"))
    if look_ahead:
        candidates["_coming"] = last_seen_event(second.desc())
        seconds_until = unix_seconds(col("_coming")[event_time]) - second
        is_next_closer = (seconds_until <= look_ahead) & (
            match.isNull() | (seconds_until < seconds_since)
        )
        match = when(is_next_closer, col("_coming")).otherwise(match)

    matches_df = (
        probes_df.unionByName(bucketed_events_df, allowMissingColumns=True)
        .withColumns(candidates)
        .filter(col("_own").isNull() & match.isNotNull())
        .select("_second", *keys, match.alias("_match"))
    )
    input_columns = [name for name in df.columns if name != "_second"]
    return df.join(matches_df, ["_second", *keys], "left").select(
        *input_columns, "_match.*"
    )
