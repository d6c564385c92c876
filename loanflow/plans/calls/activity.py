"""Call activity analysis: redials, follow-ups, peak concurrency and best calling hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    max_by,
    posexplode,
    rank,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from loanflow.functions.lending import ANSWERED, client_person
from loanflow.functions.measures import DECIMALS, wilson_lower_percent, percent
from loanflow.functions.parsing import parse_flag, parse_iso_time
from loanflow.functions.times import (
    DAY,
    HOUR,
    to_epoch_period,
    seconds_between,
    utc_date,
    utc_hour,
)
from loanflow.operators.keyed import first_per_key
from loanflow.operators.ordered import (
    assign_balanced_blocks,
    find_runs,
    with_lag_and_lead,
)
from loanflow.operators.projection import select_once

CALL_ORDER = ("call_ts", "call_id")

# A call this long ends after any parseable timestamp, so capping durations here affects no counts.
_UNBOUNDED_SECONDS = 10**12


def calls_with_timestamp(calls: DataFrame, *columns: str) -> DataFrame:
    """Return ``call_ts`` and the given columns for calls with a parseable timestamp."""
    call_ts = parse_iso_time(col("call_time")).alias("call_ts")
    return select_once(calls, call_ts, *columns).dropna(subset="call_ts")


def calls_with_person(calls: DataFrame, *columns: str) -> DataFrame:
    """Return ``calls_with_timestamp`` with ``person_no`` added, dropping calls without one."""
    with_person = calls.withColumn("person_no", client_person(col("client_id")))
    return calls_with_timestamp(with_person, "person_no", *columns).dropna(
        subset="person_no"
    )


def answered_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Return ``calls_with_person`` filtered to answered calls."""
    return calls_with_person(calls.filter(col("call_status") == ANSWERED), *columns)


def attempt_sequences(calls: DataFrame, max_pause: int = HOUR) -> DataFrame:
    """Sessionize calls per client and campaign, splitting on an answer or gap over ``max_pause``."""

    def is_answered(call: Column) -> Column:
        return call["call_status"].eqNullSafe(ANSWERED)

    def is_session_boundary(previous: Column, current: Column) -> Column:
        gap_seconds = seconds_between(previous["call_ts"], current["call_ts"])
        return is_answered(previous) | (gap_seconds > max_pause)

    sessions = find_runs(
        calls_with_person(
            calls, "client_id", "campaign_type", "call_id", "call_status"
        ),
        keys=["client_id", "campaign_type"],
        order=CALL_ORDER,
        block=assign_balanced_blocks(
            calls_with_timestamp(calls, "call_id"), CALL_ORDER
        ),
        carry=[*CALL_ORDER, "call_status"],
        breaks=is_session_boundary,
    )
    return sessions.select(
        col("first.call_id").alias("first_call_id"),
        "client_id",
        "campaign_type",
        col("first.call_ts").alias("started_at"),
        col("last.call_ts").alias("last_call_at"),
        col("size").alias("attempts"),
        is_answered(col("last")).alias("reached"),
    )


def follow_ups(calls: DataFrame, due_after: int = 72 * HOUR) -> DataFrame:
    """For each call requiring a follow-up, find the client's next call and whether it was on time.

    If there is no next call, the follow-up is overdue or open as of the latest call timestamp.
    """
    valid_calls = calls_with_person(calls, "client_id", "call_id")
    join_keys = ["call_ts", "person_no"]
    deduplicated = first_per_key(valid_calls, join_keys, ["call_id"])
    next_calls = with_lag_and_lead(
        deduplicated,
        ["person_no"],
        ["call_ts"],
        to_epoch_period("call_ts", DAY),
        ["call_ts", "call_id"],
    ).select(*join_keys, col("after").alias("next_call"))

    flagged_calls = calls.filter(parse_flag(col("follow_up_required")))
    wait_seconds = seconds_between("call_ts", "next_call.call_ts")
    as_of_ts = valid_calls.agg(F.max("call_ts")).scalar()
    state = (
        when(wait_seconds <= due_after, "on_time")
        .when(wait_seconds > due_after, "late")
        .when(seconds_between("call_ts", as_of_ts) > due_after, "overdue")
        .otherwise("open")
    )
    return (
        calls_with_person(flagged_calls, "client_id", "call_id")
        .join(next_calls.dropna(subset="next_call"), join_keys, "left")
        .select(
            "call_id",
            "client_id",
            col("next_call.call_id").alias("next_call_id"),
            wait_seconds.alias("wait_sec"),
            state.alias("follow_up_state"),
        )
    )


def daily_peaks(calls: DataFrame) -> DataFrame:
    """Compute peak concurrent calls per region and day, and when the peak was first reached.

    Uses a sweep line with +1 at each call's start and -1 at its end, so cost is independent of call
    duration. Each day's running sum covers at most one row per second and is then offset by the
    calls carried over from earlier days.
    """
    start = unix_seconds("call_ts")
    second = col("second")
    end = start + least("duration_sec", lit(_UNBOUNDED_SECONDS))
    day_window = Window.partitionBy("region_code", "call_date").orderBy(second)
    running_sum_at_start = when(col("starts") > 0, F.sum("change").over(day_window))
    daily_stats = (
        calls_with_timestamp(
            calls.filter(col("duration_sec") > 0), "region_code", "duration_sec"
        )
        .select(
            "region_code", posexplode(array(end, start)).alias("is_start", "second")
        )
        .groupBy("region_code", "second")
        .agg(
            F.sum("is_start").alias("starts"),
            F.sum(2 * col("is_start") - 1).alias("change"),
        )
        .withColumn("call_date", utc_date(timestamp_seconds(second)))
        .withColumn("rise", running_sum_at_start)
        .groupBy("region_code", "call_date")
        .agg(
            F.sum("starts").alias("calls_started"),
            F.sum("change").alias("change"),
            F.max("rise").alias("highest_rise"),
            max_by(second, struct("rise", -second)).alias("peak_second"),
        )
    )
    region_window = Window.partitionBy("region_code").orderBy("call_date")
    carryover = F.sum("change").over(region_window) - col("change")
    return daily_stats.select(
        "region_code",
        "call_date",
        "calls_started",
        (carryover + col("highest_rise")).alias("peak_calls"),
        timestamp_seconds("peak_second").alias("peak_at"),
    ).filter(col("calls_started") > 0)


def rank_calling_hours(calls: DataFrame) -> DataFrame:
    """Compute call counts, answer rate and rank for each campaign and UTC hour.

    Hours are ranked by the Wilson lower bound of the answer rate, so that small samples do not
    rank first by chance.
    """
    calls_count = col("calls_count")
    answered_count = col("answered_count")
    rank_window = Window.partitionBy("campaign_type").orderBy(
        desc("assured_rate_percent")
    )
    return (
        calls_with_timestamp(calls, "campaign_type", "call_status")
        .groupBy("campaign_type", utc_hour("call_ts").alias("call_hour"))
        .agg(
            count("*").alias("calls_count"),
            count_if(col("call_status") == ANSWERED).alias("answered_count"),
        )
        .withColumn("answer_rate_percent", percent(answered_count, calls_count))
        .withColumn(
            "assured_rate_percent",
            F.round(wilson_lower_percent(answered_count, calls_count), DECIMALS),
        )
        .withColumn("hour_rank", rank().over(rank_window))
    )
