"""Data quality and contact policy checks for the call table and incoming import rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from loanflow.functions.lending import (
    ANSWERED,
    NO_RESPONSE,
    NOT_INTERESTED,
    client_person,
)
from loanflow.functions.parsing import empty_to_null, parse_flag, parse_iso_time
from loanflow.functions.times import WEEK
from loanflow.operators.rules import Rule, filter_failing_rows, explode_failures
from loanflow.operators.trailing import TrailingCount, with_trailing_counts
from loanflow.plans.calls.activity import calls_with_person

# Range of plausible call durations, in seconds.
MIN_DURATION = 5
MAX_DURATION = 900

MAX_CALLS_PER_WEEK = 7


def key_violations(import_rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Report incoming ids that are null, duplicated or already stored, without resolving them."""
    id_stats = import_rows.groupBy(empty_to_null(col("call_id")).alias("call_id")).agg(
        count("*").alias("line_count"),
        F.min("import_seq").alias("first_import_seq"),
        F.max("import_seq").alias("last_import_seq"),
    )
    return (
        id_stats.join(
            calls.select("call_id", lit(True).alias("already_stored")),
            "call_id",
            "left",
        )
        .fillna({"already_stored": False})
        .filter(
            col("call_id").isNull() | (col("line_count") > 1) | col("already_stored")
        )
    )


def inconsistent_calls(calls: DataFrame) -> DataFrame:
    """Return one row per stored call and failed rule, with the offending value."""
    response = col("client_response")
    call_time = col("call_time")
    client_id = col("client_id")
    duration = col("duration_sec")
    follow_up = col("follow_up_required")
    is_unanswered = ~col("call_status").eqNullSafe(ANSWERED)
    has_invalid_duration = duration.isNull() | ~duration.between(
        MIN_DURATION, MAX_DURATION
    )
    rules = [
        Rule(
            "response_without_answer",
            is_unanswered & (response != NO_RESPONSE),
            response,
        ),
        Rule("bad_call_time", parse_iso_time(call_time).isNull(), call_time),
        Rule("bad_client_id", client_person(client_id).isNull(), client_id),
        Rule("bad_duration", has_invalid_duration, duration),
        Rule("bad_follow_up_flag", parse_flag(follow_up).isNull(), follow_up),
    ]
    return explode_failures(filter_failing_rows(calls, rules), "call_id")


def find_contact_violations(
    calls: DataFrame, max_calls: int = MAX_CALLS_PER_WEEK
) -> DataFrame:
    """Find contact policy violations, with the client's trailing 7-day call and refusal counts.

    A call is a violation if, in the preceding week, the client said they were not interested or
    received at least ``max_calls`` other calls. Counts span all campaigns to reflect the client's
    total contact frequency.
    """
    is_refusal = (col("call_status") == ANSWERED) & (
        col("client_response") == NOT_INTERESTED
    )
    counts = {
        "calls_7d": TrailingCount(lit(True), WEEK),
        "refusals_7d": TrailingCount(is_refusal, WEEK),
    }
    rules = [
        Rule("called_after_refusal", col("refusals_7d") > 0),
        Rule("too_many_calls", col("calls_7d") >= max_calls),
    ]
    id_columns = ("call_id", "client_id", "campaign_type")
    valid_calls = calls_with_person(
        calls, *id_columns, "call_status", "client_response"
    )
    with_counts = with_trailing_counts(valid_calls, "person_no", "call_ts", counts)
    violations = explode_failures(
        filter_failing_rows(with_counts, rules), *id_columns, "call_ts", *counts
    )
    return violations.drop("raw_value")
