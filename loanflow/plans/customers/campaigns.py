"""Campaign effectiveness: last-touch attribution, conversion funnel, uplift and removal effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    trunc,
    try_divide,
    unix_seconds,
    when,
)

from loanflow.functions.lending import ANSWERED, INTERESTED, customer_person
from loanflow.functions.measures import percent
from loanflow.functions.times import WEEK, to_epoch_period, seconds_between, utc_date
from loanflow.operators.asof import asof_join
from loanflow.operators.keyed import LookupTable, first_per_key
from loanflow.operators.markov import removal_probabilities
from loanflow.operators.ordered import assign_balanced_blocks, with_lag_and_lead
from loanflow.plans.calls.activity import CALL_ORDER, answered_calls, calls_with_person
from loanflow.sources.workspace import materialize


def _with_person(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("person_no", customer_person(col("customer_id")))


def last_call_attribution(
    cleaned: DataFrame, calls: DataFrame, window_sec: int = WEEK
) -> DataFrame:
    """Attribute each application to the person's last answered call in the prior ``window_sec``."""
    attributed = asof_join(
        _with_person(cleaned.select("application_id", "customer_id", "event_ts")),
        answered_calls(calls, "call_id", "campaign_type"),
        ["person_no"],
        row_time="event_ts",
        event_time="call_ts",
        prefer=desc("call_id"),
        look_back=window_sec,
    )
    return attributed.select(
        "application_id",
        "customer_id",
        "event_ts",
        "call_id",
        "campaign_type",
        seconds_between("call_ts", "event_ts").alias("seconds_after_call"),
    )


def funnel(calls: DataFrame, cleaned: DataFrame, window_sec: int = WEEK) -> DataFrame:
    """Count people per campaign at each stage: called, reached, interested, applied and approved.

    To avoid joining individual calls to applications, events are bucketed into periods of
    ``window_sec``, keeping only each person's first and last timestamps per period. A person
    converts if the period's last application is at or after its first interested call, or the
    next period's first application is within ``window_sec`` of its last interested call.
    """
    answered = col("call_status").eqNullSafe(ANSWERED)
    interested = answered & (col("client_response") == INTERESTED)
    interested_at = when(interested, unix_seconds("call_ts"))
    call_periods = (
        calls_with_person(calls, "campaign_type", "call_status", "client_response")
        .groupBy(
            "person_no",
            to_epoch_period("call_ts", window_sec).alias("period"),
            "campaign_type",
        )
        .agg(
            bool_or(answered).alias("reached"),
            F.min(interested_at).alias("first_interest"),
            F.max(interested_at).alias("last_interest"),
        )
    )

    outcomes = {"applied": lit(True), "approved": col("is_approved") == 1}
    applied_at = unix_seconds("event_ts")
    event_period = to_epoch_period("event_ts", window_sec)
    in_period = col("period") == event_period
    agg_exprs = []
    for name, condition in outcomes.items():
        agg_exprs.append(
            F.max(when(condition & in_period, applied_at)).alias(f"last_{name}")
        )
        agg_exprs.append(
            F.min(when(condition & ~in_period, applied_at)).alias(f"next_{name}")
        )
    application_periods = (
        _with_person(cleaned)
        .dropna(subset=["person_no", "event_ts"])
        .withColumn("period", explode(array(event_period, event_period - 1)))
        .groupBy("person_no", "period")
        .agg(*agg_exprs)
    )

    def has_conversion(outcome: str) -> Column:
        return (col(f"last_{outcome}") >= col("first_interest")) | (
            col(f"next_{outcome}") <= col("last_interest") + window_sec
        )

    stages = {
        "called": lit(True),
        "reached": col("reached"),
        "interested": isnotnull("first_interest"),
        **{outcome: has_conversion(outcome) for outcome in outcomes},
    }
    return (
        call_periods.join(application_periods, ["person_no", "period"], "left")
        .groupBy("campaign_type", "person_no")
        .agg(*(bool_or(condition).alias(name) for name, condition in stages.items()))
        .groupBy("campaign_type")
        .agg(*(count_if(name).alias(f"{name}_count") for name in stages))
    )


def uplift(calls: DataFrame, cleaned: DataFrame, window_sec: int = WEEK) -> DataFrame:
    """Estimate each campaign's application rate uplift when a person answers its first call.

    Attribution also credits applications that would have happened anyway, so people whose first
    call went unanswered serve as the control group. The comparison is stratified by region and
    week, and the rate differences are pooled with Mantel-Haenszel weights into ``uplift_points``,
    which is null if no stratum contains both groups.
    """
    person_calls = calls_with_person(
        calls, "call_id", "campaign_type", "region_code", "call_status"
    )
    first_calls = first_per_key(
        person_calls, ["person_no", "campaign_type"], CALL_ORDER
    )
    outcomes = asof_join(
        materialize(first_calls, "first-calls"),
        _with_person(cleaned).select("person_no", "event_ts"),
        ["person_no"],
        row_time="call_ts",
        event_time="event_ts",
        prefer=asc("event_ts"),
        look_back=0,
        look_ahead=window_sec,
    )
    answered = col("call_status").eqNullSafe(ANSWERED)
    applied = isnotnull("event_ts")
    groups = {
        "reached_count": answered,
        "reached_applied_count": answered & applied,
        "unreached_count": ~answered,
        "unreached_applied_count": ~answered & applied,
    }
    reached, reached_applied, unreached, unreached_applied = map(col, groups)
    weight = reached / (reached + unreached) * unreached
    rate_diff = percent(reached_applied, reached) - percent(
        unreached_applied, unreached
    )
    return (
        outcomes.groupBy(
            "campaign_type", "region_code", trunc(utc_date("call_ts"), "week")
        )
        .agg(*(count_if(condition).alias(name) for name, condition in groups.items()))
        .groupBy("campaign_type")
        .agg(
            *(F.sum(name).alias(name) for name in groups),
            try_divide(F.sum(weight * rate_diff), F.sum(weight)).alias("uplift_points"),
        )
    )


def journey_steps(calls: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count campaign-to-campaign transitions, journey starts and conversions.

    A journey is a person's answered calls before their first application, in time order. It
    converts if that application exists. The output is the input to ``removal_probabilities``.
    """
    applied_at = F.min("event_ts").alias("applied_at")
    applicants = _with_person(cleaned).groupBy("person_no").agg(applied_at)
    first_applications = LookupTable(
        materialize(applicants, "applicants"), ["person_no"]
    )
    answered = answered_calls(
        calls.dropna(subset="campaign_type"), "call_id", "campaign_type"
    )
    touchpoints = first_applications.join(answered).filter(
        isnull("applied_at") | (col("call_ts") < col("applied_at"))
    )
    block = assign_balanced_blocks(answered, CALL_ORDER)
    journeys = with_lag_and_lead(
        touchpoints, ["person_no"], CALL_ORDER, block, ["campaign_type"]
    )
    return journeys.groupBy(
        col("campaign_type").alias("state"),
        col("after.campaign_type").alias("next_state"),
    ).agg(
        count("*").alias("steps"),
        count_if(isnull("before")).alias("starts"),
        count_if(isnull("after") & isnotnull("applied_at")).alias("conversions"),
    )


def removal_effects(calls: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Compute each campaign's Markov removal effect: the share of conversions lost without it."""
    base_probability = col("base_probability")
    probability_without = col("probability_without")
    return removal_probabilities(journey_steps(calls, cleaned)).select(
        col("state").alias("campaign_type"),
        col("steps").alias("touch_count"),
        base_probability,
        probability_without,
        (1 - try_divide(probability_without, base_probability)).alias("removal_effect"),
    )
