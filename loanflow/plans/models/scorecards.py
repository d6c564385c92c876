"""Approval, processing time and client interest scorecards with a date-based train/score split."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    floor,
    log,
    log2,
    try_divide,
    when,
)

from loanflow.functions.lending import (
    ANSWERED,
    INTERESTED,
    client_person,
    is_valid_score,
    risk_band,
    status_flag,
)
from loanflow.functions.times import DAY, utc_midnight, to_epoch_period, utc_hour
from loanflow.operators.ordered import with_running_totals
from loanflow.operators.scorecard import fit_scorecard, probability
from loanflow.plans.calls.activity import calls_with_timestamp
from loanflow.sources.workspace import materialize

_SCORE_BIN_WIDTH = 20
_MAX_TYPICAL_TERM_MONTHS = 120


def bin_amount(bins_per_doubling: int) -> Column:
    """Bin the requested amount on a log scale. Non-positive amounts yield null."""
    return floor(log2("requested_amount") * bins_per_doubling)


def bin_term() -> Column:
    """Return the term in months, mapping low outliers to 0 and high outliers to -1."""
    term = col("term_months")
    return when(term < 1, 0).when(term > _MAX_TYPICAL_TERM_MONTHS, -1).otherwise(term)


def _loan_factors() -> dict[str, Column]:
    """Return the factors available when an application is submitted."""
    score = col("credit_score")
    return {
        "score_class": when(
            is_valid_score(score), floor(score / _SCORE_BIN_WIDTH) * _SCORE_BIN_WIDTH
        ),
        "amount": bin_amount(2),
        "term": bin_term(),
        **{name: col(name) for name in ("product_type", "channel", "region_code")},
    }


def approval_factors() -> dict[str, Column]:
    """Return the factors used by the approval model."""
    score_band = risk_band(col("credit_score"))
    return {
        **_loan_factors(),
        "score_band": score_band,
        "risk_level": col("risk_level"),
    }


def predict_approval(df: DataFrame, score_from: date) -> DataFrame:
    """Train on applications before ``score_from`` and predict approval probability from then on."""
    factors = approval_factors()
    is_train = col("event_ts") < utc_midnight(score_from)
    model = fit_scorecard(
        df.filter(is_train), factors, col("is_approved"), logistic=True
    )
    prediction = probability("score").alias("approval_probability")
    scored = model.with_score(df.filter(~is_train))
    return scored.select("application_id", "event_ts", "is_approved", prediction)


def predict_processing_time(df: DataFrame, score_from: date) -> DataFrame:
    """Predict processing time for applications with a positive duration from ``score_from`` on.

    The model fits log duration on submission-time factors. Effects are multiplicative, and the
    prediction is less sensitive to slow outliers than an arithmetic mean.
    """
    factors = _loan_factors()
    seconds = col("processing_time_sec")
    valid_df = df.filter(seconds > 0)
    is_train = col("event_ts") < utc_midnight(score_from)
    model = fit_scorecard(
        valid_df.filter(is_train), factors, log(seconds), logistic=False
    )
    prediction = exp("score").alias("predicted_sec")
    scored = model.with_score(valid_df.filter(~is_train))
    return scored.select("application_id", "event_ts", seconds, prediction)


def predict_interest(calls: DataFrame, score_from: date) -> DataFrame:
    """Predict the probability of client interest for answered calls from ``score_from`` on.

    The factors are campaign, region, hour and the client's response history.
    """
    answer_count = col("earlier_answers")
    interest_count = col("earlier_interests")
    factors = {
        "campaign": col("campaign_type"),
        "region": col("region_code"),
        "hour": utc_hour("call_ts"),
        "earlier_interest": F.round(try_divide(interest_count, answer_count) * 4) / 4,
        "earlier_contact": ceil(log2(answer_count + 1)),
    }
    answered = materialize(get_answered_calls_with_history(calls), "answered-calls")
    is_train = col("call_ts") < utc_midnight(score_from)
    model = fit_scorecard(
        answered.filter(is_train), factors, col("is_interested"), logistic=True
    )
    prediction = probability("score").alias("interest_probability")
    return model.with_score(answered.filter(~is_train)).select(
        "call_id", "is_interested", prediction
    )


def get_answered_calls_with_history(calls: DataFrame) -> DataFrame:
    """Return answered calls with each person's strictly earlier answer and interest counts."""
    derived_cols = {
        "person_no": client_person(col("client_id")),
        "is_interested": status_flag(col("client_response"), INTERESTED),
    }
    answered = calls.filter(col("call_status") == ANSWERED).withColumns(derived_cols)
    answered = calls_with_timestamp(
        answered, "call_id", "campaign_type", "region_code", *derived_cols
    )
    join_keys = ["call_ts", "person_no"]
    count_cols = ["answers", "interests"]
    call_counts = (
        answered.dropna(subset="person_no")
        .groupBy(*join_keys)
        .agg(count("*").alias("answers"), F.sum("is_interested").alias("interests"))
    )
    history = with_running_totals(
        call_counts,
        ["person_no"],
        ["call_ts"],
        to_epoch_period("call_ts", DAY),
        count_cols,
    )
    prior_counts = (
        (col(f"{c}_so_far") - col(c)).alias(f"earlier_{c}") for c in count_cols
    )
    return answered.join(history.select(*join_keys, *prior_counts), join_keys, "left")
