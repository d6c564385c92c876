"""Model queries over a data directory. Predictors train on 1-22 May 2026 and score later dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanflow.plans.applications.cleaning import read_cleaned
from loanflow.plans.models import anomalies, diagnostics, forecast, scorecards, segments
from loanflow.sources.tables import read_table

HISTORY_FROM = date(2026, 5, 1)
SCORE_FROM = date(2026, 5, 23)

_LOAN_COLUMNS = (
    "product_type",
    "channel",
    "requested_amount",
    "term_months",
    "credit_score",
)
_SUBMISSION_COLUMNS = ("application_id", "event_ts", "region_code", *_LOAN_COLUMNS)


def approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict approval probability for applications in the scoring period from past decisions."""
    df = read_cleaned(
        spark, data_dir, *_SUBMISSION_COLUMNS, "risk_level", "is_approved"
    )
    return scorecards.predict_approval(df, SCORE_FROM)


def approval_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed approval rates in the scoring period."""
    scored = approval_model(spark, data_dir)
    return diagnostics.calibration(scored, "approval_probability", "is_approved")


def approval_factor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value of each approval factor."""
    df = read_cleaned(
        spark, data_dir, *_LOAN_COLUMNS, "region_code", "risk_level", "is_approved"
    )
    return diagnostics.compute_information_value(df, scorecards.approval_factors())


def processing_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict processing time for applications in the scoring period."""
    df = read_cleaned(spark, data_dir, *_SUBMISSION_COLUMNS, "processing_time_sec")
    return scorecards.predict_processing_time(df, SCORE_FROM)


def call_interest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of client interest for answered calls in the scoring period."""
    return scorecards.predict_interest(
        read_table(spark, data_dir, "campaign_calls"), SCORE_FROM
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by application count, credit score and amount."""
    df = read_cleaned(
        spark, data_dir, "customer_id", "credit_score", "requested_amount"
    )
    return segments.segment_customers(df)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily application volume per region for the week after the training period."""
    df = read_cleaned(spark, data_dir, "region_code", "event_ts")
    return forecast.forecast_volume(df, HISTORY_FROM, SCORE_FROM - timedelta(days=1))


def application_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all applications by anomalies in amount, term, credit score, channel and timing."""
    df = read_cleaned(
        spark, data_dir, "application_id", "customer_id", "event_ts", *_LOAN_COLUMNS
    )
    return anomalies.anomaly_scores(df)
