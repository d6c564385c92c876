"""Lending domain constants and expressions: decisions, risk bands, ids and person keys."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, substr, when

# Application decision statuses.
APPROVED = "approved"
MANUAL_REVIEW = "manual_review"
REJECTED = "rejected"

# Call status and client response values used in job logic.
ANSWERED = "answered"
INTERESTED = "interested"
NOT_INTERESTED = "not_interested"
NO_RESPONSE = "no_response"

# Valid credit score range and the lower bounds of the medium and low risk bands.
MIN_SCORE = 300
MEDIUM_RISK_MIN_SCORE = 580
LOW_RISK_MIN_SCORE = 720
MAX_SCORE = 850


def status_flag(status: Column, value: str) -> Column:
    """Return 1 if the status equals ``value``, else 0, so nulls count in a rate's denominator."""
    return status.eqNullSafe(value).cast("int")


def is_valid_score(score: Column) -> Column:
    """Check whether a score is within the valid range; null for a null score."""
    return score.between(MIN_SCORE, MAX_SCORE)


def risk_band(score: Column) -> Column:
    """Map a score to its risk band, even if out of range; null for a null score."""
    return (
        when(score < MEDIUM_RISK_MIN_SCORE, "high")
        .when(score < LOW_RISK_MIN_SCORE, "medium")
        .when(score.isNotNull(), "low")
    )


def expected_approved_amount(status: Column, requested_amount: Column) -> Column:
    """Return the requested amount if the application is approved, otherwise 0."""
    return when(status == APPROVED, requested_amount).otherwise(0.0)


def format_padded_id(prefix: str, number: Column, width: int = 8) -> Column:
    """Format a zero-padded id like ``loan_00000042``. Longer numbers are never truncated."""
    return concat(lit(prefix), format_string(f"%0{width}d", number))


def customer_person(customer_id: Column) -> Column:
    """Extract the person key N from ``cust_N`` (shared with ``client_N``); null if malformed."""
    return _extract_digits_after("cust_", customer_id)


def client_person(client_id: Column) -> Column:
    """Extract the person key N from ``client_N`` (shared with ``cust_N``); null if malformed."""
    return _extract_digits_after("client_", client_id)


def _extract_digits_after(prefix: str, text: Column) -> Column:
    return when(text.rlike(rf"\A{prefix}[0-9]++\z"), substr(text, lit(len(prefix) + 1)))
