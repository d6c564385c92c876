"""Build the cleaned layer by parsing types and adding flags. No rows are dropped or corrected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from loanflow.functions.lending import APPROVED, MANUAL_REVIEW, REJECTED, status_flag
from loanflow.functions.parsing import (
    empty_to_null,
    parse_event_time,
    parse_flag,
    parse_number,
    parse_whole_number,
)
from loanflow.operators.projection import select_once
from loanflow.schemas import APPLICATION_COLUMNS, CLEANED_APPLICATION
from loanflow.sources.tables import read_table

NUMBER_PARSERS = {
    "requested_amount": parse_number,
    "term_months": parse_whole_number,
    "credit_score": parse_whole_number,
    "approved_amount": parse_number,
    "processing_time_sec": parse_whole_number,
}
# Parsers for all fields other than IDs and categorical codes.
FIELD_PARSERS = {
    "event_time": parse_event_time,
    **NUMBER_PARSERS,
    "employee_review_flag": parse_flag,
}
_DECISION_FLAGS = {
    "is_approved": APPROVED,
    "is_manual_review": MANUAL_REVIEW,
    "is_rejected": REJECTED,
}


def cleaned_column(name: str) -> Column:
    """Return the expression that derives a cleaned column from the raw string fields."""
    if name == "event_ts":
        return parse_event_time(col("event_time"))
    if name in _DECISION_FLAGS:
        return status_flag(col("decision_status"), _DECISION_FLAGS[name])
    if name in FIELD_PARSERS and name != "event_time":
        return FIELD_PARSERS[name](col(name))
    return empty_to_null(col(name))


def clean_applications(raw: DataFrame) -> DataFrame:
    """Parse the 14 string fields in place and append ``event_ts`` and three 0/1 decision flags.

    Empty and unparseable values become null. ``event_time`` stays a string, and other columns
    of ``raw`` pass through.
    """
    return raw.withColumns(
        {name: cleaned_column(name) for name in CLEANED_APPLICATION.names}
    )


def select_raw_fields(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the 14 raw fields, with empty strings converted to null, plus ``extra_columns``."""
    raw_columns = (empty_to_null(col(name)).alias(name) for name in APPLICATION_COLUMNS)
    return raw.select(*raw_columns, *extra_columns)


def read_cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and clean the applications in ``data_dir``.

    Pass ``columns`` if the rows will be filtered on them, so that each is parsed only once.
    """
    raw = read_table(spark, data_dir, "loan_applications")
    if not columns:
        return clean_applications(raw)
    return select_once(raw, *(cleaned_column(name).alias(name) for name in columns))
