"""Data quality rules, report, quarantine and quality gate for the application feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loanflow.concurrency import run_concurrently
from loanflow.functions.lending import (
    expected_approved_amount,
    is_valid_score,
    risk_band,
)
from loanflow.functions.measures import distinct_count, percent
from loanflow.functions.parsing import empty_to_null
from loanflow.functions.times import format_event_time, utc_date
from loanflow.operators.keyed import LookupTable
from loanflow.operators.projection import aggregate_metrics
from loanflow.operators.rules import (
    Rule,
    violates_any,
    filter_failing_rows,
    explode_failures,
)
from loanflow.plans.applications.cleaning import FIELD_PARSERS
from loanflow.sources.files import write_parquet
from loanflow.sources.workspace import materialize

MAX_BAD_PERCENT = 5

_ID_COLUMNS = ("application_id", "customer_id")
_AMOUNT_COLUMNS = ("requested_amount", "approved_amount")


def value_rules(get_column: Callable[[str], Column] = col) -> list[Rule]:
    """Return the validation rules for IDs, amounts and credit score. Null amounts and scores pass.

    ``get_column`` maps a field name to its typed column; the default is for the cleaned layer.
    """
    return [
        *(Rule(f"null_{name}", get_column(name).isNull()) for name in _ID_COLUMNS),
        *(
            Rule(f"negative_{name}", get_column(name) < 0, col(name))
            for name in _AMOUNT_COLUMNS
        ),
        Rule(
            "invalid_credit_score",
            ~is_valid_score(get_column("credit_score")),
            col("credit_score"),
        ),
    ]


def quality_report(cleaned: DataFrame) -> DataFrame:
    """Compute nine metrics in one pass and return them as strings.

    They cover the row count, rule violations, duplicate IDs and event time range.
    """
    metrics = {
        "input_rows": count("*"),
        **{rule.name: count_if(rule.broken) for rule in value_rules()},
        "duplicate_application_id": count("*") - distinct_count(col("application_id")),
        "min_event_time": format_event_time(F.min("event_ts")),
        "max_event_time": format_event_time(F.max("event_ts")),
    }
    return aggregate_metrics(cleaned, metrics, "string")


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows that violate a rule or contain unparseable values, with their failures."""

    def parse_field(name: str) -> Column:
        return FIELD_PARSERS.get(name, empty_to_null)(col(name))

    parsing_rules = [
        Rule(
            f"unreadable_{name}",
            (col(name) != "") & parse_field(name).isNull(),
            col(name),
        )
        for name in FIELD_PARSERS
    ]
    return filter_failing_rows(raw, [*value_rules(parse_field), *parsing_rules])


def rule_failures(quarantined: DataFrame) -> DataFrame:
    """Return one row per quarantined application and violated rule, with the invalid raw value."""
    id_columns = {name: empty_to_null(col(name)) for name in _ID_COLUMNS}
    return explode_failures(quarantined.withColumns(id_columns), *id_columns)


def inconsistent_applications(cleaned: DataFrame) -> DataFrame:
    """Return rows with a mismatch between risk level and score, or approved amount and decision."""

    def is_mismatch(name: str) -> Column:
        expected = col(f"expected_{name}")
        return expected.isNotNull() & ~expected.eqNullSafe(col(name))

    expected_amount = expected_approved_amount(
        col("decision_status"), col("requested_amount")
    )
    return (
        cleaned.select(
            "application_id",
            "credit_score",
            "risk_level",
            risk_band(col("credit_score")).alias("expected_risk_level"),
            "approved_amount",
            expected_amount.alias("expected_approved_amount"),
        )
        .withColumn("risk_mismatch", is_mismatch("risk_level"))
        .withColumn("amount_mismatch", is_mismatch("approved_amount"))
        .filter(col("risk_mismatch") | col("amount_mismatch"))
    )


def slice_verdicts(
    cleaned: DataFrame, max_bad_percent: float = MAX_BAD_PERCENT
) -> DataFrame:
    """Count invalid rows per day and channel, and check each slice against ``max_bad_percent``.

    Rows without a valid event time form slices with a null date, which always fail.
    """
    row_count = col("row_count")
    bad_count = col("bad_rows")
    passed = col("event_date").isNotNull() & (
        bad_count * 100 <= row_count * max_bad_percent
    )
    return (
        cleaned.groupBy(utc_date("event_ts").alias("event_date"), "channel")
        .agg(
            count("*").alias("row_count"),
            count_if(violates_any(value_rules())).alias("bad_rows"),
        )
        .withColumns({"bad_percent": percent(bad_count, row_count), "passed": passed})
    )


def run_quality_gate(
    cleaned: DataFrame,
    published_path: str,
    rejects_path: str,
    max_bad_percent: float = MAX_BAD_PERCENT,
) -> DataFrame:
    """Write rows of passing and failing slices to separate paths and return per-slice results."""
    slice_results = materialize(
        slice_verdicts(cleaned, max_bad_percent), "slice-verdicts"
    )
    slice_key = ["event_date", "channel"]
    failed_slices = LookupTable(
        slice_results.filter(~col("passed")).select(*slice_key), slice_key
    )
    with_event_date = cleaned.withColumn("event_date", utc_date("event_ts"))

    def write_slices(join_type: str, path: str) -> None:
        write_parquet(
            failed_slices.join(with_event_date, join_type).select(*cleaned.columns),
            path,
        )

    write_tasks = {
        "published": partial(write_slices, "left_anti", published_path),
        "held_back": partial(write_slices, "left_semi", rejects_path),
    }
    run_concurrently(cleaned.sparkSession, write_tasks)
    return slice_results
