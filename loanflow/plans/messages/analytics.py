"""Data mart and quality report built from the flat message table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    zeroifnull,
)

from loanflow.functions.measures import distinct_count, distinct_sketch, rounded_mean
from loanflow.operators.projection import aggregate_metrics
from loanflow.operators.sketches import group_by_merge_bucket
from loanflow.plans.messages.codec import NUMBER_FIELDS

MART_KEYS = ("region_code", "risk_level", "decision_status")
MART_INPUTS = (*MART_KEYS, *NUMBER_FIELDS)
_ROWS_METRIC = "flat_rows_count"
# Maps each distinct-count metric in the report to its source column.
_DISTINCT_METRICS = {
    "unique_applications_count": "application_id",
    "unique_customers_count": "customer_id",
    "regions_count": "region_code",
    "risk_levels_count": "risk_level",
}
REPORT_INPUTS = tuple(_DISTINCT_METRICS.values())


def message_mart(df: DataFrame) -> DataFrame:
    """Aggregate count, amounts, mean score and mean term by region, risk level and decision.

    Every row counts as an application, so the flat table weights each message by its document
    count. Pass ``history.latest_messages`` to count each application once.
    """
    means = {name: rounded_mean(name).alias(f"avg_{name}") for name in NUMBER_FIELDS}
    return df.groupBy(*MART_KEYS).agg(
        count("*").alias("applications_count"),
        means["amount"],
        F.sum("amount").alias("total_amount"),
        means["score"],
        means["term_months"],
    )


def quality_report(flat_df: DataFrame) -> DataFrame:
    """Compute the row count and four exact distinct counts in a single pass, as strings."""
    counts = {
        metric: distinct_count(col(name)) for metric, name in _DISTINCT_METRICS.items()
    }
    return aggregate_metrics(flat_df, {_ROWS_METRIC: count("*"), **counts}, "string")


def estimated_quality_report(flat_df: DataFrame) -> DataFrame:
    """Build the quality report with approximate distinct counts, shuffling only HLL sketches."""
    sketches = group_by_merge_bucket(flat_df).agg(
        count("*").alias("rows"),
        *(distinct_sketch(name).alias(name) for name in REPORT_INPUTS),
    )
    estimates = {
        metric: hll_sketch_estimate(hll_union_agg(name))
        for metric, name in _DISTINCT_METRICS.items()
    }
    return aggregate_metrics(
        sketches, {_ROWS_METRIC: zeroifnull(F.sum("rows")), **estimates}, "long"
    )
