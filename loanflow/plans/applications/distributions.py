"""Distributions of scores, amounts and processing times, to complement the marts' averages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    inline,
    lit,
    percentile_approx,
    try_divide,
)

from loanflow.functions.lending import is_valid_score
from loanflow.functions.measures import percent
from loanflow.operators.ordered import exact_percentiles

TIME_LEVELS = (50, 90, 99)
AMOUNT_LEVELS = (5, 25, 50, 75, 95, 99)


def processing_time_percentiles(
    cleaned: DataFrame, levels: Sequence[int] = TIME_LEVELS
) -> DataFrame:
    """Compute exact nearest-rank percentiles of processing time per channel and decision."""
    keys = ("channel", "decision_status")
    return exact_percentiles(cleaned, keys, "processing_time_sec", levels, unit="sec")


def amount_quantiles(
    cleaned: DataFrame, levels: Sequence[int] = AMOUNT_LEVELS, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate quantiles of the requested amount per product and risk level.

    Each estimate is a value from its group, with a relative rank error of at most ``1 / accuracy``.
    """
    keys = ("product_type", "risk_level")
    estimates = percentile_approx(
        "requested_amount", [level / 100 for level in levels], accuracy
    )
    return (
        cleaned.dropna(subset="requested_amount")
        .groupBy(*keys)
        .agg(count("*").alias("value_count"), estimates.alias("amount_estimate"))
        .withColumn("percent_level", lit(list(levels)))
        .select(
            *keys, "value_count", inline(arrays_zip("percent_level", "amount_estimate"))
        )
        .select(*keys, "percent_level", "value_count", "amount_estimate")
    )


def score_cutoffs(cleaned: DataFrame) -> DataFrame:
    """Compute passing volume and lost approvals per product, with each observed score as cutoff."""
    return _score_counts(cleaned, F.sum("requested_amount").alias("requested")).select(
        "product_type",
        col("credit_score").alias("cutoff_score"),
        _sum_from_top_score("rows").alias("passing_count"),
        percent(_sum_from_top_score("rows"), _product_total("rows")).alias(
            "passing_percent"
        ),
        _sum_from_top_score("requested").alias("passing_requested_amount"),
        (_product_total("approvals") - _sum_from_top_score("approvals")).alias(
            "approvals_lost"
        ),
    )


def score_discrimination(cleaned: DataFrame) -> DataFrame:
    """Measure how well the credit score separates approvals from non-approvals per product.

    ``auc`` is the probability that an approved application scores higher than a non-approved one,
    with ties counted as half. ``gini`` rescales it to [-1, 1]. ``ks`` (Kolmogorov-Smirnov) is the
    maximum absolute difference between the true and false positive rates over all cutoffs.
    All three are exact, and null unless both classes are present.
    """

    def fraction(numerator: Column, count_column: str) -> Column:
        return try_divide(numerator, _product_total(count_column))

    true_positive_rate = fraction(_sum_from_top_score("approvals"), "approvals")
    false_positive_rate = fraction(_sum_from_top_score("others"), "others")
    midpoint_tpr = true_positive_rate - fraction(col("approvals"), "approvals") / 2
    return (
        _score_counts(cleaned)
        .withColumn("others", col("rows") - col("approvals"))
        .select(
            "product_type",
            "rows",
            (fraction(col("others"), "others") * midpoint_tpr).alias("area"),
            F.abs(true_positive_rate - false_positive_rate).alias("gap"),
        )
        .groupBy("product_type")
        .agg(
            F.sum("rows").alias("applications_count"),
            F.sum("area").alias("auc"),
            (2 * F.sum("area") - 1).alias("gini"),
            F.max("gap").alias("ks"),
        )
    )


def _score_counts(cleaned: DataFrame, *measures: Column) -> DataFrame:
    """Pre-aggregate by product and valid score to keep per-product window partitions small."""
    return (
        cleaned.filter(is_valid_score(col("credit_score")))
        .groupBy("product_type", "credit_score")
        .agg(
            count("*").alias("rows"), F.sum("is_approved").alias("approvals"), *measures
        )
    )


def _sum_from_top_score(name: str, down_to: int = Window.currentRow) -> Column:
    score_window = Window.partitionBy("product_type").orderBy(desc("credit_score"))
    return F.sum(name).over(
        score_window.rowsBetween(Window.unboundedPreceding, down_to)
    )


def _product_total(name: str) -> Column:
    return _sum_from_top_score(name, down_to=Window.unboundedFollowing)
