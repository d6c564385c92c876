"""Scorecard diagnostics: factor information value and probability calibration."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, least, lit, log, sqrt, try_divide

from loanflow.functions.measures import percent
from loanflow.operators.keyed import with_group_aggregate
from loanflow.sources.workspace import materialize

# Added to both class counts to keep the weight of evidence finite for single-class levels.
_SMOOTHING = 0.5


def compute_information_value(
    applications: DataFrame, factors: Mapping[str, Column]
) -> DataFrame:
    """Compute approval rate and weight of evidence per level, and information value per factor.

    Weight of evidence (WoE) is the log ratio of a level's share of approved applications to its
    share of unapproved ones. An ``information_value`` below 0.02 indicates little predictive power.
    """
    levels = materialize(
        applications.select(
            "is_approved", *(v.cast("string").alias(n) for n, v in factors.items())
        )
        .unpivot("is_approved", list(factors), "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.count("*").alias("applications_count"),
            F.sum("is_approved").alias("approved"),
        ),
        "factor-levels",
    )
    approved = col("approved")
    unapproved = col("applications_count") - col("approved")

    # Every application has one level of each factor, so all factors have the same totals.
    totals = levels.agg(
        F.sum(approved) / len(factors), F.sum(unapproved) / len(factors)
    ).first()
    approved_share, unapproved_share = (
        (count + _SMOOTHING) / ((total or 0) + _SMOOTHING)
        for count, total in zip((approved, unapproved), totals)
    )
    woe = log(approved_share / unapproved_share)
    level_iv = (approved_share - unapproved_share) * woe
    iv_df = with_group_aggregate(
        levels, ["factor"], "information_value", F.sum, level_iv, ["level"]
    )
    return iv_df.select(
        "factor",
        "level",
        "applications_count",
        percent(approved, col("applications_count")).alias("approval_rate_percent"),
        woe.alias("weight_of_evidence"),
        "information_value",
    )


def calibration(
    scored: DataFrame, prob_col: str, label_col: str, num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed rates in equal-width probability bins.

    ``z_score`` is the difference in standard errors; beyond about +/-3, the bin is miscalibrated.
    """
    prob = col(prob_col)
    bin_index = least(floor(prob * num_bins), lit(num_bins - 1))
    residual = F.sum(label_col) - F.sum(prob)
    return scored.groupBy((bin_index / num_bins).alias("probability_from")).agg(
        F.count("*").alias("row_count"),
        (avg(prob) * 100).alias("predicted_percent"),
        (avg(label_col) * 100).alias("observed_percent"),
        try_divide(residual, sqrt(F.sum(prob * (1 - prob)))).alias("z_score"),
    )
