"""Anomaly scoring for applications, based on feature value frequencies within peer groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    struct,
    when,
    width_bucket,
    xxhash64,
    zeroifnull,
)

from loanflow.functions.lending import MAX_SCORE, MIN_SCORE
from loanflow.functions.times import WEEK, to_epoch_period, utc_hour
from loanflow.operators.keyed import LookupTable
from loanflow.operators.ordered import with_running_totals
from loanflow.plans.models.scorecards import bin_amount, bin_term
from loanflow.sources.workspace import materialize

# Maps each feature to the columns that define its peer group.
_PEER_GROUP_KEYS = {
    "amount": ("product_type",),
    "term": ("product_type", "amount"),
    "score": ("amount",),
    "channel": ("product_type",),
    "hour": ("channel",),
    "week": ("channel",),
}
# Pseudo-count used to smooth each peer group toward the global distribution.
_PRIOR_ROWS = 20
_NUM_SCORE_BINS = 11
_ID_COLUMNS = ("application_id", "customer_id", "event_ts")


def anomaly_scores(applications: DataFrame) -> DataFrame:
    """Compute ``anomaly_score``, ``anomaly_rank`` and ``main_reason`` for each application.

    The score sums each feature's surprisal above its peer group average, in bits. This detects
    rare combinations that pass validation, such as a typical mortgage amount with a term seen
    only on small loans. Nulls contribute zero and are left to the validation rules.
    """
    lower_bound = lit(MIN_SCORE)
    upper_bound = lit(MAX_SCORE + 1)
    bins = {
        "amount": bin_amount(1),
        "term": bin_term(),
        "score": width_bucket(
            "credit_score", lower_bound, upper_bound, _NUM_SCORE_BINS
        ),
        "hour": utc_hour("event_ts"),
        "week": to_epoch_period("event_ts", WEEK),
    }
    df = applications.withColumns(bins).select(
        *_ID_COLUMNS, "product_type", *_PEER_GROUP_KEYS
    )
    surprisals = LookupTable(
        materialize(_compute_surprisal(df), "surprises"), ["value", "peers"]
    )
    reasons = []
    for feature in _PEER_GROUP_KEYS:
        df = surprisals.join(df.withColumns(_hash_feature_keys(feature)))
        df = df.withColumnRenamed("surprise", f"{feature}_surprise")
        bits = zeroifnull(f"{feature}_surprise")
        reasons.append(struct(bits.alias("bits"), lit(feature).alias("aspect")))

    total = F.round(sum(reason["bits"] for reason in reasons), 3)
    main_reason = when(total > 0, greatest(*reasons)["aspect"])
    scored = df.select(
        *_ID_COLUMNS, total.alias("anomaly_score"), main_reason.alias("main_reason")
    )
    scored = materialize(scored, "anomaly-scores")
    ranks = LookupTable(
        materialize(_rank_scores(scored), "anomaly-ranks"), ["anomaly_score"]
    )
    return ranks.join(scored).select(
        *_ID_COLUMNS, "anomaly_score", "anomaly_rank", "main_reason"
    )


def _hash_feature_keys(feature: str) -> dict[str, Column]:
    """Hash a feature's value and peer group into join keys so all features share a lookup table."""
    return {
        "value": when(isnotnull(feature), xxhash64(lit(feature), feature)),
        "peers": xxhash64(lit(feature), *_PEER_GROUP_KEYS[feature]),
    }


def _compute_surprisal(df: DataFrame) -> DataFrame:
    """Find values with above-average surprisal per peer group, for all features in one pass."""
    count, bits = col("count"), col("bits")

    def total_count_by(name: str) -> Column:
        return F.sum(count).over(Window.partitionBy(name))

    def build_key_struct(feature: str) -> Column:
        keys = (key.alias(name) for name, key in _hash_feature_keys(feature).items())
        return struct(lit(feature).alias("aspect"), *keys)

    prior_prob = total_count_by("value") / total_count_by("aspect")
    smoothed_prob = (count + _PRIOR_ROWS * prior_prob) / (
        col("peer_rows") + _PRIOR_ROWS
    )
    mean_bits = F.sum(count * bits).over(Window.partitionBy("peers")) / col("peer_rows")
    return (
        df.select(inline(array(*map(build_key_struct, _PEER_GROUP_KEYS))))
        .dropna(subset="value")
        .groupBy("aspect", "value", "peers")
        .count()
        .withColumn("peer_rows", total_count_by("peers"))
        .withColumn("bits", -log2(smoothed_prob))
        .select("value", "peers", (bits - mean_bits).alias("surprise"))
        .filter(col("surprise") > 0)
    )


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank scores (1 is highest) using cumulative counts to avoid a global sort."""
    is_scored = isnotnull("anomaly_score").alias("is_scored")
    histogram = scored.groupBy(is_scored, "anomaly_score").count()
    cumulative_counts = with_running_totals(
        histogram, ["is_scored"], ["anomaly_score"], floor("anomaly_score"), ["count"]
    )
    higher_count = col("count_overall") - col("count_so_far")
    return cumulative_counts.select(
        "anomaly_score", (higher_count + 1).alias("anomaly_rank")
    )
