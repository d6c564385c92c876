"""Customer application metrics: rankings, frequency, velocity, risk migration and cohorts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lit,
    row_number,
    trunc,
    when,
    year,
)

from loanflow.functions.lending import is_valid_score, risk_band
from loanflow.functions.measures import DECIMALS, percent
from loanflow.functions.times import DAY, WEEK, to_epoch_period, utc_date
from loanflow.operators.keyed import key_window, salt
from loanflow.operators.ordered import with_lag_and_lead
from loanflow.operators.sketches import frequent_values
from loanflow.operators.trailing import TrailingCount, with_trailing_counts

# Upstream systems send a timestamp at the start of the epoch when the application time is unknown.
_PLACEHOLDER_YEAR = 1970


def top_customers(cleaned: DataFrame, limit: int = 10) -> DataFrame:
    """Return each region's top customers by approved amount, with their share of its total.

    Ranks and totals are computed per salt bucket first, so only the top rows of each bucket are
    shuffled for the final regional ranking.
    """
    amount = col("total_approved_amount")
    sort_order = (amount.desc(), "customer_id")
    salted_window = Window.partitionBy(salt("customer_id"), "region_code").orderBy(
        *sort_order
    )
    region_window = Window.partitionBy("region_code").orderBy(*sort_order)

    def sum_partition(value: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(value).over(unbounded_window)

    region_total = sum_partition(
        when(col("part_rank") == 1, col("part_total")), region_window
    )
    return (
        cleaned.dropna(subset="customer_id")
        .filter((col("is_approved") == 1) & (col("approved_amount") > 0))
        .groupBy("region_code", "customer_id")
        .agg(
            count("*").alias("approved_count"),
            F.round(F.sum("approved_amount"), DECIMALS).alias("total_approved_amount"),
        )
        .withColumns(
            {
                "part_rank": row_number().over(salted_window),
                "part_total": sum_partition(amount, salted_window),
            }
        )
        .filter(col("part_rank") <= limit)
        .select(
            "region_code",
            row_number().over(region_window).alias("customer_rank"),
            "customer_id",
            "approved_count",
            amount,
            percent(amount, region_total).alias("region_share_percent"),
        )
        .filter(col("customer_rank") <= limit)
    )


def frequent_customers(cleaned: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the customers whose estimated share of applications is at least ``min_share``.

    Builds a fixed-size frequent-items sketch in one pass, so customer IDs are not shuffled. The
    default threshold includes every customer with a share of at least 0.5% and none below 0.4%.
    """
    heavy_hitters = frequent_values(cleaned, col("customer_id"), min_share)
    return heavy_hitters.select(col("value").alias("customer_id"), "estimated_count")


def application_velocity(cleaned: DataFrame) -> DataFrame:
    """Compute velocity features for each application to detect rapid reapplication.

    The features are the customer's application count in the preceding 24 hours, rejection count
    in the preceding 7 days, and time since their previous application.
    """
    counts = {
        "applications_24h": TrailingCount(lit(True), DAY),
        "rejections_7d": TrailingCount(col("is_rejected") == 1, WEEK),
    }
    return with_trailing_counts(cleaned, "customer_id", "event_ts", counts).select(
        "application_id", "customer_id", "event_ts", *counts, "seconds_since_previous"
    )


def band_migration(cleaned: DataFrame) -> DataFrame:
    """Summarize risk band transitions between each customer's consecutive applications.

    Bands are derived from valid scores only. A customer's applications in the same second are
    deduplicated to the highest score, so duplicate rows do not count as same-band transitions.
    """
    score = col("score")
    previous_score = col("before.score")
    scores = (
        cleaned.dropna(subset=["customer_id", "event_ts"])
        .filter(is_valid_score(col("credit_score")))
        .groupBy("customer_id", "event_ts")
        .agg(F.max("credit_score").alias("score"))
    )
    day_bucket = to_epoch_period("event_ts", DAY)
    from_band_total = F.sum("moves_count").over(Window.partitionBy("from_band"))
    return (
        with_lag_and_lead(
            scores, ["customer_id"], ["event_ts"], day_bucket, carry=["score"]
        )
        .dropna(subset="before")
        .groupBy(
            risk_band(previous_score).alias("from_band"),
            risk_band(score).alias("to_band"),
        )
        .agg(
            count("*").alias("moves_count"),
            avg(score - previous_score).alias("avg_score_change"),
        )
        .withColumn(
            "share_of_band_percent", percent(col("moves_count"), from_band_total)
        )
    )


def return_cohorts(cleaned: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping customers by their first application week.

    Weeks start on Monday. The input is first deduplicated to one row per customer and week.
    Dates in 1970 are placeholders and are excluded from cohort assignment. Customers with such
    a date are counted separately, in a row with a null cohort and week.
    """
    week = col("week")
    customers_count = col("customers_count")
    event_date = utc_date("event_ts")
    valid_week = when(year(event_date) != _PLACEHOLDER_YEAR, trunc(event_date, "week"))
    first_week = when(week.isNotNull(), F.min(week).over(key_window("customer_id")))
    cohort_size = F.max(customers_count).over(Window.partitionBy("cohort_week"))
    return (
        cleaned.dropna(subset=["customer_id", "event_ts"])
        .select("customer_id", valid_week.alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy(
            "cohort_week",
            (datediff(week, "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("customers_count"))
        .withColumn("share_of_cohort_percent", percent(customers_count, cohort_size))
    )
