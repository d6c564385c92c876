"""Application volume trends and credit score drift."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    least,
    lit,
    log,
    unix_date,
    when,
    zip_with,
)

from loanflow.functions.lending import MAX_SCORE, MIN_SCORE, is_valid_score
from loanflow.functions.measures import percent
from loanflow.functions.times import utc_midnight, utc_date

_BIN_WIDTH = 50
_NUM_BINS = (MAX_SCORE - MIN_SCORE) // _BIN_WIDTH
# Added to each bin count so that an empty bin does not make the stability index infinite.
_SMOOTHING = 0.5


def daily_trend(cleaned: DataFrame) -> DataFrame:
    """Compute daily volume, 7-day volume and approval rate, and week-over-week change by region."""
    region_window = Window.partitionBy("region_code").orderBy(unix_date("event_date"))
    trailing_7d = region_window.rangeBetween(-6, 0)
    week_ago = region_window.rangeBetween(-7, -7)
    volume = F.sum("applications_count")
    approval_rate = percent(
        F.sum("approvals").over(trailing_7d), volume.over(trailing_7d)
    )
    change_percent = 100 * (col("applications_count") / volume.over(week_ago) - 1)
    return (
        cleaned.dropna(subset="event_ts")
        .groupBy("region_code", utc_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("applications_count"),
            F.sum("is_approved").alias("approvals"),
        )
        .select(
            "region_code",
            "event_date",
            "applications_count",
            volume.over(trailing_7d).alias("applications_7d"),
            approval_rate.alias("approval_rate_7d_percent"),
            change_percent.alias("week_change_percent"),
        )
    )


def score_drift(cleaned: DataFrame, baseline_start: date) -> DataFrame:
    """Compute the population stability index (PSI) of credit scores per product and week.

    Weeks are counted from ``baseline_start`` and compared with that first week. Earlier rows and
    out-of-range scores are excluded.
    """
    score = col("credit_score")
    start = lit(baseline_start)
    week_index = floor(datediff(utc_date("event_ts"), start) / 7).cast("int")
    score_bin = least(floor((score - MIN_SCORE) / _BIN_WIDTH), lit(_NUM_BINS - 1))
    smoothed_total = count("*") + _SMOOTHING * _NUM_BINS
    shares = [
        (count_if(col("score_bin") == bin_index) + _SMOOTHING) / smoothed_total
        for bin_index in range(_NUM_BINS)
    ]
    baseline = F.max(when(col("week_start") == start, col("shares")))
    psi_terms = zip_with("shares", "baseline", lambda p, q: (p - q) * log(p / q))
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return (
        cleaned.filter(
            is_valid_score(score) & (col("event_ts") >= utc_midnight(baseline_start))
        )
        .withColumn("score_bin", score_bin)
        .groupBy("product_type", date_add(start, week_index * 7).alias("week_start"))
        .agg(count("*").alias("applications_count"), array(*shares).alias("shares"))
        .withColumn("baseline", baseline.over(Window.partitionBy("product_type")))
        .select(
            "product_type",
            "week_start",
            "applications_count",
            psi.alias("stability_index"),
        )
    )
