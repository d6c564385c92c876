"""Wait time, resolution and backlog metrics for manual reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    floor,
    posexplode,
    product,
    struct,
    timestamp_seconds,
    unix_micros,
)

from loanflow.functions.lending import APPROVED, MANUAL_REVIEW, REJECTED
from loanflow.functions.times import HOUR, MICROS_PER_SECOND, to_epoch_period
from loanflow.operators.keyed import LookupTable, first_per_key
from loanflow.plans.messages.codec import messages_with_id
from loanflow.schemas import LOG_ORDER
from loanflow.sources.workspace import materialize

_KEY = ["application_id"]


def review_waits(log: DataFrame) -> DataFrame:
    """Return the region, timestamps and wait time of each application's first manual review.

    Wait time is measured in completed hours until the first subsequent approval or rejection in
    the log. Undecided reviews are measured up to the latest message in the topic.
    """
    status = col("decision_status")
    messages = messages_with_id(log, "decision_status", "region_code").select(
        *_KEY, status, "region_code", struct(*LOG_ORDER).alias("place")
    )
    messages = materialize(messages, "decisions")
    reviews = first_per_key(
        messages.filter(status == MANUAL_REVIEW), _KEY, ["place"]
    ).select(*_KEY, "region_code", col("place").alias("opened"))
    reviews = materialize(reviews, "reviews")
    decisions = messages.filter(status.isin(APPROVED, REJECTED)).select(*_KEY, "place")
    first_decisions = (
        LookupTable(reviews.drop("region_code"), _KEY)
        .join(decisions, "inner")
        .filter(col("place") > col("opened"))
        .groupBy(*_KEY)
        .agg(F.min("place.broker_ts").alias("decided_at"))
    )
    end_ts = coalesce("decided_at", log.agg(F.max("broker_ts")).scalar())
    wait_micros = unix_micros(end_ts) - unix_micros("opened.broker_ts")
    return reviews.join(first_decisions, _KEY, "left").select(
        *_KEY,
        "region_code",
        col("opened.broker_ts").alias("opened_at"),
        "decided_at",
        floor(wait_micros / (HOUR * MICROS_PER_SECOND)).alias("waited_hours"),
    )


def resolution_curve(waits: DataFrame) -> DataFrame:
    """Estimate the cumulative percentage of reviews decided by region and wait hour (Kaplan-Meier).

    Open reviews are right-censored at their observed wait time. Averaging only decided reviews
    would exclude the slowest and underestimate the wait. Only hours with decisions are returned.
    """
    waiting_count = col("waiting_count")
    decided_count = col("decided_count")
    ascending_window = Window.partitionBy("region_code").orderBy("waited_hours")
    descending_window = Window.partitionBy("region_code").orderBy(desc("waited_hours"))
    survival_probability = product(1 - decided_count / waiting_count).over(
        ascending_window
    )
    return (
        waits.groupBy("region_code", "waited_hours")
        .agg(count("*").alias("ending"), count("decided_at").alias("decided_count"))
        .withColumn("waiting_count", F.sum("ending").over(descending_window))
        .filter(decided_count > 0)
        .select(
            "region_code",
            "waited_hours",
            waiting_count,
            decided_count,
            (100 * (1 - survival_probability)).alias("decided_percent"),
        )
    )


def backlog(waits: DataFrame) -> DataFrame:
    """Count reviews opened, decided and left open for each region and UTC hour with activity.

    Uses a running sum of +1 per opening and -1 per decision, so cost is independent of wait time.
    """
    hour_start = timestamp_seconds(to_epoch_period("instant", HOUR) * HOUR).alias(
        "hour_start"
    )
    events = posexplode(array("opened_at", "decided_at")).alias(
        "is_decision", "instant"
    )
    hourly_window = Window.partitionBy("region_code").orderBy("hour_start")
    net_change = col("opened_count") - col("decided_count")
    return (
        waits.select("region_code", events)
        .dropna(subset="instant")
        .groupBy("region_code", hour_start)
        .agg(
            F.sum(1 - col("is_decision")).alias("opened_count"),
            F.sum("is_decision").alias("decided_count"),
        )
        .withColumn("open_count", F.sum(net_change).over(hourly_window))
    )
