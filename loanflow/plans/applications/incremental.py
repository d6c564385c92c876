"""Incrementally maintain the region mart from daily corrections.

Means and rates are not additive, so their underlying sums and counts are stored as well. A
correction adds its own row to those totals and retracts the rows that it replaces.
"""

from bisect import bisect_left
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lead,
    lit,
    log2,
    struct,
    try_divide,
    xxhash64,
)

from loanflow.functions.measures import DECIMALS
from loanflow.functions.times import utc_date
from loanflow.operators.keyed import LookupTable, first_per_key
from loanflow.plans.applications.cleaning import clean_applications
from loanflow.sources.versioned import VersionedFolder
from loanflow.sources.workspace import materialize

# Sum amounts separately by order of magnitude. Otherwise an extreme outlier would cause
# floating-point precision loss that persists even after the outlier is retracted.
_GROUP_KEYS = ("region_code", "requested_magnitude", "approved_magnitude")
_BITS_PER_MAGNITUDE = 16
_MEASURE_TYPES = {
    "applications": "BIGINT",
    "requested": "DOUBLE",
    "approved": "DOUBLE",
    "score_sum": "BIGINT",
    "scores": "BIGINT",
    "time_sum": "BIGINT",
    "times": "BIGINT",
    "approvals": "BIGINT",
    "manual_reviews": "BIGINT",
}
_TOTALS_SCHEMA = (
    "as_of_date DATE, region_code STRING, requested_magnitude BIGINT, approved_magnitude BIGINT, "
    + ", ".join(f"{name} {dtype}" for name, dtype in _MEASURE_TYPES.items())
)
_APPLIED_SCHEMA = "as_of_date DATE, updates BIGINT, checksum DECIMAL(38, 0)"
_MART_SCHEMA = (
    "as_of_date DATE, region_code STRING, applications_count BIGINT, "
    "total_requested_amount DOUBLE, total_approved_amount DOUBLE, avg_credit_score DOUBLE, "
    "avg_processing_time_sec DOUBLE, approval_rate_percent DOUBLE, "
    "manual_review_rate_percent DOUBLE"
)


class RegionMartHistory:
    """End-of-day snapshots of the region mart for each day on which corrections were delivered."""

    def __init__(self, spark: SparkSession, path: str):
        self._applied = VersionedFolder(
            spark, f"{path}/applied", _APPLIED_SCHEMA, keep=2
        )
        self._totals = VersionedFolder(spark, f"{path}/totals", _TOTALS_SCHEMA, keep=2)
        self._marts = VersionedFolder(spark, f"{path}/marts", _MART_SCHEMA, keep=2)

    def read(self) -> DataFrame:
        """Return all stored daily snapshots, identified by ``as_of_date``."""
        return self._marts.read(self._marts.versions()[-1:])

    def refresh(
        self, cleaned: DataFrame, updates: DataFrame, through: date | None = None
    ) -> None:
        """Recompute snapshots in one pass, starting at the earliest day whose updates changed.

        ``cleaned`` is the layer before any corrections and ``updates`` is the full raw change log.
        Late updates for a stored day are supported. Days after ``through`` are left to a later run.
        The marts are written last and act as the commit, so a run that fails earlier has no effect.
        """
        day = col("as_of_date")
        last_version = self._marts.versions()[-1:]
        in_range = day <= (through or date.max)
        updates = clean_applications(updates).withColumn(
            "as_of_date", utc_date("delivered_at")
        )
        updates = updates.filter(in_range)
        delivery_stats = set(_deliveries(updates).collect())
        changed_stats = delivery_stats ^ set(
            self._applied.read(last_version).filter(in_range).collect()
        )
        if not changed_stats:
            return

        since = min(row.as_of_date for row in changed_stats)
        days = sorted(row.as_of_date for row in delivery_stats)
        totals = self._totals.read(last_version).filter(day < since)
        prior_days = days[: bisect_left(days, since)]
        refresh_days = days[bisect_left(days, since) :]
        if refresh_days:
            baseline = (
                totals.filter(day == prior_days[-1])
                if prior_days
                else _with_contributions(cleaned)
            )
            deltas = _entries(baseline, lit(refresh_days[0]), 1).unionByName(
                _compute_deltas(
                    cleaned, updates.dropna(subset="application_id"), refresh_days[0]
                )
            )
            totals = totals.unionByName(_accumulate_daily_totals(deltas, refresh_days))
        version = self._marts.next_version()
        applied = cleaned.sparkSession.createDataFrame(
            list(delivery_stats), _APPLIED_SCHEMA
        )
        self._applied.write(applied, version)
        self._marts.write(_build_mart(self._totals.write(totals, version)), version)


def _deliveries(updates: DataFrame) -> DataFrame:
    """Return the update count and a checksum of the ``update_seq`` values for each day."""
    checksum = F.sum(xxhash64("update_seq").cast("decimal(28, 0)"))
    return updates.groupBy("as_of_date").agg(count("*"), checksum)


def _with_contributions(cleaned: DataFrame) -> DataFrame:
    """Add each row's magnitude buckets and its contributions to the group totals."""

    def magnitude_bucket(amount_column: str) -> Column:
        return floor(log2(F.abs(amount_column) + 1) / _BITS_PER_MAGNITUDE)

    return cleaned.withColumns(
        {
            "requested_magnitude": magnitude_bucket("requested_amount"),
            "approved_magnitude": magnitude_bucket("approved_amount"),
            "applications": lit(1),
            "requested": col("requested_amount"),
            "approved": col("approved_amount"),
            "score_sum": col("credit_score"),
            "scores": isnotnull("credit_score"),
            "time_sum": col("processing_time_sec"),
            "times": isnotnull("processing_time_sec"),
            "approvals": col("is_approved"),
            "manual_reviews": col("is_manual_review"),
        }
    )


def _entries(totals: DataFrame, day: Column, sign: Column | int) -> DataFrame:
    """Convert the totals to signed deltas that apply to their groups on ``day``."""
    deltas = (
        (col(name).cast(dtype) * sign).alias(name)
        for name, dtype in _MEASURE_TYPES.items()
    )
    return totals.select(day.alias("as_of_date"), *_GROUP_KEYS, *deltas)


def _compute_deltas(cleaned: DataFrame, updates: DataFrame, since: date) -> DataFrame:
    """Return signed deltas for rows added to or retracted from the layer on or after ``since``."""
    day, key = col("as_of_date"), ["application_id"]
    updated_ids = updates.groupBy(*key).agg(
        F.min(day).alias("first_day"), F.max(day).alias("latest")
    )
    updated_ids = updated_ids.filter(col("latest") >= since).drop("latest")
    first_day_lookup = LookupTable(materialize(updated_ids, "corrected"), key)
    original_rows = first_day_lookup.join(cleaned, "inner").filter(
        col("first_day") >= since
    )
    matched_updates = first_day_lookup.join(updates, "left_semi")

    # After deduplication, each ID's window partition has at most one row per day.
    day_window = Window.partitionBy(*key).orderBy(day)
    change_events = array(
        struct(day.alias("day"), lit(1).alias("sign")),
        struct(col("replaced_on").alias("day"), lit(-1).alias("sign")),
    )
    versions = (
        first_per_key(matched_updates, [*key, "as_of_date"], [desc("update_seq")])
        .withColumn("newest_seq", F.max("update_seq").over(day_window))
        .filter(col("update_seq") == col("newest_seq"))
        .withColumn("replaced_on", lead(day).over(day_window))
        .select("*", inline(change_events))
        .filter(col("day") >= since)
    )
    return _entries(
        _with_contributions(original_rows), col("first_day"), -1
    ).unionByName(_entries(_with_contributions(versions), col("day"), col("sign")))


def _accumulate_daily_totals(deltas: DataFrame, days: list[date]) -> DataFrame:
    """Compute end-of-day running totals per non-empty group, forward-filled across ``days``."""
    day = col("as_of_date")
    next_change = col("next_change")
    day_window = Window.partitionBy(*_GROUP_KEYS).orderBy(day)
    effective_days = F.filter(
        lit(days), lambda d: (d >= day) & (next_change.isNull() | (d < next_change))
    )
    return (
        deltas.groupBy(day, *_GROUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_TYPES))
        .withColumns({name: F.sum(name).over(day_window) for name in _MEASURE_TYPES})
        .withColumn("next_change", lead(day).over(day_window))
        .filter(col("applications") > 0)
        .select(
            explode(effective_days).alias("as_of_date"), *_GROUP_KEYS, *_MEASURE_TYPES
        )
    )


def _build_mart(totals: DataFrame) -> DataFrame:
    def ratio(numerator: str, denominator: str, scale: int = 1) -> Column:
        return F.round(
            try_divide(F.sum(numerator), F.sum(denominator)) * scale, DECIMALS
        )

    return totals.groupBy("as_of_date", "region_code").agg(
        F.sum("applications").alias("applications_count"),
        F.sum("requested").alias("total_requested_amount"),
        F.sum("approved").alias("total_approved_amount"),
        ratio("score_sum", "scores").alias("avg_credit_score"),
        ratio("time_sum", "times").alias("avg_processing_time_sec"),
        ratio("approvals", "applications", 100).alias("approval_rate_percent"),
        ratio("manual_reviews", "applications", 100).alias(
            "manual_review_rate_percent"
        ),
    )
