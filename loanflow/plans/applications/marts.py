"""Data marts built on the cleaned layer. Codes are grouped as is, and null is its own group."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    lag,
    posexplode,
    when,
)

from loanflow.functions.measures import rate_percent, rounded_mean

# Measure name -> (aggregate function, source column in the cleaned layer).
_MEASURES = {
    "applications_count": (count, "*"),
    "total_requested_amount": (F.sum, "requested_amount"),
    "total_approved_amount": (F.sum, "approved_amount"),
    "avg_requested_amount": (rounded_mean, "requested_amount"),
    "avg_approved_amount": (rounded_mean, "approved_amount"),
    "avg_credit_score": (rounded_mean, "credit_score"),
    "avg_processing_time_sec": (rounded_mean, "processing_time_sec"),
    "approval_rate_percent": (rate_percent, "is_approved"),
    "manual_review_rate_percent": (rate_percent, "is_manual_review"),
    "rejection_rate_percent": (rate_percent, "is_rejected"),
}
_VOLUME_MEASURES = (
    "applications_count",
    "total_requested_amount",
    "total_approved_amount",
)
_MART_DIMENSIONS = {
    "region": ["region_code"],
    "product_and_risk": ["product_type", "risk_level"],
    "channel_and_decision": ["channel", "decision_status"],
}
# Cube dimension -> bit set in the rollup level when that dimension is rolled up.
_CUBE_DIMENSIONS = {"region_code": 4, "product_type": 2, "channel": 1}
_CUBE_LEVELS = range(8)


def _measure_columns(*names: str) -> list[Column]:
    definitions = ((name, *_MEASURES[name]) for name in names)
    return [aggregate(column).alias(name) for name, aggregate, column in definitions]


def aggregate_mart_groups(cleaned: DataFrame) -> DataFrame:
    """Aggregate all three marts in one scan using grouping sets.

    Once materialized, the result can be passed to each mart function instead of the cleaned layer.
    """
    grouping_sets = list(_MART_DIMENSIONS.values())
    labels = (
        when(grouping(dims[0]) == 0, name) for name, dims in _MART_DIMENSIONS.items()
    )
    return cleaned.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
        coalesce(*labels).alias("_mart"), *_measure_columns(*_MEASURES)
    )


def _mart(df: DataFrame, name: str, *measures: str) -> DataFrame:
    """Aggregate a mart from the cleaned layer, or select it from ``aggregate_mart_groups``."""
    dimensions = _MART_DIMENSIONS[name]
    if "_mart" in df.columns:
        return df.filter(col("_mart") == name).select(*dimensions, *measures)
    return df.groupBy(*dimensions).agg(*_measure_columns(*measures))


def by_region(cleaned: DataFrame) -> DataFrame:
    """Return volume, mean score and processing time, and approval and review rates per region."""
    means = ("avg_credit_score", "avg_processing_time_sec")
    rates = ("approval_rate_percent", "manual_review_rate_percent")
    return _mart(cleaned, "region", *_VOLUME_MEASURES, *means, *rates)


def by_product_and_risk(cleaned: DataFrame) -> DataFrame:
    """Return volume, mean score and approval/rejection rates per product and stated risk level."""
    rates = ("approval_rate_percent", "rejection_rate_percent")
    return _mart(
        cleaned, "product_and_risk", *_VOLUME_MEASURES, "avg_credit_score", *rates
    )


def by_channel_and_decision(cleaned: DataFrame) -> DataFrame:
    """Return the count, mean amounts and mean processing time per channel and decision."""
    means = ("avg_requested_amount", "avg_approved_amount", "avg_processing_time_sec")
    return _mart(cleaned, "channel_and_decision", "applications_count", *means)


def _flag_first_customer_rows(customer_totals: DataFrame) -> DataFrame:
    """Add ``first_0`` to ``first_7``, flagging one row per customer and group at each rollup level.

    Every subset of the three dimensions is a prefix of one of their three rotations. A group's rows
    are therefore adjacent in one of three sort orders, where ``lag`` can detect its first row.
    """
    dimensions = list(_CUBE_DIMENSIONS)
    for offset in range(len(dimensions)):
        sort_columns = dimensions[offset:] + dimensions[:offset]
        window = Window.partitionBy("customer_id").orderBy(*sort_columns)
        level = max(_CUBE_LEVELS)
        is_first = lag("customer_id").over(window).isNull()
        flags = {f"first_{level}": is_first}
        for name in sort_columns:
            level -= _CUBE_DIMENSIONS[name]
            is_first = is_first | ~lag(name).over(window).eqNullSafe(col(name))
            flags[f"first_{level}"] = is_first
        customer_totals = customer_totals.withColumns(flags)
    return customer_totals


def build_cube(cleaned: DataFrame) -> DataFrame:
    """Compute totals and distinct customer counts for every subset of region, product and channel.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which
    distinguishes subtotals from null codes. ``DataFrame.cube`` would expand the rows eightfold and
    shuffle them for the distinct count. Instead, rows are pre-aggregated by customer and all three
    dimensions, and each customer is counted in only one base group per subtotal. This makes the
    counts additive, so only the base aggregates are expanded to the eight levels.
    """
    additive_measures = (
        "applications_count",
        "approved_count",
        "total_requested_amount",
    )
    sums = [F.sum(name).alias(name) for name in additive_measures]
    customer_counts = [
        count(when(col(f"first_{n}"), col("customer_id"))) for n in _CUBE_LEVELS
    ]
    level = col("rollup_level")
    customer_totals = cleaned.groupBy("customer_id", *_CUBE_DIMENSIONS).agg(
        *_measure_columns("applications_count", "total_requested_amount"),
        F.sum("is_approved").alias("approved_count"),
    )
    return (
        _flag_first_customer_rows(customer_totals)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(*sums, array(*customer_counts).alias("customers"))
        .select("*", posexplode("customers").alias("rollup_level", "customers_count"))
        .withColumns(
            {
                name: when(level.bitwiseAND(bit) == 0, col(name))
                for name, bit in _CUBE_DIMENSIONS.items()
            }
        )
        .groupBy(level, *_CUBE_DIMENSIONS)
        .agg(sums[0], F.sum("customers_count").alias("customers_count"), *sums[1:])
    )
