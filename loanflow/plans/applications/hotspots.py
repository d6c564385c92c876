"""Find the slices of the feed where rule violations cluster. The quality report has only totals."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from loanflow.functions.measures import wilson_lower_percent, percent
from loanflow.functions.times import utc_date
from loanflow.plans.applications.quality import value_rules
from loanflow.sources.workspace import materialize

_CODE_COLUMNS = ("channel", "region_code", "product_type")
_DIMENSIONS = ("event_date", *_CODE_COLUMNS)


def fault_hotspots(
    cleaned: DataFrame, min_lift: float = 3, min_bad_rows: int = 5
) -> DataFrame:
    """Return slices where a rule's violation rate is at least ``min_lift`` times its overall rate.

    A slice is defined by one or two of day, channel, region and product, and is compared using
    the Wilson lower bound of its rate. ``excess_rows`` counts violations above those expected at
    the overall rate, so the largest value identifies the issue to fix first.

    Rows are aggregated once by all four dimensions, and those counts are rolled up into slices.
    """
    rule_counts = {
        rule.name: count_if(rule.broken).alias(rule.name) for rule in value_rules()
    }
    base_counts = materialize(
        cleaned.groupBy(
            utc_date("event_ts").cast("string").alias("event_date"), *_CODE_COLUMNS
        ).agg(count("*").alias("row_count"), *rule_counts.values()),
        "fault-counts",
    )
    row_count = col("row_count")
    bad_count = col("bad_rows")
    feed_percent = col("feed_percent")
    rates = array(*(percent(F.sum(name), F.sum(row_count)) for name in rule_counts))
    rate_by_rule = base_counts.agg(
        map_from_arrays(lit(list(rule_counts)), rates)
    ).scalar()
    slices = [
        _slice_key(*names)
        for size in (1, 2)
        for names in combinations(_DIMENSIONS, size)
    ]
    slice_key = ("dimension_1", "value_1", "dimension_2", "value_2")
    return (
        base_counts.select(
            inline(array(*slices)).alias(*slice_key), row_count, *rule_counts
        )
        .groupBy(*slice_key)
        .agg(*(F.sum(name).alias(name) for name in ("row_count", *rule_counts)))
        .unpivot([*slice_key, "row_count"], list(rule_counts), "rule_name", "bad_rows")
        .withColumn("bad_percent", percent(bad_count, row_count))
        .withColumn("feed_percent", rate_by_rule[col("rule_name")])
        .filter(
            (bad_count >= min_bad_rows)
            & (wilson_lower_percent(bad_count, row_count) >= min_lift * feed_percent)
        )
        .withColumn("excess_rows", bad_count - row_count * feed_percent / 100)
    )


def _slice_key(dim_1: str, dim_2: str | None = None) -> Column:
    """Build a struct of name/value pairs for one or two dimensions."""
    fields = (lit(dim_1), col(dim_1), lit(dim_2), col(dim_2) if dim_2 else lit(None))
    return struct(
        *(field.cast("string").alias(f"part_{n}") for n, field in enumerate(fields))
    )
