"""Sketch-based approximate aggregates. Only the sketches are shuffled, never the raw values."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

_MERGE_BUCKETS = 512
# This many counters keeps the frequent-items sketch error below 0.025% of the row count.
_MAX_ITEMS_TRACKED = 10_000


def group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group rows into buckets by partition ID, as the first stage of a two-level sketch merge.

    A global aggregate sends every partition's sketch to a single task, which can add up to
    gigabytes on a large table.
    """
    return df.groupBy(spark_partition_id() % _MERGE_BUCKETS)


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Estimate the count and ``share`` of values making up at least ``min_share`` of non-null rows."""
    max_items_tracked = lit(_MAX_ITEMS_TRACKED)
    k = lit(min(int(2 / min_share), _MAX_ITEMS_TRACKED))
    sketch = call_function("approx_top_k_accumulate", col("value"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        group_by_merge_bucket(
            df.select(value.alias("value")).filter(isnotnull("value"))
        )
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        # Unlike a global aggregate, grouping by a constant returns no row for empty input.
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(inline(top_k).alias("value", "estimated_count"), "rows")
        .withColumn("share", col("estimated_count") / col("rows"))
        .filter(col("share") >= min_share)
        .drop("rows")
    )
