"""Per-key counts over trailing time windows."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    unix_seconds,
    when,
    zeroifnull,
)

from loanflow.operators.keyed import key_window


class TrailingCount(NamedTuple):
    """A count of earlier rows that match ``condition`` within a lookback of ``seconds``."""

    condition: Column
    seconds: int


def with_trailing_counts(
    df: DataFrame, key: str, time_column: str, count_specs: Mapping[str, TrailingCount]
) -> DataFrame:
    """Add the named trailing counts and ``seconds_since_previous``, computed per key.

    Rows in the same second do not count each other. Rows with a null key or timestamp are dropped.

    Rows are pre-aggregated per key and second, then counted in time buckets that each include the
    previous bucket as history. The bucket size is the longest lookback, so even for a hot key a
    window partition holds at most two buckets of seconds. The counts are then joined back to the
    rows, and adaptive query execution (AQE) handles any skew in that join.
    """
    second = col("_second")
    bucket = col("_period")
    join_keys = ["_second", key]
    valid_df = df.dropna(subset=[key, time_column]).withColumn(
        "_second", unix_seconds(time_column)
    )
    row_bucket = floor(second / max(spec.seconds for spec in count_specs.values()))
    bucket_window = key_window(key, bucket).orderBy(second)

    def cumulative_count(name: str, offset_seconds: int) -> Column:
        frame = bucket_window.rangeBetween(Window.unboundedPreceding, -offset_seconds)
        return zeroifnull(F.sum(name).over(frame))

    # Subtracting two cumulative sums takes linear time; Spark recomputes a sliding frame per row.
    trailing_counts = [
        (cumulative_count(name, 1) - cumulative_count(name, spec.seconds + 1)).alias(
            name
        )
        for name, spec in count_specs.items()
    ]
    # After a gap longer than the overlap, the previous row is the last row of an earlier bucket.
    is_interior = isnotnull("_previous") & isnotnull("_next")
    boundary_window = key_window(key, when(is_interior, bucket)).orderBy(second)
    gap_seconds = second - coalesce("_previous", lag(second).over(boundary_window))
    counts_df = (
        valid_df.groupBy(*join_keys)
        .agg(
            *(
                count_if(spec.condition).alias(name)
                for name, spec in count_specs.items()
            )
        )
        .withColumn("_period", explode(array(row_bucket, row_bucket + 1)))
        .select(
            *join_keys,
            bucket,
            *trailing_counts,
            lag(second).over(bucket_window).alias("_previous"),
            lead(second).over(bucket_window).alias("_next"),
        )
        .filter(bucket == row_bucket)
        .select(*join_keys, *count_specs, gap_seconds.alias("seconds_since_previous"))
    )
    return valid_df.join(counts_df, join_keys).select(
        *df.columns, *count_specs, "seconds_since_previous"
    )
