"""Skew-resistant lag/lead, running totals and run detection over each key's ordered rows.

A window partitioned only by key sends all rows of a hot key to one task. These operators split each
key's rows into blocks, e.g. by day or with ``assign_balanced_blocks``, and process the blocks in
parallel. Only one or two rows per block are then combined per key to handle block boundaries.

``order`` must sort a key's rows without ties, and ``block`` must be non-null and non-decreasing in
that order. The choice of blocks affects only load balancing, never the result.
"""

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_agg,
    coalesce,
    col,
    count,
    floor,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from loanflow.operators.keyed import join_null_safe

_MAX_BLOCKS = 2**13
_VALUES_PER_BLOCK = 2**16
# The default format truncates to milliseconds, which would collapse boundaries within the same one.
_PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def assign_balanced_blocks(df: DataFrame, order: Sequence[str]) -> Column:
    """Return a block number column that splits the ordered rows into ranges of similar size.

    Fixed time buckets become skewed when a burst or replay gives many rows the same timestamp.
    Instead, boundaries are sampled as in range partitioning, and rows are assigned by binary
    search. Using about sqrt(row count) blocks keeps both block size and boundary count small.
    """
    sort_key = struct(*order)
    row_count = max(df.count(), 1)
    sort_keys_df = df.select(sort_key.alias("place"))
    sample_df = sort_keys_df.sample(
        min(isqrt(row_count), _MAX_BLOCKS) / row_count, seed=0
    )
    sorted_json_agg = to_json(
        sort_array(array_agg("place")), _PRECISE_TIMESTAMP_OPTIONS
    )
    boundary_count, boundaries_json = sample_df.agg(count("*"), sorted_json_agg).first()
    boundaries = from_json(
        lit(boundaries_json),
        ArrayType(sort_keys_df.schema["place"].dataType),
        _PRECISE_TIMESTAMP_OPTIONS,
    )
    return bisect_boundaries(
        boundaries, boundary_count, lambda boundary: boundary <= sort_key
    )


def bisect_boundaries(
    boundaries: Column, boundary_count: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements of a sorted array that satisfy ``predicate``, by binary search."""
    strides = [2**power for power in range(boundary_count.bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            predicate(try_element_at(boundaries, next_index)), next_index
        ).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``before`` and ``after``: the ``carry`` columns of the key's previous and next row."""
    payload = struct(*carry)
    block_window = _hashed_key_window(keys, "_block").orderBy(*order)
    boundary_window = _hashed_key_window(keys, "_inner_block").orderBy(*order)
    return (
        _with_block_and_key_hash(df, keys, block)
        .withColumns(
            {
                "before": lag(payload).over(block_window),
                "after": lead(payload).over(block_window),
            }
        )
        .withColumn("_inner_block", _inner_block())
        .withColumns(_fill_lag_and_lead(payload, payload, boundary_window))
        .drop("_key_hash", "_block", "_inner_block")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add per-key running and overall totals for ``sum_columns``, which must be non-null.

    ``<name>_so_far`` includes the current row, and ``<name>_overall`` covers all rows of the key.
    """
    blocked_df = _with_block_and_key_hash(df, keys, block)
    block_key = ["_key_hash", *keys, "_block"]
    cross_block_window = _hashed_key_window(keys).orderBy("_block")
    preceding_frame = cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = cross_block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets_df = (
        blocked_df.groupBy(*block_key)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *block_key,
            *(
                F.sum(name).over(preceding_frame).alias(f"{name}_so_far")
                for name in sum_columns
            ),
            *(
                F.sum(name).over(full_frame).alias(f"{name}_overall")
                for name in sum_columns
            ),
        )
    )
    block_window = _cumulative_window(
        _hashed_key_window(keys, "_block").orderBy(*order)
    )
    running_totals = {
        f"{name}_so_far": zeroifnull(f"{name}_so_far") + F.sum(name).over(block_window)
        for name in sum_columns
    }
    joined_df = join_null_safe(blocked_df, block_offsets_df, block_key)
    return joined_df.withColumns(running_totals).drop("_key_hash", "_block")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
    unit: str,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column per key.

    Returns ``value_count``, ``p<level>_<unit>`` and ``max_<unit>``. Percentiles come from a
    cumulative histogram of the distinct values, which avoids sorting a whole group.
    """
    histogram_df = df.dropna(subset=value_column).groupBy(*keys, value_column).count()
    block = floor(col(value_column) / _VALUES_PER_BLOCK)
    cumulative_df = with_running_totals(
        histogram_df, keys, [value_column], block, ["count"]
    )

    def percentile(level: int) -> Column:
        meets_rank = col("count_so_far") * 100 >= col("count_overall") * level
        return F.min(when(meets_rank, col(value_column))).alias(f"p{level}_{unit}")

    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("value_count"),
        *map(percentile, percentiles),
        F.max(value_column).alias(f"max_{unit}"),
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str],
    breaks: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row per maximal run of consecutive rows for each key (gaps and islands).

    ``breaks(previous, current)`` takes adjacent rows as structs of the ``carry`` columns and must
    return a non-null boolean: whether ``current`` starts a new run. Each run has its keys, a 1-based
    ``run_no``, ``size``, its ``first`` and ``last`` row, and the rows ``before`` and ``after`` it.

    Each row starts as its own segment. Segments are first merged within each block. Only a block's
    first and last segments can be incomplete, so only those are then merged per key.
    """
    payload = struct(*carry)
    null_payload = when(lit(False), payload)
    row_segments_df = _with_block_and_key_hash(df, keys, block).withColumns(
        {
            "_piece_no": lit(0),
            "size": lit(1),
            "first": payload,
            "last": payload,
            "before": null_payload,
            "after": null_payload,
        }
    )
    block_segments_df = _merge_adjacent_runs(
        row_segments_df, _hashed_key_window(keys, "_block").orderBy(*order), breaks
    ).withColumns({"_piece_no": col("run_no"), "_inner_block": _inner_block()})
    runs_df = _merge_adjacent_runs(
        block_segments_df,
        _hashed_key_window(keys, "_inner_block").orderBy("_block", "_piece_no"),
        breaks,
    )

    # Number a block's interior runs backwards from the run that its last segment starts.
    is_interior = col("_inner_block").isNotNull()
    run_offset = F.max(when(~is_interior, col("run_no") - col("_piece_no")))
    run_no = col("_piece_no") + run_offset.over(_hashed_key_window(keys, "_block"))
    return runs_df.select(
        *keys, run_no.alias("run_no"), "size", "first", "last", "before", "after"
    )


def _merge_adjacent_runs(
    segments_df: DataFrame,
    window: WindowSpec,
    breaks: Callable[[Column, Column], Column],
) -> DataFrame:
    """Merge adjacent run segments that have no break between them.

    A merged segment keeps the position (``_block``, ``_piece_no``) of its first segment.
    """
    before, first, last, after = map(col, ("before", "first", "last", "after"))
    is_run_start = before.isNull() | breaks(before, first)
    is_run_end = after.isNull() | breaks(last, after)
    cumulative_frame = _cumulative_window(window)
    # A block's interior segments are in another window partition but still count toward run_no.
    skipped_runs = greatest(col("_piece_no") - 2, lit(0))
    inherited_columns = ("_block", "_piece_no", "first", "before")
    run_start = struct(*inherited_columns, "_rows_before")
    return (
        segments_df.withColumns(
            {
                **_fill_lag_and_lead(first, last, window),
                "_rows_before": F.sum("size").over(cumulative_frame) - col("size"),
            }
        )
        .withColumns(
            {
                "_opening": F.last(
                    when(is_run_start, run_start), ignorenulls=True
                ).over(cumulative_frame),
                "run_no": F.sum(is_run_start.cast("int") + skipped_runs).over(
                    cumulative_frame
                ),
            }
        )
        .filter(is_run_end)
        .withColumns(
            {
                "size": col("_rows_before")
                + col("size")
                - col("_opening._rows_before"),
                **{name: col(f"_opening.{name}") for name in inherited_columns},
            }
        )
    )


def _with_block_and_key_hash(
    df: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Add the block and a key hash, which sorts faster in windows than long IDs do."""
    return df.withColumns({"_key_hash": xxhash64(*keys), "_block": block})


def _hashed_key_window(keys: Sequence[str], *extra_keys: str) -> WindowSpec:
    return Window.partitionBy("_key_hash", *keys, *extra_keys)


def _inner_block() -> Column:
    """Return the block for interior rows, else null so a key's boundary rows share a partition."""
    return when(col("before").isNotNull() & col("after").isNotNull(), col("_block"))


def _fill_lag_and_lead(
    first: Column, last: Column, window: WindowSpec
) -> dict[str, Column]:
    return {
        "before": coalesce("before", lag(last).over(window)),
        "after": coalesce("after", lead(first).over(window)),
    }


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
