"""Skew-resistant deduplication, joins and aggregation by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from loanflow.operators.sketches import frequent_values

SALT_BUCKETS = 4096
MAX_BROADCAST_BYTES = 64 * 2**20
# Per-row overhead in a broadcast hash table, excluding the row's values.
_BROADCAST_BYTES_PER_ROW = 64


def salt(*columns: Column | str) -> Column:
    """Hash the given columns into a salt bucket that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(SALT_BUCKETS))


def key_window(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by key, with a leading key hash for faster sorting.

    Spark sorts on the first eight bytes of the first column and compares whole rows on ties.
    IDs like ``call_2026...`` all share that prefix, so the hash goes first. Use the window within
    a single ``select``: Spark does not recognise the hash in a second one and would shuffle again.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Null is treated as a regular key.

    Spark also applies the limit before the shuffle, so each task sends at most one row per key.
    """
    row_number = F.row_number().over(key_window(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join to a table with one row per key, salting hot keys across tasks.

    An initial scan detects hot keys, whose ``table`` rows are replicated for every salt value.
    ``rows`` is salted by partition ID, which spreads even exact duplicates and is stable across
    task retries. Other keys incur no extra cost.
    """
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    salt_count = lit(1)
    if hot_keys := _find_hot_keys(rows, key_hash):
        salt_count_by_key = map_from_arrays(
            lit(list(hot_keys)), lit(list(hot_keys.values()))
        )
        salt_count = when(
            key_hash.isin(*hot_keys), salt_count_by_key[key_hash]
        ).otherwise(salt_count)
    salted_df = rows.withColumn("_part", spark_partition_id() % salt_count)
    replicated_df = table.withColumn("_part", explode(sequence(lit(0), salt_count - 1)))
    return join_null_safe(salted_df, replicated_df, ["_part", *keys], how).drop("_part")


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map key hash to salt count for keys with at least ``2 / SALT_BUCKETS`` of the rows."""
    hot_keys_df = frequent_values(rows, key_hash, min_share=2 / SALT_BUCKETS)
    return {row.value: round(row.share * SALT_BUCKETS) for row in hot_keys_df.collect()}


class LookupTable:
    """A materialized lookup table with one row per key, for joining to potentially skewed data.

    The table's size is estimated once. A small table is broadcast to avoid a shuffle, and a
    larger one is joined with ``skew_join``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table, self._keys = table, list(keys)
        row_bytes = octet_length(to_json(struct("*"))) + _BROADCAST_BYTES_PER_ROW
        self.is_small = (
            table.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= MAX_BROADCAST_BYTES

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the table with a null-safe inner, left, semi or anti join."""
        if self.is_small:
            return join_null_safe(rows, broadcast(self._table), self._keys, how)
        return skew_join(rows, self._table, self._keys, how)


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    salt_by: Sequence[str],
) -> DataFrame:
    """Add the group's ``F.sum``, ``F.min`` or ``F.max`` of ``value`` to every row in the group.

    A plain window would send a whole group to one task, so only salted subtotals are windowed.
    """
    salted_df = rows.withColumn("_salt", salt(*salt_by))
    subtotals_df = salted_df.groupBy(*keys, "_salt").agg(agg_func(value).alias(name))
    totals_df = subtotals_df.withColumn(
        name, agg_func(col(name)).over(key_window(*keys))
    )
    return join_null_safe(salted_df, totals_df, ["_salt", *keys]).drop("_salt")
