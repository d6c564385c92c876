"""Checking keys, and comparing rows that share one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    isnull,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
    zeroifnull,
)

from loanflow.functions.measures import varies
from loanflow.operators.keyed import SALT_BUCKETS, Lookup
from loanflow.operators.ordered import even_blocks, find_runs
from loanflow.sources.workspace import materialize


def possible_repeats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows whose key occurs more than once, and the rare others that share a key's hash.

    Only the hashes are shuffled, so costly work on repeats can leave the other rows alone.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    repeated = hashed.groupBy("_hash").count().filter(col("count") > 1).drop("count")
    lookup = Lookup(materialize(repeated, "repeated-keys"), ["_hash"])
    return lookup.join(hashed, "left_semi").drop("_hash")


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """One row per key that occurs more than once, null being a key.

    ``version_count`` counts the key's distinct rows and ``differing_columns`` names the columns
    in which they disagree.
    """
    others = [name for name in rows.columns if name != key]
    versions = possible_repeats(rows, [key]).groupBy(*rows.columns).count()
    per_key = versions.groupBy(key).agg(
        F.sum("count").alias("row_count"),
        (F.sum("count") - 1).alias("surplus_rows"),
        count("*").alias("version_count"),
        _varying_columns(others).alias("differing_columns"),
    )
    return per_key.filter(col("row_count") > 1)


def have_same_keys(source: DataFrame, copy: DataFrame, key: str) -> bool:
    """Whether a table and its copy agree in their row counts and the sums of their keys' hashes.

    No key is shuffled, and other keys go unnoticed only with a chance of about one in 2**64.
    """
    sign = when(col("_is_copy"), -1).otherwise(1)
    key_hash = xxhash64(key).cast("decimal(20, 0)")
    both = _both_sides(source.select(key), copy.select(key))
    return not any(both.agg(F.sum(sign), F.sum(sign * key_hash)).first())


def reconcile_keys(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """One row: the row counts of a table and its copy, and how far their keys disagree.

    ``missing_rows`` and ``surplus_rows`` are both 0 only if each key is equally often in both.
    """
    per_key = (
        _both_sides(source.select(key), copy.select(key))
        .groupBy(key)
        .agg(*_side_counts())
    )
    lacking = col("source_rows") - col("copy_rows")
    totals = {
        "source_rows": col("source_rows"),
        "copy_rows": col("copy_rows"),
        "missing_rows": greatest(lacking, lit(0)),
        "surplus_rows": greatest(-lacking, lit(0)),
    }
    return per_key.agg(
        *(zeroifnull(F.sum(value)).alias(name) for name, value in totals.items())
    )


def possible_differences(
    source: DataFrame, copy: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """The rows of a table and of its copy among which their ``copy_differences`` lie.

    Keys fall into a fixed number of buckets. A bucket is left out if the copy repeats none of its
    keys and both sides agree in their row counts and the sums of their rows' hashes. Only these
    sums and the copy's key hashes are shuffled. As in ``have_same_keys``, a bucket with other rows
    goes unnoticed only with a chance of about one in 2**64.
    """

    def bucket(hashed: Column) -> Column:
        return pmod(hashed, lit(SALT_BUCKETS))

    key_hash = xxhash64(key)
    sign = when(col("_is_copy"), -1).otherwise(1)
    # The hash skips nulls, so without the flags a value could move to a null neighbour unnoticed.
    row_hash = xxhash64(*source.columns, *map(isnull, source.columns)).cast(
        "decimal(20, 0)"
    )
    unequal = (
        _both_sides(source, copy)
        .groupBy(bucket(key_hash).alias("bucket"))
        .agg(F.sum(sign).alias("rows"), F.sum(sign * row_hash).alias("hashes"))
        .filter((col("rows") != 0) | (col("hashes") != 0))
        .select("bucket")
    )
    repeating = (
        copy.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(col("count") > 1)
        .select(bucket(col("key_hash")))
    )
    in_doubt = [row.bucket for row in unequal.union(repeating).distinct().collect()]
    is_in_doubt = bucket(key_hash).isin(in_doubt)
    return source.filter(is_in_doubt), copy.filter(is_in_doubt)


def copy_differences(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """One row per key that a copy lacks, adds, repeats or holds with other values.

    ``source`` has one row per key. Both tables meet in one aggregation rather than a join, so
    a key that the copy repeats without end shrinks before the shuffle.
    """
    others = [name for name in source.columns if name != key]
    # The hash leads the grouping because it sorts faster than ids with a common prefix.
    per_key = (
        _both_sides(source, copy)
        .groupBy(xxhash64(key), key)
        .agg(*_side_counts(), _varying_columns(others).alias("changed_columns"))
    )
    in_source = col("source_rows") > 0
    in_copy = col("copy_rows") > 0
    difference = (
        when(~in_copy, "missing_in_copy")
        .when(~in_source, "missing_in_source")
        .when(col("copy_rows") > 1, "duplicated")
        .when(col("changed_columns") != "", "changed")
    )
    return per_key.select(
        key,
        "source_rows",
        "copy_rows",
        difference.alias("difference"),
        when(in_source & in_copy, col("changed_columns")).alias("changed_columns"),
    ).filter(col("difference").isNotNull())


def difference_ranges(differences: DataFrame, key: str) -> DataFrame:
    """The ``copy_differences`` as ranges of consecutively numbered keys that differ in one way.

    A lost block or day is then one row instead of millions. Keys follow each other if they differ
    only in the number they end with, and that by one; a key without a number is a range of its own.
    """
    digits = regexp_extract(key, r"[0-9]{0,18}\z", 0)
    numbered = materialize(differences.select(key, "difference"), "differences").select(
        key,
        "difference",
        left(key, length(key) - length(digits)).alias("stem"),
        length(digits).alias("width"),
        concat(lit("0"), digits).cast("long").alias("number"),
    )
    runs = find_runs(
        numbered,
        keys=["difference", "stem", "width"],
        order=["number"],
        block=even_blocks(numbered, ["number"]),
        carry=[key, "number"],
        breaks=lambda earlier, later: later["number"] != earlier["number"] + 1,
    )
    ends = (col(end)[key].alias(f"{end}_{key}") for end in ("first", "last"))
    return runs.select("difference", *ends, col("size").alias("key_count"))


def changes_for_copy(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """The fewest steps that make a copy faithful again: one ``action`` per differing key.

    To ``insert`` or ``replace`` a key means to leave exactly the given source row under it. To
    ``delete`` it, the other columns are null.
    """
    difference = col("difference")
    action = (
        when(difference == "missing_in_copy", "insert")
        .when(difference == "missing_in_source", "delete")
        .otherwise("replace")
    )
    actions = copy_differences(source, copy, key).select(key, action.alias("action"))
    return actions.join(source, key, "left")


def _both_sides(source: DataFrame, copy: DataFrame) -> DataFrame:
    return source.withColumn("_is_copy", lit(False)).unionByName(
        copy.withColumn("_is_copy", lit(True))
    )


def _side_counts() -> list[Column]:
    is_copy = col("_is_copy")
    return [
        count_if(~is_copy).alias("source_rows"),
        count_if(is_copy).alias("copy_rows"),
    ]


def _varying_columns(names: Sequence[str]) -> Column:
    return concat_ws(",", *(when(varies(col(name)), name) for name in names))
