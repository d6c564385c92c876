"""Aggregate expressions shared by the marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    sqrt,
    try_divide,
    xxhash64,
)

DECIMALS = 2
# 2**14 registers: a sketch takes at most 16 KB and its standard error is 0.8%.
_HLL_LG_CONFIG_K = 14
# Standard normal quantile for a two-sided 95% confidence interval.
_Z_95 = 1.96


def rounded_mean(value: Column | str) -> Column:
    """Return the mean of the non-null values, rounded half up to two decimals."""
    return F.round(avg(value), DECIMALS)


def rate_percent(flag: Column | str) -> Column:
    """Return the percentage of rows whose 0/1 flag is set, rounded half up to two decimals."""
    return F.round(avg(flag) * 100, DECIMALS)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage; null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def wilson_lower_percent(successes: Column, total: Column) -> Column:
    """Return the 95% Wilson score lower bound as a percentage, which penalizes small samples."""
    margin = _Z_95 * sqrt(successes / total * (total - successes) + _Z_95**2 / 4)
    return percent(successes + _Z_95**2 / 2 - margin, total + _Z_95**2)


def distinct_count(value: Column) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return count_distinct(value) + (count_if(value.isNull()) > 0).cast("long")


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct values.

    Values are hashed first because the sketch would otherwise skip nulls and empty strings.
    """
    return hll_sketch_agg(xxhash64(value), _HLL_LG_CONFIG_K)


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has more than one distinct value, treating null as a value."""
    non_null_count = count(value)
    return (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min(value) != F.max(value))
    )
