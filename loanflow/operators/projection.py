"""Projection and reshaping helpers that avoid shuffling the input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions, evaluating them once per row even if they are filtered on later.

    Predicate pushdown inlines projected expressions into the filter, so a string would be parsed
    once per condition and again for the output. Emitting the columns from a generator blocks the
    pushdown and prevents the repeated evaluation.
    """
    return df.select(inline(array(struct(*columns))))


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, as in ``select_once``."""
    return df.withColumn(name, explode(array(value)))


def aggregate_metrics(
    df: DataFrame, metrics: Mapping[str, Column], value_type: str
) -> DataFrame:
    """Compute all metrics in one pass and unpivot to ``metric_name`` and ``metric_value`` rows."""
    metrics_df = df.agg(
        *(value.cast(value_type).alias(name) for name, value in metrics.items())
    )
    return metrics_df.unpivot([], list(metrics), "metric_name", "metric_value")
