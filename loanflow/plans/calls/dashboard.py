"""Datasets for the five charts of the call dashboard.

Charts are computed from rows of dimensions and additive counters. A row can represent a single
call, an aggregated group of calls, or a retraction (a call with sign -1).
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, zeroifnull

from loanflow.concurrency import run_concurrently
from loanflow.functions.measures import percent
from loanflow.sources.files import overwrite_parquet
from loanflow.sources.workspace import materialize

DIMENSIONS = ("region_code", "campaign_type", "call_status", "client_response")
_COUNTERS = ("calls", "durations", "duration_sum")
# Billions of unsigned 32-bit durations can overflow a long, and doubles would not cancel exactly.
_EXACT_SUM_TYPE = "decimal(38, 0)"


def tallies(calls: DataFrame, sign: int = 1) -> DataFrame:
    """Return one row of signed counters per call. The call count excludes calls with a null id."""
    return calls.select(
        *DIMENSIONS,
        (isnotnull("call_id").cast("long") * sign).alias("calls"),
        (isnotnull("duration_sec").cast("long") * sign).alias("durations"),
        (col("duration_sec") * sign).cast(_EXACT_SUM_TYPE).alias("duration_sum"),
    )


def aggregate_counters(rows: DataFrame) -> DataFrame:
    """Sum the counters for each combination of dimensions."""
    return rows.groupBy(*DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in _COUNTERS)
    )


def _calls_count() -> Column:
    return zeroifnull(F.sum("calls")).alias("calls_count")


def total(rows: DataFrame) -> DataFrame:
    """Return the total call count as a single row, even for empty input."""
    return rows.agg(_calls_count())


def by_region(rows: DataFrame) -> DataFrame:
    """Count calls per region."""
    return rows.groupBy("region_code").agg(_calls_count())


def by_status(rows: DataFrame) -> DataFrame:
    """Compute the count and percentage of calls per status."""
    counts = rows.groupBy("call_status").agg(_calls_count())
    total_calls = counts.agg(F.sum("calls_count")).scalar()
    return counts.withColumn("share_percent", percent(col("calls_count"), total_calls))


def response_by_campaign(rows: DataFrame) -> DataFrame:
    """Count calls per campaign and client response."""
    return rows.groupBy("campaign_type", "client_response").agg(_calls_count())


def duration_by_region_campaign(rows: DataFrame) -> DataFrame:
    """Compute the unrounded mean duration and call count per region and campaign."""
    avg_duration = try_divide(F.sum("duration_sum").cast("double"), F.sum("durations"))
    return rows.groupBy("region_code", "campaign_type").agg(
        avg_duration.alias("avg_duration_sec"), _calls_count()
    )


class _Chart(NamedTuple):
    compute: Callable[[DataFrame], DataFrame]
    dimensions: tuple[str, ...]


CHARTS = {
    "total": _Chart(total, ()),
    "by_region": _Chart(by_region, ("region_code",)),
    "by_status": _Chart(by_status, ("call_status",)),
    "response_by_campaign": _Chart(
        response_by_campaign, ("campaign_type", "client_response")
    ),
    "duration_by_region_campaign": _Chart(
        duration_by_region_campaign, ("region_code", "campaign_type")
    ),
}


def compute_charts(rows: DataFrame) -> dict[str, DataFrame]:
    """Compute all five charts from counter rows, keyed by chart name."""
    return {name: chart.compute(rows) for name, chart in CHARTS.items()}


def write_charts(rows: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Overwrite each chart's Parquet output from materialized counters; return the written charts."""
    writes = {
        name: partial(overwrite_parquet, chart, f"{output_path}/{name}")
        for name, chart in compute_charts(rows).items()
    }
    return run_concurrently(rows.sparkSession, writes)


def read_charts(spark: SparkSession, output_path: str) -> dict[str, DataFrame]:
    """Read the stored charts, keyed by chart name."""
    return {name: spark.read.parquet(f"{output_path}/{name}") for name in CHARTS}


def union_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all charts into one schema, with nulls for missing dimensions and mean duration."""

    def align_schema(name: str, chart: DataFrame) -> DataFrame:
        null_string = lit(None).cast("string")
        dimension_1, dimension_2, *_ = (
            *map(col, CHARTS[name].dimensions),
            null_string,
            null_string,
        )
        avg_duration = (
            col("avg_duration_sec")
            if "avg_duration_sec" in chart.columns
            else lit(None)
        )
        return chart.select(
            lit(name).alias("chart"),
            dimension_1.alias("dimension_1"),
            dimension_2.alias("dimension_2"),
            "calls_count",
            avg_duration.cast("double").alias("avg_duration_sec"),
        )

    return reduce(
        DataFrame.unionByName, (align_schema(*item) for item in charts.items())
    )


def run_dashboard(calls: DataFrame, output_path: str) -> DataFrame:
    """Overwrite all five charts from a single scan of the calls to keep them consistent."""
    counters = materialize(aggregate_counters(tallies(calls)), "call-tallies")
    return union_charts(write_charts(counters, output_path))
