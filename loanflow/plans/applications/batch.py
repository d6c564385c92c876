"""Batch pipeline from the application CSV to the cleaned layer, three marts and quality report."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from loanflow.concurrency import run_concurrently
from loanflow.plans.applications import marts
from loanflow.plans.applications.cleaning import clean_applications
from loanflow.plans.applications.quality import quality_report
from loanflow.schemas import APPLICATION_COLUMNS
from loanflow.sources.files import overwrite_parquet, overwrite_report, read_csv
from loanflow.sources.filesystem import require_disjoint_paths
from loanflow.sources.workspace import scratch, write_and_count

CLEANED_DIR = "cleaned"
MARTS = {
    "dm_region": marts.by_region,
    "dm_product_risk": marts.by_product_and_risk,
    "dm_decision_channel": marts.by_channel_and_decision,
}
REPORT_DIR = "quality_report"


def run_batch(
    spark: SparkSession, input_path: str, output_path: str, *, multiline: bool = False
) -> DataFrame:
    """Overwrite the five output directories under ``output_path`` and return a summary of them.

    The CSV is scanned once to build the cleaned layer, which is then scanned once for the three
    marts and once for the report. Every output is fully rebuilt, so a failed job is safe to rerun.
    """
    paths = {
        name: f"{output_path}/{name}" for name in (CLEANED_DIR, *MARTS, REPORT_DIR)
    }
    for path in paths.values():
        require_disjoint_paths(spark, input_path, path)

    raw = read_csv(spark, input_path, APPLICATION_COLUMNS, multiline=multiline)
    write_cleaned = partial(overwrite_parquet, path=paths[CLEANED_DIR])
    cleaned, cleaned_rows = write_and_count(
        write_cleaned, clean_applications(raw), count("*")
    )
    write_tasks = {
        "marts": partial(_write_marts, cleaned, paths),
        REPORT_DIR: partial(
            overwrite_report, quality_report(cleaned), paths[REPORT_DIR]
        ),
    }
    stored_marts, report = run_concurrently(spark, write_tasks).values()
    return _summarize_outputs(spark, cleaned_rows, {**stored_marts, REPORT_DIR: report})


def _write_marts(cleaned: DataFrame, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Overwrite the marts using one scan of the cleaned layer and return the stored DataFrames."""
    with scratch(cleaned.sparkSession, "mart-groups") as write_temp:
        aggregates = write_temp(marts.aggregate_mart_groups(cleaned))
        write_tasks = {
            name: partial(overwrite_parquet, build_mart(aggregates), paths[name])
            for name, build_mart in MARTS.items()
        }
        return run_concurrently(cleaned.sparkSession, write_tasks)


def _summarize_outputs(
    spark: SparkSession, cleaned_rows: int, outputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return row and application counts per output. The application counts must all match."""
    is_input_rows = col("metric_name") == "input_rows"
    applications_per_row = {
        **dict.fromkeys(MARTS, col("applications_count")),
        REPORT_DIR: when(is_input_rows, col("metric_value").cast("long")),
    }
    cleaned_count = lit(cleaned_rows).cast("long")
    cleaned_summary = spark.range(1, numPartitions=1).select(
        lit(CLEANED_DIR).alias("output_name"),
        cleaned_count.alias("row_count"),
        cleaned_count.alias("applications_count"),
    )
    summaries = (
        df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(applications_per_row[name])).alias("applications_count"),
        )
        for name, df in outputs.items()
    )
    return reduce(DataFrame.unionByName, summaries, cleaned_summary)
