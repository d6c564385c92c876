"""Entry points for the loan application jobs and reports over a data directory.

Jobs that write output do so in a new scratch directory and return the written data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.comparison import repeated_keys
from loanflow.plans.applications import (
    distributions,
    marts,
    profiling,
    quality,
    revisions,
    trends,
)
from loanflow.plans.applications.cleaning import select_raw_fields, read_cleaned
from loanflow.plans.applications.corrections import DailyLayer
from loanflow.plans.applications.hotspots import fault_hotspots
from loanflow.plans.applications.incremental import RegionMartHistory
from loanflow.plans.applications.register import run_register
from loanflow.plans.applications.repairs import run_repair
from loanflow.plans.applications.warehouse import Warehouse
from loanflow.plans.deliveries.reading import accepted_rows
from loanflow.sources.files import overwrite_parquet, overwrite_report
from loanflow.sources.tables import read_table
from loanflow.sources.workspace import new_scratch_path

BASELINE_WEEK_START = date(2026, 5, 1)


def applications_cleaned_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all applications with typed columns, an event timestamp and decision flags."""
    return overwrite_parquet(
        read_cleaned(spark, data_dir), new_scratch_path(spark, "cleaned")
    )


def region_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write volume, amounts, scores and decision rates per region."""
    mart = marts.by_region(read_cleaned(spark, data_dir))
    return overwrite_parquet(mart, new_scratch_path(spark, "dm_region"))


def product_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write volume, amounts, scores and decision rates per product and risk level."""
    mart = marts.by_product_and_risk(read_cleaned(spark, data_dir))
    return overwrite_parquet(mart, new_scratch_path(spark, "dm_product_risk"))


def decision_channel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write volume, mean amounts and mean processing time per channel and decision."""
    mart = marts.by_channel_and_decision(read_cleaned(spark, data_dir))
    return overwrite_parquet(mart, new_scratch_path(spark, "dm_decision_channel"))


def application_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of totals and distinct customers by region, product and channel."""
    return marts.build_cube(read_cleaned(spark, data_dir))


def applications_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's nine data quality metrics as a CSV report."""
    report = quality.quality_report(read_cleaned(spark, data_dir))
    return overwrite_report(report, new_scratch_path(spark, "quality_report"))


def application_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine applications that fail validation and return one row per rule failure."""
    invalid_rows = quality.quarantine_rows(
        read_table(spark, data_dir, "loan_applications")
    )
    return quality.rule_failures(
        overwrite_parquet(invalid_rows, new_scratch_path(spark, "quarantine"))
    )


def application_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications whose risk level or approved amount contradicts their score or decision."""
    risk_columns = ("credit_score", "risk_level")
    decision_columns = ("decision_status", "requested_amount", "approved_amount")
    cleaned = read_cleaned(
        spark, data_dir, "application_id", *risk_columns, *decision_columns
    )
    return quality.inconsistent_applications(cleaned)


def daily_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or withhold each (day, channel) batch based on its quality and return the results."""
    output_path = new_scratch_path(spark, "quality_gate")
    cleaned = read_cleaned(spark, data_dir)
    return quality.run_quality_gate(
        cleaned, f"{output_path}/published", f"{output_path}/held_back"
    )


def quality_fault_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days, channels, regions and products where invalid rows are concentrated."""
    return fault_hotspots(read_cleaned(spark, data_dir))


def duplicate_application_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate application ids, whether exact duplicates or conflicting versions."""
    raw = read_table(spark, data_dir, "loan_applications")
    return repeated_keys(select_raw_fields(raw), "application_id")


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that resubmit the same loan under a different id within ten minutes."""
    cleaned = read_cleaned(
        spark, data_dir, "application_id", "event_ts", *revisions.LOAN_MATCH_KEYS
    )
    return revisions.find_duplicate_submissions(cleaned)


def application_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: null, unparseable and distinct counts, maximum length and range."""
    return profiling.profile_columns(read_table(spark, data_dir, "loan_applications"))


def code_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every code value in applications and calls against the allowed codes."""
    applications = select_raw_fields(read_table(spark, data_dir, "loan_applications"))
    calls = read_table(spark, data_dir, "campaign_calls")
    tables = {
        "loan_applications": applications.select(*profiling.APPLICATION_CODES),
        "campaign_calls": calls.select(*profiling.CALL_CODES),
    }
    return profiling.profile_codes(tables, read_table(spark, data_dir, "allowed_codes"))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% sample of applications, stratified by region and decision."""
    return profiling.draw_audit_sample(
        select_raw_fields(read_table(spark, data_dir, "loan_applications"))
    )


def processing_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of processing time per channel and decision."""
    cleaned = read_cleaned(
        spark, data_dir, "channel", "decision_status", "processing_time_sec"
    )
    return distributions.processing_time_percentiles(cleaned)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the requested amount per product and risk level."""
    cleaned = read_cleaned(
        spark, data_dir, "product_type", "risk_level", "requested_amount"
    )
    return distributions.amount_quantiles(cleaned)


def score_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the application volume and amount that would pass each score cutoff, per product."""
    columns = ("product_type", "credit_score", "requested_amount", "is_approved")
    return distributions.score_cutoffs(read_cleaned(spark, data_dir, *columns))


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the credit score separates approvals from other decisions, per product."""
    cleaned = read_cleaned(
        spark, data_dir, "product_type", "credit_score", "is_approved"
    )
    return distributions.score_discrimination(cleaned)


def daily_application_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per region, with rolling 7-day metrics and week-over-week change."""
    cleaned = read_cleaned(spark, data_dir, "region_code", "event_ts", "is_approved")
    return trends.daily_trend(cleaned)


def score_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each product's weekly score distribution from the baseline week."""
    cleaned = read_cleaned(spark, data_dir, "product_type", "credit_score", "event_ts")
    return trends.score_drift(cleaned, BASELINE_WEEK_START)


def applications_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned layer by day, then merge in corrections and late-arriving applications."""
    output_path = new_scratch_path(spark, "daily_layer")
    layer = DailyLayer(spark, f"{output_path}/layer")
    layer.load(read_table(spark, data_dir, "loan_applications"))
    layer.merge(
        read_table(spark, data_dir, "application_updates"), f"{output_path}/without_id"
    )
    return layer.read()


def application_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail with the old and new value of every field changed by an update."""
    updates = read_table(spark, data_dir, "application_updates")
    return revisions.build_change_log(
        read_table(spark, data_dir, "loan_applications"), updates
    )


def region_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the region mart for each day on which corrections were delivered."""
    history = RegionMartHistory(spark, new_scratch_path(spark, "region_mart_history"))
    updates = read_table(spark, data_dir, "application_updates")
    history.refresh(read_cleaned(spark, data_dir), updates)
    return history.read()


def applications_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write applications with repaired ids, codes, timestamps and values, and log each repair."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("loan_applications", "allowed_codes")
    )
    return run_repair(*inputs, new_scratch_path(spark, "repaired"))


def application_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each application across the feed, files, topic and updates."""
    table_names = (
        "loan_applications",
        "application_files",
        "loan_messages",
        "application_updates",
    )
    inputs = (read_table(spark, data_dir, name) for name in table_names)
    return run_register(*inputs, new_scratch_path(spark, "register"))


def application_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and then the delivered files into a star schema with stable surrogate keys."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(read_table(spark, data_dir, "loan_applications"), load_no=1)
    warehouse.load(
        accepted_rows(read_table(spark, data_dir, "application_files")), load_no=2
    )
    return warehouse.read()
