"""Entry points for the call jobs and reports that run on a data directory.

Jobs that persist output write it to a new scratch directory and return the written data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.comparison import (
    build_sync_changes,
    diff_tables,
    collapse_diff_ranges,
)
from loanflow.plans.calls import activity, audits, dashboard, history, table
from loanflow.sources.files import overwrite_parquet
from loanflow.sources.tables import read_table, table_path
from loanflow.sources.workspace import new_scratch_path

# Full end-of-day snapshots of the call table in a data directory, mapped to their snapshot dates.
DAILY_COPIES = {
    "campaign_calls": date(2026, 5, 29),
    "campaign_calls_later": date(2026, 5, 30),
}


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_calls")


def call_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the import lines into a new call table, one row per call."""
    scratch_dir = new_scratch_path(spark, "call_load")
    lines = read_table(spark, data_dir, "call_imports")
    return table.run_load(lines, f"{scratch_dir}/calls", f"{scratch_dir}/invalid_lines")


def call_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a call table with the existing calls and upsert the import lines into it."""
    scratch_dir = new_scratch_path(spark, "call_upsert")
    table.call_table(spark, f"{scratch_dir}/calls").replace(_calls(spark, data_dir))
    lines = read_table(spark, data_dir, "call_imports")
    return table.run_upsert(
        lines, f"{scratch_dir}/calls", f"{scratch_dir}/invalid_lines"
    )


def call_table_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the full call table and verify that the copy is complete."""
    source_path = table_path(data_dir, "campaign_calls")
    return table.run_copy(spark, source_path, new_scratch_path(spark, "call_copy"))


def call_copy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that are missing, extra, duplicated or mismatched in the export."""
    export = read_table(spark, data_dir, "calls_export")
    return diff_tables(_calls(spark, data_dir), export, "call_id")


def call_copy_fault_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse export differences into call ID ranges to highlight missing blocks and days."""
    return collapse_diff_ranges(call_copy_reconciliation(spark, data_dir), "call_id")


def call_copy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inserts, updates and deletes needed to sync the export without a full copy."""
    export = read_table(spark, data_dir, "calls_export")
    changes = build_sync_changes(_calls(spark, data_dir), export, "call_id")
    return overwrite_parquet(changes, new_scratch_path(spark, "call_copy_changes"))


def call_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the daily call table snapshots and return every version of each call."""
    call_history = history.CallHistory(spark, new_scratch_path(spark, "call_history"))
    for table_name, snapshot_date in DAILY_COPIES.items():
        call_history.record(read_table(spark, data_dir, table_name), snapshot_date)
    return call_history.periods()


def call_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five chart datasets from a single snapshot of the call table."""
    return dashboard.run_dashboard(
        _calls(spark, data_dir), new_scratch_path(spark, "call_dashboard")
    )


def calls_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's total call count."""
    return dashboard.total(dashboard.tallies(_calls(spark, data_dir)))


def calls_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's call counts per region."""
    return dashboard.by_region(dashboard.tallies(_calls(spark, data_dir)))


def call_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's call status distribution."""
    return dashboard.by_status(dashboard.tallies(_calls(spark, data_dir)))


def response_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's client responses per campaign."""
    return dashboard.response_by_campaign(dashboard.tallies(_calls(spark, data_dir)))


def duration_by_region_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's mean duration and call count per region and campaign."""
    return dashboard.duration_by_region_campaign(
        dashboard.tallies(_calls(spark, data_dir))
    )


def call_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find import keys that would violate the call table's primary key."""
    lines = read_table(spark, data_dir, "call_imports")
    return audits.key_violations(lines, _calls(spark, data_dir))


def call_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls with a response but no answer, or an invalid time, client, duration or flag."""
    return audits.inconsistent_calls(_calls(spark, data_dir))


def contact_policy_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls to clients who refused or were called seven times in the preceding week."""
    return audits.find_contact_violations(_calls(spark, data_dir))


def call_attempt_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group redials into attempts to show how many calls it takes to reach a client."""
    return activity.attempt_sequences(_calls(spark, data_dir))


def overdue_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each call requiring a follow-up received one within 72 hours."""
    return activity.follow_ups(_calls(spark, data_dir))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent calls per region and day."""
    return activity.daily_peaks(_calls(spark, data_dir))


def best_calling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day per campaign by how reliably calls are answered."""
    return activity.rank_calling_hours(_calls(spark, data_dir))
