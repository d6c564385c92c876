"""Entry points for the customer and campaign reports that run on a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loanflow.plans.applications.cleaning import select_raw_fields, read_cleaned
from loanflow.plans.customers import activity, campaigns, identity, reach, retention
from loanflow.sources.tables import read_log, read_table
from loanflow.sources.workspace import new_scratch_path

RETENTION_CUTOFF = datetime(2026, 5, 8, tzinfo=timezone.utc)


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top ten customers by total approved amount."""
    columns = ("region_code", "customer_id", "is_approved", "approved_amount")
    return activity.top_customers(read_cleaned(spark, data_dir, *columns))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who submit roughly 0.5% or more of all applications."""
    return activity.frequent_customers(
        select_raw_fields(read_table(spark, data_dir, "loan_applications"))
    )


def application_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with the customer's trailing application and rejection counts."""
    columns = ("application_id", "customer_id", "event_ts", "is_rejected")
    return activity.application_velocity(read_cleaned(spark, data_dir, *columns))


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk band transitions between each customer's consecutive applications."""
    cleaned = read_cleaned(spark, data_dir, "customer_id", "event_ts", "credit_score")
    return activity.band_migration(cleaned)


def customer_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each weekly cohort who reapply in subsequent weeks."""
    return activity.return_cohorts(
        read_cleaned(spark, data_dir, "customer_id", "event_ts")
    )


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate daily, 7-day and to-date distinct customers per region."""
    cleaned = read_cleaned(spark, data_dir, "region_code", "customer_id", "event_ts")
    sketches = reach.DailySketches(spark, new_scratch_path(spark, "customer_sketches"))
    sketches.add(cleaned)
    return reach.rolling_customers(sketches.read())


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per person across applications, messages and calls."""
    return identity.customer_profiles(
        read_cleaned(
            spark,
            data_dir,
            "customer_id",
            "approved_amount",
            "credit_score",
            "event_ts",
        ),
        read_log(spark, data_dir),
        read_table(spark, data_dir, "campaign_calls"),
    )


def cross_source_application_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match applications in the message log to the CSV feed, which uses different IDs."""
    columns = (
        "application_id",
        "customer_id",
        "requested_amount",
        "term_months",
        "event_ts",
    )
    log = read_log(spark, data_dir)
    return identity.match_applications(log, read_cleaned(spark, data_dir, *columns))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer IDs that are linked by shared applications."""
    applications = select_raw_fields(read_table(spark, data_dir, "loan_applications"))
    updates = select_raw_fields(read_table(spark, data_dir, "application_updates"))
    return identity.find_linked_customers(applications.unionByName(updates))


def person_retention_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four feeds without people inactive since the cutoff, and return those purged."""
    tables = {
        "applications": read_table(spark, data_dir, "loan_applications"),
        "updates": read_table(spark, data_dir, "application_updates"),
        "messages": read_log(spark, data_dir),
        "calls": read_table(spark, data_dir, "campaign_calls"),
    }
    return retention.RetentionPurge(
        spark, new_scratch_path(spark, "purge"), RETENTION_CUTOFF
    ).run(tables)


def call_to_application_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each application to the person's last answered call in the preceding week."""
    cleaned = read_cleaned(spark, data_dir, "application_id", "customer_id", "event_ts")
    return campaigns.last_call_attribution(
        cleaned, read_table(spark, data_dir, "campaign_calls")
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per campaign at each stage: called, reached, interested, applied, approved."""
    cleaned = read_cleaned(spark, data_dir, "customer_id", "event_ts", "is_approved")
    return campaigns.funnel(read_table(spark, data_dir, "campaign_calls"), cleaned)


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uplift in 7-day application rate when a campaign's first call is answered."""
    cleaned = read_cleaned(spark, data_dir, "customer_id", "event_ts")
    return campaigns.uplift(read_table(spark, data_dir, "campaign_calls"), cleaned)


def campaign_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of conversions that would be lost by removing each campaign."""
    calls = read_table(spark, data_dir, "campaign_calls")
    return campaigns.removal_effects(calls, read_cleaned(spark, data_dir))
