"""Entry points that run the delivery jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.plans.deliveries import audits, delays, reading
from loanflow.sources.files import overwrite_parquet
from loanflow.sources.tables import read_log, read_table
from loanflow.sources.workspace import new_scratch_path


def csv_files_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of rejected files and return the rows of all accepted files as one table."""
    df = reading.read_files(read_table(spark, data_dir, "application_files"))
    return reading.filter_accepted_lines(
        overwrite_parquet(df, new_scratch_path(spark, "files"), ["is_refused"])
    )


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every file for header drift, ragged lines and duplicate delivery."""
    return audits.audit_deliveries(read_table(spark, data_dir, "application_files"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values to detect schema drift."""
    return audits.inferred_types(read_table(spark, data_dir, "application_files"))


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delays of messages, corrections and call records per feed and day."""
    updates = read_table(spark, data_dir, "application_updates")
    feeds = {
        "loan_messages": delays.message_delays(read_log(spark, data_dir)),
        "application_updates": delays.update_delays(updates),
        "call_imports": delays.call_delays(read_table(spark, data_dir, "call_imports")),
    }
    return delays.profile_delays(feeds)
