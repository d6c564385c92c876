"""Input tables, stored in a data directory as ``<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from loanflow import schemas
from loanflow.sources.files import stream_parquet
from loanflow.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "loan_applications": schemas.RAW_APPLICATION,
    "application_updates": schemas.APPLICATION_UPDATE,
    "application_files": schemas.DELIVERED_FILE,
    "message_outbox": schemas.OUTBOX,
    "loan_messages": schemas.MESSAGE_LOG,
    "campaign_calls": schemas.CALL,
    "campaign_calls_later": schemas.CALL,
    "call_imports": schemas.CALL_IMPORT,
    "calls_export": schemas.CALL,
    "allowed_codes": schemas.ALLOWED_CODE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing files, then new files as they arrive."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def message_topic(data_dir: str) -> FolderTopic:
    """Return a topic backed by the ``loan_messages`` table."""
    return FolderTopic(table_path(data_dir, "loan_messages"))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full message log from the data directory."""
    return read_table(spark, data_dir, "loan_messages")
