"""Read small CSV files from a landing directory as ``schemas.DELIVERED_FILE`` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from loanflow.sources.files import build_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all files currently in the landing directory."""
    return _as_deliveries(spark.read.load(landing_dir, format="binaryFile"))


def stream_deliveries(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files from the landing directory, including late arrivals, deduplicated by name."""
    reader = build_file_stream_reader(spark, files_per_batch).option(
        "fileNameOnly", True
    )
    return _as_deliveries(
        reader.load(landing_dir, format="binaryFile", schema=_BINARY_FILE_SCHEMA)
    )


def _as_deliveries(files: DataFrame) -> DataFrame:
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("delivered_at"),
        col("content").cast("string"),
    )
