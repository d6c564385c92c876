"""Parquet and CSV readers and writers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loanflow.errors import MissingColumnsError
from loanflow.sources import filesystem

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default the file source ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def select_required(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Select columns regardless of source casing; raise ``MissingColumnsError`` if any is absent."""
    available_columns = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name not in available_columns]:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")
    return df.select(*(col(name).alias(name) for name in columns))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    # limit(0) tells the optimizer the relation is empty, so it can eliminate joins and unions.
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns from a Parquet file or directory, failing fast if any is missing."""
    return select_required(spark.read.parquet(path), columns, path)


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], *, multiline: bool = False
) -> DataFrame:
    """Read the given CSV columns as strings, matching headers regardless of order or case.

    Schema inference is disabled to avoid an extra scan. Short rows are padded with nulls and long
    rows are truncated. All files must have the same header: a mismatch fails the read instead of
    misaligning columns. ``multiline`` allows line breaks inside quoted fields, but makes files
    non-splittable.
    """
    df = spark.read.csv(path, enforceSchema=False, multiLine=multiline, **_CSV_DIALECT)
    return select_required(df, columns, path)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that reads each file once, oldest first, including late arrivals."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    if filesystem.is_file(spark, path):
        # The file source accepts only directories and globs, so use a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return build_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite a Parquet directory, including all existing partitions."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options or {}
    )
    writer.partitionBy(*partition_by).parquet(path)


def overwrite_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite a Parquet directory and read back the written rows."""
    write_parquet(rows, path, partition_by, options)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def with_row_digest(rows: DataFrame) -> DataFrame:
    """Add ``row_digest``, the SHA-256 hash that ``append_unseen`` uses to detect existing rows."""
    return rows.withColumn(
        "row_digest", sha2(to_json(struct("*"), {"timeZone": "UTC"}), 256)
    )


def append_unseen(rows: DataFrame, path: str) -> None:
    """Append only new rows to a Parquet directory, so reruns and overlaps add no duplicates."""
    spark = rows.sparkSession
    rows = with_row_digest(rows)
    if filesystem.exists(spark, path):
        existing_digests = spark.read.schema("row_digest STRING").parquet(path)
        rows = rows.join(existing_digests, "row_digest", "left_anti").select(
            *rows.columns
        )
    rows.write.mode("append").parquet(path)


def overwrite_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files, each with a header row."""
    rows.write.mode("overwrite").csv(path, **_CSV_DIALECT)


def overwrite_report(report: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with a small report as a single CSV file and read it back."""
    overwrite_csv(report.coalesce(1), path)
    return report.sparkSession.read.csv(path, schema=report.schema, **_CSV_DIALECT)
