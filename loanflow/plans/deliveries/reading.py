"""Parse delivered CSV files using each file's own header.

Spark's CSV reader maps the columns of all files by position, using a single header. Column order
varies between these files, so the header is resolved per file in the same pass that reads the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from loanflow.functions.csv_text import csv_fields, csv_lines, first_line
from loanflow.functions.parsing import empty_to_null
from loanflow.operators.projection import with_column_once
from loanflow.schemas import APPLICATION_COLUMNS

LINES_PER_PIECE = 10_000


def with_header(files: DataFrame) -> DataFrame:
    """Parse the first line of each file as its header.

    Adds the original ``header``, its lowercase ``names``, and the application columns that are
    ``missing`` from it.
    """
    header_line = first_line(col("content"))
    header = when(header_line != "", csv_fields(header_line)).otherwise(array())
    return (
        with_column_once(files, "header", header)
        .withColumn("names", transform("header", lambda name: lower(name)))
        .withColumn("missing", array_except(lit(sorted(APPLICATION_COLUMNS)), "names"))
    )


def split_files(files: DataFrame) -> DataFrame:
    """Add the ``with_header`` columns and a ``data_lines`` array to each file."""
    return (
        with_column_once(with_header(files), "lines", csv_lines(col("content")))
        .withColumn("data_lines", F.slice("lines", 2, size("lines")))
        .drop("lines")
    )


def split_files_into_chunks(files: DataFrame) -> DataFrame:
    """Like ``split_files``, but chunk the lines so that large files are parsed in parallel."""
    starts = sequence(lit(1), size("data_lines") + 1, lit(LINES_PER_PIECE))
    chunks = transform(
        starts, lambda start: F.slice("data_lines", start, LINES_PER_PIECE)
    )
    metadata_columns = ("file_name", "delivered_at", "header", "names", "missing")
    return (
        split_files(files)
        .select(
            *metadata_columns, posexplode_outer(chunks).alias("piece_no", "data_lines")
        )
        .repartition("file_name", "piece_no")
    )


def accepted_rows(files: DataFrame) -> DataFrame:
    """Return the rows of files that have all 14 columns, as strings with their ``file_name``.

    Rows with too few or too many fields are kept and flagged with ``is_malformed``.
    """
    return filter_accepted_lines(read_files(files))


def read_files(files: DataFrame) -> DataFrame:
    """Return the ``accepted_rows`` plus one ``refusal`` row per rejected file, in a single pass."""
    positions = transform(
        lit(list(APPLICATION_COLUMNS)),
        lambda name: array_position("names", name).cast("int"),
    )
    values = (
        empty_to_null(get("fields", get("places", index) - 1)).alias(name)
        for index, name in enumerate(APPLICATION_COLUMNS)
    )
    is_rejected = size("missing") > 0
    lines = when(is_rejected, lit([""])).otherwise(col("data_lines"))
    rejection = struct(
        "delivered_at", array_join("missing", ",").alias("missing_columns")
    )
    return (
        split_files_into_chunks(files)
        .filter(~is_rejected | (col("piece_no") == 0))
        .withColumns(
            {
                "width": size("names"),
                "places": positions,
                "refusal": when(is_rejected, rejection),
            }
        )
        .withColumn("line", explode(lines))
        .withColumn("fields", csv_fields(col("line")))
        .select(
            "file_name",
            *values,
            (size("fields") != col("width")).alias("is_malformed"),
            "refusal",
            isnotnull("refusal").alias("is_refused"),
        )
    )


def filter_accepted_lines(rows: DataFrame) -> DataFrame:
    """Filter the output of ``read_files`` to the data rows of accepted files."""
    return rows.filter(~col("is_refused")).drop("refusal", "is_refused")


def refused(rows: DataFrame) -> DataFrame:
    """Return the rejected files in the output of ``read_files``, with their missing columns."""
    return rows.filter("is_refused").select("file_name", "refusal.*")
