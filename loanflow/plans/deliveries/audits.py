"""Data quality checks to run on delivered files before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_sort,
    col,
    count,
    explode_outer,
    get,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    when,
)

from loanflow.functions.csv_text import csv_fields
from loanflow.functions.parsing import (
    empty_to_null,
    parse_event_time,
    parse_flag,
    parse_integer,
    parse_number,
)
from loanflow.operators.keyed import with_group_aggregate
from loanflow.plans.deliveries.reading import split_files_into_chunks, split_files
from loanflow.schemas import APPLICATION_COLUMNS
from loanflow.sources.workspace import materialize

# In order of precedence. An int widens to bigint, and both widen to double.
_TYPES = ("int", "bigint", "double", "timestamp", "boolean", "string")
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _BOOLEAN, _STRING = range(len(_TYPES))


def audit_deliveries(files: DataFrame) -> DataFrame:
    """Report each file's ragged line counts, header drift, and any earlier file it duplicates."""
    width = size("names")
    extra_columns = array_sort(array_except("names", lit(list(APPLICATION_COLUMNS))))
    file_stats = (
        split_files(files)
        .withColumn(
            "widths", transform("data_lines", lambda line: size(csv_fields(line)))
        )
        .select(
            "file_name",
            "delivered_at",
            sha2("content", 256).alias("digest"),
            size("widths").cast("long").alias("data_lines"),
            size(F.filter("widths", lambda w: w < width))
            .cast("long")
            .alias("short_lines"),
            size(F.filter("widths", lambda w: w > width))
            .cast("long")
            .alias("long_lines"),
            array_join("missing", ",").alias("missing_columns"),
            array_join(extra_columns, ",").alias("extra_columns"),
        )
    )
    file_stats = materialize(file_stats, "measured-files")
    sort_key = struct("delivered_at", "file_name")
    original_file = col("original.file_name")
    return (
        with_group_aggregate(
            file_stats, ["digest"], "original", F.min, sort_key, ["file_name"]
        )
        .withColumn(
            "duplicate_of", when(original_file != col("file_name"), original_file)
        )
        .drop("delivered_at", "digest", "original")
    )


def inferred_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    narrowest = F.min("type_no")
    widest = F.max("type_no")
    common_type = when((narrowest == widest) | (widest <= _DOUBLE), widest).otherwise(
        _STRING
    )
    return (
        split_files_into_chunks(files)
        .select("file_name", "header", explode_outer("data_lines").alias("line"))
        .withColumn("fields", csv_fields(col("line")))
        .select(
            "file_name", "fields", posexplode("header").alias("place", "column_name")
        )
        .withColumn("text", empty_to_null(get("fields", col("place"))))
        .withColumn("type_no", _infer_narrowest_type(col("text")))
        .groupBy("file_name", (col("place") + 1).alias("column_no"), "column_name")
        .agg(
            count("type_no").alias("value_count"),
            get(lit(list(_TYPES)), common_type).alias("inferred_type"),
        )
    )


def _infer_narrowest_type(text: Column) -> Column:
    integer = parse_integer(text)
    numeric_type = (
        when(integer.between(-(2**31), 2**31 - 1), _INT)
        .when(integer.isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        when(parse_number(text).isNotNull(), numeric_type)
        .when(parse_event_time(text).isNotNull(), _TIMESTAMP)
        .when(parse_flag(text).isNotNull(), _BOOLEAN)
        .when(text.isNotNull(), _STRING)
    )
