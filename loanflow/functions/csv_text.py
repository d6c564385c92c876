"""Expressions that split CSV text into lines and fields, for files whose headers may differ."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Matches a field and its trailing comma. An unclosed quote is treated as literal text.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+"|")*+),'
# Matches a quoted segment. The doubled quote between adjacent segments is an escaped quote.
_QUOTED_PATTERN = r'"([^"]*+)"(?=("?))'


def csv_lines(content: Column) -> Column:
    """Split file content on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def first_line(content: Column) -> Column:
    """Extract the first non-empty line without splitting the file; empty if there is none."""
    return regexp_extract(content, r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1)


def csv_fields(line: Column) -> Column:
    """Split a line on commas outside quotes and unquote the fields, preserving spaces."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    unquoted = transform(
        quoted_fields, lambda field: regexp_replace(field, _QUOTED_PATTERN, "$1$2")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))
