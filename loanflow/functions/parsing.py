"""Strict parsers for string columns. Unparseable values become null.

Spark's built-in casts accept values that the feeds do not allow (``NaN``, ``1d``, ``yes``, a date
without a time), so each parser validates the format before casting.
"""

import string
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, translate, trim, when

_SHORT_DIGITS_PATTERN = r"\A[0-9]{1,9}+\z"
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]++)?+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_SIGNED_INT_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_UNSIGNED_INT_PATTERN = r"\A *+[0-9]++ *+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

UINT32_MAX = 2**32 - 1


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    return trim(translate(text, string.ascii_uppercase, string.ascii_lowercase))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing a sign, exponent and surrounding spaces."""
    value = text.try_cast("double")
    # Fast path: nearly all values take the first branch, which cannot overflow and casts only once.
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), value).when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a number and truncate it toward zero (``7.9`` gives 7); null on 32-bit overflow."""
    return when(text.rlike(_SHORT_DIGITS_PATTERN), text.try_cast("int")).otherwise(
        when(text.rlike(_NUMBER_PATTERN), text.try_cast("double").try_cast("int"))
    )


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a long; null for fractions, exponents or overflow."""
    return when(text.rlike(_SIGNED_INT_PATTERN), text.try_cast("long"))


def parse_uint32(text: Column) -> Column:
    """Parse an unsigned integer up to 4294967295 as a long; null for signs or fractions."""
    value = text.try_cast("long")
    return when(text.rlike(_UNSIGNED_INT_PATTERN) & (value <= UINT32_MAX), value)


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case and surrounding spaces."""
    return (
        when(text.isin("true", "false"), text == "true")
        .when(text.rlike(r"(?i)\A *+true *+\z"), True)
        .when(text.rlike(r"(?i)\A *+false *+\z"), False)
    )


def parse_event_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``, interpreted as UTC."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), timestamp)


def parse_iso_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-ddTHH:mm:ssZ``."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        text.try_cast("timestamp_ltz"),
    )
