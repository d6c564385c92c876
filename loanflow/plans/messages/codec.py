"""Serialize flat application fields to nested JSON messages and parse them back."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    from_json,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from loanflow.functions.json_shapes import is_json_object
from loanflow.functions.lending import format_padded_id
from loanflow.functions.times import format_iso_time, timestamp_from_day_offset
from loanflow.operators.projection import with_column_once
from loanflow.schemas import MESSAGE

# Maps each flat field to its path in the JSON message.
FIELD_PATHS = {
    "application_id": ("application_id",),
    "customer_id": ("customer", "customer_id"),
    "region_code": ("customer", "region"),
    "amount": ("loan", "amount"),
    "term_months": ("loan", "term_months"),
    "score": ("scoring", "score"),
    "risk_level": ("scoring", "risk_level"),
    "documents": ("documents",),
    "decision_status": ("decision_status",),
    "submitted_at": ("submitted_at",),
}
NUMBER_FIELDS = ("amount", "term_months", "score")
# The outbox stores submission times as seconds since midnight UTC on this date.
OUTBOX_EPOCH = date(2026, 5, 1)

_CORRUPT_RECORD_COLUMN = "_fault"
_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def encode_outbox(outbox: DataFrame, epoch: date = OUTBOX_EPOCH) -> DataFrame:
    """Serialize each outbox row to a JSON ``value``, with its ``loan_no`` and ``application_id``.

    Null fields are written explicitly and nested objects are always present.
    """
    column_by_path = {path: name for name, path in FIELD_PATHS.items()}

    def build_field(dtype: DataType, path: tuple[str, ...]) -> Column:
        if path in column_by_path:
            return col(column_by_path[path])
        return struct(
            *(build_field(f.dataType, (*path, f.name)).alias(f.name) for f in dtype)
        )

    value = to_json(build_field(MESSAGE, ()), {"ignoreNullFields": "false"})
    return outbox.withColumns(
        {
            "application_id": format_padded_id("loan_", col("loan_no")),
            "submitted_at": format_iso_time(
                timestamp_from_day_offset(epoch, col("submit_offset_sec"))
            ),
        }
    ).select("loan_no", "application_id", value.alias("value"))


def parse_messages(log: DataFrame, *fields: str) -> DataFrame:
    """Parse the binary or string ``value``, adding ``is_readable`` and the requested flat fields.

    A message is readable if it is a single JSON object. A missing or mistyped field becomes null
    without affecting other fields; all fields of an unreadable message are null. Only the
    requested fields are parsed.
    """
    text = col("value").cast("string")
    body = col("_body")
    schema = _schema_for(fields).add(_CORRUPT_RECORD_COLUMN, StringType())
    # The parser flags both type mismatches and truncated JSON as corrupt, and returns partial
    # results for both. Only the few flagged messages need a second check.
    is_readable = body.isNotNull() & (
        body[_CORRUPT_RECORD_COLUMN].isNull() | is_json_object(text)
    )
    return (
        with_column_once(log, "_body", from_json(text, schema, _STRICT_JSON_OPTIONS))
        .withColumn("is_readable", is_readable)
        .withColumns(
            {
                name: when(col("is_readable"), _extract_field(body, name))
                for name in fields
            }
        )
        .drop("_body")
    )


def parseable_messages(log: DataFrame, *fields: str) -> DataFrame:
    """Return the log rows whose payload is a JSON object, with the requested flat fields."""
    return parse_messages(log, *fields).filter("is_readable").drop("is_readable")


def messages_with_id(log: DataFrame, *fields: str) -> DataFrame:
    """Return parseable messages with a non-null ``application_id``, adding the requested fields."""
    return parse_messages(log, "application_id", *fields).dropna(
        subset="application_id"
    )


def document_count() -> Column:
    """Return the size of a parsed message's ``documents`` array, or 0 if it is null."""
    return coalesce(array_size("documents"), lit(0))


def has_invalid_number() -> Column:
    """Check whether any numeric field of a parsed message is set but not a 32-bit integer."""
    raw = raw_number_values()
    invalid_flags = (
        isnull(name) & isnotnull(raw[i]) for i, name in enumerate(NUMBER_FIELDS)
    )
    return greatest(*invalid_flags)


def raw_number_values() -> Column:
    """Return the raw values of a message's ``NUMBER_FIELDS`` as an array of strings."""
    body = from_json(
        col("value").cast("string"),
        _schema_for(NUMBER_FIELDS, StringType()),
        _STRICT_JSON_OPTIONS,
    )
    return array(*(_extract_field(body, name) for name in NUMBER_FIELDS))


def _extract_field(body: Column, name: str) -> Column:
    for key in FIELD_PATHS[name]:
        body = body[key]
    return body


def _schema_for(
    fields: Iterable[str], type_override: DataType | None = None
) -> StructType:
    """Prune the message schema to the given fields, optionally overriding their type."""
    selected_paths = {FIELD_PATHS[name] for name in fields}
    schema = StructType()
    for outer_field in MESSAGE:
        if (outer_field.name,) in selected_paths:
            schema.add(outer_field.name, type_override or outer_field.dataType)
        elif any(path[0] == outer_field.name for path in selected_paths):
            nested_schema = StructType()
            for field in outer_field.dataType:
                if (outer_field.name, field.name) in selected_paths:
                    nested_schema.add(field.name, type_override or field.dataType)
            schema.add(outer_field.name, nested_schema)
    return schema
