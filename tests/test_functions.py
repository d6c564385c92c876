"""Unit tests for column expressions. The malformed inputs are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, struct, timestamp_seconds, unix_seconds

from loanflow.functions import lending, parsing, times
from loanflow.functions.csv_text import csv_fields, csv_lines
from loanflow.functions.json_shapes import json_nodes, json_shape
from loanflow.functions.measures import distinct_count, rate_percent, rounded_mean
from tests.support import at, frame, settings


def evaluate(spark, column_fn, values):
    input_df = frame(spark, value=list(values))
    return dict(input_df.select("value", column_fn(col("value"))).collect())


def unreadable(*invalid_values):
    return dict.fromkeys((None, "", " ", *invalid_values))


def as_seconds(parser):
    return lambda text: unix_seconds(parser(text))


PARSER_CASES = {
    "number": (
        parsing.parse_number,
        {
            **{"500": 500.0, " -1.5e3 ": -1500.0, "+.5": 0.5, "5.": 5.0, "1e-999": 0.0},
            **unreadable(
                "12,500", "NaN", "Infinity", "1e999", "9" * 400, "1d", "\t5", "5\n", "."
            ),
        },
    ),
    "whole number": (
        parsing.parse_whole_number,
        {
            **{"7": 7, "7.9": 7, "-7.9": -7, "1e3": 1000, "2147483647.9": 2**31 - 1},
            **{
                "-2147483648.9": -(2**31),
                **unreadable("2147483648", "1e999", "12m", "NaN"),
            },
        },
    ),
    "integer": (
        parsing.parse_integer,
        {" +7 ": 7, str(-(2**63)): -(2**63), **unreadable(str(2**63), "7.0", "1e3")},
    ),
    "unsigned 32-bit": (
        parsing.parse_uint32,
        {
            **{" 007 ": 7, "0" * 30: 0, "4294967295": 2**32 - 1},
            **unreadable("4294967296", "9" * 30, "+5", "-0", "4.0"),
        },
    ),
    "flag": (
        parsing.parse_flag,
        {
            "true": True,
            " TRUE ": True,
            "False": False,
            **unreadable("yes", "1", "true\n", "falſe"),
        },
    ),
    "event time": (
        as_seconds(parsing.parse_event_time),
        {
            "2026-05-01 00:01:01": at(61).timestamp(),
            "1969-12-31 23:59:59": -1,
            **unreadable(
                "2026-02-30 00:00:00", "2026-05-01 24:00:00", "2026-05-01 00:00:60"
            ),
            **unreadable("2026-05-01", "2026-05-01T00:00:00Z", "2026-05-01 00:00:00 "),
        },
    ),
    "ISO time": (
        as_seconds(parsing.parse_iso_time),
        {
            "2026-05-01T00:01:01Z": at(61).timestamp(),
            **unreadable("2026-05-01 00:01:01", "2026-05-01T00:01:01+00:00"),
            **unreadable("2025-02-29T00:00:00Z"),
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parsers_accept_valid_input_and_return_null_otherwise(spark, kind, ansi):
    parser, expected = PARSER_CASES[kind]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parser, expected) == expected


def test_date_and_hour_use_utc_including_before_epoch(spark):
    def extract_date_and_hour(seconds):
        ts = timestamp_seconds(seconds)
        return struct(times.utc_date(ts), times.utc_hour(ts))

    expected = {-1: (date(1969, 12, 31), 23), 0: (date(1970, 1, 1), 0)}
    assert evaluate(spark, extract_date_and_hour, expected) == expected


def test_offsets_are_formatted_as_utc_during_dst_gap(spark):
    def format_offset(seconds):
        return times.format_iso_time(
            times.timestamp_from_day_offset(date(2026, 3, 8), seconds)
        )

    expected = {9000: "2026-03-08T02:30:00Z", -1: "2026-03-07T23:59:59Z"}
    expected |= {2**63 - 1: None, None: None}
    assert evaluate(spark, format_offset, expected) == expected


def test_risk_band_lower_bounds_are_inclusive(spark):
    expected = {
        -1: "high",
        579: "high",
        580: "medium",
        719: "medium",
        720: "low",
        None: None,
    }
    assert evaluate(spark, lending.risk_band, expected) == expected


def test_ids_are_zero_padded_without_truncation(spark):
    expected = {7: "loan_00000007", 123456789012: "loan_123456789012"}
    assert (
        evaluate(
            spark, lambda number: lending.format_padded_id("loan_", number), expected
        )
        == expected
    )


def test_person_number_is_extracted_only_from_valid_customer_ids(spark):
    expected = unreadable("cust_", "CUST_1", "cust_1\n", "client_1", "cust_٣") | {
        "cust_007": "007"
    }
    assert evaluate(spark, lending.customer_person, expected) == expected


def test_mart_measures_handle_nulls_and_rounding_ties(spark):
    df = frame(
        spark, amount=[1.0, 1.01, None, None], status=["approved", None, None, "x"]
    )
    aggregated_df = df.agg(
        rounded_mean("amount"),
        rate_percent(lending.status_flag(col("status"), "approved")),
        distinct_count(col("status")),
    )
    assert tuple(aggregated_df.first()) == (1.01, 25.0, 3)
    assert df.limit(0).agg(distinct_count(col("status"))).first()[0] == 0


def test_csv_text_is_split_on_newlines_and_unquoted_commas(spark):
    expected_lines = {"": [], "\n\r\na\r\n\nb": ["a", "b"], "a\rb\n": ["a\rb"]}
    expected_fields = {
        ",,": ["", "", ""],
        ' a ,"b, c",': [" a ", "b, c", ""],
        '"",x"y,z"w': ["", "xy,zw"],
        '"say ""no"""': ['say "no"'],
        'never "closed,b': ['never "closed', "b"],
        f'"{"x," * 50_000}"': ["x," * 50_000],
    }
    assert evaluate(spark, csv_lines, expected_lines) == expected_lines
    assert evaluate(spark, csv_fields, expected_fields) == expected_fields


def test_json_shape_preserves_keys_and_types_but_masks_values(spark):
    text = json.dumps(
        {'a"1': [-1.5e-7, '"k": 5', None], "b": {"c2": True, "d": "\\" * 50_000}}
    )
    shape = evaluate(spark, json_shape, [text])[text]
    assert json.loads(shape) == {'a"1': [0, "0", None], "b": {"c2": True, "d": "0"}}
    assert evaluate(spark, json_nodes, [shape])[shape] == [
        ['a"1', "array"],
        ['a"1[]', "null"],
        ['a"1[]', "number"],
        ['a"1[]', "string"],
        ["b", "object"],
        ["b.c2", "boolean"],
        ["b.d", "string"],
    ]
