"""Test queries on small edge-case datasets against hand-calculated expected results."""

import math
from datetime import date

import pytest

from loanflow.catalog import discover_queries
from tests.support import (
    application,
    assert_same_rows,
    at,
    message_body,
    call,
    event_time,
    iso_time,
    message,
    rows,
    side_by_side,
    write_tables,
)

MAY_1 = date(2026, 5, 1)
MAY_2 = date(2026, 5, 2)
MAY_8 = date(2026, 5, 8)


def applied(customer_key, timestamp, application_id="app_1", **overrides):
    formatted_time = event_time(timestamp)
    return application(
        application_id,
        customer_id=f"cust_{customer_key}",
        event_time=formatted_time,
        **overrides,
    )


def called(call_id, customer_key, timestamp, **overrides):
    return call(
        call_id,
        client_id=f"client_{customer_key}",
        call_time=iso_time(timestamp),
        **overrides,
    )


NON_NUMERIC_FIELDS = dict.fromkeys(
    ("requested_amount", "approved_amount", "credit_score", "processing_time_sec"),
    "n/a",
)
MART_INPUTS = {
    "loan_applications": [
        application(credit_score="701.9", processing_time_sec="10"),
        application(
            decision_status="manual_review",
            requested_amount="-0.5",
            approved_amount="0",
        ),
        application(decision_status=None, **NON_NUMERIC_FIELDS),
        application(
            region_code="",
            risk_level=None,
            decision_status="rejected",
            **NON_NUMERIC_FIELDS,
        ),
    ]
}
FOLLOW_UP_REQUIRED = {"follow_up_required": " TRUE "}

EXAMPLES = {
    "region_mart": (
        MART_INPUTS,
        [
            ("north", 3, 999.5, 1000.0, 700.5, 15.0, 33.33, 33.33),
            (None, 1, None, None, None, None, 0.0, 0.0),
        ],
    ),
    "product_risk_mart": (
        MART_INPUTS,
        [
            ("cash_loan", "medium", 3, 999.5, 1000.0, 700.5, 33.33, 0.0),
            ("cash_loan", None, 1, None, None, None, 0.0, 100.0),
        ],
    ),
    "decision_channel_mart": (
        MART_INPUTS,
        [
            ("web", "approved", 1, 1000.0, 1000.0, 10.0),
            ("web", "manual_review", 1, -0.5, 0.0, 20.0),
            ("web", "rejected", 1, None, None, None),
            ("web", None, 1, None, None, None),
        ],
    ),
    "application_cube": (
        {
            "loan_applications": [
                application(),
                application(channel=None, decision_status=""),
            ]
        },
        [
            (0, "north", "cash_loan", "web", 1, 1, 1, 1000.0),
            (0, "north", "cash_loan", None, 1, 1, 0, 1000.0),
            (1, "north", "cash_loan", None, 2, 1, 1, 2000.0),
            (2, "north", None, "web", 1, 1, 1, 1000.0),
            (2, "north", None, None, 1, 1, 0, 1000.0),
            (3, "north", None, None, 2, 1, 1, 2000.0),
            (4, None, "cash_loan", "web", 1, 1, 1, 1000.0),
            (4, None, "cash_loan", None, 1, 1, 0, 1000.0),
            (5, None, "cash_loan", None, 2, 1, 1, 2000.0),
            (6, None, None, "web", 1, 1, 1, 1000.0),
            (6, None, None, None, 1, 1, 0, 1000.0),
            (7, None, None, None, 2, 1, 1, 2000.0),
        ],
    ),
    "campaign_funnel": (
        {
            "campaign_calls": [
                *(
                    called(f"call_{customer_key}", customer_key, at())
                    for customer_key in range(4)
                ),
                called("cool", 4, at(), client_response="callback"),
                called("missed", 5, at(), call_status="missed"),
                called("nobody", "x", at()),
            ],
            "loan_applications": [
                applied(0, at(-1)),
                applied(1, at(), decision_status="rejected"),
                applied(2, at(hours=168)),
                applied(3, at(1, hours=168)),
                applied(4, at()),
            ],
        },
        [("deposit", 6, 5, 4, 2, 1)],
    ),
    "peak_concurrent_calls": (
        {
            "campaign_calls": [
                called("a", 1, at()),
                called("as_a_ends", 1, at(60)),
                called("no_length", 1, at(61), duration_sec=0),
                called("over_midnight", 1, at(-1, days=1), duration_sec=2),
                called("b", 1, at(days=1)),
                called("c", 1, at(1, days=1)),
            ]
        },
        [("north", MAY_1, 3, 1, at()), ("north", MAY_2, 2, 2, at(days=1))],
    ),
    "overdue_follow_ups": (
        {
            "campaign_calls": [
                *(
                    called(call_id, customer_key, at(), **FOLLOW_UP_REQUIRED)
                    for customer_key, call_id in enumerate("abc")
                ),
                called("d", 3, at(1), **FOLLOW_UP_REQUIRED),
                called("same_second", 2, at()),
                called("y", 0, at(hours=72)),
                called("x", 0, at(hours=72)),
                called("z", 1, at(1, hours=72)),
            ]
        },
        [
            ("a", "client_0", "x", 259_200, "on_time"),
            ("b", "client_1", "z", 259_201, "late"),
            ("c", "client_2", None, None, "overdue"),
            ("d", "client_3", None, None, "open"),
        ],
    ),
    "customer_profile": (
        {
            "loan_applications": [
                applied(1, at(), credit_score="850"),
                applied(1, at(), credit_score="300"),
                applied(1, at(1), credit_score="851", approved_amount=""),
            ],
            "loan_messages": [
                message(0, message_body()),
                message(1, message_body()),
                message(2, message_body(None)),
            ],
            "campaign_calls": [
                called("a", "01", at()),
                called("b", "01", at(), client_response="callback"),
                called("c", "01", at(1), call_status="busy"),
            ],
        },
        [("01", 0, None, None, 0, 3, "callback"), ("1", 3, 2000.0, 850, 1, 0, None)],
    ),
    "cross_source_application_match": (
        {
            "loan_applications": [
                applied(1, at(300), "after"),
                applied(1, at(-300), "before_b"),
                applied(1, at(-300), "before_a", requested_amount="1e3"),
                applied(1, at(), "other_term", term_months="13"),
            ],
            "loan_messages": [
                message(
                    n, message_body(f"loan_{n}", submitted_at=iso_time(at(seconds)))
                )
                for n, seconds in enumerate((0, 600, 601))
            ],
        },
        [
            ("loan_0", "before_a", -300),
            ("loan_1", "after", -300),
            ("loan_2", None, None),
        ],
    ),
    "score_drift_by_week": (
        {
            "loan_applications": [
                applied(1, at(-1), credit_score="500"),
                applied(1, at(-1, days=7), credit_score="799"),
                applied(1, at(days=7), credit_score="850"),
                applied(1, at(days=7), product_type=None),
            ]
        },
        [
            ("cash_loan", MAY_1, 1, 0.0),
            ("cash_loan", MAY_8, 1, 2 / 6.5 * math.log(3)),
            (None, MAY_8, 1, None),
        ],
    ),
    # The SHA-256 digests of a, b and c start with ca, 3e and 2e.
    "stratified_audit_sample": (
        {
            "loan_applications": [
                *map(application, [*"aabc", ""]),
                application("a", region_code=""),
            ]
        },
        [("north", "approved", 1, "c", 3), (None, "approved", 1, "a", 1)],
    ),
    "top_customers_by_region": (
        {
            "loan_applications": [
                *(
                    applied(customer_key, at(), approved_amount="100.001")
                    for customer_key in range(10)
                ),
                *[applied("z", at(), approved_amount="500")] * 2,
                applied("none", at(), approved_amount="0"),
            ]
        },
        [
            ("north", 1, "cust_z", 2, 1000.0, 50.0),
            ("north", 10, "cust_8", 1, 100.0, 5.0),
            *(
                ("north", customer_key + 2, f"cust_{customer_key}", 1, 100.0, 5.0)
                for customer_key in range(8)
            ),
        ],
    ),
    "message_field_census": (
        {
            "loan_messages": [
                message(0, {"a": [1, 2.5, {"b": None}]}),
                message(1, {"A": True, "a": []}, at(1)),
                message(2, [{"a": 1}], at(2)),
            ]
        },
        [
            ("A", "boolean", 1, at(1), at(1)),
            ("a", "array", 2, at(), at(1)),
            ("a[]", "number", 1, at(), at()),
            ("a[]", "object", 1, at(), at()),
            ("a[].b", "null", 1, at(), at()),
        ],
    ),
    "feed_delay_profile": (
        {
            "loan_messages": [
                *(message(n, message_body(), at(10 * n - 20)) for n in range(1, 11)),
                message(0, message_body(submitted_at="soon")),
            ]
        },
        [
            ("loan_messages", date(2026, 4, 30), 1, -10, -10, -10, -10),
            ("loan_messages", MAY_1, 9, 40, 80, 80, 80),
        ],
    ),
    # 4 May 2026 is a Monday.
    "customer_return_cohorts": (
        {
            "loan_applications": [
                applied(1, at()),
                applied(1, at(days=3)),
                applied(2, at(-1, days=3)),
                application(customer_id="cust_2", event_time="1970-01-01 00:00:00"),
            ]
        },
        [
            (None, None, 1, 100.0),
            (date(2026, 4, 27), 0, 2, 100.0),
            (date(2026, 4, 27), 1, 1, 50.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def await_example(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def check_example(query_name):
        tables, expected_rows = EXAMPLES[query_name]
        result_df = discover_queries()[query_name](
            spark.newSession(), write_tables(root / query_name, **tables)
        )
        assert_same_rows(rows(result_df), expected_rows)

    with side_by_side(request, check_example) as wait_for:
        yield wait_for


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(request, await_example, name):
    await_example(request.node)
