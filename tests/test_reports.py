"""Test reports on small synthetic datasets whose results can be verified by hand."""

from itertools import product

import pytest

from loanflow.operators.comparison import diff_tables, collapse_diff_ranges
from loanflow.plans.applications.cleaning import clean_applications
from loanflow.plans.applications.distributions import score_discrimination
from loanflow.plans.applications.hotspots import fault_hotspots
from loanflow.plans.applications.marts import build_cube
from loanflow.plans.calls.audits import find_contact_violations
from loanflow.plans.customers.activity import band_migration
from loanflow.plans.customers.campaigns import uplift
from loanflow.plans.messages.reviews import backlog, review_waits
from tests.support import (
    application,
    at,
    message_body,
    call,
    event_time,
    iso_time,
    message,
    rows,
    table,
)


def cleaned(spark, records):
    return clean_applications(table(spark, "loan_applications", records))


def test_cube_counts_distinct_customers_in_every_subtotal(spark):
    records = [
        application(
            customer_id=customer,
            region_code=region,
            product_type=product_type,
            channel=channel,
        )
        for customer in ("cust_1", "cust_1", "cust_2", None, "")
        for region, product_type, channel in product(("a", "A", None), repeat=3)
    ]
    result = build_cube(cleaned(spark, records))
    cells_per_group = (1, 3, 3, 9, 3, 9, 9, 27)
    assert rows(result, "rollup_level", "applications_count", "customers_count") == [
        (level, 5 * cell_count, 2)
        for level, cell_count in enumerate(cells_per_group)
        for _ in range(27 // cell_count)
    ]


def test_top_hotspot_is_the_day_and_channel_with_invalid_scores(spark):
    records = [
        application(
            channel=channel,
            event_time=event_time(at(days=day)),
            credit_score="0" if (day, channel) == (3, "kiosk") else "700",
        )
        for day in range(10)
        for channel in ("web", "kiosk")
        for _ in range(20)
    ]
    top_hotspot = max(
        fault_hotspots(cleaned(spark, records)).collect(),
        key=lambda row: row.excess_rows,
    )
    assert top_hotspot[:4] == ("event_date", "2026-05-04", "channel", "kiosk")
    assert top_hotspot[4:] == (20, "invalid_credit_score", 20, 100, 5, 19)


def test_auc_counts_ties_as_half_and_is_null_for_single_class_product(spark):
    outcomes = [
        ("800", "approved"),
        ("600", "approved"),
        ("600", None),
        ("400", "rejected"),
    ]
    records = [
        application(credit_score=score, decision_status=status)
        for score, status in outcomes
    ]
    result = score_discrimination(
        cleaned(spark, [*records, application(product_type="mortgage")])
    )
    assert rows(result) == [
        ("cash_loan", 4, 0.875, 0.75, 0.5),
        ("mortgage", 1, None, None, None),
    ]


def test_band_migration_ignores_duplicates_and_out_of_range_scores(spark):
    scores = [
        (0, "500"),
        (0, "500"),
        (1, "9999"),
        (40, "730"),
        (40, "600"),
        (41, "720"),
    ]
    records = [
        application(event_time=event_time(at(days=d)), credit_score=s)
        for d, s in scores
    ]
    migrations = rows(band_migration(cleaned(spark, records)))
    assert migrations == [("high", "low", 1, 230, 100), ("low", "low", 1, -10, 100)]


def test_no_contact_period_after_refusal_lasts_exactly_one_week(spark):
    calls = [
        call("refusal", call_time=iso_time(at()), client_response="not_interested"),
        call("same_second", call_time=iso_time(at())),
        call("week_later", call_time=iso_time(at(days=7)), campaign_type="insurance"),
        call("second_more", call_time=iso_time(at(1, days=7))),
    ]
    violations_df = find_contact_violations(
        table(spark, "campaign_calls", calls), max_calls=2
    )
    assert rows(violations_df, "call_id", "calls_7d", "rule_name") == [
        ("week_later", 2, "called_after_refusal"),
        ("week_later", 2, "too_many_calls"),
    ]


def test_uplift_controls_for_confounding_by_region(spark):
    clients = [("north", "answered")] * 3 + [("north", "missed")]
    clients += [("south", "missed")] * 3 + [("south", "answered")]
    calls = [
        call(
            f"call_{person_id}",
            client_id=f"client_{person_id}",
            region_code=region,
            call_status=status,
        )
        for person_id, (region, status) in enumerate(clients)
    ]

    def compute_uplift(applicant_ids):
        applications_df = cleaned(
            spark, [application(customer_id=f"cust_{n}") for n in applicant_ids]
        )
        return rows(uplift(table(spark, "campaign_calls", calls), applications_df))

    assert compute_uplift([0, 1, 2, 3]) == [("deposit", 4, 3, 4, 1, pytest.approx(0))]
    assert compute_uplift([0, 1, 2, 7]) == [("deposit", 4, 4, 4, 0, pytest.approx(100))]


def test_consecutive_missing_ids_collapse_into_one_range(spark):
    ids = [
        *(f"call_{number}" for number in range(65530, 65545)),
        "call_",
        "call_065546",
    ]
    source_df = table(spark, "campaign_calls", map(call, ids))
    target_df = table(spark, "calls_export", [call("call_65532")])
    ranges_df = collapse_diff_ranges(
        diff_tables(source_df, target_df, "call_id"), "call_id"
    )
    assert rows(ranges_df, "first_call_id", "last_call_id", "key_count") == [
        ("call_", "call_", 1),
        ("call_065546", "call_065546", 1),
        ("call_65530", "call_65531", 2),
        ("call_65533", "call_65544", 12),
    ]


def test_unresolved_review_stays_in_backlog(spark):
    events = [
        ("a", "manual_review", 0),
        ("b", "manual_review", 0.5),
        ("a", "approved", 30),
    ]
    messages = [
        message(
            offset, message_body(application_id, decision_status=status), at(hours=hour)
        )
        for offset, (application_id, status, hour) in enumerate(events)
    ]
    hourly_backlog = rows(
        backlog(review_waits(table(spark, "loan_messages", messages)))
    )
    assert hourly_backlog == [
        ("north", at(), 2, 0, 2),
        ("north", at(hours=30), 0, 1, 1),
    ]
