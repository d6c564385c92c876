"""Tests that sketch-based approximations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, when

from loanflow.plans.applications.cleaning import clean_applications, read_cleaned
from loanflow.plans.applications.queries import approx_amount_quantiles
from loanflow.plans.customers import activity, reach
from loanflow.plans.customers.queries import (
    approx_frequent_customers,
    approx_rolling_customers,
)
from loanflow.plans.messages.queries import (
    approx_message_quality_report,
    message_quality_report,
)
from loanflow.sources.versioned import VersionedFolder
from loanflow.sql import sql_for
from tests.support import application, rows, sql_rows, stopping_at, table


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    amounts_by_group = defaultdict(list)
    cleaned_df = read_cleaned(spark, any_dir).dropna(subset="requested_amount")
    for *group, amount in rows(
        cleaned_df, "product_type", "risk_level", "requested_amount"
    ):
        amounts_by_group[tuple(group)].append(amount)
    estimates = defaultdict(dict)
    for *group, percentile, count, estimate in rows(
        approx_amount_quantiles(spark, any_dir)
    ):
        values = sorted(amounts_by_group[tuple(group)])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance
        estimates[tuple(group)][percentile] = estimate
    assert estimates.keys() == amounts_by_group.keys()
    for quantiles in estimates.values():
        assert [quantiles[p] for p in (5, 25, 50, 75, 95, 99)] == sorted(
            quantiles.values()
        )


def assert_frequent(estimates, counts):
    total = counts.total()
    assert {
        key for key, count in counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_frequent_customers_are_found(spark, any_dir):
    counts = Counter(
        key for (key,) in rows(read_cleaned(spark, any_dir), "customer_id") if key
    )
    assert_frequent(dict(rows(approx_frequent_customers(spark, any_dir))), counts)


@pytest.mark.parametrize("place", ["id", "199999 - id"])
def test_frequent_customers_are_found_in_high_cardinality_data(spark, place):
    repeated_id = when(expr(place) < 1000, "in").when(expr(place) < 1799, "out")
    customer_id = repeated_id.otherwise(col("id").cast("string")).alias("customer_id")
    applications_df = spark.range(200_000, numPartitions=3).select(customer_id)
    counts = Counter({"in": 1000, "out": 799, **dict.fromkeys(range(198_201), 1)})
    assert_frequent(dict(rows(activity.frequent_customers(applications_df))), counts)


def test_approx_message_report_is_close_to_exact_report(spark, any_dir):
    exact = {
        name: int(v)
        for name, v in sql_rows(any_dir, sql_for(message_quality_report))[1]
    }
    estimated = dict(rows(approx_message_quality_report(spark, any_dir)))
    assert estimated == pytest.approx(exact, rel=0.05)
    assert estimated["flat_rows_count"] == exact["flat_rows_count"]


def test_rolling_customers_are_close_to_exact_counts(spark, any_dir):
    daily_ids = defaultdict(list)
    cleaned_df = read_cleaned(spark, any_dir).dropna(subset=["customer_id", "event_ts"])
    for region, ts, customer_id in rows(
        cleaned_df, "region_code", "event_ts", "customer_id"
    ):
        daily_ids[region, ts.date()].append(customer_id)

    def count_distinct(region, start, end):
        in_range = (
            ids
            for (r, day), ids in daily_ids.items()
            if r == region and start <= day <= end
        )
        return len(set().union(*in_range))

    result = rows(approx_rolling_customers(spark, any_dir))
    assert len(result) == len(daily_ids)
    for region, day, count, *estimates in result:
        exact = [
            count_distinct(region, start, day)
            for start in (day, day - timedelta(6), date.min)
        ]
        assert count == len(daily_ids[region, day])
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketches_merge_late_data_idempotently(spark, tmp_path, monkeypatch):
    def make_batch(*applicants):
        records = [
            application(customer_id=customer_id, event_time=f"2026-05-0{day} 00:00:00")
            for day, customer_id in applicants
        ]
        return clean_applications(table(spark, "loan_applications", records))

    sketches = reach.DailySketches(spark, str(tmp_path))
    first_df = make_batch((1, "a"), (1, "b"))
    second_df = make_batch((2, "b"), (2, "c"), (3, "d"), (1, "a"))
    sketches.add(first_df)
    with stopping_at(monkeypatch, VersionedFolder, "mark_complete", call_no=2):
        sketches.add(second_df)
    for batch_df in (second_df, first_df, second_df):
        sketches.add(batch_df)

    daily_rows = rows(reach.rolling_customers(sketches.read()))
    assert [row[2:] for row in daily_rows] == [(3, 2, 2, 2), (2, 2, 3, 3), (1, 1, 4, 4)]
    two_day_df = reach.customers_between(
        sketches.read(), date(2026, 5, 1), date(2026, 5, 2)
    )
    assert rows(two_day_df) == [("north", 3)]
