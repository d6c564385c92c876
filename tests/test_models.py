"""Tests that models beat simple baselines on an out-of-time holdout without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col

from loanflow.functions.lending import customer_person, risk_band
from loanflow.functions.times import utc_midnight
from loanflow.plans.applications.cleaning import clean_applications, read_cleaned
from loanflow.plans.calls.activity import answered_calls, calls_with_timestamp
from loanflow.plans.customers.queries import campaign_removal_effects
from loanflow.plans.models import anomalies, forecast, queries, scorecards, segments
from loanflow.plans.models.queries import HISTORY_FROM, SCORE_FROM
from loanflow.sources.tables import read_table
from tests.support import (
    application,
    assert_same_rows,
    call,
    compute_conversion_probability,
    rows,
    table,
    write_tables,
)


def log_loss(pairs):
    return mean(-math.log(prob if label else 1 - prob) for label, prob in pairs)


def absolute_error(pairs):
    return mean(abs(actual - predicted) for actual, predicted in pairs)


def baseline(records, agg_fn):
    """Return (actual, predicted) pairs for (timestamp, group, value) records in the holdout.

    Each prediction is the aggregate of the group's values before SCORE_FROM.
    """
    train_values = defaultdict(list)
    for ts, group, value in records:
        if ts.date() < SCORE_FROM:
            train_values[group].append(value)
    predictions = {group: agg_fn(values) for group, values in train_values.items()}
    return [
        (v, predictions[group]) for ts, group, v in records if ts.date() >= SCORE_FROM
    ]


def test_approval_model_beats_score_band_baseline(spark, sample_dir):
    cleaned_df = read_cleaned(spark, sample_dir).dropna(subset="event_ts")
    band = risk_band(col("credit_score"))
    baseline_pairs = baseline(rows(cleaned_df, "event_ts", band, "is_approved"), mean)
    scored = rows(
        queries.approval_model(spark, sample_dir), "is_approved", "approval_probability"
    )
    assert len(scored) == len(baseline_pairs)
    assert log_loss(scored) <= 0.98 * log_loss(baseline_pairs)


def test_processing_time_model_beats_channel_median_baseline(spark, sample_dir):
    cleaned_df = read_cleaned(spark, sample_dir).dropna(subset="event_ts")
    valid_df = cleaned_df.filter("processing_time_sec > 0")
    baseline_pairs = baseline(
        rows(valid_df, "event_ts", "channel", "processing_time_sec"), median
    )
    result = queries.processing_time_model(spark, sample_dir)
    scored = rows(result, "processing_time_sec", "predicted_sec")
    assert len(scored) == len(baseline_pairs)
    assert absolute_error(scored) <= 0.95 * absolute_error(baseline_pairs)


def test_interest_model_beats_campaign_rate_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    answered_df = read_table(spark, data_dir, "campaign_calls").filter(
        "call_status = 'answered'"
    )
    label = col("client_response").eqNullSafe("interested").cast("int")
    calls_df = calls_with_timestamp(answered_df, "campaign_type", "client_response")
    baseline_pairs = baseline(rows(calls_df, "call_ts", "campaign_type", label), mean)
    result = queries.call_interest_model(spark, data_dir)
    scored = rows(result, "is_interested", "interest_probability")
    assert len(scored) == len(baseline_pairs)
    assert log_loss(scored) < log_loss(baseline_pairs)


def test_calibration_bins_match_reference_implementation(spark, any_dir):
    bins = defaultdict(list)
    for pair in rows(
        queries.approval_model(spark, any_dir), "is_approved", "approval_probability"
    ):
        bins[math.floor(pair[1] * 10) / 10].append(pair)

    result = rows(queries.approval_model_calibration(spark, any_dir))

    assert {bin_start for bin_start, *_ in result} == bins.keys()
    for bin_start, *metrics in result:
        labels, probs = zip(*bins[bin_start])
        std_dev = math.sqrt(sum(prob * (1 - prob) for prob in probs))
        z_score = (sum(labels) - sum(probs)) / std_dev
        expected = [len(labels), 100 * mean(probs), 100 * mean(labels), z_score]
        assert metrics == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (queries.approval_model, "approval_probability", 0.001, 0.999),
        (queries.call_interest_model, "interest_probability", 0.001, 0.999),
        (queries.processing_time_model, "predicted_sec", 0.001, 1e9),
        (queries.customer_segments, "segment_no", 0, 4),
        (queries.daily_volume_forecast, "forecast_count", 0, 1e9),
        (queries.application_anomaly_scores, "anomaly_score", -100, 100),
    ],
)
def test_outputs_are_in_range_for_edge_case_and_empty_data(
    spark, request, data, query, column, low, high
):
    values = rows(query(spark, request.getfixturevalue(data)), column)
    assert bool(values) == (data == "odd_dir")
    assert all(low <= value <= high for (value,) in values)


@pytest.mark.parametrize("past_status", ["approved", "rejected", None])
def test_approval_model_ignores_holdout_labels_and_handles_small_training_sets(
    spark, past_status
):
    train = [application(decision_status=past_status)] * 3 if past_status else []
    holdout = [
        application(
            event_time="2026-05-23 00:00:00", channel="unseen", decision_status=status
        )
        for status in ("approved", "rejected")
    ]
    cleaned_df = clean_applications(table(spark, "loan_applications", train + holdout))
    scored_df = scorecards.predict_approval(cleaned_df, SCORE_FROM)
    (first_prob,), (second_prob,) = rows(scored_df, "approval_probability")
    expected = {"approved": 1, "rejected": 0, None: 0.5}[past_status]
    assert first_prob == second_prob == pytest.approx(expected, abs=0.2)


@pytest.mark.parametrize("status", ["approved", "rejected"])
def test_approval_model_fits_single_class_data_with_shared_levels(spark, status):
    train = [
        application(channel=channel, decision_status=status)
        for channel in ("web", "branch")
    ]
    holdout = application(event_time="2026-05-23 00:00:00")
    cleaned_df = clean_applications(
        table(spark, "loan_applications", [*train * 20, holdout])
    )
    ((prob,),) = rows(
        scorecards.predict_approval(cleaned_df, SCORE_FROM), "approval_probability"
    )
    assert prob == pytest.approx(float(status == "approved"), abs=0.05)


def test_approval_model_is_robust_to_many_rare_categories(spark):
    def make_records(region, num_approved, num_rejected):
        statuses = ["approved"] * num_approved + ["rejected"] * num_rejected
        return [
            application(region_code=region, decision_status=status)
            for status in statuses
        ]

    train = make_records("good", 9000, 1000) + make_records("poor", 1000, 9000)
    train += [row for i in range(5000) for row in make_records(f"junk {i}", 1, 1)]
    holdout = [
        application(region, region_code=region, event_time="2026-05-23 00:00:00")
        for region in ("good", "poor", "junk 7", "unseen")
    ]
    cleaned_df = clean_applications(table(spark, "loan_applications", train + holdout))
    scored_df = scorecards.predict_approval(cleaned_df, SCORE_FROM)
    assert dict(
        rows(scored_df, "application_id", "approval_probability")
    ) == pytest.approx(
        {"good": 0.9, "poor": 0.1, "junk 7": 0.5, "unseen": 0.5}, abs=0.01
    )


def test_weight_of_evidence_covers_all_approval_factors(spark, tmp_path):
    overrides = dict.fromkeys(
        ("region_code", "product_type", "channel", "risk_level"), "other"
    )
    overrides |= {
        "requested_amount": "64000",
        "term_months": "60",
        "credit_score": "500",
    }
    records = [application()] * 3 + [
        application(decision_status="rejected", **overrides)
    ]
    data_dir = write_tables(tmp_path, loan_applications=records)
    result = queries.approval_factor_strength(spark, data_dir)
    # Smoothed (approved, other) counts: (3.5, 1.5) overall; (3.5, 0.5) and (0.5, 1.5) by level.
    information_value = (1 - 1 / 3) * math.log(3) + (1 / 7 - 1) * math.log(1 / 7)
    factors = (
        "amount channel product_type region_code risk_level score_band score_class term"
    )
    expected = [
        (factor, count, math.log(ratio), information_value)
        for factor in factors.split()
        for count, ratio in ((1, 1 / 7), (3, 3))
    ]
    columns = (
        "factor",
        "applications_count",
        "weight_of_evidence",
        "information_value",
    )
    assert_same_rows(rows(result, *columns), expected)
    assert sorted(scorecards.approval_factors()) == factors.split()


def test_interest_model_does_not_leak_current_or_future_responses(spark, odd_dir):
    def score_with(response):
        call_times = (
            "2026-05-25T10:00:00Z",
            "2026-05-25T10:00:00Z",
            "2026-05-26T10:00:00Z",
        )
        new_calls = [
            call(f"new_{i}", call_time=call_time, client_response=response)
            for i, call_time in enumerate(call_times)
        ]
        existing_df = read_table(spark, odd_dir, "campaign_calls")
        calls_df = existing_df.union(table(spark, "campaign_calls", new_calls))
        scored_df = scorecards.predict_interest(calls_df, SCORE_FROM)
        return dict(rows(scored_df, "call_id", "interest_probability"))["new_0"]

    assert score_with("interested") == pytest.approx(score_with("callback"), rel=1e-9)


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, sample_dir):
    result = np.array(
        [row[1:] for row in rows(queries.customer_segments(spark, sample_dir))]
    )
    features = np.column_stack(
        [np.log(result[:, 0]), result[:, 1], np.log(result[:, 2])]
    )
    features, labels = (features - features.mean(0)) / features.std(0), result[
        :, 3
    ].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == i].mean(0) for i in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_identical_customers_share_a_segment(spark):
    records = [application(customer_id=f"cust_{i}") for i in range(3)]
    cleaned_df = clean_applications(table(spark, "loan_applications", records))
    result = segments.segment_customers(cleaned_df)
    assert rows(result) == [(f"cust_{i}", 1, 700.0, 1000.0, 0) for i in range(3)]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_dir):
    df = read_cleaned(spark, sample_dir).dropna(subset="event_ts")
    counts = Counter(
        (region, ts.date()) for region, ts in rows(df, "region_code", "event_ts")
    )
    result = rows(queries.daily_volume_forecast(spark, sample_dir))

    regions = {region for region, day in counts if HISTORY_FROM <= day < SCORE_FROM}
    assert len(result) == 7 * len(regions)
    assert all(actual == counts[region, day] for region, day, actual, _ in result)
    naive = [
        (actual, counts[region, day - timedelta(7)])
        for region, day, actual, _ in result
    ]
    assert absolute_error(row[2:] for row in result) < absolute_error(naive)

    train_df = df.filter(col("event_ts") < utc_midnight(SCORE_FROM))
    forecast_df = forecast.forecast_volume(
        train_df, HISTORY_FROM, SCORE_FROM - timedelta(1)
    )
    assert_same_rows(
        rows(forecast_df), [(region, day, 0, value) for region, day, _, value in result]
    )


def test_injected_anomalies_rank_near_top_with_correct_reason(spark, sample_dir):
    defaults = {
        "event_time": "2026-05-12 11:00:00",
        "requested_amount": "4000",
        "term_months": "24",
    }
    cases = {
        "amount": {"requested_amount": "9000000"},
        "term": {"term_months": "119"},
        "week": {"event_time": "2031-05-12 11:00:00"},
        "ordinary": {},
    }
    injected = [
        application(name, **{**defaults, **overrides})
        for name, overrides in cases.items()
    ]
    raw_df = read_table(spark, sample_dir, "loan_applications")
    raw_df = raw_df.union(table(spark, "loan_applications", injected))
    result = anomalies.anomaly_scores(clean_applications(raw_df))
    scored = rows(
        result, "application_id", "anomaly_score", "anomaly_rank", "main_reason"
    )

    assert len(scored) == raw_df.count()
    by_case = {name: values for name, *values in scored if name in cases}
    for score, rank, _ in by_case.values():
        assert rank == 1 + sum(row[1] > score for row in scored)
    assert by_case.pop("ordinary")[1] > len(scored) / 2
    assert all(
        rank <= len(scored) / 100 and reason == name
        for name, (_, rank, reason) in by_case.items()
    )


def test_campaign_removal_effects_match_reference_implementation(spark, any_dir):
    cleaned_df = read_cleaned(spark, any_dir).dropna(subset="event_ts")
    converted_at = {}
    for person, ts in rows(cleaned_df, customer_person(col("customer_id")), "event_ts"):
        converted_at[person] = min(ts, converted_at.get(person, ts))
    calls_df = answered_calls(
        read_table(spark, any_dir, "campaign_calls"), "call_id", "campaign_type"
    )
    paths = defaultdict(list)
    sorted_calls = sorted(
        rows(calls_df, "call_ts", "call_id", "person_no", "campaign_type")
    )
    for ts, _, person, campaign in sorted_calls:
        if campaign is not None and (
            person not in converted_at or ts < converted_at[person]
        ):
            paths[person].append(campaign)
    journeys = [(path, person in converted_at) for person, path in paths.items()]
    touch_counts = Counter(c for path in paths.values() for c in path)
    base_prob = compute_conversion_probability(journeys)

    result = rows(campaign_removal_effects(spark, any_dir))

    assert {campaign: count for campaign, count, *_ in result} == touch_counts
    for campaign, _, *metrics in result:
        prob_without = compute_conversion_probability(journeys, campaign)
        assert metrics == pytest.approx(
            [base_prob, prob_without, 1 - prob_without / base_prob], abs=1e-10
        )
