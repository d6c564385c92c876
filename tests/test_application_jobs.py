"""Tests for application job outputs, idempotency and failure recovery."""

import csv
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanflow.errors import ConfigurationError, MissingColumnsError
from loanflow.plans.applications import batch, quality, queries, revisions
from loanflow.plans.applications.cleaning import clean_applications, read_cleaned
from loanflow.plans.applications.corrections import DailyLayer
from loanflow.plans.applications.incremental import RegionMartHistory
from loanflow.schemas import APPLICATION_COLUMNS, CLEANED_APPLICATION
from loanflow.sources.tables import read_table
from loanflow.sources.versioned import VersionedFolder
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    application,
    assert_matches_sql,
    rows,
    stopping_at,
    table,
    update,
    work_done,
    write_csv,
)

BATCH_OUTPUTS = {
    "cleaned": queries.applications_cleaned_layer,
    "dm_region": queries.region_mart,
    "dm_product_risk": queries.product_risk_mart,
    "dm_decision_channel": queries.decision_channel_mart,
}


def cleaned(spark, records):
    return clean_applications(table(spark, "loan_applications", records))


def test_cleaned_layer_matches_declared_schema(spark):
    assert (
        cleaned(spark, []).schema.simpleString() == CLEANED_APPLICATION.simpleString()
    )


def test_batch_job_overwrites_all_outputs_after_failure(
    spark, tmp_path, odd_dir, monkeypatch
):
    output_dir = tmp_path / "out"
    stale_feed_path = write_csv(tmp_path / "earlier.csv", [application("stale")])
    with stopping_at(monkeypatch, batch, "overwrite_report"):
        batch.run_batch(spark, stale_feed_path, str(output_dir))
    records = generate_edge_case_tables()["loan_applications"]
    feed_path = write_csv(tmp_path / "feed.csv", records, sorted(APPLICATION_COLUMNS))

    summary = batch.run_batch(spark, feed_path, str(output_dir), multiline=True)

    assert dict(rows(summary, "output_name", "applications_count")) == dict.fromkeys(
        [*BATCH_OUTPUTS, "quality_report"], len(records)
    )
    for name, query in BATCH_OUTPUTS.items():
        assert_matches_sql(spark.read.parquet(str(output_dir / name)), query, odd_dir)
    report = spark.read.csv(str(output_dir / "quality_report"), header=True)
    assert_matches_sql(report, queries.applications_quality_report, odd_dir)


def test_batch_job_scans_feed_once_and_cleaned_layer_twice(spark, tmp_path):
    records = [application(f"app_{n}") for n in range(1000)]
    feed_path = write_csv(tmp_path / "feed.csv", records)
    with work_done(spark) as metrics:
        counts = rows(
            batch.run_batch(spark, feed_path, str(tmp_path / "out")),
            "applications_count",
        )
    assert counts == [(len(records),)] * 5
    assert metrics["rows_read"] // len(records) == 3


def test_single_scan_marts_keep_null_groups_separate(spark, tmp_path):
    dims = ("region_code", "product_type", "risk_level", "channel", "decision_status")
    records = [application(requested_amount="0.1")] * 3 + [{}] * 2
    records += [
        application(None, requested_amount="0.7", **{name: ""}) for name in dims
    ]
    records += [
        application(credit_score="x", **dict.fromkeys(dims, code)) for code in ("", " ")
    ]
    feed_path = write_csv(tmp_path / "feed.csv", records)

    summary = batch.run_batch(spark, feed_path, str(tmp_path / "out"))

    assert rows(summary) == [
        ("cleaned", 12, 12),
        ("dm_decision_channel", 5, 12),
        ("dm_product_risk", 5, 12),
        ("dm_region", 3, 12),
        ("quality_report", 9, 12),
    ]
    for name, mart in batch.MARTS.items():
        actual = spark.read.parquet(f"{tmp_path}/out/{name}")
        expected = mart(cleaned(spark, records))
        assert (actual.dtypes, rows(actual)) == (expected.dtypes, rows(expected))


def test_header_only_feed_produces_zero_counts_and_full_report(spark, tmp_path):
    feed_path = write_csv(tmp_path / "feed.csv", [], APPLICATION_COLUMNS)
    summary = batch.run_batch(spark, feed_path, str(tmp_path / "out"))
    assert Counter(rows(summary, "row_count", "applications_count")) == {
        (0, 0): 4,
        (9, 0): 1,
    }
    (report_path,) = (tmp_path / "out" / "quality_report").glob("*.csv")
    metrics = dict(csv.reader(report_path.read_text().splitlines()))
    assert (metrics["duplicate_application_id"], metrics["min_event_time"]) == ("0", "")


def test_batch_job_fails_before_writing_when_column_is_missing(spark, tmp_path):
    feed_path = write_csv(
        tmp_path / "feed.csv", [], set(APPLICATION_COLUMNS) - {"credit_score"}
    )
    with pytest.raises(MissingColumnsError, match="credit_score"):
        batch.run_batch(spark, feed_path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_batch_job_does_not_overwrite_input(spark, tmp_path):
    feed_path = write_csv(tmp_path / "cleaned" / "feed.csv", [application()])
    with pytest.raises(ConfigurationError):
        batch.run_batch(spark, feed_path, str(tmp_path))


def test_quarantine_preserves_raw_row_and_all_failures(spark):
    invalid_record = application("", credit_score=" 851.5", term_months="12m")
    raw_df = table(spark, "loan_applications", [application(), invalid_record])
    (row,) = quality.quarantine_rows(raw_df).collect()
    assert {name: row[name] for name in APPLICATION_COLUMNS} == invalid_record
    assert dict(row.failures) == {
        "null_application_id": None,
        "invalid_credit_score": " 851.5",
        "unreadable_term_months": "12m",
    }


def test_quality_gate_publishes_or_quarantines_entire_slices(spark, tmp_path):
    at_threshold = [application(channel=None)] * 19 + [application(None, channel=None)]
    over_threshold = [application(channel="web")] * 18 + [
        application(None, channel="web")
    ]
    undated = [application(channel="branch", event_time="soon")]
    published_dir = str(tmp_path / "published")
    quarantine_dir = str(tmp_path / "held_back")

    cleaned_df = cleaned(spark, at_threshold + over_threshold + undated)
    quality.run_quality_gate(cleaned_df, published_dir, quarantine_dir)

    assert rows(spark.read.parquet(published_dir)) == rows(cleaned(spark, at_threshold))
    assert rows(spark.read.parquet(quarantine_dir)) == rows(
        cleaned(spark, over_threshold + undated)
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    def on_day(day):
        return {"event_time": f"2026-05-0{day} 10:00:00"}

    layer = DailyLayer(spark, str(tmp_path / "layer"))
    rejects_dir = str(tmp_path / "rejects")
    initial_records = [
        application("stays", **on_day(1)),
        application("moves", **on_day(2)),
    ]
    initial_records += [
        application("moves", **on_day(3)),
        application(None, **on_day(3)),
    ]
    layer.load(table(spark, "loan_applications", initial_records))
    rows_before = rows(layer.read())
    records = [
        update(1, "moves", event_time=None),
        update(2, "late", **on_day(4)),
        update(3, ""),
    ]
    updates = table(spark, "application_updates", records)

    with stopping_at(monkeypatch, VersionedFolder, "mark_complete"):
        layer.merge(updates, rejects_dir)
    assert rows(layer.read()) == rows_before

    assert layer.merge(updates, rejects_dir) == [
        "2026-05-02",
        "2026-05-03",
        "2026-05-04",
        "undated",
    ]
    assert layer.merge(updates, rejects_dir) == []
    rewritten_partitions = dict.fromkeys(("2026-05-03", "2026-05-04", "undated"), 1)
    assert layer.table.locations() == {"2026-05-01": 0, **rewritten_partitions}
    merged_rows = rows(layer.read(), "application_id", "update_seq")
    assert merged_rows == [("late", 2), ("moves", 1), ("stays", None), (None, None)]
    assert rows(spark.read.parquet(rejects_dir), "update_seq") == [(3,)]


def test_merge_is_independent_of_batch_order(spark, tmp_path, odd_dir):
    layer = DailyLayer(spark, str(tmp_path / "layer"))
    layer.load(read_table(spark, odd_dir, "loan_applications"))
    updates = read_table(spark, odd_dir, "application_updates")
    for parity in (1, 0, 1):
        layer.merge(
            updates.filter(col("update_seq") % 2 == parity), str(tmp_path / "rejects")
        )
    assert_matches_sql(layer.read(), queries.applications_update_merge, odd_dir)
    missing_id_rows = rows(
        updates.filter("nullif(application_id, '') IS NULL"), "update_seq"
    )
    assert (
        rows(spark.read.parquet(str(tmp_path / "rejects")), "update_seq")
        == missing_id_rows
    )
    assert {seq % 2 for (seq,) in missing_id_rows} == {0, 1}


def test_late_updates_recompute_affected_day_and_all_later_days(spark, tmp_path):
    cleaned_df = cleaned(spark, [application("a"), application("b")])
    updates = [
        update(1, "a"),
        update(3, "b", region_code="south"),
        update(4, "b", day=1, region_code="west"),
        update(2, "a", day=1, region_code="west"),
    ]
    history = RegionMartHistory(spark, str(tmp_path))

    def refresh_counts(num_updates):
        history.refresh(
            cleaned_df, table(spark, "application_updates", updates[:num_updates])
        )
        return rows(
            history.read(), F.day("as_of_date"), "region_code", "applications_count"
        )

    first_day_counts = [(1, "north", 1), (1, "south", 1)]
    assert refresh_counts(1) == [(1, "north", 2)]
    assert refresh_counts(3) == [*first_day_counts, (2, "north", 1), (2, "west", 1)]
    assert refresh_counts(4) == [*first_day_counts, (2, "west", 2)]
    files_before = set(tmp_path.rglob("*"))
    refresh_counts(4)
    assert set(tmp_path.rglob("*")) == files_before


def test_resumed_mart_history_applies_each_day_once(
    spark, tmp_path, odd_dir, monkeypatch
):
    history = RegionMartHistory(spark, str(tmp_path))
    inputs = read_cleaned(spark, odd_dir), read_table(
        spark, odd_dir, "application_updates"
    )
    history.refresh(*inputs, through=date(2026, 5, 3))
    with stopping_at(monkeypatch, VersionedFolder, "mark_complete", call_no=2):
        history.refresh(*inputs, through=date(2026, 5, 9))
    assert max(rows(history.read(), "as_of_date")) == (date(2026, 5, 3),)
    history.refresh(*inputs)
    history.refresh(*inputs)
    assert_matches_sql(history.read(), queries.region_mart_incremental, odd_dir)


def test_correcting_extreme_amount_preserves_mart_precision(spark, tmp_path):
    records = [
        application("plain", requested_amount="10.5"),
        application("moves", region_code="east"),
        application("absurd", requested_amount="1e300"),
    ]
    corrections = [
        update(1, "absurd", requested_amount="2"),
        update(2, "moves", requested_amount=""),
    ]
    history = RegionMartHistory(spark, str(tmp_path))
    history.refresh(
        cleaned(spark, records), table(spark, "application_updates", corrections)
    )
    mart_rows = rows(
        history.read(), "region_code", "applications_count", "total_requested_amount"
    )
    assert mart_rows == [("north", 3, 12.5)]


def test_change_log_uses_feed_row_as_baseline_for_each_id(spark):
    raw_df = table(
        spark, "loan_applications", [application("known"), application("untouched")]
    )
    corrections = [
        update(9, "known", channel="branch"),
        update(-5, "known", channel="branch", credit_score=""),
        update(2, "late"),
        update(3, "late"),
        update(4, None, channel="kiosk"),
    ]
    changes = revisions.build_change_log(
        raw_df, table(spark, "application_updates", corrections)
    )
    assert rows(changes, "update_seq", "column_name", "old_value", "new_value") == [
        (-5, "channel", "web", "branch"),
        (-5, "credit_score", "700", None),
        (9, "credit_score", None, "700"),
    ]


def test_duplicate_submission_is_same_loan_with_different_id_within_ten_minutes(spark):
    times = {"first": "09:55:00", "again": "10:05:00", "much_later": "10:15:01"}
    records = [
        application(name, event_time=f"2026-05-01 {time}")
        for name, time in times.items()
    ]
    records += [records[0], application("other_loan", requested_amount="2000")]
    duplicates = revisions.find_duplicate_submissions(cleaned(spark, records))
    assert rows(duplicates, "application_id", "previous_application_id") == [
        ("again", "first")
    ]
