"""Tests for the call table load, upsert, copy and dashboard jobs."""

from contextlib import nullcontext

import pytest

from loanflow.errors import ConfigurationError, MissingInputError, ReconciliationError
from loanflow.operators.comparison import diff_tables
from loanflow.plans.calls import activity, dashboard, queries, source
from loanflow.plans.calls import table as call_table
from loanflow.sources.tables import read_table
from loanflow.sources.versioned import VersionedFolder
from tests.support import (
    assert_matches_sql,
    call,
    call_line,
    rows,
    settings,
    stopping_at,
    table,
    work_done,
    write_csv,
    write_table,
)


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "calls"), str(tmp_path / "rejects")


def lines(spark, *records):
    return table(spark, "call_imports", records)


def test_load_rejects_invalid_rows_and_is_idempotent(spark, paths):
    imports = lines(
        spark,
        call_line(1, duration_sec="1"),
        call_line(2, duration_sec=" 4294967295 "),
        call_line(3, duration_sec="4294967296"),
        call_line(4, ""),
    )
    for _ in range(2):
        loaded = call_table.run_load(imports, *paths)
        assert rows(loaded, "call_id", "duration_sec") == [("call_1", 2**32 - 1)]
        rejects = rows(
            spark.read.parquet(paths[1]), "import_seq", "duration_sec", "reason"
        )
        assert rejects == [
            (3, "4294967296", "invalid_duration"),
            (4, "60", "missing_call_id"),
        ]


def test_load_with_dropped_call_fails_and_leaves_table_unchanged(
    spark, paths, monkeypatch
):
    call_table.run_load(lines(spark, call_line(1, "earlier")), *paths)
    deduplicate = call_table.newest_calls
    monkeypatch.setattr(
        call_table, "newest_calls", lambda imports: deduplicate(imports).limit(1)
    )
    with pytest.raises(ReconciliationError, match="2 input lines"):
        call_table.run_load(lines(spark, call_line(1, "a"), call_line(2, "b")), *paths)
    assert rows(call_table.read_calls(spark, paths[0]), "call_id") == [("earlier",)]


def test_table_is_unreadable_after_failed_initial_load(spark, paths):
    with pytest.raises(ReconciliationError, match="1 distinct"):
        call_table.restore_calls(
            table(spark, "calls_export", [call(), call()]), paths[0]
        )
    with pytest.raises(MissingInputError):
        call_table.read_calls(spark, paths[0])


def test_upsert_rejects_unversioned_directory_and_preserves_its_data(spark, paths):
    write_table(f"{paths[0]}/0.parquet", "campaign_calls", [call("plain")])
    with pytest.raises(ConfigurationError, match="not a call table"):
        call_table.run_upsert(lines(spark, call_line(1)), *paths)
    assert rows(call_table.read_calls(spark, paths[0]), "call_id") == [("plain",)]


def test_load_keeps_last_csv_record_regardless_of_file_splits(spark, tmp_path, paths):
    revisions = [call(f"call_{n % 2}", duration_sec=n) for n in range(200)]
    write_csv(tmp_path / "in" / "1.csv", revisions)
    write_csv(tmp_path / "in" / "2.csv", [call("call_0", duration_sec=7)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loaded = call_table.run_load(
            call_table.read_call_csv(spark, str(tmp_path / "in")), *paths
        )
    assert rows(loaded, "call_id", "duration_sec") == [("call_0", 7), ("call_1", 199)]


def test_upsert_recovers_from_failure_and_is_idempotent(spark, paths, monkeypatch):
    call_table.run_load(
        lines(spark, call_line(1, "kept"), call_line(2, "revised")), *paths
    )
    imports = lines(
        spark, call_line(3, "revised", duration_sec=""), call_line(4, "new")
    )
    with stopping_at(monkeypatch, VersionedFolder, "mark_complete"):
        call_table.run_upsert(imports, *paths)

    first_run = rows(call_table.run_upsert(imports, *paths), "call_id", "merge_action")
    second_run = rows(call_table.run_upsert(imports, *paths), "merge_action")

    assert first_run == [
        ("kept", "unchanged"),
        ("new", "inserted"),
        ("revised", "updated"),
    ]
    assert second_run == [("unchanged",)] * 3
    stored_rows = rows(
        call_table.read_calls(spark, paths[0]), "call_id", "duration_sec"
    )
    assert stored_rows == [("kept", 60), ("new", 60), ("revised", None)]


def test_upserts_store_each_rejected_row_once(spark, paths):
    batches = [
        lines(spark, call_line(n, ""), call_line(10 + n, f"call_{n}")) for n in range(2)
    ]
    call_table.run_load(batches[0], *paths)
    for batch in (batches[1], batches[1].union(batches[0])):
        call_table.run_upsert(batch, *paths)
    assert rows(spark.read.parquet(paths[1]), "import_seq") == [(0,), (1,)]


def test_copy_overwrites_target(spark, tmp_path):
    source_path = write_table(
        tmp_path / "calls.parquet", "campaign_calls", [call("a"), call("b")]
    )
    write_table(
        tmp_path / "copy" / "leftover.parquet",
        "campaign_calls",
        [call("a"), call("old")],
    )
    target_df = call_table.run_copy(spark, source_path, str(tmp_path / "copy"))
    assert rows(target_df, "call_id") == [("a",), ("b",)]
    with pytest.raises(ConfigurationError):
        call_table.run_copy(spark, source_path, str(tmp_path))


def test_copy_fails_on_key_mismatch(spark, tmp_path, monkeypatch):
    source_path = write_table(
        tmp_path / "calls.parquet", "campaign_calls", [call("a"), call("b")]
    )
    corrupted_df = table(spark, "campaign_calls", [call("a"), call("a")])
    monkeypatch.setattr(call_table, "overwrite_parquet", lambda *_: corrupted_df)
    with pytest.raises(ReconciliationError):
        call_table.run_copy(spark, source_path, str(tmp_path / "copy"))


def test_applying_changes_syncs_corrupted_copy_with_source(spark, odd_dir):
    export = read_table(spark, odd_dir, "calls_export")
    changes = queries.call_copy_changes(spark, odd_dir)
    upserts = changes.filter("action != 'delete'").drop("action")
    repaired = export.join(changes, "call_id", "left_anti").unionByName(upserts)
    assert rows(repaired) == rows(read_table(spark, odd_dir, "campaign_calls"))


def test_calling_hour_ranking_penalizes_small_samples(spark):
    small_sample = [call(call_time="2026-05-01T03:00:00Z")] * 2
    large_sample = [call()] * 80 + [call(call_status="missed")] * 20
    hours = activity.rank_calling_hours(
        table(spark, "campaign_calls", small_sample + large_sample)
    )
    ranked = rows(
        hours, "hour_rank", "call_hour", "answer_rate_percent", "assured_rate_percent"
    )
    assert ranked == [(1, 9, 80.0, 71.12), (2, 3, 100.0, 34.24)]


def test_dashboard_job_overwrites_all_five_datasets(spark, tmp_path, odd_dir):
    stale_calls = table(spark, "campaign_calls", [call(region_code="old")])
    dashboard.run_dashboard(stale_calls, str(tmp_path))
    dashboard.run_dashboard(read_table(spark, odd_dir, "campaign_calls"), str(tmp_path))
    stored_charts = dashboard.read_charts(spark, str(tmp_path))
    chart_queries = {
        "total": queries.calls_total,
        "by_region": queries.calls_by_region,
        "by_status": queries.call_status_shares,
        "response_by_campaign": queries.response_by_campaign,
        "duration_by_region_campaign": queries.duration_by_region_campaign,
    }
    for name, query in chart_queries.items():
        assert_matches_sql(stored_charts[name], query, odd_dir)


def test_source_flow_avoids_full_shuffle_when_copy_matches(spark, tmp_path):
    records = [
        call(f"call_{n}", client_id=f"client_{n}", duration_sec=n)
        for n in range(50_000)
    ]
    path = write_table(tmp_path / "calls" / "0.parquet", "campaign_calls", records)
    with work_done(spark) as metrics:
        summary = source.run_source_flow(
            spark, source.CallSource(path), str(tmp_path / "out")
        )
    counts = dict(rows(summary, "output_name", "row_count"))
    assert (counts["copy"], counts["differences"]) == (len(records), 0)
    assert 0 < metrics["bytes_shuffled"] < 25 * len(records)


# Synthetic calls. CORRUPTED_CALLS holds (source, target) pairs for a deliberately corrupted copy.
EDGE_CASE_CALLS = [call(None), call("", client_id=""), {"call_id": "blank"}]
DUPLICATE_CALLS = [call("a"), call("a"), call("b"), call("b", duration_sec=1), {}, {}]
CORRUPTED_CALLS = [
    (call("lost"), call("added")),
    (call(None), call(None, duration_sec=None)),
    (call("emptied", client_id=None), call("emptied", client_id="")),
    (call("moved", client_id=None), call("moved", client_id="north", region_code=None)),
    (call("swap_1", duration_sec=1), call("swap_1", duration_sec=2)),
    (call("swap_2", duration_sec=2), call("swap_2", duration_sec=1)),
    (call("kept"), call("kept")),
]


@pytest.mark.parametrize(
    ("held", "copied", "faults"),
    [
        ([], [], 0),
        (EDGE_CASE_CALLS, EDGE_CASE_CALLS, 0),
        (EDGE_CASE_CALLS, [], 3),
        (EDGE_CASE_CALLS * 2, EDGE_CASE_CALLS, 0),
        (DUPLICATE_CALLS, DUPLICATE_CALLS, 3),
        (*zip(*CORRUPTED_CALLS), 7),
    ],
)
def test_source_flow_differences_match_full_table_diff(
    spark, tmp_path, monkeypatch, held, copied, faults
):
    path = write_table(tmp_path / "calls" / "0.parquet", "campaign_calls", held)
    target_df = table(spark, "campaign_calls", copied)
    monkeypatch.setattr(source, "copy_calls", lambda calls, target_path: target_df)
    with pytest.raises(ReconciliationError) if faults else nullcontext():
        source.run_source_flow(spark, source.CallSource(path), str(tmp_path / "out"))
    differences = rows(spark.read.parquet(str(tmp_path / "out" / "differences")))
    assert differences == rows(
        diff_tables(spark.read.parquet(path), target_df, "call_id")
    )
    assert len(differences) == faults
