"""Tests that call history can reconstruct the call table as of any date."""

from datetime import date

import pytest

from loanflow import cli
from loanflow.errors import LateInputError, ReconciliationError
from loanflow.plans.calls.history import CallHistory
from loanflow.sources.versioned import VersionedFolder
from tests.support import call, rows, stopping_at, table, write_table

FIRST, SECOND, SKIPPED, FOURTH = (date(2026, 5, day) for day in (1, 2, 3, 4))
BLANK_CALL = {**dict.fromkeys(call()), "call_id": "blank"}
COPIES = {
    FIRST: [BLANK_CALL, call("edited", region_code=None), call("reused")],
    SECOND: [BLANK_CALL, call("edited", region_code="")],
    FOURTH: [call("edited", region_code="deposit", campaign_type=""), call("reused")],
}


def test_history_tracks_updates_deletes_and_reused_ids(spark, tmp_path, monkeypatch):
    history = CallHistory(spark, str(tmp_path))
    for day, records in COPIES.items():
        calls = table(spark, "campaign_calls", records)
        with stopping_at(monkeypatch, VersionedFolder, "mark_complete"):
            history.record(calls, day)
        history.record(calls, day)
        history.record(calls, day)

    columns = ("call_id", "valid_from", "valid_to", "opened_by", "closed_by")
    assert rows(history.periods(), *columns) == [
        ("blank", FIRST, FOURTH, "inserted", "deleted"),
        ("edited", FIRST, SECOND, "inserted", "updated"),
        ("edited", SECOND, FOURTH, "updated", "updated"),
        ("edited", FOURTH, None, "updated", None),
        ("reused", FIRST, SECOND, "inserted", "deleted"),
        ("reused", FOURTH, None, "inserted", None),
    ]
    for day, records in {
        **COPIES,
        SKIPPED: COPIES[SECOND],
        date(2026, 4, 30): [],
    }.items():
        assert rows(history.as_of(day)) == rows(table(spark, "campaign_calls", records))


def test_history_rejects_late_snapshots_and_duplicate_or_null_keys(spark, tmp_path):
    def record_snapshot(day, *records):
        source_path = write_table(tmp_path / "calls.parquet", "campaign_calls", records)
        command = f"calls-history --source {source_path} --day {day} --history {tmp_path}/history"
        cli.run_command(spark, cli.parse_arguments(command.split()))

    record_snapshot(SECOND, call())
    with pytest.raises(LateInputError):
        record_snapshot(FIRST, call())
    for invalid_records in ([call(), call()], [call(None)]):
        with pytest.raises(ReconciliationError):
            record_snapshot(FOURTH, *invalid_records)
