"""Test that the purge removes exactly the rows of inactive people and resumes if interrupted."""

import pytest

from loanflow import cli
from loanflow.errors import ConfigurationError, MissingInputError, ReconciliationError
from loanflow.plans.customers.retention import RetentionPurge
from loanflow.sources.versioned import VersionedFolder
from tests.support import (
    application,
    at,
    message_body,
    call,
    message,
    rows,
    stopping_at,
    table,
    update,
    write_table,
)

CUTOFF = at(days=7)
# Person 1 was last active a second before the cutoff, and 2 was called exactly at it. 3 has no
# timestamp, 4 is retained because of a recent message, and 01 is a different person from 1.
RECORDS = {
    ("applications", "loan_applications"): [
        application("a"),
        application("a"),
        application("undated", event_time="soon"),
        application("called", customer_id="cust_2"),
        application("timeless", customer_id="cust_3", event_time=None),
        application("of no person", customer_id="CUST_1"),
    ],
    ("updates", "application_updates"): [
        update(1, "a", day=2, event_time="2026-05-20 10:00:00"),
        update(2, "b", day=3, customer_id="cust_01"),
        update(3, "c", day=3, customer_id="cust_4"),
    ],
    ("messages", "loan_messages"): [
        message(1, message_body(), at(-1, days=7)),
        message(2, b'{"customer": {"customer_id": "cust_1"}, "cut off'),
        message(3, message_body(customer={"customer_id": "cust_4"}), at(days=9)),
    ],
    ("calls", "campaign_calls"): [
        call("old"),
        call("in time", client_id="client_2", call_time="2026-05-08T00:00:00Z"),
        call("anonymous", client_id=None),
    ],
}
EXPIRED = [("01", at(days=3), 0, 1, 0, 0), ("1", at(-1, days=7), 3, 1, 1, 1)]
COUNTS = [
    ("applications", 3, 3),
    ("calls", 1, 2),
    ("messages", 1, 2),
    ("updates", 2, 1),
]


@pytest.fixture
def tables(spark):
    return {
        name: table(spark, schema_name, records)
        for (name, schema_name), records in RECORDS.items()
    }


def read_purge_counts(purge):
    return rows(purge.read("counts"), "table_name", "removed_rows", "remaining_rows")


def test_purge_removes_only_expired_people_and_is_idempotent(spark, tmp_path, tables):
    purge = RetentionPurge(spark, str(tmp_path / "first"), CUTOFF)
    assert rows(purge.run(tables)) == EXPIRED
    assert read_purge_counts(purge) == COUNTS
    remaining = {name: count for name, _, count in COUNTS}
    for (name, schema_name), records in RECORDS.items():
        assert rows(purge.read(name)) == rows(
            table(spark, schema_name, records[-remaining[name] :])
        )

    second_purge = RetentionPurge(spark, str(tmp_path / "second"), CUTOFF)
    assert rows(second_purge.run({name: purge.read(name) for name in tables})) == []


def test_interrupted_purge_resumes_only_with_same_cutoff(
    spark, tmp_path, tables, monkeypatch
):
    purge = RetentionPurge(spark, str(tmp_path), CUTOFF)
    with stopping_at(monkeypatch, VersionedFolder, "mark_complete", call_no=3):
        purge.run(tables)
    with pytest.raises(MissingInputError):
        purge.read("counts")
    with pytest.raises(ConfigurationError, match="another cutoff"):
        RetentionPurge(spark, str(tmp_path), at(days=8))
    with pytest.raises(ReconciliationError):
        purge.run({name: df.union(df) for name, df in tables.items()})
    assert rows(purge.run(tables)) == EXPIRED
    assert read_purge_counts(purge) == COUNTS


def test_purge_command_does_not_modify_input_files(spark, tmp_path):
    argv = [
        "people-purge",
        "--cutoff",
        "2026-05-08",
        "--output",
        str(tmp_path / "purged"),
    ]
    for (name, schema_name), records in RECORDS.items():
        argv += [
            f"--{name}",
            write_table(tmp_path / f"{name}.parquet", schema_name, records),
        ]
    original_contents = {file: file.read_bytes() for file in tmp_path.iterdir()}
    cli.run_command(spark, cli.parse_arguments(argv))
    assert (
        read_purge_counts(RetentionPurge(spark, str(tmp_path / "purged"), CUTOFF))
        == COUNTS
    )
    assert original_contents == {file: file.read_bytes() for file in original_contents}
