"""Tests for the repair, register, warehouse and replay jobs, using hand-checked synthetic data."""

import json

import pytest
from pyspark.sql.functions import udf

from loanflow.errors import ReconciliationError
from loanflow.operators import keyed
from loanflow.plans.applications import register as register_job
from loanflow.plans.applications.cleaning import clean_applications
from loanflow.plans.applications.register import run_register
from loanflow.plans.applications.repairs import run_repair
from loanflow.plans.applications.warehouse import DIMENSIONS, Warehouse
from loanflow.plans.messages.audits import dead_letters
from loanflow.plans.messages.replay import run_replay
from loanflow.sources.tables import read_table
from loanflow.sources.topics import FolderTopic
from loanflow.sources.versioned import VersionedFolder
from tests.support import (
    application,
    at,
    message_body,
    message,
    rows,
    stopping_at,
    table,
    update,
    work_done,
    write_tables,
)


def test_repairs_are_applied_in_order_and_logged(spark, tmp_path):
    allowed = {
        "channel": ["web", "WEB"],
        "decision_status": ["approved"],
        "region_code": ["north"],
    }
    codes = [
        {"field_name": name, "code": code} for name in allowed for code in allowed[name]
    ]
    records = [
        application("a", term_months=""),
        application("a", term_months=None),
        application(
            " A ", customer_id=" ", event_time="2026-05-01T10:00:00Z", channel="Web "
        ),
        application(
            "b", decision_status="APPROVED", approved_amount="-1", risk_level=""
        ),
        application("c", credit_score="851", risk_level="", region_code="NÖRTH"),
        application(None, decision_status="rejected", approved_amount="x"),
        application(None, decision_status="unknown", approved_amount="x"),
    ]
    inputs = table(spark, "loan_applications", records), table(
        spark, "allowed_codes", codes
    )
    result = run_repair(*inputs, str(tmp_path))

    assert rows(
        result, "application_id", "copies", "repaired_columns", "id_conflict"
    ) == [
        ("a", 1, "application_id,event_ts,customer_id,channel", True),
        ("a", 2, "", True),
        ("b", 1, "risk_level,decision_status,approved_amount", False),
        ("c", 1, "credit_score", False),
        (None, 1, "", False),
        (None, 1, "approved_amount", False),
    ]
    repair_log_df = spark.read.parquet(str(tmp_path / "repairs"))
    assert rows(repair_log_df, "column_name", "raw_text", "new_value") == [
        ("application_id", " A ", "a"),
        ("approved_amount", "-1", "1000.0"),
        ("approved_amount", "x", "0.0"),
        ("channel", "Web ", "WEB"),
        ("credit_score", "851", None),
        ("customer_id", " ", None),
        ("decision_status", "APPROVED", "approved"),
        ("event_ts", "2026-05-01T10:00:00Z", "2026-05-01 10:00:00"),
        ("risk_level", None, "medium"),
    ]


def test_register_keeps_latest_received_version(spark, tmp_path):
    feed = [application("matched", event_time="2026-05-01 00:05:00"), application(None)]
    feed += [application("tied", credit_score=score) for score in ("600", "800", None)]
    file_record = application("filed", credit_score="1")
    content = f"{','.join(file_record)}\n{','.join(file_record.values())}"
    files = [{"file_name": "late.csv", "delivered_at": at(), "content": content}]
    messages = [
        message(9, message_body(scoring={"score": 2})),
        message(1, message_body(scoring={"score": 3}), topic_partition=1),
        message(2, message_body("filed", loan=None)),
        message(3, message_body(None)),
        message(4, b"unreadable"),
    ]
    updates = [
        update(n, "filed", day, credit_score=str(n))
        for n, day in ((4, 0), (5, 0), (6, -1))
    ]
    register_df = run_register(
        table(spark, "loan_applications", feed),
        table(spark, "application_files", files),
        table(spark, "loan_messages", messages),
        table(spark, "application_updates", updates),
        str(tmp_path),
    )
    assert rows(
        register_df, "application_id", "credit_score", *register_df.columns[-4:]
    ) == [
        ("filed", 5, "update", at(), 5, 3),
        ("matched", 3, "message", at(), 3, 2),
        ("tied", 800, "feed", None, 3, 1),
    ]
    ids_df, null_id_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("message_ids", "without_id")
    )
    assert rows(ids_df) == [("filed", "filed"), ("loan_1", "matched")]
    assert rows(null_id_df, "source") == [("feed",), ("message",)]


def register_inputs(spark, base_dir, **tables):
    table_names = (
        "loan_applications",
        "application_files",
        "loan_messages",
        "application_updates",
    )
    data_dir = write_tables(base_dir / "tables", **tables)
    return [read_table(spark, data_dir, name) for name in table_names]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_lookup(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", -1)


def test_register_parses_feed_once_and_counts_without_extra_scans(spark, tmp_path):
    records = [application(f"app_{n}") for n in range(1000)]
    feed_df, *other_inputs = register_inputs(
        spark,
        tmp_path,
        loan_applications=records,
        loan_messages=[message(0, message_body())],
    )
    read_count = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda: read_count.add(1) or True, "boolean").asNondeterministic()
    with work_done(spark) as metrics:
        run_register(
            feed_df.filter(count_reads()), *other_inputs, str(tmp_path / "out")
        )
    assert read_count.value == len(records)
    assert len(records) < metrics["rows_read"] < 4 * len(records)


def test_register_counts_duplicates_and_quarantines_null_ids(
    spark, tmp_path, either_lookup
):
    matching_time = {"event_time": "2026-05-01 00:00:00"}
    feed = [application("a", **matching_time)] * 2 + [
        application("", **matching_time),
        {},
    ]
    payloads = [
        message_body(),
        message_body(),
        message_body("loan_2"),
        message_body("", loan=None),
        message_body(None),
        {},
        None,
    ]
    # Only feed records are match candidates, and only message IDs are remapped to a match.
    updates = [update(1, "0", **matching_time), update(2, "loan_1"), update(3, None)]
    inputs = register_inputs(
        spark,
        tmp_path,
        loan_applications=feed,
        loan_messages=[message(offset, value) for offset, value in enumerate(payloads)],
        application_updates=updates,
    )
    register_df = run_register(*inputs, str(tmp_path))
    assert rows(
        register_df, "application_id", "source", "version_count", "source_count"
    ) == [
        ("", "message", 1, 1),
        ("0", "update", 1, 1),
        ("a", "message", 5, 2),
        ("loan_1", "update", 1, 1),
    ]
    ids_df, null_id_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("message_ids", "without_id")
    )
    assert rows(ids_df) == [("", ""), ("loan_1", "a"), ("loan_2", "a")]
    assert rows(null_id_df, "source") == [("feed",)] * 2 + [("message",)] * 2 + [
        ("update",)
    ]


def test_register_is_empty_for_empty_inputs(spark, tmp_path):
    inputs = register_inputs(spark, tmp_path)
    assert run_register(*inputs, str(tmp_path)).isEmpty()
    assert run_register(*(df.limit(0) for df in inputs), str(tmp_path)).isEmpty()


def test_register_fails_reconciliation_if_versions_are_dropped(
    spark, tmp_path, monkeypatch
):
    get_latest = register_job._newest
    monkeypatch.setattr(register_job, "_newest", lambda df: get_latest(df.distinct()))
    inputs = register_inputs(
        spark, tmp_path, loan_applications=[application()] * 2 + [{}]
    )
    with pytest.raises(
        ReconciliationError, match="of 3 versions, 1 count and 1 lie aside"
    ):
        run_register(*inputs, str(tmp_path))


def test_surrogate_keys_are_stable_across_new_failed_and_retried_loads(
    spark, tmp_path, monkeypatch
):
    def make_batch(*customer_ids):
        return table(
            spark,
            "loan_applications",
            [application(customer_id=c) for c in customer_ids],
        )

    warehouse = Warehouse(spark, str(tmp_path))
    first_df = make_batch("a", "a", None)
    second_df = make_batch("a", "A", "")
    warehouse.load(first_df, 1)
    first_load_rows = rows(warehouse.read())
    with stopping_at(monkeypatch, VersionedFolder, "mark_complete", call_no=2):
        warehouse.load(second_df, 2)
    for _ in range(2):
        warehouse.load(second_df, 2)

    facts_df = warehouse.read().cache()
    columns = ("event_ts", *DIMENSIONS.values())
    assert rows(facts_df.filter("load_no = 1")) == first_load_rows
    assert rows(facts_df, *columns) == rows(
        clean_applications(first_df.union(second_df)), *columns
    )
    key_id_pairs = set(rows(facts_df, "customer_key", "customer_id"))
    assert len(key_id_pairs) == len(dict(key_id_pairs).keys() - {None}) == 3


def test_replay_publishes_only_latest_repairable_message_per_application_once(
    spark, tmp_path
):
    repairable_json = json.dumps(
        message_body("a", loan={"amount": " 500", "term_months": 7.9}, note=["é", "?"])
    )
    messages = [
        message(0, message_body("a", loan={"amount": "1"})),
        message(1, repairable_json.replace('"?"', "0.10000000000000000001").encode()),
        message(2, message_body("b", loan={"amount": "1", "term_months": 2**31})),
        message(3, message_body(None, loan={"amount": "1"})),
        message(4, message_body("c", scoring={"score": "1"})),
        message(5, message_body("c", documents=[])),
        message(6, b"{"),
    ]
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        result = run_replay(
            table(spark, "loan_messages", messages), topic, str(tmp_path)
        )

    outcomes = "superseded replayed unrepairable unrepairable superseded unrepairable unrepairable"
    assert rows(result, "log_offset", "outcome") == list(enumerate(outcomes.split()))
    assert rows(result.dropna(subset="value"), "amount", "term_months", "score") == [
        (500, 7, 700)
    ]
    ((payload,),) = rows(topic.read(spark), "value")
    assert json.loads(payload) == message_body(
        "a", loan={"amount": 500, "term_months": 7}, note=["é", 0.1]
    )
    assert (
        b"0.10000000000000000001" in payload
        and dead_letters(topic.read(spark)).isEmpty()
    )
    parked = rows(spark.read.parquet(str(tmp_path / "parked")), "log_offset", "value")
    assert parked == [
        (row["log_offset"], row["value"]) for row in messages if row["log_offset"] != 1
    ]
