"""Data skew tests: a synthetic hot key with a third of all rows must be spread across tasks."""

import json
import random
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import (
    application,
    at,
    message_body,
    call,
    call_line,
    event_time,
    iso_time,
    message,
    update,
    write_table,
)

ROWS = 12_000
HOT_KEY_ROWS = ROWS // 3
FILES = 4
# One query for each per-key ordering, join or row selection pattern in the library.
QUERIES = (
    "application_change_log",
    "application_cube",
    "application_velocity",
    "applications_update_merge",
    "call_attempt_sequences",
    "call_copy_reconciliation",
    "call_to_application_attribution",
    "campaign_funnel",
    "campaign_removal_effects",
    "campaign_uplift",
    "decision_history",
    "duplicate_application_ids",
    "overdue_follow_ups",
    "peak_concurrent_calls",
    "stratified_audit_sample",
    "stream_message_dedup",
    "stream_review_timeouts",
    "top_customers_by_region",
    "topic_offset_audit",
)


def generate_skewed_tables():
    rng = random.Random(11)

    def skewed_key(prefix):
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(ROWS)}"

    def random_timestamp():
        return at(rng.randrange(600), days=rng.randrange(168))

    def random_status():
        return rng.choice(("approved", "rejected", "manual_review"))

    def application_fields():
        ts = event_time(random_timestamp())
        return {
            "customer_id": skewed_key("cust_"),
            "event_time": ts,
            "decision_status": random_status(),
        }

    def call_fields():
        return {
            "client_id": skewed_key("client_"),
            "call_time": iso_time(random_timestamp()),
            "call_status": rng.choice(("answered", "missed")),
            "follow_up_required": "true",
        }

    def make_message(offset):
        loan_id = skewed_key("loan_")
        customer = {"customer_id": skewed_key("cust_"), "region": "north"}
        in_burst = loan_id == "loan_0" and rng.random() < 0.8
        payload = message_body(
            loan_id, customer=customer, decision_status=random_status()
        )
        return message(offset, payload, at() if in_burst else random_timestamp())

    row_ids = range(ROWS)
    return {
        "loan_applications": [
            application(skewed_key("app_"), **application_fields()) for _ in row_ids
        ],
        "application_updates": [
            update(i * 1000, skewed_key("app_"), i % 20, **application_fields())
            for i in row_ids
        ],
        "loan_messages": [make_message(i) for i in row_ids],
        "campaign_calls": [call(f"call_{i}", **call_fields()) for i in row_ids],
        "calls_export": [call(skewed_key("call_"), **call_fields()) for _ in row_ids],
        "call_imports": [
            call_line(i, skewed_key("call_"), **call_fields()) for i in row_ids
        ],
    }


@pytest.fixture(scope="module")
def loads(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    work_dir = tmp_path_factory.mktemp("work")
    for name, records in generate_skewed_tables().items():
        for part in range(FILES):
            path = data_dir / f"{name}.parquet" / f"{part}.parquet"
            write_table(path, name, records[part::FILES])
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "tests.task_loads",
            str(data_dir),
            str(work_dir),
            *QUERIES,
        ],
        cwd=Path(__file__).parents[1],
        stdout=subprocess.PIPE,
        text=True,
        timeout=1800,
        check=True,
    )
    return json.loads(result.stdout.splitlines()[-1])


@pytest.mark.parametrize("name", QUERIES)
def test_hot_key_rows_are_distributed_across_tasks(loads, name):
    assert 0 < loads[name] < 0.75 * HOT_KEY_ROWS
