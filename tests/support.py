"""Helpers for building test tables and comparing results. All people, ids and values are synthetic."""

import csv
import json
import math
import uuid
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count, pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from loanflow.sources.tables import TABLE_SCHEMAS
from loanflow.sql import sql_for

START = datetime(2026, 5, 1, tzinfo=timezone.utc)
# Queries on small tables finish too quickly to benefit from the JVM's optimizing JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# A single query on small tables uses little more than one core.
MAX_CONCURRENT_QUERIES = 5


def at(seconds=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from ``START`` (2026-05-01 UTC)."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def event_time(timestamp):
    return timestamp.strftime("%Y-%m-%d %H:%M:%S")


def iso_time(timestamp):
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def application(application_id="app_1", **changes):
    return {
        "application_id": application_id,
        "event_time": "2026-05-01 10:00:00",
        "customer_id": "cust_1",
        "region_code": "north",
        "product_type": "cash_loan",
        "requested_amount": "1000",
        "term_months": "12",
        "credit_score": "700",
        "risk_level": "medium",
        "decision_status": "approved",
        "approved_amount": "1000",
        "channel": "web",
        "employee_review_flag": "false",
        "processing_time_sec": "20",
        **changes,
    }


def update(update_seq, application_id, day=0, **changes):
    metadata = {"update_seq": update_seq, "delivered_at": at(days=day)}
    return {**metadata, **application(application_id, **changes)}


def call(call_id="call_1", **changes):
    return {
        "call_id": call_id,
        "call_time": "2026-05-01T09:00:00Z",
        "client_id": "client_1",
        "region_code": "north",
        "campaign_type": "deposit",
        "call_status": "answered",
        "client_response": "interested",
        "duration_sec": 60,
        "follow_up_required": "false",
        **changes,
    }


def call_line(import_seq, call_id="call_1", **changes):
    raw_fields = {"duration_sec": "60", **changes}
    return {
        "import_seq": import_seq,
        "imported_at": at(),
        **call(call_id, **raw_fields),
    }


def message_body(application_id="loan_1", **changes):
    return {
        "application_id": application_id,
        "customer": {"customer_id": "cust_1", "region": "north"},
        "loan": {"amount": 1000, "term_months": 12},
        "scoring": {"score": 700, "risk_level": "medium"},
        "documents": [{"type": "passport", "status": "verified"}],
        "decision_status": "approved",
        "submitted_at": "2026-05-01T00:00:00Z",
        **changes,
    }


def message(log_offset, value, broker_ts=START, topic_partition=0):
    """Build a message log record, JSON-encoding ``value`` unless it is bytes or None."""
    if not isinstance(value, bytes | None):
        value = json.dumps(value, ensure_ascii=False).encode()
    position = {"log_offset": log_offset, "topic_partition": topic_partition}
    return {**position, "broker_ts": broker_ts, "value": value}


def _to_arrow_table(name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name, records):
    """Create a DataFrame from records, using the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(name, records))


def frame(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def write_table(path, name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, records), path)
    return str(path)


def write_csv(path, records, columns=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(columns or records[0]), lineterminator="\n")
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir``, leaving unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def rows(df, *columns):
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    collected = (df.select(*columns) if columns else df).collect()
    return _normalize_and_sort(collected, lambda ts: ts.astimezone(timezone.utc))


def sql_rows(data_dir, statement):
    """Run a statement in DuckDB over ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, _normalize_and_sort(
            result.fetchall(), lambda ts: ts.replace(tzinfo=timezone.utc)
        )


def _normalize_and_sort(records, to_utc):
    def get_sort_key(row):
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    normalized = (
        tuple(to_utc(v) if isinstance(v, datetime) else v for v in row)
        for row in records
    )
    return sorted(normalized, key=get_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows are equal, tolerating floating-point error from summation order."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result_df, query, data_dir):
    """Assert that ``result_df`` matches the output of the query's SQL over ``data_dir``."""
    columns, expected = sql_rows(data_dir, sql_for(query))
    assert result_df.columns == list(columns)
    assert_same_rows(rows(result_df), expected)


@contextmanager
def side_by_side(request, check):
    """Run ``check(**parameters)`` concurrently for each selected test using the requesting fixture.

    Yields a function that waits for a given test's check and re-raises any exception from it.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        futures = {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
        yield lambda test: futures[test.nodeid].result()
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def work_done(spark):
    """Yield a counter populated on exit with the block's ``rows_read`` and ``bytes_shuffled``."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


@contextmanager
def stopping_at(monkeypatch, owner, name, call_no=1):
    """Inject a failure into call ``call_no`` of a function or method and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == call_no:
            raise RuntimeError("stopped midway")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(owner, name, fail_once)
        yield


def compute_conversion_probability(journeys, removed_state=None):
    """Iteratively compute the Markov chain conversion probability of (states, converted) journeys."""
    transitions = defaultdict(Counter)
    for states, converted in journeys:
        for state, next_state in pairwise([(), *states, converted]):
            transitions[state][next_state] += 1
    probability, transient_mass = 0.0, {(): 1.0}
    while sum(transient_mass.values()) > 1e-15:
        next_mass = Counter()
        for state, mass in transient_mass.items():
            for next_state, frequency in transitions[state].items():
                next_mass[next_state] += mass * frequency / transitions[state].total()
        probability += next_mass[True]
        absorbing_states = (True, False, removed_state)
        transient_mass = {
            state: mass
            for state, mass in next_mass.items()
            if state not in absorbing_states
        }
    return probability
