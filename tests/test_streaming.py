"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
import random
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from loanflow.schemas import LOG_ORDER
from loanflow.sources.deliveries import stream_deliveries
from loanflow.sources.tables import stream_table
from loanflow.streaming import queries
from loanflow.streaming.calls import CallDashboard, TagLastCall
from loanflow.streaming.deliveries import IngestDeliveries
from loanflow.streaming.job import CarriedRows
from loanflow.streaming.messages import CurrentDecisions, FlattenMessages, MessageMart
from loanflow.streaming.monitoring import HourlySubmissions, TopicHealth
from loanflow.streaming.resends import DropResends
from loanflow.streaming.reviews import ReviewTimeouts
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    application,
    assert_matches_sql,
    at,
    message_body,
    call,
    iso_time,
    message,
    rows,
    side_by_side,
    stopping_at,
    write_csv,
    write_table,
)

# (job class, query providing the reference SQL, input tables, whether input must be ordered)
JOBS = [
    (FlattenMessages, queries.stream_message_flatten, ["loan_messages"], False),
    (MessageMart, queries.stream_message_mart, ["loan_messages"], False),
    (CurrentDecisions, queries.stream_current_decision, ["loan_messages"], False),
    (IngestDeliveries, queries.stream_csv_ingest, ["application_files"], False),
    (CallDashboard, queries.stream_call_dashboard, ["call_imports"], False),
    (DropResends, queries.stream_message_dedup, ["loan_messages"], True),
    (HourlySubmissions, queries.stream_hourly_submissions, ["loan_messages"], False),
    (TopicHealth, queries.stream_topic_health, ["loan_messages"], False),
    (ReviewTimeouts, queries.stream_review_timeouts, ["loan_messages"], True),
    (
        TagLastCall,
        queries.stream_message_last_call,
        ["loan_messages", "campaign_calls"],
        False,
    ),
]


class IncrementalJobRunner:
    """Run a streaming job incrementally, writing each batch as a new input file."""

    def __init__(
        self, spark, base_dir, job_cls, tables=("loan_messages",), max_disorder=0
    ):
        self.job = job_cls(spark, str(base_dir / "job"), max_disorder=max_disorder)
        self._folder = base_dir
        self._tables = tables
        self._runs = 0

    def run(self, *batches):
        for name, records in zip(self._tables, batches):
            write_table(
                self._folder / f"{name}.parquet" / f"{self._runs}.parquet",
                name,
                records,
            )
        self._runs += 1
        streams = (
            stream_table(self.job.spark, self._folder, name) for name in self._tables
        )
        return self.job.run(*streams)

    def forget_last_commit(self):
        """Simulate a crash between writing a batch's output and committing its checkpoint."""
        for commits_dir in (self._folder / "job" / "checkpoints").glob("*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def assert_incremental_run_matches_sql(spark, base_dir, odd_dir, case):
    job_cls, query, tables, requires_ordering = case
    inputs = [generate_edge_case_tables()[name] for name in tables]
    for records in inputs:
        random.Random(2).shuffle(records)
        if requires_ordering:
            records.sort(key=itemgetter(*LOG_ORDER))
    # Split the second stream at different points so that it lags the first stream, then leads it.
    split_fractions = ((0, 0.2, 0.55, 1), (0, 0.05, 0.9, 1))

    runner = IncrementalJobRunner(spark, base_dir, job_cls, tables)
    for batch in range(3):
        if batch == 2:
            runner.forget_last_commit()
        runner.run(
            *(
                records[
                    int(len(records) * bounds[batch]) : int(
                        len(records) * bounds[batch + 1]
                    )
                ]
                for records, bounds in zip(inputs, split_fractions)
            )
        )
    assert_matches_sql(runner.run().drop("value"), query, odd_dir)


@pytest.fixture(scope="module")
def await_feeding(request, spark, tmp_path_factory, odd_dir):
    root = tmp_path_factory.mktemp("feeds")

    def run_case(case):
        case_dir = root / case[0].__name__
        assert_incremental_run_matches_sql(spark.newSession(), case_dir, odd_dir, case)

    with side_by_side(request, run_case) as wait_for:
        yield wait_for


@pytest.mark.parametrize("case", JOBS, ids=lambda case: case[0].__name__)
def test_job_without_input_returns_empty_table(spark, tmp_path, case):
    job_cls, _, tables, _ = case
    for name in tables:
        (tmp_path / f"{name}.parquet").mkdir()
    assert rows(IncrementalJobRunner(spark, tmp_path, job_cls, tables).run()) == []


def test_chained_resends_are_deduplicated_across_batches_and_restart(
    spark, tmp_path, monkeypatch
):
    runner = IncrementalJobRunner(spark, tmp_path, DropResends)
    runner.run(
        [message(0, message_body(), at(0)), message(1, message_body("other"), at(1))]
    )
    with stopping_at(monkeypatch, CarriedRows, "save"):
        runner.run([message(2, message_body(), at(600))])
    runner.run([message(3, message_body(), at(1200))])
    deduplicated_df = runner.run([message(4, message_body(), at(1800.001))])
    expected = [
        message(0, message_body()),
        message(1, message_body("other")),
        message(4, message_body()),
    ]
    assert rows(deduplicated_df, "log_offset", "value") == [
        (row["log_offset"], row["value"]) for row in expected
    ]
    assert spark.read.parquet(runner.job.folder("recent/odd")).count() == 1


def decision_message(offset, application_id, status, hours):
    return message(
        offset, message_body(application_id, decision_status=status), at(hours=hours)
    )


def test_review_timeout_alerts_once_and_only_after_deadline(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, ReviewTimeouts)
    runner.run(
        [
            decision_message(0, "slow", "manual_review", 0),
            decision_message(1, "just", "manual_review", 0),
        ]
    )
    deadline_messages = [
        decision_message(2, "just", "approved", 48),
        decision_message(3, "slow", "manual_review", 48),
    ]
    assert rows(runner.run(deadline_messages)) == []
    expected_alerts = [("slow", "north", at(), at(hours=48))]
    assert (
        rows(runner.run([message(4, b"unreadable", at(1, hours=48))]))
        == expected_alerts
    )
    repeat_reviews = [
        decision_message(5, "slow", "manual_review", 50),
        decision_message(6, "just", "manual_review", 50),
    ]
    assert (
        rows(
            runner.run([*repeat_reviews, decision_message(7, "slow", "approved", 200)])
        )
        == expected_alerts
    )


def test_late_arriving_call_still_tags_its_message(spark, tmp_path):
    runner = IncrementalJobRunner(
        spark, tmp_path, TagLastCall, ("loan_messages", "campaign_calls")
    )
    messages = [
        message(n, message_body(), at(delay, hours=24))
        for n, delay in enumerate((0, 0.001, 10**6))
    ]
    assert rows(runner.run(messages, []), "call_id") == [(None,)] * 3
    tagged_df = runner.run([], [call(call_time=iso_time(at()))])
    assert rows(tagged_df, "log_offset", "call_id") == [
        (0, "call_1"),
        (1, None),
        (2, None),
    ]


def test_late_future_and_undated_messages_are_quarantined_with_reason(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, HourlySubmissions)
    messages = [
        message(n, message_body(), at(delay))
        for n, delay in enumerate((-0.001, 0, 7200, 7200.001))
    ]
    counts_df = runner.run([*messages, message(4, message_body(submitted_at="soon"))])
    assert rows(counts_df) == [(at(), "north", 2, 2, 2000)]
    quarantined = rows(runner.job.read_set_aside(), "log_offset", "reason")
    assert quarantined == [(0, "future_dated"), (3, "late"), (4, "undated")]


def test_hourly_counts_use_state_store_and_quarantine_uses_plain_parquet(
    spark, tmp_path
):
    runner = IncrementalJobRunner(spark, tmp_path, HourlySubmissions)
    runner.run(
        [message(0, message_body(), at()), message(1, message_body(), at(hours=3))]
    )
    runner.forget_last_commit()
    counts_df = runner.run(
        [message(2, message_body(), at(1)), message(3, message_body(), at(hours=4))]
    )
    assert rows(counts_df, "message_count") == [(2,)]
    assert list((tmp_path / "job" / "checkpoints").glob("*/state"))
    assert rows(spark.read.parquet(runner.job.folder("untimely")), "log_offset") == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize(("job", "windows"), [(TopicHealth, 4), (HourlySubmissions, 1)])
def test_window_counts_include_message_arriving_days_out_of_order(
    spark, tmp_path, job, windows
):
    runner = IncrementalJobRunner(spark, tmp_path, job)
    for offset, timestamp in enumerate((at(), at(days=5), at())):
        counts_df = runner.run(
            [message(offset, message_body(submitted_at=iso_time(timestamp)), timestamp)]
        )
    assert rows(counts_df, "message_count") == [(1,)] * windows + [(2,)] * windows


@pytest.mark.parametrize("job", [DropResends, ReviewTimeouts])
def test_input_beyond_allowed_lateness_fails_before_commit(spark, tmp_path, job):
    runner = IncrementalJobRunner(spark, tmp_path, job)
    committed_rows = rows(runner.run([message(0, message_body(), at(days=5))]))
    with pytest.raises(StreamingQueryException, match="max_disorder"):
        runner.run([decision_message(1, "late", "manual_review", 0)])
    runner.job.max_disorder = 10**6
    with pytest.raises(StreamingQueryException, match="new folder"):
        runner.run()
    assert rows(runner.job.read()) == committed_rows


def test_out_of_order_duplicate_within_allowed_lateness_is_dropped(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, DropResends, max_disorder=3600)
    runner.run(
        [
            message(0, message_body(), at(1300)),
            message(1, message_body("other"), at(1300)),
        ]
    )
    deduplicated_df = runner.run(
        [
            message(2, message_body(), at(700)),
            message(3, message_body("other"), at(699)),
        ]
    )
    assert rows(deduplicated_df, "log_offset") == [(0,), (1,), (3,)]


def test_reviews_are_matched_to_decisions_within_allowed_lateness(spark, tmp_path):
    runner = IncrementalJobRunner(
        spark, tmp_path, ReviewTimeouts, max_disorder=2 * 3600
    )
    open_reviews = [
        decision_message(0, "slow", "manual_review", 1),
        decision_message(1, "just", "manual_review", 1),
    ]
    runner.run([*open_reviews, decision_message(2, "quick", "approved", 1)])
    late_reviews = [
        decision_message(3, "quick", "manual_review", 0),
        decision_message(4, "slow", "manual_review", 0),
    ]
    assert (
        rows(runner.run([*late_reviews, decision_message(5, "any", "approved", 50)]))
        == []
    )
    alerts_df = runner.run(
        [
            decision_message(6, "just", "rejected", 49),
            decision_message(7, "any", "approved", 99),
        ]
    )
    assert rows(alerts_df) == [("slow", "north", at(), at(hours=48))]


def test_files_are_ingested_once_regardless_of_age_and_rejections_are_recorded(
    spark, tmp_path
):
    job = IngestDeliveries(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "drop"
    write_csv(landing_dir / "first.csv", [application("a")])
    write_csv(landing_dir / "refused.csv", [{"application_id": "b"}])
    job.run(stream_deliveries(spark, str(landing_dir)))
    os.utime(write_csv(landing_dir / "late.csv", [application("a")]), (10**9, 10**9))

    ingested_df = job.run(stream_deliveries(spark, str(landing_dir)))

    assert rows(ingested_df, "file_name", "credit_score") == [
        ("first.csv", 700),
        ("late.csv", 700),
    ]
    assert rows(job.read_refused(), "file_name") == [("refused.csv",)]


def test_job_with_trigger_interval_stays_active_and_does_not_leak_session_conf(
    spark, tmp_path
):
    log_dir = tmp_path / "loan_messages.parquet"
    write_table(log_dir / "0.parquet", "loan_messages", [message(0, message_body())])
    job = CurrentDecisions(spark, str(tmp_path / "job"), interval="1 second")
    (query,) = job.start(stream_table(spark, tmp_path, "loan_messages"))
    try:
        query.processAllAvailable()
        assert query.isActive and rows(job.read(), "application_id") == [("loan_1",)]
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in job.settings)
