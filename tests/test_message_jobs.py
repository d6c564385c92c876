"""Tests for the message pipeline from outbox to data mart. All hosts and credentials are fake."""

import json
from unittest.mock import MagicMock

import pytest

from loanflow.plans.messages import audits, jobs, queries, reviews
from loanflow.plans.messages.codec import encode_outbox, parse_messages
from loanflow.plans.messages.flatten import flatten_messages
from loanflow.schemas import FLAT_MESSAGE, LOG_ORDER
from loanflow.sources.tables import read_table
from loanflow.sources.topics import FolderTopic, KafkaTopic, ScramLogin
from tests.support import (
    assert_matches_sql,
    at,
    message_body,
    frame,
    message,
    rows,
    stopping_at,
    table,
    write_tables,
)

LOGIN = ScramLogin("loader", 'not"a\\secret')
KAFKA = KafkaTopic(
    "broker.invalid:9093", "applications", LOGIN, {"minPartitions": "64"}
)
CONNECTION = {
    "format": "kafka",
    "kafka.bootstrap.servers": "broker.invalid:9093",
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "SCRAM-SHA-512",
    "kafka.sasl.jaas.config": "org.apache.kafka.common.security.scram.ScramLoginModule required "
    'username="loader" password="not\\"a\\\\secret";',
    "minPartitions": "64",
}


def test_encoding_preserves_field_order_nulls_and_unescaped_unicode(spark):
    record = {
        "loan_no": 7,
        "region_code": 'Ö"\\',
        "documents": [None],
        "submit_offset_sec": 61,
    }
    (encoded,) = encode_outbox(table(spark, "message_outbox", [record])).collect()
    expected = {
        "application_id": "loan_00000007",
        "customer": {"customer_id": None, "region": 'Ö"\\'},
        "loan": {"amount": None, "term_months": None},
        "scoring": {"score": None, "risk_level": None},
        "documents": [None],
        "decision_status": None,
        "submitted_at": "2026-05-01T00:01:01Z",
    }
    assert encoded.value == json.dumps(
        expected, ensure_ascii=False, separators=(",", ":")
    )


def test_truncated_messages_are_unreadable_with_null_fields(spark):
    payload = json.dumps(message_body())
    truncated_df = frame(
        spark, value=[payload[:length] for length in range(len(payload))]
    )
    result = parse_messages(truncated_df, "application_id", "documents", "score")
    assert set(rows(result, "is_readable", "application_id", "documents")) == {
        (False, None, None)
    }


def test_type_mismatch_does_not_affect_other_fields(spark):
    body = message_body(
        17, loan={"amount": "500", "term_months": 6}, scoring=[], documents=[None]
    )
    flat_df = flatten_messages(table(spark, "loan_messages", [message(0, body)]))
    assert flat_df.schema.simpleString() == FLAT_MESSAGE.simpleString()
    assert rows(flat_df) == [
        (
            "17",
            "cust_1",
            "north",
            None,
            6,
            None,
            None,
            None,
            None,
            "approved",
            body["submitted_at"],
        )
    ]


def test_dead_letters_preserve_payload_partition_and_offset(spark):
    log_df = table(
        spark,
        "loan_messages",
        [message(4, message_body()), message(5, b"\x80\xff", at(9), 2)],
    )
    dead_letter_rows = rows(audits.dead_letters(log_df), *log_df.columns, "reason")
    assert dead_letter_rows == [(5, 2, at(9), b"\x80\xff", "unreadable")]


def test_offset_audit_detects_gaps_within_and_across_bitmasks(spark):
    offsets = (-2, 0, 3, 63, 64, 127, 2**20 - 1, 2**20, 2**40)
    log_df = table(
        spark, "loan_messages", [message(offset, None) for offset in offsets]
    )
    audit = rows(
        audits.offset_audit(log_df), "gap_count", "missing_offsets", "largest_gap"
    )
    assert audit == [(6, 2**40 + 3 - len(offsets), 2**40 - 2**20 - 1)]


def test_open_reviews_are_right_censored(spark):
    events = [
        *((app_id, "manual_review", 0) for app_id in ("quick", "slow", "stuck")),
        ("quick", "approved", 1),
        ("recent", "manual_review", 7),
        ("slow", "rejected", 10),
    ]
    messages = [
        message(offset, message_body(app_id, decision_status=status), at(hours=hour))
        for offset, (app_id, status, hour) in enumerate(events)
    ]
    result = reviews.resolution_curve(
        reviews.review_waits(table(spark, "loan_messages", messages))
    )
    assert rows(result, "waited_hours", "waiting_count", "decided_percent") == [
        (1, 4, pytest.approx(25)),
        (10, 2, pytest.approx(62.5)),
    ]


def test_pipeline_writes_flat_table_mart_and_quality_report(spark, tmp_path, odd_dir):
    topic = FolderTopic(str(tmp_path / "topic"))
    output_dir = tmp_path / "out"
    jobs.run_flow(read_table(spark, odd_dir, "message_outbox"), topic, str(output_dir))
    flat_df = jobs.run_flatten(spark, topic, str(output_dir / "flat"))

    assert_matches_sql(flat_df, queries.message_flow_end_to_end, odd_dir)
    published_messages = topic.read(spark).toArrow().to_pylist()
    published_dir = write_tables(tmp_path / "sent", loan_messages=published_messages)
    mart_df = spark.read.parquet(str(output_dir / "mart"))
    assert_matches_sql(mart_df, queries.message_analytics_job, published_dir)
    (report_file,) = (output_dir / "quality_report").glob("*.csv")
    report_df = spark.read.csv(str(report_file), header=True)
    assert_matches_sql(report_df, queries.message_quality_report, published_dir)


def test_folder_topic_appends_with_unique_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(frame(spark, value=["a", "b", "c"]).repartition(2))
    log_df = topic.read(spark)
    assert len(set(rows(log_df, "topic_partition", "log_offset"))) == 6
    assert rows(log_df, "value") == [
        (value,) for value in (b"a", b"a", b"b", b"b", b"c", b"c")
    ]


def test_ledger_skips_published_loans_and_retries_failed_ones(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(str(tmp_path / "topic"))

    def publish(*loan_numbers):
        outbox_df = table(
            spark, "message_outbox", [{"loan_no": number} for number in loan_numbers]
        )
        return rows(
            jobs.run_publish(outbox_df, topic, str(tmp_path / "ledger")), "loan_no"
        )

    assert publish(1) == [(1,)]
    with stopping_at(monkeypatch, FolderTopic, "publish"):
        publish(1, 2)
    assert (publish(1, 2), publish(1, 2)) == ([(2,)], [])
    assert topic.read(spark).count() == 2


def test_kafka_reads_from_earliest_offset_with_given_credentials(spark):
    kafka_df = frame(
        spark, key=[b"k"], value=[b"{}"], partition=[2], offset=[5], timestamp=[at()]
    )
    mock_spark = MagicMock()
    mock_spark.read.load.return_value = mock_spark.readStream.load.return_value = (
        kafka_df
    )
    expected_options = {
        **CONNECTION,
        "subscribe": "applications",
        "startingOffsets": "earliest",
    }

    for log_df in (KAFKA.read(mock_spark), KAFKA.stream(mock_spark)):
        assert rows(log_df, *LOG_ORDER, "value") == [(at(), 2, 5, b"{}")]
    mock_spark.read.load.assert_called_once_with(
        **expected_options, endingOffsets="latest"
    )
    mock_spark.readStream.load.assert_called_once_with(**expected_options)


def test_kafka_publish_writes_only_value_column():
    mock_df = MagicMock()
    KAFKA.publish(mock_df)
    mock_df.select.assert_called_once_with("value")
    mock_save = mock_df.select.return_value.write.save
    mock_save.assert_called_once_with(**CONNECTION, mode="append", topic="applications")


def test_password_is_not_exposed_in_str_or_repr():
    assert "secret" not in f"{KAFKA} {KAFKA!r} {LOGIN}"
