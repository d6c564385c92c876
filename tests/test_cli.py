"""Tests for CLI commands as invoked by a scheduler. All hosts and credentials are fake."""

import subprocess
import sys
from pathlib import Path

import pytest

import loanflow
from loanflow import cli
from loanflow.cli.arguments import PASSWORD_ENV_VAR
from loanflow.errors import ConfigurationError, MissingColumnsError, MissingInputError
from loanflow.plans.applications.corrections import DailyLayer
from loanflow.plans.applications.incremental import RegionMartHistory
from loanflow.plans.customers.reach import DailySketches
from loanflow.plans.messages import jobs
from loanflow.sources.topics import KafkaTopic, ScramLogin
from loanflow.streaming.calls import TagLastCall
from tests.support import (
    application,
    message_body,
    call,
    call_line,
    message,
    rows,
    table,
    update,
    write_csv,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_cli(command):
        argv = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        cli.run_command(spark, cli.parse_arguments(argv))

    return run_cli


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: rows(
        spark.read.parquet(str(tmp_path / name)), *columns
    )


def test_application_commands(spark, tmp_path, run, stored):
    write_csv(tmp_path / "feed" / "1.csv", [application("a"), application("b")])
    write_table(
        tmp_path / "updates",
        "application_updates",
        [update(1, "b", region_code="south")],
    )

    run("applications-batch --input @feed --output @out")
    run("applications-gate --cleaned @out/cleaned --published @good --held-back @bad")
    run("applications-store --input @feed --layer @layer")
    run("applications-merge --updates @updates --layer @layer --rejects @rejects")
    run(
        "region-mart-refresh --cleaned @out/cleaned --updates @updates --output @history"
    )
    run("stream-deliveries --input @feed --output @ingest")
    run("customers-sketch --cleaned @out/cleaned --output @sketches")

    sketches = DailySketches(spark, str(tmp_path / "sketches")).read()
    assert rows(sketches, "region_code", "applications_count") == [("north", 2)]
    for output_dir in ("good", "ingest/cleaned"):
        assert stored(output_dir, "application_id") == [("a",), ("b",)]
    layer = DailyLayer(spark, str(tmp_path / "layer"))
    history = RegionMartHistory(spark, str(tmp_path / "history"))
    for updated_table in (layer, history):
        assert rows(updated_table.read(), "region_code") == [("north",), ("south",)]


def test_message_commands(spark, tmp_path, run, stored):
    write_table(
        tmp_path / "outbox", "message_outbox", [{"loan_no": 1, "documents": [None]}]
    )
    write_table(tmp_path / "calls", "campaign_calls", [call()])

    run(
        "messages-flow --outbox @outbox --topic-folder @topic --output @flow --ledger @sent"
    )
    run("messages-publish --outbox @outbox --topic-folder @topic --ledger @sent")
    run("messages-publish --outbox @outbox --topic-folder @topic")
    run("messages-flatten --topic-folder @topic --output @flat")
    run("messages-analytics --flat @flat --mart @mart --report @report")
    run(
        "stream-messages flatten --topic-folder @topic --output @live --files-per-batch 1"
    )
    run("stream-last-call --topic-folder @topic --calls @calls --output @tags")

    assert stored("flow/mart", "applications_count") == [(1,)]
    assert stored("mart", "applications_count") == [(2,)]
    assert stored("live/flat", "application_id") == [("loan_00000001",)] * 2
    assert (tmp_path / "live" / "checkpoints" / "flat" / "commits" / "1").exists()
    assert TagLastCall(spark, str(tmp_path / "tags")).read().count() == 2


def test_call_commands(tmp_path, run, stored):
    write_csv(tmp_path / "calls.csv", [call("a"), call("b")])
    write_table(
        tmp_path / "lines", "call_imports", [call_line(1, "b"), call_line(2, "c")]
    )

    run("calls-load --input @calls.csv --table @table --rejects @rejects")
    run(
        "calls-upsert --input @lines --format parquet --table @table --rejects @rejects"
    )
    run("calls-copy --source @table --target @copy")
    run("calls-restore --source @copy --table @restored")
    run("calls-dashboard --table @restored --output @charts")
    run("stream-dashboard --input @lines --output @live")

    assert stored("copy", "call_id") == [("a",), ("b",), ("c",)]
    assert (stored("charts/total"), stored("live/charts/total")) == ([(3,)], [(2,)])


def test_call_commands_support_multiple_source_types(
    spark, tmp_path, run, stored, monkeypatch
):
    calls = table(spark, "campaign_calls", [call("a"), call("b", region_code=None)])
    calls.write.orc(str(tmp_path / "orc"))
    spark.read.orc(str(tmp_path / "orc")).createOrReplaceTempView("operational_calls")
    write_csv(tmp_path / "calls.csv", [call("a")])
    monkeypatch.setenv("HAS_HEADER", "true")

    run("calls-copy --format orc --option path @orc --target @copy")
    run("calls-flow --catalog-table operational_calls --output @flow")
    csv_args = "--source @calls.csv --format csv"
    run(
        f"calls-reconcile {csv_args} --secret header HAS_HEADER --copy @copy --output @changes"
    )

    assert stored("copy") == stored("flow/copy") == rows(calls)
    assert stored("flow/by_region") == [("north", 1), (None, 1)]
    assert stored("changes", "call_id", "action") == [("b", "delete")]
    with pytest.raises(MissingColumnsError, match="call_id"):
        run(f"calls-copy {csv_args} --target @copy")
    with pytest.raises(ConfigurationError, match="overlaps"):
        run("calls-copy --catalog-table operational_calls --target @orc")


def test_consolidation_commands(tmp_path, run, stored):
    write_csv(tmp_path / "feed" / "1.csv", [application("a", channel="WEB")])
    write_table(
        tmp_path / "codes", "allowed_codes", [{"field_name": "channel", "code": "web"}]
    )
    write_table(
        tmp_path / "topic",
        "loan_messages",
        [message(0, message_body(loan={"amount": "5"}))],
    )
    write_table(tmp_path / "updates", "application_updates", [])

    run("applications-repair --input @feed --codes @codes --output @mended")
    source_args = "--input @feed --files @feed --topic-folder @topic --updates @updates"
    run(f"applications-register {source_args} --output @all")
    run("warehouse-load --input @feed --own-headers --load-no 1 --warehouse @star")
    run("messages-replay --topic-folder @topic --target-folder @again --output @replay")

    assert stored("mended/applications", "channel") == [("web",)]
    assert stored("all/register", "application_id", "version_count") == [
        ("a", 2),
        ("loan_1", 1),
    ]
    assert len(stored("star/facts")) == len(stored("again")) == 1


def test_audit_commands(tmp_path, run, stored):
    write_csv(
        tmp_path / "feed" / "1.csv",
        [application("a"), application("b", credit_score="9")],
    )
    write_table(
        tmp_path / "topic",
        "loan_messages",
        [message(0, message_body()), message(1, b"{")],
    )
    write_table(tmp_path / "calls", "campaign_calls", [call("a"), call("b")])
    write_table(tmp_path / "copy", "calls_export", [call("b"), call("c")])

    run("applications-quarantine --input @feed --output @quarantine")
    run("deliveries-audit --input @feed --output @files")
    run("messages-dead-letters --topic-folder @topic --output @dead")
    run("messages-history --topic-folder @topic --output @history")
    run("calls-reconcile --source @calls --copy @copy --output @changes")

    assert stored("quarantine", "application_id") == [("b",)]
    assert stored("files", "file_name", "data_lines") == [("1.csv", 2)]
    assert stored("dead", "value", "reason") == [(b"{", "unreadable")]
    assert stored("history", "application_id", "decision_status") == [
        ("loan_1", "approved")
    ]
    assert stored("changes", "call_id", "action") == [("a", "insert"), ("c", "delete")]


def test_query_command_writes_result(run, stored, odd_dir):
    run(f"query calls_total --data {odd_dir} --output @result")
    assert stored("result") == [(500,)]


def test_command_rejects_overlapping_paths(run):
    with pytest.raises(ConfigurationError, match="overlaps"):
        run("calls-load --input @in.csv --table @data/calls --rejects @data")


def test_missing_input_error_includes_path(run):
    with pytest.raises(MissingInputError, match="nowhere does not exist"):
        run("calls-dashboard --table @nowhere --output @charts")


def test_kafka_password_is_read_from_environment(run, monkeypatch):
    topics = []
    monkeypatch.setattr(jobs, "run_flatten", lambda _, topic, __: topics.append(topic))
    command = "messages-flatten --topic loans --servers broker.invalid:1 --username me --output @flat"
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(ConfigurationError, match=PASSWORD_ENV_VAR):
        run(command)
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    run(f"{command} --kafka-option minPartitions 8")
    login = ScramLogin("me", "made-up")
    assert topics == [
        KafkaTopic("broker.invalid:1", "loans", login, {"minPartitions": "8"})
    ]


def test_failed_job_exits_with_code_1_and_prints_error_without_traceback(tmp_path):
    feed_path = write_csv(tmp_path / "feed.csv", [{"application_id": "a"}])
    command = [
        "applications-batch",
        "--input",
        feed_path,
        "--output",
        str(tmp_path / "out"),
    ]
    result = subprocess.run(
        [sys.executable, "-m", "loanflow", "--master", "local[1]", *command],
        cwd=Path(loanflow.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
        check=False,
    )
    assert result.returncode == 1
    assert (
        "lacks the columns: event_time" in result.stderr
        and "Traceback" not in result.stderr
    )
