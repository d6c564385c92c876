"""Test physical plan properties that affect performance on large inputs."""

import re

import pytest

from loanflow.catalog import discover_queries
from loanflow.operators.keyed import first_per_key
from loanflow.plans.applications.cleaning import read_cleaned
from loanflow.plans.applications.quality import quality_report
from loanflow.plans.calls.activity import attempt_sequences, daily_peaks
from loanflow.plans.deliveries.audits import inferred_types
from loanflow.plans.deliveries.reading import accepted_rows, read_files
from loanflow.plans.messages import analytics
from loanflow.plans.messages.audits import offset_audit
from loanflow.plans.messages.codec import encode_outbox
from loanflow.plans.messages.flatten import flatten_messages
from loanflow.plans.messages.history import decision_history
from loanflow.plans.models.scorecards import get_answered_calls_with_history
from loanflow.sources.tables import read_log, read_table
from tests.support import application, call, write_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, flags=re.MULTILINE))


def test_each_report_scans_its_input_once(spark, sample_dir, plan_of):
    flattened_df = flatten_messages(read_table(spark, sample_dir, "loan_messages"))
    for report in (
        quality_report(read_cleaned(spark, sample_dir)),
        analytics.quality_report(flattened_df),
    ):
        assert count_nodes(plan_of(report), "Scan") == 1


@pytest.mark.parametrize(
    ("step", "table"),
    [(flatten_messages, "loan_messages"), (encode_outbox, "message_outbox")],
)
def test_narrow_transforms_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, step, table
):
    plan = plan_of(step(read_table(spark, sample_dir, table)))
    assert "Exchange" not in plan and "Python" not in plan


def test_topic_is_parsed_without_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(flatten_messages(read_log(spark, sample_dir)))


@pytest.mark.parametrize("step", [accepted_rows, read_files, inferred_types])
def test_delivered_files_are_scanned_once(spark, sample_dir, plan_of, step):
    plan = plan_of(step(read_table(spark, sample_dir, "application_files")))
    assert count_nodes(plan, "Scan") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("step", "table", "shuffles"),
    [
        (decision_history, "loan_messages", 3),
        (attempt_sequences, "campaign_calls", 2),
        (daily_peaks, "campaign_calls", 3),
        (offset_audit, "loan_messages", 3),
    ],
)
def test_ordered_transforms_scan_once_and_shuffle_once_per_level(
    spark, sample_dir, plan_of, step, table, shuffles
):
    plan = plan_of(step(read_table(spark, sample_dir, table)))
    assert (count_nodes(plan, "Scan"), count_nodes(plan, "Exchange")) == (1, shuffles)


def test_cube_aggregates_customers_before_expanding_grouping_sets(
    spark, sample_dir, plan_of
):
    plan = plan_of(discover_queries()["application_cube"](spark, sample_dir))
    expand_inputs = re.findall(
        r"^\(\d+\) (?:Generate|Expand).*\nInput (.*)", plan, flags=re.MULTILINE
    )
    assert len(expand_inputs) == 1 and "customer_id" not in expand_inputs[0]
    assert count_nodes(plan, "Scan") == 1


def test_chart_query_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(discover_queries()["calls_by_region"](spark, sample_dir))
    assert "ReadSchema: struct<call_id:string,region_code:string>" in plan


def test_answered_calls_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(
        discover_queries()["call_to_application_attribution"](spark, sample_dir)
    )
    assert "EqualTo(call_status,answered)" in plan


def test_message_json_is_parsed_once_with_pruned_schema(spark, sample_dir, plan_of):
    plan = plan_of(
        discover_queries()["message_mart_per_application"](spark, sample_dir)
    )
    assert plan.count("from_json(") == 1 and "documents" not in plan


def test_timestamp_used_in_filter_is_parsed_once(spark, sample_dir, plan_of):
    plan = plan_of(discover_queries()["daily_application_trend"](spark, sample_dir))
    assert plan.count("RLIKE(event_time") == 1


def test_first_per_key_applies_partial_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    imports_df = read_table(spark, sample_dir, "call_imports")
    assert "row_number(), 1, Partial" in plan_of(
        first_per_key(imports_df, ["call_id"], ["import_seq"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "application_velocity",
        "call_to_application_attribution",
        "campaign_funnel",
        "overdue_follow_ups",
        "peak_concurrent_calls",
        "call_status_shares",
    ],
)
def test_time_ranges_and_totals_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, sample_dir))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Python", plan)


@pytest.fixture
def as_if_large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1000"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")
    return session


@pytest.mark.parametrize(
    "name", ["application_velocity", "call_to_application_attribution"]
)
def test_aqe_splits_join_partitions_skewed_by_duplicate_rows(
    as_if_large, tmp_path, plan_of, name
):
    for part in range(4):
        duplicates = [application()] * 20_000
        write_table(
            tmp_path / "loan_applications.parquet" / str(part),
            "loan_applications",
            duplicates,
        )
    write_table(tmp_path / "campaign_calls.parquet", "campaign_calls", [call()])
    result = discover_queries()[name](as_if_large, str(tmp_path))
    assert len(result.collect()) == 80_000
    assert "SortMergeJoin(skew=true)" in plan_of(result)


def test_aqe_splits_join_partitions_skewed_by_same_second_calls(
    as_if_large, tmp_path, plan_of
):
    for part in range(4):
        calls = [
            call(f"call_{part}_{n}", follow_up_required="true") for n in range(5000)
        ]
        calls[0]["call_time"] = "2026-05-02T09:00:00Z"
        write_table(
            tmp_path / "campaign_calls.parquet" / str(part), "campaign_calls", calls
        )
    follow_ups_df = discover_queries()["overdue_follow_ups"](as_if_large, str(tmp_path))
    history_df = get_answered_calls_with_history(
        read_table(as_if_large, tmp_path, "campaign_calls")
    )
    for result in (follow_ups_df, history_df):
        assert len(result.collect()) == 20_000
        assert "SortMergeJoin(skew=true)" in plan_of(result)
