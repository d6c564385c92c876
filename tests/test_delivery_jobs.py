"""Tests for header validation of delivered files and parallel parsing of large files."""

import pytest
from pyspark.sql.functions import spark_partition_id

from loanflow.plans.deliveries import queries, reading
from loanflow.schemas import APPLICATION_COLUMNS
from tests.support import assert_matches_sql, at, rows, settings, table

HEADER = ",".join(APPLICATION_COLUMNS)


def make_deliveries_df(spark, **contents):
    files = (
        {"file_name": name, "delivered_at": at(), "content": content}
        for name, content in contents.items()
    )
    return table(spark, "application_files", files)


def test_rejected_files_are_reported_with_missing_columns(spark):
    files_df = make_deliveries_df(
        spark, whole=HEADER.upper(), short=HEADER.replace("channel,", ""), empty=""
    )
    rejected_df = reading.refused(reading.read_files(files_df))
    assert dict(rows(rejected_df, "file_name", "missing_columns")) == {
        "short": "channel",
        "empty": ",".join(sorted(APPLICATION_COLUMNS)),
    }


@pytest.mark.parametrize(
    "query", [queries.csv_files_read_by_header, queries.csv_type_inference]
)
def test_chunking_files_does_not_change_results(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr(reading, "LINES_PER_PIECE", 2)
    assert_matches_sql(query(spark, odd_dir), query, odd_dir)


def test_large_file_is_parsed_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(reading, "LINES_PER_PIECE", 100)
    lines = [f"app_{i}" for i in range(2000)]
    files_df = make_deliveries_df(spark, large="\n".join([HEADER, *lines]))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parsed = rows(
            reading.accepted_rows(files_df), "application_id", spark_partition_id()
        )

    assert sorted(line for line, _ in parsed) == sorted(lines)
    assert len({partition_id for _, partition_id in parsed}) > 2
