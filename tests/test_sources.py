"""Test file I/O, scratch directories and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from loanflow.errors import ConfigurationError, MissingColumnsError
from loanflow.sources.deliveries import read_deliveries
from loanflow.sources.files import overwrite_csv, read_csv, read_parquet
from loanflow.sources.filesystem import exists, require_disjoint_paths
from loanflow.sources.versioned import KeyedTable, PartitionedTable, VersionedFolder
from loanflow.sources.workspace import new_scratch_path, scratch
from tests.support import frame, rows, stopping_at, write_table


def test_read_csv_resolves_columns_by_name_and_keeps_ragged_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'B,extra,a\n2,x, 1 \nshort\n"4,5",x,3,surplus\n,,\n'
    )
    df = read_csv(spark, str(tmp_path), ["a", "b"])
    assert df.columns == ["a", "b"]
    assert set(rows(df)) == {(" 1 ", "2"), (None, "short"), ("3", "4,5"), (None, None)}


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    df = frame(
        spark, a=[" x ", 'say "no"', "back\\", "two\nlines", "#", None], b=["é"] * 6
    )
    overwrite_csv(df, str(tmp_path / "out"))
    assert rows(
        read_csv(spark, str(tmp_path / "out"), ["a", "b"], multiline=True)
    ) == rows(df)


def test_read_parquet_reports_missing_columns(spark, tmp_path):
    path = write_table(tmp_path / "codes.parquet", "allowed_codes", [])
    with pytest.raises(MissingColumnsError, match="call_id"):
        read_parquet(spark, path, ["code", "call_id"])


def test_read_deliveries_returns_file_name_and_content(spark, tmp_path):
    (tmp_path / "May 1.csv").write_bytes("a\r\né".encode())
    df = read_deliveries(spark, str(tmp_path))
    assert rows(df, "file_name", "content") == [("May 1.csv", "a\r\né")]


@pytest.mark.parametrize(
    "target", ["/data/calls/", "file:/data", "/data/x/../calls/copy"]
)
def test_overlapping_input_and_output_paths_are_rejected(spark, target):
    require_disjoint_paths(spark, "/data/calls", "/data/calls_copy")
    with pytest.raises(ConfigurationError):
        require_disjoint_paths(spark, "/data/calls", target)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(
            master=master, applicationId="1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert new_scratch_path(make_stub_session("local[2]"), "job").startswith("file://")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn"), "job")


def test_keyed_table_supports_upserts_compaction_and_time_travel(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key STRING, value BIGINT", ["key"], compact_after=3
    )
    assert not table.exists() and rows(table.read()) == []
    table.replace(frame(spark, key=["a", "b", None], value=[0, 0, 0]))
    for version, keys in enumerate((["a", None], ["a", "c"], ["d"], ["c"]), 1):
        table.upsert(frame(spark, key=keys, value=[version] * len(keys)))

    assert rows(table.read()) == [("a", 2), ("b", 0), ("c", 4), ("d", 3), (None, 1)]
    assert rows(table.read(before=3)) == [("a", 2), ("b", 0), ("c", 2), (None, 1)]
    assert rows(table.read(only=frame(spark, key=["c", None]))) == [("c", 4), (None, 1)]
    scanned_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert sorted(path.parent.name for path in scanned_dirs) == ["snapshots", "upserts"]


def test_keyed_table_reuses_directories_across_replays_and_failures(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), "key STRING, value BIGINT", ["key"], compact_after=2
    )
    expected = {}
    for version in range(9):
        key = f"key_{version % 7}"
        batch_df = frame(spark, key=[key], value=[version])
        with stopping_at(monkeypatch, VersionedFolder, "mark_complete"):
            table.upsert(batch_df, version)
        assert dict(rows(table.read())) == expected
        for _ in range(2):
            table.upsert(batch_df, version)
        expected[key] = version
    assert dict(rows(table.read())) == expected
    assert [
        len(list((tmp_path / subdir).iterdir())) for subdir in ("snapshots", "upserts")
    ] == [2, 4]


def test_uncommitted_upsert_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "key STRING, value BIGINT", ["key"])
    table.replace(frame(spark, key=["a"], value=[1]))
    with stopping_at(monkeypatch, VersionedFolder, "mark_complete"):
        table.upsert(frame(spark, key=["a", "stray"], value=[2, 2]))
    assert rows(table.read()) == [("a", 1)]
    table.upsert(frame(spark, key=["a"], value=[3]))
    assert rows(table.read()) == [("a", 3)]


def test_partitions_can_be_overwritten_cleared_and_repopulated(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "value BIGINT, part STRING", "part")
    table.replace_all(frame(spark, value=[1, 2, 3], part=["01", "02", "03"]))
    table.replace(frame(spark, value=[4], part=["02"]), ["02", "03"])
    assert rows(table.read()) == [(1, "01"), (4, "02")]
    table.replace(frame(spark, value=[5], part=["03"]), ["03"])
    assert table.locations() == {"01": 0, "02": 1, "03": 2}
    table.replace_all(frame(spark, value=[6], part=["04"]))
    assert rows(table.read()) == [(6, "04")]


def test_repeated_partition_overwrites_keep_directory_count_bounded(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "value BIGINT, part STRING", "part")
    table.replace_all(frame(spark, value=[0, 0, 0], part=["kept", "emptied", "0"]))
    table.replace(frame(spark, value=[0], part=["0"]), ["emptied"])
    for i in range(30):
        table.replace(frame(spark, value=[i], part=[str(i % 2)]), [])
    assert rows(table.read()) == [(0, "kept"), (28, "0"), (29, "1")]
    assert len(list(tmp_path.iterdir())) <= 6


def test_small_upserts_never_rewrite_a_large_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key BIGINT, value BIGINT", ["key"], compact_after=2
    )
    snapshot_files = table.replace(
        spark.range(100_000).selectExpr("id AS key", "0L AS value")
    ).inputFiles()
    for version in range(1, 8):
        table.upsert(frame(spark, key=[version, 0], value=[version] * 2))
    assert set(snapshot_files) < set(table.read().inputFiles())
    assert rows(table.read().filter("value > 0")) == [
        (0, 7),
        *((n, n) for n in range(1, 8)),
    ]
    assert table.read().count() == 100_000


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark, "test") as materialize:
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert exists(spark, file)
    assert not exists(spark, file)
