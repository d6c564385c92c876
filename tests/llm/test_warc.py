"""Test WARC round trips, including standard Zstandard decoding and per-record access."""

import base64
import hashlib
import io
from datetime import datetime, timezone

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from loanflow.errors import ReconciliationError
from loanflow.llm.archives import warc
from loanflow.llm.archives.records import parse_record, serialize_record
from loanflow.llm.archives.seekable import FrameReader, FrameWriter
from loanflow.operators import keyed
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
# Synthetic pages, including a payload that mimics a WARC record and a URL that mimics a header.
PAGES = [
    *((n, f"https://example.com/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)),
    *(
        (n, None, "<p>same</p>" if n % 3 == 0 else generate_text(n, 200))
        for n in range(200, 20, -1)
    ),
    (
        -1,
        "https://example.com/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9",
    ),
    (None, "", "<p>same</p>"),
    (None, "", "only without an id"),
    *[(300, "https://example.com/big", generate_text(0, 200_000))] * 2,
]


def make_page_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark, table).repartition(3)


def expected_records(min_revisit_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other in PAGES
            if (other or "") == (html or "") and n is not None
        ]
        first_id = (
            min(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else None
        )
        type_and_ref = (
            ("response", None) if first_id in (None, page_id) else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


def read_stored_records(spark, archive_dir):
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return collect_sorted_rows(warc.read_records(spark, str(archive_dir)), *columns)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    bundle_config = warc.Bundling(frame_bytes=8000, bundle_bytes=9000)
    captured_at = datetime(2026, 5, 1, tzinfo=timezone.utc)
    warc.write_archive(
        make_page_df(spark, PAGES), str(archive_dir), bundle_config, captured_at
    )
    return archive_dir


def test_stores_duplicate_payloads_as_revisit_records(spark, archive):
    assert read_stored_records(spark, archive) == sort_rows(expected_records(0))


def test_skips_deduplication_of_small_payloads_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", -1)
    warc.write_archive(
        make_page_df(spark, PAGES), str(tmp_path), warc.Bundling(min_revisit_bytes=11)
    )
    assert read_stored_records(spark, tmp_path) == sort_rows(expected_records(11))


def test_all_pages_round_trip(spark, archive):
    actual = collect_sorted_rows(warc.read_pages(spark, str(archive)))
    assert sort_rows((n, html) for n, _, html in actual) == sort_rows(
        (n, h or "") for n, _, h in PAGES
    )
    assert actual[0][1] == "https://example.com/%C3%A9%20x%0D%0AWARC-Type:%20revisit"


def test_fetches_individual_records_by_index(spark, archive):
    index_df = warc.read_index(spark, str(archive)).filter("page_id % 7 = 0")
    assert index_df.filter("frame > 0 AND offset > 0").count() > 0
    fetched_df = warc.fetch_records(index_df, str(archive))
    assert collect_sorted_rows(
        fetched_df, "record_id", "page_id"
    ) == collect_sorted_rows(index_df, "record_id", "page_id")


def test_standard_zstd_decoder_reads_bundles(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    readers = (
        zstandard.ZstdDecompressor().stream_reader(path.read_bytes())
        for path in bundles
    )
    contents = [reader.readall() for reader in readers]
    assert len(bundles) > 3
    assert all(content.startswith(b"WARC/1.1\r\nWARC-Type: re") for content in contents)
    assert sum(
        c.count(b"\r\nWARC-Date: 2026-05-01T00:00:00Z\r\n") for c in contents
    ) == len(PAGES)


def test_does_not_overwrite_existing_archive(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archive(make_page_df(spark, []), str(archive))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_archive(make_page_df(spark, []), str(tmp_path)).collect() == []
    assert read_stored_records(spark, tmp_path) == []


def test_detects_corruption():
    # The record and the file are corrupted on purpose.
    _, record = serialize_record(1, None, b"<p>hello</p>", None, "2026-05-01T00:00:00Z")
    for corrupted in (record.replace(b"hello", b"jello"), record[:-5]):
        with pytest.raises(ReconciliationError):
            parse_record(corrupted, 0)
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, frame_bytes=10)
    writer.add(record)
    writer.finish()
    assert FrameReader(buffer).frame(0) == record
    for corrupted in (buffer.getvalue()[:-1], buffer.getvalue()[1:], b""):
        with pytest.raises(ReconciliationError):
            FrameReader(io.BytesIO(corrupted))
