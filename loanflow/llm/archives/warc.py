"""Store web pages as WARC records in seekable Zstandard bundles, with deduplicated payloads.

An archive is a directory. ``bundles`` contains ``.warc.zst`` files, and ``index`` is a Parquet
table mapping each record ID to its bundle, frame and offset within the frame. Only indexed bundles
belong to the archive, so orphan files from failed or retried tasks are never read.
Executors access the directory through PyArrow: a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from loanflow.llm.archives.records import WarcRecord, parse_record, serialize_record
from loanflow.llm.archives.seekable import FrameReader, FrameWriter
from loanflow.llm.core.workers import Batches, map_batches, encode_utf8
from loanflow.operators.keyed import LookupTable, first_per_key, skew_join
from loanflow.sources import filesystem
from loanflow.sources.workspace import scratch

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "response_id": pa.string(),
        "payload": pa.binary(),
    }
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Bundling:
    """Target sizes for frames (uncompressed bytes) and bundles (compressed bytes).

    Reading one record decompresses its entire frame. Payloads smaller than ``min_revisit_bytes``
    are not deduplicated.
    """

    frame_bytes: int = 2**20
    bundle_bytes: int = 64 * 2**20
    min_revisit_bytes: int = 0


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    bundling: Bundling = Bundling(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write each row's ``page_id``, ``url`` and ``html`` to a new archive and return its index.

    Among pages with the same payload, the smallest ID becomes the response and the rest become
    revisits. Null HTML is stored as an empty payload, and each page is one record regardless of
    size. A null or empty URL becomes ``about:blank``; spaces, control characters and non-ASCII
    characters in URLs are percent-encoded. Revisits never refer to a page with a null ID. Duplicate
    rows produce identical records. Other columns are ignored, and empty input produces an empty
    archive. Fails if the directory already contains an archive.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        df.where(octet_length("payload") >= bundling.min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    refers_to = when(~col("page_id").eqNullSafe(col("first_id")), col("first_id"))
    write = partial(_write_bundles, _bundles_uri(spark, archive_dir), bundling, date)
    with scratch(spark, "repeated-payloads") as materialize:
        joined = LookupTable(materialize(duplicates.drop("pages")), ["content"]).join(
            df
        )
        joined = joined.select(
            "page_id", "url", "payload", refers_to.alias("refers_to")
        )
        map_batches(joined, write, _to_ddl(_INDEX_SCHEMA)).write.parquet(
            f"{archive_dir}/index"
        )
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index: each record's ID, page ID, frame, offset, length and bundle."""
    return spark.read.schema(_to_ddl(_INDEX_SCHEMA)).parquet(f"{archive_dir}/index")


def read_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records, with one column per ``WarcRecord`` field. Corrupt bundles fail the job."""
    bundles = read_index(spark, archive_dir).select("bundle").distinct()
    scan = partial(_scan_bundles, _bundles_uri(spark, archive_dir))
    return map_batches(
        bundles.repartition(max(bundles.count(), 1)), scan, _to_ddl(_RECORD_SCHEMA)
    )


def fetch_records(index_entries: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records for the given index entries, reading only the frames that contain them."""
    locations = index_entries.select("bundle", "frame", "offset")
    sorted_df = locations.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    fetch = partial(
        _fetch_record_batches, _bundles_uri(index_entries.sparkSession, archive_dir)
    )
    return map_batches(sorted_df, fetch, _to_ddl(_RECORD_SCHEMA))


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each page's ``page_id``, ``url`` and ``html``, resolving revisits to their responses."""
    records = read_records(spark, archive_dir)
    responses = records.where(col("record_type") == "response").select(
        "response_id", "payload"
    )
    payloads = first_per_key(responses, ["response_id"], ["response_id"])
    pages = skew_join(records.drop("payload"), payloads, ["response_id"], "left")
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))


def _write_bundles(
    uri: str, bundling: Bundling, date: str, batches: Batches
) -> Batches:
    pages = _rows(batches)
    while True:
        buffer, entries = io.BytesIO(), []
        writer = FrameWriter(buffer, bundling.frame_bytes)
        for page_id, url, payload, refers_to in pages:
            record_id, record = serialize_record(page_id, url, payload, refers_to, date)
            entries.append((record_id, page_id, *writer.add(record), len(record)))
            if buffer.tell() >= bundling.bundle_bytes:
                break
        if not entries:
            return
        writer.finish()
        bundle_name = _publish_bundle(uri, buffer.getbuffer())
        yield _to_record_batch(
            ((*entry, bundle_name) for entry in entries), _INDEX_SCHEMA
        )


def _publish_bundle(uri: str, content: memoryview) -> str:
    """Write a bundle under a unique name so that task attempts never write to the same file."""
    fs, bundles_dir = FileSystem.from_uri(uri)
    bundle_name = f"{uuid.uuid4().hex}.warc.zst"
    fs.create_dir(bundles_dir)
    with fs.open_output_stream(
        f"{bundles_dir}/{bundle_name}", compression=None
    ) as sink:
        sink.write(content)
    return bundle_name


def _scan_bundles(uri: str, batches: Batches) -> Batches:
    fs, bundles_dir = FileSystem.from_uri(uri)
    for (bundle_name,) in _rows(batches):
        with fs.open_input_file(f"{bundles_dir}/{bundle_name}") as source:
            reader = FrameReader(source)
            for frame_index in range(len(reader)):
                yield _to_record_batch(
                    _iter_records(reader.frame(frame_index)), _RECORD_SCHEMA
                )


def _fetch_record_batches(uri: str, batches: Batches) -> Batches:
    fs, bundles_dir = FileSystem.from_uri(uri)
    for bundle_name, bundle_entries in groupby(_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{bundles_dir}/{bundle_name}") as source:
            reader = FrameReader(source)
            for frame_index, frame_entries in groupby(bundle_entries, itemgetter(1)):
                content = reader.frame(frame_index)
                records = (
                    parse_record(content, offset)[0] for _, _, offset in frame_entries
                )
                yield _to_record_batch(records, _RECORD_SCHEMA)


def _iter_records(content: bytes) -> Iterator[WarcRecord]:
    offset = 0
    while offset < len(content):
        record, offset = parse_record(content, offset)
        yield record


def _bundles_uri(spark: SparkSession, archive_dir: str) -> str:
    scheme, _, rest = filesystem.as_uri(spark, f"{archive_dir}/bundles").partition(":")
    # Hadoop uses the s3a scheme, but PyArrow expects s3.
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(*batch.slice(start, _ROWS_PER_BATCH).to_pydict().values())


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _to_ddl(schema: pa.Schema) -> str:
    return from_arrow_schema(schema).toDDL()
