"""Exact substring deduplication across a corpus, using a sharded suffix array.

Two suffixes match only if their windows (the first ``min_length`` bytes) are equal. Equal windows
have equal anchors (see ``anchors``), so suffixes can be partitioned by anchor:

1. Shuffle the anchors without the text. An anchor that occurs once cannot match and is dropped.
2. Extract the remaining suffixes as pieces of text. Deduplicate identical pieces before and after
   the shuffle, keeping the earliest, so that very frequent passages do not cause task skew.
3. Re-split the pieces of any remaining hot anchors using longer anchors, down to single windows.
4. Sort each shard with the difference-cover algorithm and compare adjacent prefixes.

Hashes only determine shard assignment. Removal is based on exact byte comparison.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from loanflow.errors import ConfigurationError
from loanflow.llm.core import arrays
from loanflow.llm.core.workers import (
    Batches,
    map_batches,
    map_columns,
    map_groups,
    encode_utf8,
)
from loanflow.llm.dedup.anchors import find_anchor_runs, merge_spans
from loanflow.llm.dedup.suffix_array import find_later_occurrences
from loanflow.sources.workspace import Store, materialize, scratch

MAX_PIECES_PER_ANCHOR = 4096

# These keys identify and order documents. A span of window starts is `start << 32 | stop`.
_DOCUMENT_KEYS = ["place", "text_hash"]
_REPEAT_SCHEMA = "place long, text_hash long, span long"
_PIECE_SCHEMA = f"{_REPEAT_SCHEMA}, anchor long, recurs boolean, piece binary"
_RESULT_SCHEMA = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"
# Fractions of the window length. Short anchors give long pieces; longer ones are more selective.
_ANCHOR_LENGTH_RATIOS = (1 / 3, 5 / 6, 1)
# Sentinel for spans whose anchor is already known to be duplicated within a task.
_SHARED_MARKER = 0
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_CHUNK_BYTES = 16 * 2**20
# Small enough for the sort to fit in the CPU cache.
_SHARD_BYTES = 48_000


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = 100,
    whole_characters: bool = False,
    max_pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
) -> DataFrame:
    """Add the columns ``removed`` (duplicate byte spans) and ``kept`` (the remaining text bytes).

    A byte is removed if it lies in a substring of ``min_length`` bytes that also starts earlier,
    either in a document with a smaller ``doc_id`` or in the same document. Matches are evaluated
    on the original input, may overlap, and never cross documents. With ``whole_characters``,
    partial characters at span boundaries are also dropped, so that ``kept`` is valid UTF-8.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Texts are
    never truncated. Null ids sort last. Different texts with the same id are ordered by hash; rows
    with the same id and text count as one document and get the same result. Existing ``removed``
    and ``kept`` columns are overwritten and others are preserved. Empty input gives empty output.
    """
    if min_length < 1:
        raise ConfigurationError("min_length must be positive")
    anchor_length, *resplit_lengths = sorted(
        {math.ceil(min_length * ratio) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    texts = documents.select(
        *_document_key_columns(), encode_utf8("text").alias("text")
    )
    with scratch(documents.sparkSession, "suffixes") as store:
        candidate_spans = store(
            _spans_with_shared_anchors(texts, min_length, anchor_length)
        )
        candidate_texts = texts.withColumn("row", xxhash64(*_DOCUMENT_KEYS)).join(
            candidate_spans, "row"
        )
        pieces = map_batches(
            candidate_texts,
            partial(_extract_pieces, min_length, anchor_length),
            _PIECE_SCHEMA,
        )
        pieces = _split_hot_anchors(
            store(pieces), min_length, resplit_lengths, max_pieces_per_anchor, store
        )
        repeated_spans = materialize(
            _find_repeated_spans(pieces, min_length), "repeats"
        )

    keyed_documents = documents.select(
        *_document_key_columns(), struct("*").alias("row")
    )
    remove_spans = partial(_remove_spans, min_length, whole_characters)
    result = map_columns(
        remove_spans,
        _RESULT_SCHEMA,
        encode_utf8("row.text"),
        coalesce("spans", array()),
    )
    row_with_removed = col("row").withField("removed", col("outcome.removed"))
    return (
        keyed_documents.join(repeated_spans, _DOCUMENT_KEYS, "left")
        .select("row", result.alias("outcome"))
        .select(row_with_removed.withField("kept", col("outcome.kept")).alias("row"))
        .select("row.*")
    )


def _document_key_columns() -> list[Column]:
    sort_key = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [sort_key.alias("place"), xxhash64(encode_utf8("text")).alias("text_hash")]


def _spans_with_shared_anchors(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the ``spans`` of windows with a duplicated anchor, per document hash (``row``)."""
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = corpus_bytes // _TEXT_BYTES_PER_BUCKET + 1
    blocks = map_batches(
        texts.select(xxhash64(*_DOCUMENT_KEYS).alias("row"), "text"),
        partial(_emit_anchor_blocks, length, anchor_length, buckets),
        "bucket long, entries binary",
    )
    candidate_spans = map_groups(
        blocks, ["bucket"], _filter_shared_anchors, "row long, span long"
    )
    return candidate_spans.groupBy("row").agg(collect_set("span").alias("spans"))


def _emit_anchor_blocks(
    length: int, anchor_length: int, buckets: int, batches: Batches
) -> Batches:
    """Yield blocks of (anchor, row, span), emitting each anchor once per chunk to limit skew."""
    for chunk in _iter_chunks(batches):
        runs = find_anchor_runs(
            *arrays.flatten_bytes(chunk["text"]), length, anchor_length
        )
        doc_hashes = chunk["row"].to_numpy()
        is_shared = arrays.is_duplicated(runs.anchor) | runs.recurs
        text_idx, start, stop = merge_spans(
            runs.text[is_shared], runs.first[is_shared], runs.stop[is_shared]
        )
        shared_entries = np.column_stack(
            [
                np.full(len(text_idx), _SHARED_MARKER),
                doc_hashes[text_idx],
                start << 32 | stop,
            ]
        )
        _, first_idx = np.unique(runs.anchor, return_index=True)
        anchor_entries = np.column_stack(
            [runs.anchor, doc_hashes[runs.text], runs.first << 32 | runs.stop]
        )[first_idx]

        bucket_ids = (
            np.concatenate([np.arange(len(shared_entries)), anchor_entries[:, 0] >> 8])
            % buckets
        )
        order = np.argsort(bucket_ids)
        offsets = arrays.run_offsets(bucket_ids[order])
        entries = arrays.to_binary_array(
            np.concatenate([shared_entries, anchor_entries])[order].ravel(), 3 * offsets
        )
        yield pa.record_batch(
            {"bucket": bucket_ids[order[offsets[:-1]]], "entries": entries}
        )


def _filter_shared_anchors(blocks: pa.Table) -> pa.Table:
    entries, _ = arrays.flatten_bytes(blocks["entries"].combine_chunks())
    anchors, doc_hashes, spans = entries.view(np.int64).reshape(-1, 3).T
    is_shared = (anchors == _SHARED_MARKER) | arrays.is_duplicated(anchors)
    return pa.table({"row": doc_hashes[is_shared], "span": spans[is_shared]})


def _extract_pieces(length: int, anchor_length: int, batches: Batches) -> Batches:
    """Extract each document's candidate spans, split them by anchor and deduplicate the pieces."""
    for chunk in _iter_chunks(batches):
        content, offsets = arrays.flatten_bytes(chunk["text"])
        text_idx, start, stop = merge_spans(*_flatten_spans(chunk["spans"]))
        regions = arrays.extract_substrings(
            content, offsets[text_idx] + start, offsets[text_idx] + stop + length - 1
        )
        span_batch = _build_span_batch(chunk, text_idx, start, stop)
        yield from _deduplicate_pieces(
            _split_by_anchor(
                span_batch.append_column("piece", regions), length, anchor_length
            )
        )


def _split_hot_anchors(
    pieces: DataFrame,
    length: int,
    anchor_lengths: list[int],
    max_pieces: int,
    store: Store,
) -> DataFrame:
    """Re-split the pieces of hot anchors until only identical windows can exceed the limit."""
    finished_dfs = []
    for anchor_length in anchor_lengths:
        anchor_counts = pieces.dropna(subset="anchor").groupBy("anchor").count()
        hot_anchors = store(
            anchor_counts.filter(col("count") > max_pieces).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        finished_dfs.append(pieces.filter(isnull("anchor")))
        finished_dfs.append(
            pieces.dropna(subset="anchor").join(hot_anchors, "anchor", "anti")
        )
        hot_pieces = pieces.join(hot_anchors, "anchor", "semi").repartition("piece")
        resplit = partial(_resplit_pieces, length, anchor_length)
        pieces = store(
            map_batches(
                hot_pieces.sortWithinPartitions("piece"), resplit, _PIECE_SCHEMA
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df), finished_dfs, pieces)


def _resplit_pieces(length: int, anchor_length: int, batches: Batches) -> Batches:
    for batch in batches:
        duplicates, pieces = _deduplicate_pieces(batch)
        yield duplicates
        for row_slice in arrays.chunk_texts(pieces["piece"], _CHUNK_BYTES // length):
            yield from _deduplicate_pieces(
                _split_by_anchor(pieces[row_slice], length, anchor_length)
            )


def _split_by_anchor(
    regions: pa.RecordBatch, length: int, anchor_length: int
) -> pa.RecordBatch:
    """Split text regions into pieces whose windows share an anchor."""
    content, offsets = arrays.flatten_bytes(regions["piece"])
    runs = find_anchor_runs(content, offsets, length, anchor_length)
    doc_offset = regions["span"].to_numpy()[runs.text] >> 32
    buffer_offset = offsets[runs.text]
    pieces = arrays.extract_substrings(
        content, buffer_offset + runs.first, buffer_offset + runs.stop + length - 1
    )
    return (
        _build_span_batch(
            regions, runs.text, doc_offset + runs.first, doc_offset + runs.stop
        )
        .append_column("anchor", runs.anchor)
        .append_column("recurs", runs.recurs)
        .append_column("piece", pieces)
    )


def _deduplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the duplicate spans (with null anchor and text) and each piece's first occurrence."""
    order = _argsort_by_corpus_order(pieces)
    sort_key, text_hash, span = (
        pieces[name].to_numpy()[order] for name in (*_DOCUMENT_KEYS, "span")
    )
    is_doc_start = _is_document_start(sort_key, text_hash)
    doc_idx = np.cumsum(is_doc_start) - 1

    codes = pieces["piece"].dictionary_encode().indices.to_numpy()[order]
    _, first_idx = np.unique(codes, return_index=True)
    # Duplicate input rows can emit the same document span twice; do not count that as a repeat.
    is_duplicate = (doc_idx != doc_idx[first_idx][codes]) | (
        span != span[first_idx][codes]
    )
    span_doc_idx, start, stop = merge_spans(
        doc_idx[is_duplicate], *_unpack_spans(span[is_duplicate])
    )
    duplicates = _build_span_batch(
        pieces, order[is_doc_start][span_doc_idx], start, stop
    )
    for name in ("anchor", "recurs", "piece"):
        duplicates = duplicates.append_column(
            name, pa.nulls(len(duplicates), pieces[name].type)
        )
    return duplicates, pieces.take(np.sort(order[first_idx]))


def _find_repeated_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Return each document's ``spans`` of windows that also occur earlier in the corpus."""
    sorted_pieces = (
        pieces.dropna(subset="anchor")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    matches = map_batches(
        sorted_pieces, partial(_search_shards, length), _REPEAT_SCHEMA
    )
    duplicates = pieces.filter(isnull("anchor")).select(*matches.columns)
    return (
        matches.union(duplicates)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set("span").alias("spans"))
    )


def _search_shards(length: int, batches: Batches) -> Batches:
    """Search batches sorted by anchor, carrying the last anchor's pieces into the next batch."""
    pending = []
    for batch in batches:
        duplicates, pieces = _deduplicate_pieces(pa.concat_batches([*pending, batch]))
        yield duplicates.select([*_DOCUMENT_KEYS, "span"])
        last_anchor_start = arrays.run_offsets(pieces["anchor"].to_numpy())[-2]
        yield from (
            _search_shard(shard, length)
            for shard in _iter_shards(pieces[:last_anchor_start])
        )
        pending = [pieces[last_anchor_start:]]
    yield from (
        _search_shard(shard, length)
        for pieces in pending
        for shard in _iter_shards(pieces)
    )


def _iter_shards(pieces: pa.RecordBatch) -> Batches:
    """Yield shards of complete anchor groups, skipping pieces that cannot have a match."""
    anchor_recurs = pieces["recurs"].to_numpy(zero_copy_only=False)
    pieces = pieces.filter(
        arrays.is_duplicated(pieces["anchor"].to_numpy()) | anchor_recurs
    )
    anchor_offsets = arrays.run_offsets(pieces["anchor"].to_numpy())
    _, byte_offsets = arrays.flatten_bytes(pieces["piece"])
    for anchor_slice in arrays.chunk_rows(byte_offsets[anchor_offsets], _SHARD_BYTES):
        yield pieces[
            anchor_offsets[anchor_slice.start] : anchor_offsets[anchor_slice.stop]
        ]


def _search_shard(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    shard = shard.take(_argsort_by_corpus_order(shard))
    content, offsets = arrays.flatten_bytes(shard["piece"])
    is_valid_start = np.zeros(len(content), bool)
    num_covered = _count_covered_windows(shard)
    is_valid_start[
        arrays.concat_ranges(
            offsets[:-1] + num_covered, np.diff(offsets) - length + 1 - num_covered
        )
    ] = True
    match_positions = find_later_occurrences(content, is_valid_start, length)
    piece_idx = arrays.positions_to_rows(offsets, match_positions)
    start = (
        match_positions
        - offsets[piece_idx]
        + (shard["span"].to_numpy()[piece_idx] >> 32)
    )
    return _build_span_batch(shard, *merge_spans(piece_idx, start, start + 1))


def _count_covered_windows(pieces: pa.RecordBatch) -> np.ndarray:
    """For each piece in corpus order, count the leading windows covered by an earlier piece.

    Duplicate rows may be split at different offsets, producing overlapping pieces. A window
    searched in both would be reported as a duplicate of itself.
    """
    doc_idx = np.cumsum(
        _is_document_start(*(pieces[name].to_numpy() for name in _DOCUMENT_KEYS))
    )
    start, stop = (
        doc_idx << 32 | offset for offset in _unpack_spans(pieces["span"].to_numpy())
    )
    max_prev_stop = np.append(0, np.maximum.accumulate(stop)[:-1])
    return np.clip(max_prev_stop, start, stop) - start


def _remove_spans(
    length: int, whole_characters: bool, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    text_idx, window_start, window_stop = _flatten_spans(spans)
    text_idx, start, end = merge_spans(text_idx, window_start, window_stop + length - 1)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    starts = start.tolist()
    ends = end.tolist()
    deduplicated_texts = []
    for text, (low, high) in zip(texts, pairwise(offsets.tolist())):
        content = text.as_py()
        gaps = zip([0, *ends[low:high]], [*starts[low:high], len(content)])
        parts = [content[gap_start:gap_end] for gap_start, gap_end in gaps]
        if whole_characters and low < high:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        deduplicated_texts.append(b"".join(parts))
    removed_spans = arrays.to_list_array(
        pa.StructArray.from_arrays([start, end], ["start", "end"]), offsets
    )
    return pa.StructArray.from_arrays(
        [removed_spans, pa.array(deduplicated_texts, pa.binary())], ["removed", "kept"]
    )


def _iter_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in arrays.chunk_texts(batch["text"], _CHUNK_BYTES)
        )


def _argsort_by_corpus_order(pieces: pa.RecordBatch) -> np.ndarray:
    return np.lexsort(
        [pieces[name].to_numpy() for name in ("span", "text_hash", "place")]
    )


def _is_document_start(sort_key: np.ndarray, text_hash: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sort_key), bool)
    is_start[1:] = (sort_key[1:] != sort_key[:-1]) | (text_hash[1:] != text_hash[:-1])
    return is_start


def _build_span_batch(
    batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.RecordBatch:
    key_columns = {name: batch[name].take(row_idx) for name in _DOCUMENT_KEYS}
    return pa.record_batch({**key_columns, "span": start << 32 | stop})


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return arrays.owners(spans.offsets.to_numpy()), *_unpack_spans(
        spans.flatten().to_numpy()
    )


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> 32, spans & 0xFFFFFFFF
