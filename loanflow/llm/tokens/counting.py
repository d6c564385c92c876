"""Exact token counts for documents of any length, computed by aligning overlapping chunks.

Long texts are split into overlapping chunks and encoded in parallel with character offsets. Tokens
near a chunk's edges may be wrong, so adjacent chunks are spliced at a word start they share, a safe
margin inside both. The left chunk is correct up to that point because no word depends on text
beyond the margin. The right chunk is correct from that point on because words are split without
lookbehind and encoded independently.

A chunk boundary with no shared word start is misaligned (flagged by ``torn_before`` and
``torn_after``). Only the two adjacent chunks are re-encoded with a larger overlap, and they are
merged into one chunk if the maximum overlap also fails.
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    sequence,
    transform,
    try_element_at,
    zeroifnull,
)
from tokenizers import Encoding

from loanflow.errors import ConfigurationError
from loanflow.llm.core.arrays import chunk_texts
from loanflow.llm.core.workers import Batches, map_batches, map_columns, encode_utf8
from loanflow.llm.tokens.fragments import Fragments
from loanflow.llm.tokens.tokenizer import CachingTokenizer, broadcast_tokenizer
from loanflow.sources.workspace import Store, materialize, scratch

_DOCUMENT_COLUMNS = ["row", "doc_id", "n_bytes"]
_CHUNK_SCHEMA = "row long, doc_id long, n_bytes long, start long, stop long"
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_OVERLAP_GROWTH_FACTOR = 8
# Maximum lookahead, in characters, needed to split a word. Excludes special tokens.
_LOOKAHEAD = 4
_GROUP_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Chunking:
    """Chunking settings: ``size`` characters per chunk, plus ``overlap`` more on each side."""

    size: int = 32_768
    overlap: int = 128

    def __post_init__(self):
        if not 0 < 2 * self.overlap <= self.size:
            raise ConfigurationError(
                f"the overlap must be from 1 to half the size: {self}"
            )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching an unchunked encoding.

    No special tokens are added; any that appear in the text get the tokenizer's default handling.
    Null text is treated as empty and has zero tokens. Rows with null or duplicate ids are counted
    separately, other columns are ignored, and empty input produces an empty result. A text that
    consists of one very long word ends up as a single chunk.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts_df = documents.select(
        col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    texts_df = texts_df.withColumn("n_bytes", octet_length("text").cast("long"))
    is_single_chunk = col("n_bytes") <= chunking.size

    token_count = map_columns(partial(_count_unchunked, tokenizer), "long", col("text"))
    short_counts_df = texts_df.filter(is_single_chunk).select(
        "doc_id", "n_bytes", token_count.alias("n_tokens")
    )
    long_texts_df = texts_df.filter(~is_single_chunk).withColumn(
        "row", monotonically_increasing_id()
    )
    with scratch(spark, "long-texts") as store:
        long_counts_df = _count_in_chunks(
            store(long_texts_df), tokenizer, chunking, store
        )
        return short_counts_df.unionByName(
            materialize(long_counts_df.drop("row"), "token-counts")
        )


def _count_unchunked(
    tokenizer: "Broadcast[CachingTokenizer]", texts: pa.Array
) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for group in chunk_texts(texts, _GROUP_BYTES):
        fragments = Fragments.of(texts[group])
        _, offsets = fragments.encode(tokenizer.value.encode_each)
        counts[group] = np.diff(offsets[fragments.text_bounds])
    return pa.array(counts)


def _count_in_chunks(
    texts: DataFrame,
    tokenizer: "Broadcast[CachingTokenizer]",
    chunking: Chunking,
    store: Store,
) -> DataFrame:
    """Encode texts in chunks, retry until all boundaries align, and sum ``n_tokens`` per row."""
    size, overlap = chunking.size, chunking.overlap
    starts = sequence(lit(0), col("n_bytes") - 1, lit(size))
    all_spans = transform(starts, lambda start: array(start, start + size))
    chunks_df = store(
        _align_chunks(
            _encode(texts.withColumn("wanted", all_spans), tokenizer, overlap)
        )
    )

    is_misaligned = col("torn_before") | col("torn_after")
    while not (misaligned_df := chunks_df.filter(is_misaligned)).isEmpty():
        if overlap == size // 2:
            misaligned_df = _merge_misaligned_chunks(misaligned_df)
        overlap = min(overlap * _OVERLAP_GROWTH_FACTOR, size // 2)
        retry_spans_df = misaligned_df.groupBy("row").agg(
            collect_list(array("start", "stop")).alias("wanted")
        )
        retried_df = _encode(texts.join(retry_spans_df, "row"), tokenizer, overlap)
        chunks_df = store(
            _align_chunks(
                chunks_df.filter(~is_misaligned)
                .select(*retried_df.columns)
                .union(retried_df)
            )
        )
    return chunks_df.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.sum(col("n_tokens") - col("surplus")).alias("n_tokens")
    )


def _encode(
    texts: DataFrame, tokenizer: "Broadcast[CachingTokenizer]", overlap: int
) -> DataFrame:
    """Extract a chunk for each ``[start, stop]`` pair in ``wanted`` and encode it independently."""
    chunks_df = map_batches(
        texts, partial(_split_into_chunks, overlap), f"{_CHUNK_SCHEMA}, text string"
    )
    return map_batches(
        chunks_df.repartition("row", "start"),
        partial(_encode_chunks, tokenizer, overlap),
        f"{_CHUNK_SCHEMA}, n_tokens long, before map<long, long>, after map<long, long>",
    )


def _align_chunks(chunks_df: DataFrame) -> DataFrame:
    """Flag misaligned boundaries and count the ``surplus`` tokens overlapping the next chunk."""
    doc_window = Window.partitionBy("row").orderBy("start")
    splice = array_min(array_intersect(map_keys("after"), map_keys("next_before")))
    overlap_tokens = try_element_at("after", "splice") + try_element_at(
        "next_before", "splice"
    )
    return (
        chunks_df.withColumn("next_before", lead("before").over(doc_window))
        .withColumn("splice", splice)
        .withColumn("surplus", zeroifnull(overlap_tokens))
        .withColumn("torn_after", isnotnull("next_before") & isnull("splice"))
        .withColumn("torn_before", lag("torn_after", default=False).over(doc_window))
        .drop("next_before", "splice")
    )


def _merge_misaligned_chunks(misaligned_df: DataFrame) -> DataFrame:
    """Merge each run of chunks separated only by misaligned boundaries into a single chunk."""
    run_id = count_if(~col("torn_before")).over(
        Window.partitionBy("row").orderBy("start")
    )
    runs = misaligned_df.withColumn("run", run_id).groupBy("row", "run")
    return runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def _split_into_chunks(overlap: int, batches: Batches) -> Batches:
    for batch in batches:
        for group in chunk_texts(batch["text"], _GROUP_BYTES):
            chunks = []
            for row in range(group.start, group.stop):
                text = batch["text"][row].as_py().decode(errors="replace")
                chunks += [
                    (row, start, stop, text[max(start - overlap, 0) : stop + overlap])
                    for start, stop in batch["wanted"][row].as_py()
                    if start < len(text)
                ]
            row_indices, *chunk_cols = map(pa.array, zip(*chunks))
            doc_cols = batch.select(_DOCUMENT_COLUMNS).take(row_indices).columns
            yield pa.record_batch(
                [*doc_cols, *chunk_cols],
                names=[*_DOCUMENT_COLUMNS, "start", "stop", "text"],
            )


def _encode_chunks(
    tokenizer: "Broadcast[CachingTokenizer]", overlap: int, batches: Batches
) -> Batches:
    """Count each chunk's tokens, and those ``before``/``after`` each word start in its overlaps."""
    hf_tokenizer = tokenizer.value.library
    added_tokens = [
        token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
    ]
    search_radius = overlap - _LOOKAHEAD - max(map(len, added_tokens), default=0)

    for batch in batches:
        totals, before, after = [], [], []
        starts = batch["start"].to_pylist()
        stops = batch["stop"].to_pylist()
        for start, stop, text in zip(starts, stops, batch["text"]):
            encoding = hf_tokenizer.encode(text.as_py(), add_special_tokens=False)
            find_starts_near = partial(
                _find_word_starts, encoding, max(start - overlap, 0), search_radius
            )
            totals.append(len(encoding))
            before.append(find_starts_near(start))
            after.append(
                {
                    offset: len(encoding) - idx
                    for offset, idx in find_starts_near(stop).items()
                }
            )
        yield (
            batch.drop_columns("text")
            .append_column("n_tokens", pa.array(totals, pa.int64()))
            .append_column("before", pa.array(before, _BOUNDARIES_TYPE))
            .append_column("after", pa.array(after, _BOUNDARIES_TYPE))
        )


def _find_word_starts(
    encoding: Encoding, origin: int, reach: int, seam: int
) -> dict[int, int]:
    """Map word starts within ``reach`` characters of the chunk boundary ``seam`` to token indices.

    Keys are character offsets into the full text, where the encoded chunk begins at ``origin``.
    Word starts that overlap the previous token are excluded.
    """

    def get_start_offset(idx: int) -> int:
        return origin + encoding.token_to_chars(idx)[0]

    def is_word_start(idx: int) -> bool:
        return not idx or (
            encoding.token_to_word(idx - 1) != encoding.token_to_word(idx)
            and origin + encoding.token_to_chars(idx - 1)[1] <= get_start_offset(idx)
        )

    indices = range(len(encoding))
    start, stop = (
        bisect_left(indices, seam + shift, key=get_start_offset)
        for shift in (1 - reach, reach)
    )
    return {
        get_start_offset(idx): idx for idx in filter(is_word_start, indices[start:stop])
    }
