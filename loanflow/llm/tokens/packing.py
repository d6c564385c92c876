"""Pack documents into training sequences in id order, keeping padding low.

The corpus is range-partitioned by id, with one range per task. Each task tokenizes its documents
as a stream and uses dynamic programming to choose sequence boundaries. The cost of a split is the
padding it leaves, plus a penalty if it falls inside a document.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from loanflow.errors import ConfigurationError
from loanflow.llm.core.arrays import to_binary_array, positions_to_rows, chunk_texts
from loanflow.llm.core.id_ranges import RANGE_BYTES, IdRanges, corpus_sort_key
from loanflow.llm.core.workers import Batches, map_batches, encode_utf8
from loanflow.llm.tokens.fragments import TOKEN_DTYPE, Fragments
from loanflow.llm.tokens.tokenizer import CachingTokenizer, broadcast_tokenizer

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
# Bytes of text per dynamic programming pass, enough for a few hundred sequences.
_LOOKAHEAD_BYTES = 4 * 2**20
_SEQUENCES_PER_RANGE = 2**40


@dataclass(frozen=True)
class Layout:
    """Sequence length, end-of-document token id, and split penalties measured in padding tokens.

    Splitting between documents has no penalty, and between sentences costs ``sentence_penalty``.
    Splitting within a sentence costs ``split_penalty`` and is only allowed if the sentence is
    longer than ``split_penalty`` or ``window``.
    """

    window: int = 4096
    end_id: int = 2
    sentence_penalty: int = 8
    split_penalty: int = 256

    def __post_init__(self):
        if self.window < 1 or not 0 <= self.sentence_penalty <= self.split_penalty:
            raise ConfigurationError(
                f"the window must be positive and penalties ascend: {self}"
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    layout: Layout = Layout(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece.

    Each piece has a ``doc_id``, a ``start`` within the document's ``doc_tokens``, a ``length``, an
    ``offset`` within sequence ``sequence_id``, and packed ``ids``. Every token belongs to exactly
    one piece. Sequence ids increase with document ids, with gaps between ranges.

    Null or empty text produces only the end-of-document token, and long text is split into as many
    pieces as needed. Null ids sort first. Rows with duplicate ids are all packed, ordered by text
    hash, and may span multiple tasks. Other columns are ignored, and empty input produces no rows.
    """
    texts_df = documents.select(
        col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    id_ranges = IdRanges.draw(texts_df, range_bytes)
    sorted_df = (
        texts_df.withColumn("place", corpus_sort_key())
        .withColumn("range", id_ranges.number(col("place")))
        .repartitionById(len(id_ranges), "range")
        .sortWithinPartitions("doc_id", "place", "text")
        .drop("place")
    )
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    return map_batches(
        sorted_df, partial(_pack_range, tokenizer, layout), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and packed ``ids``.

    Sequences are padded to ``window`` unless their token count is a power of two.
    """
    n_tokens = F.sum("length")
    parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    packed_ids = aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
        * TOKEN_DTYPE.itemsize
    )
    padded = rpad(
        packed_ids,
        padded_bytes.cast("int"),
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), padded.alias("ids")
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int, closed: bool
) -> list[int]:
    """Return the split positions with the lowest total padding plus penalties.

    ``positions`` lists the candidates in ascending order, from 0 to the end of the stream.
    Splitting at ``j`` after ``i`` costs ``window - (j - i) + penalty(j)``, so the best ``i`` has
    the lowest ``cost(i) + i`` within the window. A monotonic queue finds it in constant time.
    If ``closed`` is false, more tokens will follow, so up to ``window`` tokens are left unassigned.
    """
    queue, predecessors = deque([(0, 0)]), {}
    for pos, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < pos - window:
            queue.popleft()
        score, predecessors[pos] = queue[0]
        score += window + penalty
        while queue and queue[-1][0] >= score:
            queue.pop()
        queue.append((score, pos))

    splits = [
        positions[-1] if closed else min((score - pos, pos) for score, pos in queue)[1]
    ]
    while splits[-1]:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


@dataclass(frozen=True)
class _Stream:
    """A token stream over consecutive documents. The first may start before position 0."""

    ids: np.ndarray
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    sentence_starts: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, tokenizer: CachingTokenizer, end_id: int
    ) -> "_Stream":
        fragments = Fragments.of(batch["text"])
        ids, offsets = fragments.encode(tokenizer.encode_each)
        doc_bounds = offsets[fragments.text_bounds]
        sentence_starts = fragments.sentence_starts()
        return cls(
            np.insert(ids, doc_bounds[1:], end_id),
            batch["doc_id"],
            doc_bounds + np.arange(len(doc_bounds)),
            offsets[sentence_starts]
            + positions_to_rows(fragments.text_bounds, sentence_starts),
        )

    def followed_by(self, other: "_Stream") -> "_Stream":
        return _Stream(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.doc_bounds, other.doc_bounds[1:] + len(self.ids)]),
            np.concatenate(
                [self.sentence_starts, other.sentence_starts + len(self.ids)]
            ),
        )

    def after(self, offset: int) -> "_Stream":
        first_doc = positions_to_rows(self.doc_bounds, offset)
        return _Stream(
            self.ids[offset:],
            self.doc_ids[first_doc:],
            self.doc_bounds[first_doc:] - offset,
            self.sentence_starts[self.sentence_starts > offset] - offset,
        )

    def cuts(self, layout: Layout, closed: bool) -> np.ndarray:
        doc_bounds = np.maximum(self.doc_bounds, 0)
        boundaries = np.sort(np.concatenate([doc_bounds, self.sentence_starts]))
        max_unsplit_length = min(layout.split_penalty, layout.window)
        step = max(max_unsplit_length // 8, 1)
        mid_sentence_splits = [
            np.arange(boundaries[sentence] + step, boundaries[sentence + 1], step)
            for sentence in np.flatnonzero(np.diff(boundaries) > max_unsplit_length)
        ]
        penalties = np.full(len(self.ids) + 1, -1, np.int32)
        for positions in mid_sentence_splits:
            penalties[positions] = layout.split_penalty
        penalties[self.sentence_starts] = layout.sentence_penalty
        penalties[doc_bounds] = 0
        positions = np.flatnonzero(penalties >= 0)
        splits = find_optimal_splits(
            positions.tolist(), penalties[positions].tolist(), layout.window, closed
        )
        return np.array(splits)

    def pieces(self, splits: np.ndarray, first_sequence_id: int) -> pa.RecordBatch:
        offsets = np.union1d(splits, np.clip(self.doc_bounds, 0, splits[-1]))
        starts = offsets[:-1]
        doc_idx = positions_to_rows(self.doc_bounds, starts)
        sequence_idx = positions_to_rows(splits, starts)
        return pa.record_batch(
            {
                "doc_id": self.doc_ids.take(doc_idx),
                "start": starts - self.doc_bounds[doc_idx],
                "length": np.diff(offsets),
                "doc_tokens": np.diff(self.doc_bounds)[doc_idx],
                "sequence_id": first_sequence_id + sequence_idx,
                "offset": starts - splits[sequence_idx],
                "ids": to_binary_array(self.ids, offsets),
            }
        )


def _pack_range(
    tokenizer: "Broadcast[CachingTokenizer]", layout: Layout, batches: Batches
) -> Batches:
    remainder, sequence_id = None, 0
    for batch, is_last in _iter_bounded_batches(batches):
        stream = _Stream.of(batch, tokenizer.value, layout.end_id)
        if remainder is None:
            sequence_id = batch["range"][0].as_py() * _SEQUENCES_PER_RANGE
        else:
            stream = remainder.followed_by(stream)
        splits = stream.cuts(layout, closed=is_last)
        yield stream.pieces(splits, sequence_id)
        remainder = stream.after(splits[-1])
        sequence_id = sequence_id + len(splits) - 1


def _iter_bounded_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Split the input into size-limited batches and yield ``(batch, is_last)`` pairs."""
    bounded_batches = (
        batch[group]
        for batch in batches
        for group in chunk_texts(batch["text"], _LOOKAHEAD_BYTES)
    )
    current_batch = next(bounded_batches, None)
    while current_batch is not None:
        next_batch = next(bounded_batches, None)
        yield current_batch, next_batch is None
        current_batch = next_batch
