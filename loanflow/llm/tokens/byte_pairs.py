"""Corpus-scale byte-level BPE that deduplicates text fragments before applying merges.

Spark counts repeated fragments, encodes the most frequent ones once, and broadcasts the result as
a lookup table. Each task encodes the remaining fragments locally. Both paths produce the same
token ids, and the texts are never shuffled.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from loanflow.llm.core.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    chunk_texts,
)
from loanflow.llm.core.workers import Batches, map_batches, map_columns, encode_utf8
from loanflow.llm.tokens.fragments import TOKEN_DTYPE, Fragments
from loanflow.llm.tokens.merges import Vocabulary, apply_merges
from loanflow.sources.workspace import scratch

# Pre-tokenization pattern: contractions, letters, digits, other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each fragment byte yields at most four bytes of ids, so the broadcast table stays under 70 MB.
MAX_SHARED_FRAGMENTS = 2**19
_MAX_SHARED_BYTES = 24
_BUCKETS_PER_DOUBLING = 8
_GROUP_BYTES = 8 * 2**20
_FRAGMENTS_PER_TASK = 2**16


@dataclass(frozen=True)
class BytePairCodec:
    """Column functions between texts and packed ids (little-endian unsigned 32-bit integers).

    They work value by value, so ids, repeated rows and other columns do not matter to them.
    """

    vocabulary: "Broadcast[Vocabulary]"
    shared: "Broadcast[pa.Table]"

    @classmethod
    def for_corpus(
        cls,
        documents: DataFrame,
        ranks_path: str,
        shared_fragments: int = MAX_SHARED_FRAGMENTS,
    ) -> "BytePairCodec":
        """Load a ``.tiktoken`` file and pre-encode the most frequent fragments in column ``text``.

        The resulting codec encodes any text correctly, even if the corpus is empty.
        """
        sc = documents.sparkSession.sparkContext
        vocabulary = sc.broadcast(Vocabulary.read(ranks_path))
        texts_df = documents.select(encode_utf8("text").alias("text"))
        repeated_df = map_batches(
            texts_df, _count_repeated_fragments, "fragment binary, uses long"
        )
        with scratch(documents.sparkSession, "fragments") as store:
            counts_df = store(
                repeated_df.groupBy("fragment").agg(F.sum("uses").alias("uses"))
            )
            frequent_df = _select_most_frequent(counts_df, shared_fragments)
            partitioned_df = frequent_df.repartition(
                shared_fragments // _FRAGMENTS_PER_TASK + 1
            )
            lookup_df = map_batches(
                partitioned_df,
                partial(_encode_fragment_batches, vocabulary),
                "fragment binary, ids binary",
            )
            return cls(vocabulary, sc.broadcast(lookup_df.toArrow().combine_chunks()))

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length without special tokens. Null text produces no tokens."""
        return map_columns(self._encode, "binary", encode_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to bytes. Null is treated as empty; an unknown id fails the job."""
        return map_columns(
            partial(_decode, self.vocabulary), "binary", coalesce(ids, lit(b""))
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and then decode each row, returning ``doc_id``, ``ids`` and ``decoded``.

        Uses one Python worker per task, whereas ``encode`` and ``decode`` in one query need two.
        """
        texts_df = documents.select(
            col("doc_id").cast("long"), encode_utf8("text").alias("text")
        )
        return map_batches(
            texts_df, self._round_trip, "doc_id long, ids binary, decoded binary"
        )

    def _round_trip(self, batches: Batches) -> Batches:
        for batch in batches:
            for group in chunk_texts(batch["text"], _GROUP_BYTES):
                ids = self._encode(batch["text"][group])
                columns = [batch["doc_id"][group], ids, _decode(self.vocabulary, ids)]
                yield pa.record_batch(columns, names=["doc_id", "ids", "decoded"])

    def _encode(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for group in chunk_texts(texts, _GROUP_BYTES):
            fragments = Fragments.of(texts[group])
            ids, offsets = fragments.encode(self._look_up_or_replay)
            encoded.append(to_binary_array(ids, offsets[fragments.text_bounds]))
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def _look_up_or_replay(self, fragments: pa.Array) -> pa.Array:
        lookup = self.shared.value
        ids = (
            lookup["ids"]
            .take(pc.index_in(fragments, lookup["fragment"]))
            .combine_chunks()
        )
        fallback_ids = _encode_fragments(
            fragments.filter(ids.is_null()), self.vocabulary.value
        )
        return pc.replace_with_mask(
            ids.cast(fallback_ids.type), ids.is_null(), fallback_ids
        )


def _count_repeated_fragments(batches: Batches) -> Batches:
    """Count the short fragments that occur more than once within each group of texts."""
    for batch in batches:
        for group in chunk_texts(batch["text"], _GROUP_BYTES):
            fragments, counts = (
                Fragments.of(batch["text"][group]).values().value_counts().flatten()
            )
            is_short = pc.less_equal(pc.binary_length(fragments), _MAX_SHARED_BYTES)
            counts_batch = pa.record_batch({"fragment": fragments, "uses": counts})
            yield counts_batch.filter(pc.and_(is_short, pc.greater(counts, 1)))


def _select_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Select the highest frequency buckets that together hold at most ``limit`` fragments.

    Bucketing avoids a global sort and limit, which would end in a single task.
    """
    frequency_bucket = floor(log2("uses") * _BUCKETS_PER_DOUBLING)
    sizes = dict(
        sorted(counts_df.groupBy(frequency_bucket).count().collect(), reverse=True)
    )
    top_buckets = [
        bucket
        for bucket, total in zip(sizes, accumulate(sizes.values()))
        if total <= limit
    ]
    return counts_df.filter(frequency_bucket.isin(top_buckets))


def _encode_fragment_batches(
    vocabulary: "Broadcast[Vocabulary]", batches: Batches
) -> Batches:
    if arrays := [batch["fragment"] for batch in batches]:
        fragments = pa.concat_arrays(arrays)
        ids = _encode_fragments(fragments, vocabulary.value)
        yield pa.record_batch({"fragment": fragments, "ids": ids})


def _encode_fragments(fragments: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    # This engine uses the same Unicode version as tiktoken; the regex module matches more letters.
    split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    words, counts = [], []
    for fragment in fragments.to_numpy(zero_copy_only=False):
        matches = split(fragment.decode(errors="replace"))
        words += [word for word, _ in matches]
        counts.append(len(matches))
    ids, offsets = flatten_bytes(apply_merges(pa.array(words, pa.binary()), vocabulary))
    return to_binary_array(ids, offsets[lengths_to_offsets(counts)])


def _decode(vocabulary: "Broadcast[Vocabulary]", packed: pa.Array) -> pa.Array:
    decoded = []
    for group in chunk_texts(packed, _GROUP_BYTES):
        ids, id_offsets = flatten_bytes(packed[group])
        tokens = vocabulary.value.tokens.take(ids.view(TOKEN_DTYPE))
        if tokens.null_count:
            raise ValueError("the vocabulary lacks some of the ids")
        content, offsets = flatten_bytes(tokens)
        decoded.append(
            to_binary_array(content, offsets[id_offsets // TOKEN_DTYPE.itemsize])
        )
    return pa.chunked_array(decoded, pa.binary()).combine_chunks()
