"""Near-duplicate document clustering by Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before the search, so a group of exact duplicates contributes only
one row regardless of its size.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from loanflow.errors import ConfigurationError
from loanflow.llm.core.workers import map_columns, encode_utf8
from loanflow.llm.dedup.pigeonhole import (
    MAX_BUCKET_SIZE,
    unpack_bits,
    find_near_duplicate_pairs,
)
from loanflow.operators.components import connected_components
from loanflow.operators.keyed import skew_join
from loanflow.sources.workspace import materialize, scratch

_SEED = 42
# Small enough for the per-bit counts to fit in uint16.
_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, maximum Hamming distance for a match, and bucket size limit.

    ``max_bucket`` caps the number of candidates per probe. It only affects performance.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = MAX_BUCKET_SIZE


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ConfigurationError("a shingle needs at least one word")
    return map_columns(
        partial(_compute_fingerprints, shingle_words), "long", encode_utf8(text)
    )


def near_duplicate_groups(
    documents: DataFrame, nearness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, or null if all its ids are
    null. Texts are never truncated, and null or empty texts are matched like any others. Rows with
    null or duplicate ids are grouped by their own text. Other columns are ignored, and empty input
    gives empty output.
    """
    fingerprints = materialize(
        _fingerprint_documents(documents, nearness), "fingerprints"
    )
    leaders = _find_group_leaders(fingerprints, nearness).select(
        "fingerprint", col("leader.doc_id")
    )
    members = fingerprints.select("node.doc_id", "fingerprint")
    return skew_join(
        members, leaders.toDF("fingerprint", "component_id"), ["fingerprint"], "inner"
    )


def drop_near_duplicates(
    documents: DataFrame, nearness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    with scratch(documents.sparkSession, "fingerprints") as store:
        leaders = _find_group_leaders(
            store(_fingerprint_documents(documents, nearness)), nearness
        )
    leader_keys = leaders.filter("is_leader").select(
        _node_to_key(col("leader")).alias("key")
    )
    keyed_documents = documents.select(
        _node_to_key(_node_id()).alias("key"), struct("*").alias("row")
    )
    return (
        keyed_documents.dropDuplicates(["key"])
        .join(leader_keys, "key", "semi")
        .select("row.*")
    )


def _node_id() -> Column:
    """Build a struct that identifies a document and sorts in order of retention priority."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(encode_utf8("text")).alias("text_hash"),
    )


def _node_to_key(node: Column) -> Column:
    return concat_ws(":", node["text_hash"], node["doc_id"])


def _fingerprint_documents(documents: DataFrame, nearness: SimHashConfig) -> DataFrame:
    fingerprint = simhash("text", nearness.shingle_words)
    return documents.select(_node_id().alias("node"), fingerprint.alias("fingerprint"))


def _find_group_leaders(fingerprints: DataFrame, nearness: SimHashConfig) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's ``leader`` (the smallest node).

    ``is_leader`` is true for the leader's own fingerprint.
    """
    with scratch(fingerprints.sparkSession, "pigeonhole") as store:
        nodes = store(
            fingerprints.groupBy("fingerprint").agg(F.min("node").alias("node"))
        )
        edges = find_near_duplicate_pairs(
            nodes, nearness.max_distance, store, nearness.max_bucket
        )
        leader = coalesce("component", "node")
        leaders = nodes.join(connected_components(edges), "node", "left").select(
            "fingerprint",
            leader.alias("leader"),
            (leader == col("node")).alias("is_leader"),
        )
        return materialize(leaders, "near-duplicates")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_idx, text in enumerate(texts):
        words = text.as_py().lower().split()
        shifted_words = (
            words[shift:] for shift in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
                0, np.uint16
            )
        fingerprint_bits[row_idx] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view(np.int64))
