"""Test that BPE encoding matches tiktoken's token IDs and decodes to the original bytes."""

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from loanflow.errors import ConfigurationError
from loanflow.llm.tables import BYTE_PAIR_RANKS, tokenizer_file
from loanflow.llm.tokens.byte_pairs import SPLIT_PATTERN, BytePairCodec
from loanflow.llm.tokens.merges import Vocabulary, apply_merges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.test_counting import generate_edge_case_text

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def build_vocabulary(*tokens):
    return SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, 256)}


def test_overlapping_and_competing_pairs_merge_by_rank_then_left_to_right():
    ranks = build_vocabulary(
        b"aa", b"bc", b"ab", b"aaaa", b"abc", b"aab", b"cc", b"bcbc", b"cacb"
    )
    rng = random.Random(0)
    words = [
        "cacb",
        *("".join(rng.choices("aabc", k=rng.randint(1, 24))) for _ in range(3000)),
    ]
    actual = apply_merges(pa.array(words, pa.binary()), Vocabulary(ranks)).to_pylist()
    assert list(map(unpacked, actual)) == library(ranks).encode_ordinary_batch(words)


def test_rejects_invalid_vocabularies():
    with pytest.raises(ConfigurationError, match="merge order"):
        Vocabulary(build_vocabulary(b"abc", b"ab"))
    with pytest.raises(ConfigurationError, match="every byte"):
        Vocabulary({b"a": 0})


@pytest.mark.parametrize("name", [BYTE_PAIR_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    path = tokenizer_file(name)
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    encoding = library({base64.b64decode(token): int(rank) for token, rank in lines})
    rare_chars = "".join(
        map(chr, [*range(0x2000, 0x2100), *range(0x10000, 0x33500, 37)])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_edge_case_text(seed, 30) for seed in range(200)),
        rare_chars,
        "a" * 20_001,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(1, 200_000)),
        (3, "twice"),
        (3, "twice"),
    ]
    documents = corpus(spark, rows)

    codec = BytePairCodec.for_corpus(documents, path, shared_fragments=300)
    encoded = documents.withColumn("ids", codec.encode("text"))
    actual = collect_sorted_rows(encoded, "doc_id", "ids", codec.decode("ids"), "text")
    assert len(actual) == len(rows)
    assert collect_sorted_rows(codec.round_trip(documents)) == [
        row[:3] for row in actual
    ]
    for _, ids, decoded, text in actual:
        assert unpacked(ids) == encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_codec_built_from_empty_corpus_encodes_new_text(spark):
    empty_df = corpus(spark, [])
    codec = BytePairCodec.for_corpus(empty_df, tokenizer_file(BYTE_PAIR_RANKS))
    assert empty_df.select(codec.encode("text")).collect() == []
    actual = (
        corpus(spark, [(1, "Hello world"), (2, None)])
        .select(codec.encode("text"))
        .collect()
    )
    assert sorted(unpacked(ids) for (ids,) in actual) == [[], [15496, 995]]
