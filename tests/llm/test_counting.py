"""Test that token counts from fragments and merged chunks match tokenizing the full text."""

import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from loanflow.errors import ConfigurationError
from loanflow.llm.tables import COUNTING_TOKENIZER, PACKING_TOKENIZER, tokenizer_file
from loanflow.llm.tokens import counting
from loanflow.llm.tokens.counting import Chunking, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def generate_edge_case_text(seed, num_parts):
    """Generate text dense with edge cases for a pre-tokenizer's split pattern."""
    choices = [
        *filter(None, EDGE_CASE_TEXTS),
        " ",
        "  ",
        "\n",
        "'",
        "'s",
        *".,é😀7",
        "word",
    ]
    return "".join(random.Random(seed).choices(choices, k=num_parts))


def assert_counts_are_exact(spark, rows, tokenizer_name, chunking):
    path = tokenizer_file(tokenizer_name)
    tokenizer = Tokenizer.from_file(path)
    texts = ((doc_id, text or "") for doc_id, text in rows)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(
        count_tokens(corpus(spark, rows), path, chunking)
    ) == sort_rows(expected)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_counts_are_exact_across_edge_case_chunk_boundaries(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((seed, generate_edge_case_text(seed, seed % 60)) for seed in range(600)),
    ]
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    rows += [(-1, f"x {letter} a{letter} {letter}{letter}a") for letter in letters]
    rows += [
        (None, generate_text(1, 90)),
        (7, generate_text(2, 90)),
        (7, generate_text(2, 90)),
        (None, None),
    ]
    assert_counts_are_exact(spark, rows, name, Chunking(size=101, overlap=32))


def test_overlaps_widen_until_long_words_and_whitespace_runs_align(spark):
    texts = [
        "ab" * 3000,
        " " * 900 + "x",
        generate_text(1, 200) + "z" * 700 + generate_text(2, 200),
        "漢" * 500,
    ]
    assert_counts_are_exact(
        spark, list(enumerate(texts)), COUNTING_TOKENIZER, Chunking(100, 20)
    )


def test_reencodes_only_chunks_adjacent_to_misaligned_boundaries(spark, monkeypatch):
    original_encode, calls = counting._encode, []

    def spy_encode(texts, tokenizer, overlap):
        calls.append((overlap, sorted(texts.first().wanted)))
        return original_encode(texts, tokenizer, overlap)

    monkeypatch.setattr(counting, "_encode", spy_encode)
    base_text = generate_text(1, 4000)
    text = (
        base_text[:2900]
        + "z" * 200
        + base_text[3100:7400]
        + "z" * 2200
        + base_text[9600:20_000]
    )
    assert_counts_are_exact(spark, [(1, text)], COUNTING_TOKENIZER, Chunking(1000, 64))
    assert calls[1:] == [
        (500, [[2000, 3000], [3000, 4000], [7000, 8000], [8000, 9000], [9000, 10_000]]),
        (500, [[7000, 10_000]]),
    ]


def test_counts_are_exact_for_large_document(spark):
    rows = [(1, generate_text(1, 150_000)), (2, generate_edge_case_text(2, 400))]
    assert_counts_are_exact(spark, rows, COUNTING_TOKENIZER, Chunking())


def test_empty_corpus_returns_no_counts(spark):
    assert_counts_are_exact(spark, [], COUNTING_TOKENIZER, Chunking())


def test_rejects_tokenizer_with_add_prefix_space(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(tokenizer_file(COUNTING_TOKENIZER)).read_text("utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ConfigurationError, match="independently"):
        count_tokens(corpus(spark, []), str(tmp_path / "prefixing.json"))


def test_rejects_overlap_larger_than_half_the_chunk_size():
    with pytest.raises(ConfigurationError):
        Chunking(size=10, overlap=6)
