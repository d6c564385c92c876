"""Test that sequence packing preserves every token in order and picks minimum-cost splits."""

import random
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from loanflow.errors import ConfigurationError
from loanflow.llm.tables import PACKING_TOKENIZER, tokenizer_file
from loanflow.llm.tokens.packing import (
    Layout,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(PACKING_TOKENIZER)


@pytest.mark.parametrize("seed", range(20))
def test_monotonic_queue_matches_naive_dynamic_programming(seed):
    rng, window = random.Random(seed), 30
    positions = list(accumulate((rng.randint(1, 14) for _ in range(80)), initial=0))
    penalties = {position: rng.choice([0, 2, 9, 40]) for position in positions}
    min_cost = {0: 0}
    for position in positions[1:]:
        predecessors = (split for split in min_cost if position - split <= window)
        min_cost[position] = (
            min(min_cost[split] + window - (position - split) for split in predecessors)
            + penalties[position]
        )

    splits = find_optimal_splits(
        positions, list(penalties.values()), window, closed=True
    )
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert all(0 < end - start <= window for start, end in pairwise(splits))
    assert (
        sum(window - (b - a) + penalties[b] for a, b in pairwise(splits))
        == min_cost[positions[-1]]
    )


def test_open_stream_leaves_remainder_shorter_than_window():
    assert find_optimal_splits([0, 6, 10, 14, 19, 23], [0] * 6, 10, closed=False) == [
        0,
        10,
        19,
    ]
    assert find_optimal_splits([0, 3, 7], [0] * 3, 10, closed=False) == [0]


def test_prefers_padding_over_high_penalty_split():
    positions = [0, 8, 10, 18, 20]
    assert find_optimal_splits(positions, [0, 0, 1, 0, 0], 10, closed=True) == [
        0,
        10,
        20,
    ]
    assert find_optimal_splits(positions, [0, 0, 11, 0, 0], 10, closed=True) == [
        0,
        8,
        18,
        20,
    ]


def corpus_place(row):
    doc_id = row[0]
    digest = xxh64_digest((row[1] or "").encode(), 42)
    return doc_id is not None, doc_id, int.from_bytes(digest, "big", signed=True)


def check_packing(pieces, rows, path, window):
    """Assert that the pieces reconstruct the documents in ID order and return the padding ratio."""
    tokenizer = Tokenizer.from_file(path)
    sorted_rows = sorted(rows, key=corpus_place)
    texts = [text or "" for _, text in sorted_rows]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    piece_iter = iter(pieces)
    for (doc_id, _), encoding in zip(sorted_rows, encodings):
        expected, actual = [*encoding.ids, 2], []
        while len(actual) < len(expected):
            piece = next(piece_iter)
            assert (piece.doc_id, piece.start) == (doc_id, len(actual))
            assert piece.doc_tokens == len(expected)
            assert 0 < piece.length == len(piece.ids) // 4
            actual += np.frombuffer(piece.ids, "<u4").tolist()
        assert actual == expected
    assert next(piece_iter, None) is None

    sequence_lengths = []
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= window
    return 1 - sum(sequence_lengths) / (len(sequence_lengths) * window)


def test_packs_edge_case_rows_losslessly_across_ranges(spark, path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((-n, generate_text(n, 20 * n % 300)) for n in range(1, 300)),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (5, "a second five"),
        (2**63 - 1, "xq" * 3000),
    ]
    pieces_df = pack_documents(
        corpus(spark, rows), path, Layout(window=256), range_bytes=50_000
    )
    pieces = pieces_df.collect()
    assert len({piece.sequence_id >> 40 for piece in pieces}) > 2
    assert check_packing(pieces, rows, path, 256) < 0.12
    repacked_df = pack_documents(
        corpus(spark, rows[::-1], 5), path, Layout(window=256), 50_000
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(pieces_df)


@pytest.mark.parametrize("hot_id", [None, 7])
def test_hot_key_rows_are_distributed_across_tasks(spark, path, hot_id):
    rows = [(hot_id if n % 3 else n, generate_text(n, 100)) for n in range(900)]
    pieces = pack_documents(
        corpus(spark, rows), path, Layout(window=256), 50_000
    ).collect()
    check_packing(pieces, rows, path, 256)
    assert (
        len({piece.sequence_id >> 40 for piece in pieces if piece.doc_id == hot_id}) > 5
    )


def test_text_exceeding_lookahead_splits_at_sentence_boundaries_with_low_padding(
    spark, path
):
    rows = [
        (1, generate_text(1, 500)),
        (2, (generate_text(2, 10_000) + ".\n") * 70),
        (3, generate_text(3, 9000)),
    ]
    pieces = pack_documents(corpus(spark, rows), path).collect()
    assert check_packing(pieces, rows, path, 4096) < 0.01
    tokenizer = Tokenizer.from_file(path)
    non_final_pieces = (
        piece for piece in pieces if piece.start + piece.length < piece.doc_tokens
    )
    last_tokens = {
        tokenizer.id_to_token(np.frombuffer(p.ids, "<u4")[-1]) for p in non_final_pieces
    }
    assert all(token.endswith(".</w>") for token in last_tokens)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def make_piece(sequence_id, offset, *ids):
        return sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes()

    pieces = [make_piece(0, 2, 7), make_piece(0, 0, 5, 6), make_piece(1, 0, 1, 2, 3, 4)]
    pieces_df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, length long, ids binary"
    )
    actual = collect_sorted_rows(assemble_sequences(pieces_df, window=6, pad_id=9))
    assert [(*row[:2], np.frombuffer(row[2], "<u4").tolist()) for row in actual] == [
        (0, 3, [5, 6, 7, 9, 9, 9]),
        (1, 4, [1, 2, 3, 4]),
    ]


def test_empty_corpus_returns_no_pieces(spark, path):
    assert pack_documents(corpus(spark, []), path).collect() == []


def test_rejects_zero_length_window():
    with pytest.raises(ConfigurationError):
        Layout(window=0)
