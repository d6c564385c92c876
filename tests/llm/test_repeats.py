"""Test suffix sorting and substring deduplication against brute-force references."""

import random
from itertools import groupby

import numpy as np
import pytest

from loanflow.llm.dedup.repeats import remove_repeated_substrings
from loanflow.llm.dedup.suffix_array import sort_suffixes
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text


@pytest.mark.parametrize("depth", [1, 3, 4, 10, 28, 1000])
@pytest.mark.parametrize(
    "alphabet", [[1], [1, 2], [1, 1, 1, 1, 1, 2], [5, 2**30, 2**31]]
)
def test_sorts_suffixes_to_given_depth(depth, alphabet):
    rng = random.Random(depth)
    for size in [*range(1, 40), 242, 243, 244]:
        symbols = rng.choices(alphabet, k=size)
        starts = sort_suffixes(np.array(symbols), depth).tolist()
        prefixes = [symbols[start : start + depth] for start in starts]
        assert sorted(starts) == list(range(size))
        assert prefixes == sorted(prefixes)


def brute_force_remove_repeats(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        content = (text or "").encode()
        is_removed = np.zeros(len(content), bool)
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                is_removed[start : start + min_length] = True
            seen.add(content[start : start + min_length])
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(content, np.uint8)[~is_removed].tobytes()
        results[doc_id] = list(zip(boundaries[::2], boundaries[1::2])), retained_bytes
    return results


def collect_outcomes(df):
    return {
        row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in df.collect()
    }


def test_removes_exact_byte_ranges_for_copies_shared_passages_and_periodic_text(spark):
    passage = generate_text("shared", 60, "cc")
    original = generate_text("original", 400, "cc")
    boundary_text = "".join(map(chr, random.Random(0).choices(range(33, 127), k=101)))
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        original[:700] + "!" + original[701:],
    ]
    texts += [
        f"{generate_text(n, n, 'bb')} {passage} {generate_text(-n, 30, 'bb')}"
        for n in range(1, 40)
    ]
    texts += [
        boundary_text,
        f"é{boundary_text[:99]}é",
        f"è{boundary_text[1:]}è",
        boundary_text[:50],
        boundary_text[50:],
    ]
    texts += ["x" * 100, "y" * 101]
    texts += [
        "abc" * 50_000,
        (passage + "\n") * 9,
        generate_text("long", 60_000, "bb") + original,
    ]
    rows = [*enumerate(texts, -20), (None, original + passage)]
    documents_df = corpus(spark, rows)
    result_df = remove_repeated_substrings(documents_df)
    assert result_df.columns == [*documents_df.columns, "removed", "kept"]
    assert collect_outcomes(result_df) == brute_force_remove_repeats(rows, 100)


@pytest.mark.parametrize("length, limit", [(1, 4096), (12, 4096), (14, 3)])
def test_matches_brute_force_when_small_alphabet_skews_anchors(spark, length, limit):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 80)))) for n in range(150)]
    result_df = remove_repeated_substrings(
        corpus(spark, rows), length, max_pieces_per_anchor=limit
    )
    assert collect_outcomes(result_df) == brute_force_remove_repeats(rows, length)


def test_treats_duplicate_rows_as_one_document_and_removes_whole_characters(spark):
    # The three letters differ in their last byte only, so the match ends inside a character.
    rows = [
        (1, "0123456789é"),
        (1, "0123456789é"),
        (2, "ab0123456789èz"),
        (2, "0123456789ê"),
    ]
    documents_df = corpus(spark, rows).withColumnsRenamed(
        {"key": "kept", "span": "removed"}
    )
    result_df = remove_repeated_substrings(documents_df, 10, whole_characters=True)
    assert result_df.columns == documents_df.columns
    rows_by_doc = groupby(sorted(result_df.collect()), lambda row: row.doc_id)
    assert {
        doc_id: [row.kept.decode() for row in doc_rows]
        for doc_id, doc_rows in rows_by_doc
    } == {
        1: ["0123456789é", "0123456789é"],
        2: ["", "abz"],
    }


@pytest.mark.parametrize("limit", [4096, 1])
def test_duplicate_rows_do_not_change_removed_spans(spark, limit):
    rng = random.Random(7)
    unique, other = (
        "".join(map(chr, rng.choices(range(33, 127), k=2500))) for _ in range(2)
    )
    rows = [(1, unique), (2, other + unique[500:800] + "abc" * 200 + other[:150])]
    expected = brute_force_remove_repeats(rows, 100)
    assert expected[1] == ([], unique.encode())

    documents_df = corpus(spark, rows * 300).coalesce(1)
    result = remove_repeated_substrings(
        documents_df, max_pieces_per_anchor=limit
    ).collect()
    assert len(result) == 600
    for row in result:
        assert (list(map(tuple, row.removed)), row.kept) == expected[row.doc_id]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_substrings(corpus(spark, [])).collect() == []
