"""Test that the multiset hash is a lane-wise sum and therefore supports incremental updates."""

import hashlib
from itertools import product

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from loanflow.llm.dedup.multiset_hash import (
    difference,
    fingerprint,
    estimate_cosine_similarity,
    update_fingerprint,
    union,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import frame


def reference_fingerprint(text):
    paragraphs = [line for line in (text or "").split("\n") if line]
    digests = [
        hashlib.sha512(paragraph.encode()).hexdigest() for paragraph in paragraphs
    ]
    lanes = [
        sum(int(digest[index], 16) for digest in digests) % 2**16
        for index in range(120)
    ]
    positions = product(range(8), range(5), range(3))
    lane_order = (15 * part + 5 * lane + 4 - digit for part, digit, lane in positions)
    return (
        "".join(f"{lanes[index]:05x}" for index in lane_order)
        + f"{len(paragraphs):015x}"
    )


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_reference_without_python_udfs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 500),
        "same\n" * 9000,
        lines(range(10_000)),
        "a\nb",
        "b\n\na\n",
    ]
    result = corpus(spark, [(None, text) for text in texts]).select(
        "text", fingerprint("text")
    )
    actual = dict(result.collect())
    assert actual == {text: reference_fingerprint(text) for text in texts}
    assert actual["a\nb"] == actual["b\n\na\n"] != actual["a"]
    assert set(actual[None]) == {"0"}
    assert "EvalPython" not in result._jdf.queryExecution().executedPlan().toString()


def test_incremental_updates_match_full_recomputation(spark):
    edits = frame(
        spark,
        kept=[lines(range(9000)), "", "a\na", None],
        old=[lines(range(5000, 12_000)), "x", "a", None],
        new=["y\nz", "", "a\na", "b"],
    ).withColumn("known", fingerprint(concat_ws("\n", "old", "kept")))
    results = edits.select(
        update_fingerprint("known", "old", "new")
        == fingerprint(concat_ws("\n", "kept", "new")),
        union(fingerprint("kept"), fingerprint("old")) == col("known"),
        union(difference("known", fingerprint("new")), fingerprint("new"))
        == col("known"),
    )
    assert set(map(tuple, results.collect())) == {(True, True, True)}


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    shared_counts = [0, 25, 50, 75, 100]
    texts = frame(
        spark, other=[lines(range(100 - n, 200 - n)) for n in shared_counts] + [""]
    )
    base_fingerprint = fingerprint(lit(lines(range(100))))
    similarities = [
        value
        for (value,) in texts.select(
            estimate_cosine_similarity(base_fingerprint, fingerprint("other"))
        ).collect()
    ]
    assert similarities[:4] == pytest.approx([0, 0.25, 0.5, 0.75], abs=0.2)
    assert similarities[4:] == [1.0, 0.0]
    empty = fingerprint(lit(""))
    null = lit(None).cast("string")
    assert tuple(
        texts.select(
            estimate_cosine_similarity(empty, empty),
            estimate_cosine_similarity(empty, null),
        ).first()
    ) == (1.0, None)


def test_empty_corpus_returns_no_fingerprints(spark):
    assert corpus(spark, []).select(fingerprint("text")).collect() == []
