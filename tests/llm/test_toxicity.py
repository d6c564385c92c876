"""Test the maximal segment scan against brute force and the classifier on unseen texts."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from loanflow.llm.filters.segments import ExtremeValues, find_maximal_segments
from loanflow.llm.filters.toxicity import ToxicityModel
from tests.llm.support import EDGE_CASE_TEXTS, corpus, words

# Synthetic insults: three whole words, and a stem that takes any suffix.
INSULTS = ["grub", "Blotz", "wretzig"]
STEM = "zorch"


def labelled(seed):
    rng = random.Random(f"label {seed}")
    is_toxic = seed % 5 == 0
    tokens = words(seed, rng.randint(40, 400))
    for index in rng.sample(range(len(tokens)), is_toxic * (len(tokens) // 50 + 1)):
        tokens[index] = rng.choice([*INSULTS, STEM + tokens[index]])
    return seed, " ".join(tokens), int(is_toxic)


def make_label_df(spark, rows):
    schema = "doc_id long, toxic int, text string"
    return spark.createDataFrame([(*row, "in the way") for row in rows], schema)


def predict_toxicity(spark, model, texts):
    predictions_df = corpus(spark, enumerate(texts)).select(
        "doc_id", model.judge("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def brute_force_spans(scores, low, high):
    spans = combinations(range(low, high + 1), 2)
    score, start, end = max(
        ((scores[a:b].sum(), a, b) for a, b in spans), default=(0, 0, 0)
    )
    if score <= 0:
        return []
    return [
        *brute_force_spans(scores, low, start),
        (start, end - 1),
        *brute_force_spans(scores, end, high),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_maximal_segments_match_brute_force(seed):
    scores = np.random.default_rng(seed).normal(-0.2, 1, 70)
    bounds = np.array([0, 30, 30, 31, 70])
    actual = find_maximal_segments(scores, bounds)
    spans_by_row = (
        brute_force_spans(scores, low, high) for low, high in pairwise(bounds)
    )
    expected = [
        (row, *span) for row, spans in enumerate(spans_by_row) for span in spans
    ]
    assert list(zip(actual.row, actual.first, actual.last)) == expected
    assert actual.score == pytest.approx(
        [scores[a : b + 1].sum() for _, a, b in expected]
    )


def test_same_score_is_less_significant_in_longer_text():
    distribution = ExtremeValues.fit(segments=99, total_score=199, tokens=999_999)
    e_values = np.exp(
        -distribution.surprise(np.array([4.0, 4.0]), np.array([100, 10_000]))
    )
    assert e_values == pytest.approx([0.01 * np.exp(-2), np.exp(-2)])


@pytest.fixture(scope="module")
def model(spark):
    examples = list(map(labelled, range(500)))
    # Near-duplicates of one toxic text. The model must not learn its benign words as toxic.
    duplicated_text = " ".join(["grub", *words("flood", 300, "bb")])
    examples += [(n, f"{duplicated_text} {n}", 1) for n in range(1000, 1250)]
    examples += [(2000 + n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)]
    examples += [
        (None, "grub", 0),
        (3000, "grub", None),
        (3001, "grub", 7),
        *[examples[0]] * 50,
    ]
    documents_df = corpus(spark, [row[:2] for row in examples])
    return ToxicityModel.fit(
        documents_df, make_label_df(spark, [row[::2] for row in examples])
    )


def test_classifies_unseen_texts_accurately(spark, model):
    _, texts, labels = zip(*map(labelled, range(5000, 5400)))
    predicted = [
        prediction.score >= 0.5 for prediction in predict_toxicity(spark, model, texts)
    ]
    assert np.mean(np.equal(predicted, labels)) >= 0.99


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(words(1, 100_000))
    first = "GRUB ka Blotz lo wretzig"
    second = "zorchy, grub"
    text = f"é😀 {first} {filler} {second}!"
    (prediction,) = predict_toxicity(spark, model, [text])
    assert prediction.score > 0.5
    assert [text[passage.start : passage.end] for passage in prediction.passages] == [
        first,
        second,
    ]


def test_does_not_flag_edge_cases_long_text_or_duplicated_benign_words(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words(2, 100_000)),
        " ".join(words("flood", 300, "bb")),
    ]
    assert all(
        0 < score < 0.1 and not passages
        for score, passages in predict_toxicity(spark, model, texts)
    )


def test_model_without_training_data_flags_nothing(spark):
    empty_model = ToxicityModel.fit(corpus(spark, []), make_label_df(spark, []))
    assert (
        list(map(tuple, predict_toxicity(spark, empty_model, ["grub", None])))
        == [(0, [])] * 2
    )
    assert predict_toxicity(spark, empty_model, []) == []
