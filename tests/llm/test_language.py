"""Test the CRF against brute-force enumeration, and language identification on unseen texts."""

from itertools import pairwise, product

import numpy as np
import pytest

from loanflow.llm.filters.crf import SequenceBatch, Crf
from loanflow.llm.filters.language import LanguageModel
from tests.llm.support import SYLLABLES, corpus, generate_text, words

CHAINS = SequenceBatch(
    kinds=np.array([0, 1, 2, 2, 0, 1, 1]),
    bounds=np.array([0, 2, 3, 7]),
    n_kinds=3,
    owners=np.array([0, 0, 1, 2, 2]),
    features=np.array([0, 1, 1, 2, 3]),
)


def make_random_crf():
    rng = np.random.default_rng(0)
    return Crf(
        *(rng.normal(size=shape).astype(np.float32) for shape in [(3, 4), (3, 3)])
    )


def compute_labelling_probabilities(crf, start, end):
    """Return the probability of every possible labelling of the sequence at ``[start, end)``."""
    emissions = [
        crf.weights[:, CHAINS.features[CHAINS.owners == token_type]].sum(1)
        for token_type in CHAINS.kinds
    ]
    weights = {
        labels: np.exp(
            sum(
                float(emission[label])
                for emission, label in zip(emissions[start:], labels)
            )
            + sum(float(crf.transitions[transition]) for transition in pairwise(labels))
        )
        for labels in product(range(3), repeat=end - start)
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


def test_forward_backward_returns_exact_marginals():
    crf = make_random_crf()
    expected = np.zeros((3, 7))
    for start, end in pairwise(CHAINS.bounds):
        for labels, probability in compute_labelling_probabilities(
            crf, start, end
        ).items():
            expected[labels, range(start, end)] += probability
    assert crf.marginals(CHAINS) == pytest.approx(expected, abs=1e-5)


def test_gradient_matches_finite_differences():
    crf = make_random_crf()
    true_labels = np.array([0, 1, 2, 2, 2, 0, 1])

    def compute_log_likelihood():
        sequence_bounds = pairwise(CHAINS.bounds)
        return sum(
            np.log(compute_labelling_probabilities(crf, a, b)[tuple(true_labels[a:b])])
            for a, b in sequence_bounds
        )

    for parameters, gradients in zip(
        (crf.weights, crf.transitions), crf.gradient(CHAINS, true_labels)[1:]
    ):
        for index in np.ndindex(parameters.shape):
            baseline = compute_log_likelihood()
            original_value = parameters[index]
            parameters[index] += 1e-3
            assert (compute_log_likelihood() - baseline) / 1e-3 == pytest.approx(
                gradients[index], abs=0.01
            )
            parameters[index] = original_value


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 400, "bb": 30, "cc": 6}
    rows = [
        (n, generate_text(n, 150, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(None, "no id", "xx"), (1, None, "yy"), (2, "123", "yy")]
    rows += [(3, "unknown", None), rows[0]]
    return LanguageModel.fit(corpus(spark, rows), max_examples=60)


def predict_languages(spark, model, texts):
    predictions = corpus(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [prediction for _, prediction in sorted(predictions.collect())]


def test_identifies_short_unseen_texts_including_rare_language(spark, model):
    true_labels = list(SYLLABLES) * 100
    texts = [
        generate_text(f"new {n}", 5, lang).upper() for n, lang in enumerate(true_labels)
    ]
    predictions = predict_languages(spark, model, texts)
    assert model.languages == list(SYLLABLES)
    assert [prediction.lang for prediction in predictions] == true_labels
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def test_locates_language_switches_in_long_text(spark, model):
    word_counts = {"aa": 20_000, "bb": 80_000, "cc": 8}
    segments = [
        (lang, " ".join(words(count, count, lang)))
        for lang, count in word_counts.items()
    ]
    text = " … ".join(segment for _, segment in segments)
    (prediction,) = predict_languages(spark, model, [text])
    assert (prediction.lang, prediction.score) == ("bb", pytest.approx(0.8, abs=0.01))
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments


def test_learned_self_transitions_score_highest(model):
    transitions = model.parts.value[1].transitions
    assert (transitions.argmax(axis=1) == range(3)).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 = ²½ 😀", "́", "漢", "1x"]
    )
    assert [tuple(prediction) for prediction in predictions[:5]] == [
        ("und", 0.0, [])
    ] * 5
    assert {prediction.lang for prediction in predictions[5:]} <= set(SYLLABLES)


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    untrained_model = LanguageModel.fit(corpus(spark, []))
    assert [
        tuple(prediction)
        for prediction in predict_languages(spark, untrained_model, ["kalo"])
    ] == [("und", 0.0, [])]
    assert predict_languages(spark, untrained_model, []) == []
