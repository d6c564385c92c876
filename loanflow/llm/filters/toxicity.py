"""Toxic passage detection and document-level toxicity scoring.

Each word is scored by its toxicity log-odds (``log_odds``), and a single scan finds all maximal
scoring segments (``segments``). Extreme-value statistics give each segment's E-value in a clean
text of the same length, so length alone neither raises a text's score nor dilutes a passage. The
negative log E-values are summed, and logistic calibration turns the sum into a probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from loanflow.llm.core.arrays import (
    lengths_to_offsets,
    to_list_array,
    owners,
    chunk_texts,
)
from loanflow.llm.core.workers import map_columns, encode_utf8
from loanflow.llm.filters.log_odds import NUM_FOLDS, Lexicon, fit_lexicons
from loanflow.llm.filters.segments import ExtremeValues, find_maximal_segments
from loanflow.llm.filters.words import Words
from loanflow.sources.workspace import Store, scratch

MAX_EXAMPLES = 50_000

_RESULT_SCHEMA = (
    "struct<score: double, "
    "passages: array<struct<start: long, end: long, log_odds: double, p_value: double>>>"
)
_CHUNK_BYTES = 2 * 2**20
_SHINGLE_WORDS = 5
# Each odd multiplier defines a different permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = np.array(
    [[1], [0x9E3779B97F4A7C15], [0xBF58476D1CE4E5B9]], np.uint64
)
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A word-score lexicon, its null model, and a logistic calibration of each text's evidence."""

    lexicon: "Broadcast[Lexicon]"
    chance: ExtremeValues
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Fit on the full ``text`` of up to ``max_examples`` ids labelled by ``labels.toxic``.

        Exact and near duplicates count once; otherwise all their words would appear significant.
        Calibration uses out-of-fold scores, from a lexicon fitted without the example.

        Rows with a null id or a label other than 0 or 1 are ignored, as are other columns. An id
        with both labels is treated as toxic, and duplicate ids keep the lexicographically greatest
        text. If there are no toxic examples, every text scores 0.
        """
        sc = documents.sparkSession.sparkContext
        with scratch(documents.sparkSession, "toxicity") as store:
            examples = _sample_deduplicated_examples(
                documents, labels, max_examples, store
            )
            fold_lexicons, lexicon = fit_lexicons(examples, store)
            score_fn = partial(_score_out_of_fold, sc.broadcast(fold_lexicons))
            schema = "struct<words: long, scores: array<double>>"
            scan_col = map_columns(score_fn, schema, col("text"), col("fold")).alias(
                "scan"
            )
            scored = examples.select("doc_id", "toxic", scan_col).toArrow()
        scored = scored.flatten().sort_by("doc_id")
        return cls(sc.broadcast(lexicon), *_calibrate(scored))

    def judge(self, text: Column | str, significance: float = 0.05) -> Column:
        """Return a text's toxicity ``score`` from 0 to 1 and all significant toxic ``passages``.

        Each passage has ``start`` and ``end`` offsets in code points, its ``log_odds``, and a
        ``p_value``: the probability of a passage scoring at least as high in a clean text. Texts
        are never truncated. A null or empty text has no passages and gets the zero-evidence score.
        """
        return map_columns(
            partial(self._judge, significance), _RESULT_SCHEMA, encode_utf8(text)
        )

    def _judge(self, significance: float, texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in chunk_texts(texts, _CHUNK_BYTES))
        return pa.concat_arrays(
            [self._judge_words(Words.of(chunk), significance) for chunk in chunks]
        )

    def _judge_words(self, words: Words, significance: float) -> pa.Array:
        scores = self.lexicon.value.score(words.distinct)[words.codes]
        segments = find_maximal_segments(scores, words.bounds)
        lengths = np.diff(words.bounds)
        neg_log_evalues = self.chance.surprise(segments.score, lengths[segments.row])
        evidence = _evidence(segments.row, neg_log_evalues, len(lengths))

        p_value = -np.expm1(-np.exp(-neg_log_evalues))
        significant = p_value <= significance
        passages = pa.StructArray.from_arrays(
            [
                words.starts[segments.first],
                words.ends[segments.last],
                segments.score,
                p_value,
            ],
            ["start", "end", "log_odds", "p_value"],
        )
        offsets = lengths_to_offsets(
            np.bincount(segments.row[significant], minlength=len(lengths))
        )
        passages_by_text = to_list_array(passages.filter(significant), offsets)
        probability = _sigmoid(self.intercept + self.slope * evidence)
        return pa.StructArray.from_arrays(
            [probability, passages_by_text], ["score", "passages"]
        )


def _sample_deduplicated_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, store: Store
) -> DataFrame:
    """Sample labelled texts, dropping any that share a MinHash with a text of smaller id."""
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    sample = store(
        documents.select("doc_id", encode_utf8("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn(
            "sketch", map_columns(_compute_minhashes, "array<long>", col("text"))
        )
    )
    canonical_ids = store(
        sample.select("doc_id", posexplode("sketch"))
        .groupBy("pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") == len(_MINHASH_MULTIPLIERS))
    )
    fold = pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold")
    deduplicated = sample.join(broadcast(canonical_ids), "doc_id", "semi")
    return deduplicated.select("doc_id", "text", "toxic", fold)


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    sketches = []
    for text in texts:
        words = text.as_py().lower().split() or [b""]
        shifted = (words[shift:] for shift in range(min(_SHINGLE_WORDS, len(words))))
        hashes = np.fromiter(
            map(xxh3_64_intdigest, map(b" ".join, zip(*shifted))), np.uint64
        )
        sketches.append((_MINHASH_MULTIPLIERS * hashes).min(axis=1).view(np.int64))
    return pa.array(sketches, pa.list_(pa.int64()))


def _score_out_of_fold(
    lexicons: "Broadcast[list[Lexicon]]", texts: pa.Array, folds: pa.Array
) -> pa.Array:
    """Return each text's word count and segment scores, using the lexicon that omits its fold."""
    results = []
    for rows in chunk_texts(texts, _CHUNK_BYTES):
        words = Words.of(texts[rows])
        by_fold = np.array(
            [lexicon.score(words.distinct) for lexicon in lexicons.value]
        )
        scores = by_fold[folds[rows].to_numpy()[owners(words.bounds)], words.codes]
        segments = find_maximal_segments(scores, words.bounds)
        offsets = np.searchsorted(segments.row, np.arange(len(words.bounds)))
        columns = [
            np.diff(words.bounds),
            to_list_array(pa.array(segments.score), offsets),
        ]
        results.append(pa.StructArray.from_arrays(columns, ["words", "scores"]))
    return pa.concat_arrays(results)


def _calibrate(scored: pa.Table) -> tuple[ExtremeValues, float, float]:
    is_toxic = scored["toxic"].to_numpy() == 1
    lengths = scored["scan.words"].to_numpy()
    score_lists = scored["scan.scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    rows = score_lists.value_parent_indices().to_numpy()
    clean_scores = scores[~is_toxic[rows]]
    null_model = ExtremeValues.fit(
        len(clean_scores), clean_scores.sum(), lengths[~is_toxic].sum()
    )
    if not is_toxic.any():
        return null_model, -np.inf, 0.0
    evidence = _evidence(rows, null_model.surprise(scores, lengths[rows]), len(lengths))
    return null_model, *_fit_logistic(evidence, is_toxic)


def _evidence(
    rows: np.ndarray, neg_log_evalues: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return ``sqrt(sum(-log E))`` for each text, over its segments with an E-value below 1."""
    return np.sqrt(np.bincount(rows, np.maximum(neg_log_evalues, 0), num_texts))


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope. A weak prior keeps them finite under perfect separation."""
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    prior = np.array([-2.0, 1.0])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (predicted - is_toxic) + weights - prior
        hessian = (inputs.T * (predicted * (1 - predicted))) @ inputs + np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), max(float(weights[1]), 0.0)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))
