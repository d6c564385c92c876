"""Per-word toxicity log-odds, estimated with Dirichlet priors.

A word's features (``cues``) are its three-, four- and five-letter prefixes and the full word. Each
feature is smoothed towards the next shorter one, so an unseen inflection backs off to its stem,
while a common non-toxic word overrides its stem. All uninformative words share one slightly
negative background score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    left,
    lit,
    zeroifnull,
)

from loanflow.errors import ConfigurationError
from loanflow.llm.core.arrays import owners, run_offsets, chunk_texts
from loanflow.llm.core.workers import Batches, map_batches, map_columns
from loanflow.llm.filters.words import Words
from loanflow.sources.workspace import Store

NUM_FOLDS = 5

_STEM_LENGTHS = (3, 4, 5)
# Longer words are truncated. Together with _MAX_FEATURES, this bounds the model size.
_MAX_WORD_LENGTH = 32
_MAX_FEATURES = 1_000_000
# Maximum number of distinct words one text can contribute to a stem's count, whatever its length.
_MAX_VOTES = 8
_PRIOR_COUNT = 3.0
# A feature must be over twice as common in toxic texts, at the 0.1% significance level (G-test).
_MIN_ODDS_RATIO = 2.0
_MIN_G_STATISTIC = 10.83
_MAX_BACKGROUND_SCORE = -0.02
_CHUNK_BYTES = 4 * 2**20
_CELL_COLUMNS = [f"cell_{i}" for i in range(2 * NUM_FOLDS)]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for the selected features (``cues``), and a ``background`` score for other words."""

    cues: pa.Array
    scores: np.ndarray
    background: float

    def score(self, words: pa.Array) -> np.ndarray:
        """Score each word by its longest known feature."""
        levels = _extract_features(words)
        indices = (
            pc.index_in(pa.concat_arrays(levels), self.cues).fill_null(-1).to_numpy()
        )
        scores = np.full(len(words), self.background)
        for feature_idx in indices.reshape(len(levels), -1):
            scores[feature_idx >= 0] = self.scores[feature_idx[feature_idx >= 0]]
        return scores


def fit_lexicons(examples: DataFrame, store: Store) -> tuple[list[Lexicon], Lexicon]:
    """Fit leave-one-fold-out lexicons and a full lexicon from ``text``, ``toxic`` and ``fold``."""
    schema = ", ".join(["cue string", *(f"{cell} long" for cell in _CELL_COLUMNS)])
    sums = [zeroifnull(F.sum(cell)).alias(cell) for cell in _CELL_COLUMNS]
    counts_df = store(
        map_batches(examples, _count_votes, schema).groupBy("cue").agg(*sums)
    )
    totals = _leave_one_fold_out_counts(
        np.array([counts_df.filter(col("cue").endswith(" ")).agg(*sums).first()])
    )[:, 0]
    text_counts = np.zeros((1, len(_CELL_COLUMNS)))
    for fold, toxic, count in examples.groupBy("fold", "toxic").count().collect():
        text_counts[0, 2 * fold + toxic] = count
    # Counts of rare words scale with text length, those of common words with the number of texts.
    base_rates = np.maximum(
        _smoothed_toxic_rate(totals),
        _smoothed_toxic_rate(_leave_one_fold_out_counts(text_counts)[:, 0]),
    )

    predicate = partial(_is_significant_in_any_split, base_rates)
    is_significant = map_columns(
        predicate, "boolean", col("cue"), array(*_CELL_COLUMNS)
    )
    significant_df = counts_df.filter(is_significant).select(col("cue").alias("stem"))
    stems = array_distinct(array("cue", *(left("cue", lit(n)) for n in _STEM_LENGTHS)))
    matched_df = counts_df.withColumn("stem", explode(stems)).join(
        store(significant_df), "stem", "semi"
    )
    table = (
        matched_df.drop("stem")
        .distinct()
        .limit(_MAX_FEATURES + 1)
        .toArrow()
        .sort_by("cue")
    )
    if len(table) > _MAX_FEATURES:
        raise ConfigurationError(
            f"over {_MAX_FEATURES} words are telling; fit on fewer examples"
        )
    counts = _leave_one_fold_out_counts(
        np.column_stack([table[cell].to_numpy() for cell in _CELL_COLUMNS])
    )
    cues = table["cue"].combine_chunks()
    *fold_lexicons, full_lexicon = map(
        partial(_build_lexicon, cues), counts, totals, base_rates
    )
    return fold_lexicons, full_lexicon


def _extract_features(words: pa.Array) -> list[pa.Array]:
    """Return word features, shortest first. A space marks a word's end; duplicates are null."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _MAX_WORD_LENGTH), "", " "
    )
    length = pc.utf8_length(terminated)
    null = pa.scalar(None, pa.string())
    stems = [
        pc.if_else(
            pc.less(length, size), null, pc.utf8_slice_codeunits(terminated, 0, size)
        )
        for size in _STEM_LENGTHS
    ]
    return [*stems, pc.if_else(pc.greater(length, _STEM_LENGTHS[-1]), terminated, null)]


def _count_votes(batches: Batches) -> Batches:
    for batch in batches:
        for rows in chunk_texts(batch["text"], _CHUNK_BYTES):
            chunk = batch[rows]
            cells = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
            words = Words.of(chunk["text"])
            text_idx, word_idx, _ = _count_pairs(owners(words.bounds), words.codes)
            for level in _extract_features(words.distinct):
                encoded = level.dictionary_encode()
                codes = encoded.indices.fill_null(-1).to_numpy()[word_idx]
                row_idx, feature_idx, freqs = _count_pairs(
                    text_idx[codes >= 0], codes[codes >= 0]
                )
                counts = np.zeros(
                    (len(_CELL_COLUMNS), len(encoded.dictionary)), np.int64
                )
                np.add.at(
                    counts, (cells[row_idx], feature_idx), np.minimum(freqs, _MAX_VOTES)
                )
                yield pa.record_batch(
                    [encoded.dictionary, *counts], names=["cue", *_CELL_COLUMNS]
                )


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs = np.sort(first << 32 | second)
    offsets = run_offsets(pairs)
    return pairs[offsets[:-1]] >> 32, pairs[offsets[:-1]] & 0xFFFFFFFF, np.diff(offsets)


def _leave_one_fold_out_counts(cells: np.ndarray) -> np.ndarray:
    """Return counts as [split, row, clean/toxic]. Each split but the last holds out one fold."""
    by_fold = cells.reshape(-1, NUM_FOLDS, 2).transpose(1, 0, 2)
    totals = by_fold.sum(axis=0, keepdims=True)
    return np.concatenate([totals - by_fold, totals])


def _smoothed_toxic_rate(counts: np.ndarray) -> np.ndarray:
    return (counts[..., 1] + 0.5) / (counts.sum(axis=-1) + 1)


def _is_significant(cues: pa.Array, counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Flag significant features whose toxic count exceeds what a single text could contribute."""
    odds = _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    expected = (
        np.maximum(counts.sum(axis=1, keepdims=True), 1)
        * np.array([1, odds])
        / (1 + odds)
    )
    g = 2 * np.sum(counts * np.log(np.maximum(counts, 1) / expected), axis=1)
    max_per_text = np.where(
        pc.ends_with(cues, " ").to_numpy(zero_copy_only=False), 1, _MAX_VOTES
    )
    return (counts[:, 1] > np.maximum(expected[:, 1], max_per_text)) & (
        g > _MIN_G_STATISTIC
    )


def _is_significant_in_any_split(
    base_rates: np.ndarray, cues: pa.Array, cells: pa.Array
) -> pa.Array:
    splits = _leave_one_fold_out_counts(cells.flatten().to_numpy())
    return pa.array(
        np.any(list(map(partial(_is_significant, cues), splits, base_rates)), axis=0)
    )


def _build_lexicon(
    cues: pa.Array, counts: np.ndarray, totals: np.ndarray, base_rate: float
) -> Lexicon:
    """Build a smoothed lexicon. ``cues`` must be sorted so that stems precede their extensions."""
    rates = {}
    background_counts = totals.astype(np.float64)
    significant = _is_significant(cues, counts, base_rate)
    for feature, (clean, toxic), is_significant in zip(
        cues.to_pylist(), counts.tolist(), significant
    ):
        stem_rates = [
            rates[feature[:size]] for size in _STEM_LENGTHS if feature[:size] in rates
        ]
        if is_significant or stem_rates:
            prior = stem_rates[-1] if stem_rates else base_rate
            rates[feature] = (toxic + _PRIOR_COUNT * prior) / (
                clean + toxic + _PRIOR_COUNT
            )
            # A word and its stem count the same texts, so cap at the higher of their own rates.
            standalone_rate = (toxic + _PRIOR_COUNT * base_rate) / (
                clean + toxic + _PRIOR_COUNT
            )
            rates[feature] = min(rates[feature], max(prior, standalone_rate))
            if feature.endswith(" "):
                background_counts -= clean, toxic
    clean_fraction, toxic_fraction = (background_counts + 1) / (totals + 1)
    background = min(
        float(np.log(toxic_fraction / clean_fraction)), _MAX_BACKGROUND_SCORE
    )
    scores = _logit(np.array(list(rates.values()))) - _logit(base_rate)
    scores[scores < np.log(_MIN_ODDS_RATIO)] = background
    return Lexicon(pa.array(list(rates), pa.string()), scores, background)


def _logit(p: np.ndarray | float) -> np.ndarray:
    return np.log(p / (1 - p))
