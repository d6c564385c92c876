"""Word-level and document-level language identification, with support for code-switching.

A conditional random field (``crf``) labels words using their affixes, character n-grams and
word-list membership. Language labels are only available per document, so the model trains on
document spans shuffled into synthetic code-switched sequences. One model is trained per shard of
the examples, and their parameters are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
)

from loanflow.errors import ConfigurationError
from loanflow.llm.core import arrays
from loanflow.llm.core.id_ranges import uniform_hash
from loanflow.llm.core.workers import map_columns, map_groups, encode_utf8
from loanflow.llm.filters.crf import SequenceBatch, Crf
from loanflow.llm.filters.words import Words, to_code_points
from loanflow.sources.workspace import scratch

UNDETERMINED = "und"
MAX_EXAMPLES = 4000

_RESULT_SCHEMA = (
    "struct<lang: string, score: double, "
    "spans: array<struct<start: long, end: long, lang: string>>>"
)
# The model takes half a megabyte per language.
_FEATURE_BITS = 17
_MAX_LANGUAGES = 400
_TOP_WORDS_PER_LANGUAGE = 1000
# Lengths in characters, including any word-boundary marker. Affixes always include a marker.
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEQUENCE_WORDS = 512
_CHUNK_BYTES = 2 * 2**20
_SHARD_BYTES = 2 * 2**20
# Training spans average 32 words, and each step uses 32 sequences of 64 words.
_SPAN_WORDS = 32
_TRAINING_SEQUENCE_WORDS = 64
_WORDS_PER_STEP = 2048
_MIN_STEPS = 40


@dataclass(frozen=True)
class _WordLists:
    """Top words per language. ``listed[w, n]`` flags ``words[w]`` for ``languages[n]``."""

    languages: pa.Array
    words: pa.Array
    listed: np.ndarray

    def chains(
        self, vocab: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> SequenceBatch:
        """Build a batch with affix, n-gram, word-list membership and word identity features."""
        features = list(_extract_character_features(vocab))
        entry_idx = pc.index_in(vocab, self.words).fill_null(-1).to_numpy()
        known_idx = np.flatnonzero(entry_idx >= 0)
        member_idx, lang_idx = np.nonzero(self.listed[entry_idx[known_idx]])
        features.append((known_idx[member_idx], _hash_features(~lang_idx)))
        features.append(
            (known_idx, _hash_features(~(entry_idx[known_idx] + len(self.languages))))
        )
        return SequenceBatch(
            codes, offsets, len(vocab), *map(np.concatenate, zip(*features))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier: its ``languages`` and the broadcast word lists and CRF."""

    languages: list[str]
    parts: "Broadcast[tuple[_WordLists, Crf]]"

    @classmethod
    def fit(
        cls, documents: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "LanguageModel":
        """Fit a model on the full ``text`` and ``lang`` of up to ``max_examples`` documents.

        Documents are sampled by ``doc_id``, roughly balanced across languages. Rows with a null id
        or language, or with no letters, are ignored, as are other columns. Rows sharing an id and
        language are deduplicated to the lexicographically greatest text. Without usable examples,
        the model has no languages. To bound the model size, more than 400 distinct ``lang`` values
        raise ``ConfigurationError``.
        """
        sc = documents.sparkSession.sparkContext
        with scratch(documents.sparkSession, "languages") as store:
            examples = store(_balanced_sample(documents, max_examples))
            lists = _build_word_lists(examples)
            crf = _train(examples, sc.broadcast(lists))
        return cls(lists.languages.to_pylist(), sc.broadcast((lists, crf)))

    def identify(self, text: Column | str) -> Column:
        """Return a text's dominant ``lang``, its ``score``, and all language ``spans``.

        The score is the expected fraction of words in the dominant language. A span is a run of
        words in one language, with ``start`` and ``end`` offsets in code points. Every word is
        labelled regardless of text length, in sequences of 512. Ties are broken by language name.
        Returns ``und`` with a score of 0 and no spans if the text is null or has no letters, or if
        the model has no languages.
        """
        return map_columns(
            self._identify,
            _RESULT_SCHEMA,
            encode_utf8(text if self.languages else lit("")),
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in arrays.chunk_texts(texts, _CHUNK_BYTES))
        return pa.concat_arrays(
            [self._identify_words(Words.of(chunk)) for chunk in chunks]
        )

    def _identify_words(self, words: Words) -> pa.Array:
        lists, crf = self.parts.value
        lengths = np.diff(words.bounds)
        text_idx = arrays.owners(words.bounds)
        is_seq_start = (
            np.arange(len(text_idx)) - words.bounds[text_idx]
        ) % _SEQUENCE_WORDS == 0
        seq_offsets = np.append(np.flatnonzero(is_seq_start), len(text_idx))
        marginals = np.zeros((1, 0))
        if len(text_idx):
            marginals = crf.marginals(
                lists.chains(words.distinct, words.codes, seq_offsets)
            )

        names = pa.array([*self.languages, UNDETERMINED])
        expected_counts = np.array(
            [np.bincount(text_idx, row, len(lengths)) for row in marginals]
        )
        dominant_idx = np.where(
            lengths > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        score = np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1.0)

        labels = marginals.argmax(axis=0)
        runs = arrays.run_offsets(text_idx * len(names) + labels)
        spans = pa.StructArray.from_arrays(
            [
                words.starts[runs[:-1]],
                words.ends[runs[1:] - 1],
                names.take(labels[runs[:-1]]),
            ],
            ["start", "end", "lang"],
        )
        spans = arrays.to_list_array(spans, np.searchsorted(runs, words.bounds))
        columns = [names.take(dominant_idx), score, spans]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])


def _balanced_sample(documents: DataFrame, max_examples: int) -> DataFrame:
    key = ["doc_id", "lang"]
    df = documents.select(*key, encode_utf8("text").alias("text")).dropna(subset=key)
    lang_counts = df.groupBy("lang").count()
    if lang_counts.count() > _MAX_LANGUAGES:
        raise ConfigurationError(f"the examples name over {_MAX_LANGUAGES} languages")
    sampled = (
        df.select(*key)
        .distinct()
        .join(broadcast(lang_counts), "lang")
        .orderBy(uniform_hash("doc_id") * col("count"), *key)
        .limit(max_examples)
    )
    return (
        df.join(broadcast(sampled), key, "semi")
        .groupBy(*key)
        .agg(F.max("text").alias("text"))
    )


def _build_word_lists(examples: DataFrame) -> _WordLists:
    words = regexp_extract_all(
        lower(col("text").cast("string")), lit(r"(\pL[\pL\pM]*+)")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    counts = (
        examples.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    top_words = (
        counts.withColumn("place", rank)
        .filter(col("place") <= _TOP_WORDS_PER_LANGUAGE)
        .toArrow()
    )
    top_words = top_words.sort_by([("lang", "ascending"), ("word", "ascending")])
    lang_col, word_col = (
        top_words[name].cast(pa.string()).combine_chunks().dictionary_encode()
        for name in ("lang", "word")
    )
    membership = np.zeros((len(word_col.dictionary), len(lang_col.dictionary)), bool)
    membership[word_col.indices.to_numpy(), lang_col.indices.to_numpy()] = True
    return _WordLists(lang_col.dictionary, word_col.dictionary, membership)


def _train(examples: DataFrame, lists: "Broadcast[_WordLists]") -> Crf:
    """Train one CRF per shard and average them. Each label's row is transitions, then weights."""
    languages = lists.value.languages.to_pylist()
    examples = examples.filter(col("lang").isin(languages))
    num_shards = (
        examples.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _SHARD_BYTES + 1
    # Assign examples round-robin within each language to spread rare languages across shards.
    row_num = row_number().over(Window.partitionBy("lang").orderBy("doc_id"))
    shard_ids = examples.select("doc_id", "lang", (row_num % num_shards).alias("shard"))
    sharded = examples.join(broadcast(shard_ids), ["doc_id", "lang"]).repartitionById(
        num_shards, "shard"
    )

    schema = "label long, row binary"
    models = map_groups(sharded, ["shard"], partial(_train_shard, lists), schema)
    averaged = (
        map_groups(models, ["label"], _average_models, schema)
        .toArrow()
        .sort_by("label")
    )
    params = _decode_floats(averaged["row"]).reshape(
        len(languages), len(languages) + 2**_FEATURE_BITS
    )
    return Crf(params[:, len(languages) :].copy(), params[:, : len(languages)].copy())


def _train_shard(lists: "Broadcast[_WordLists]", examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    languages = lists.value.languages
    words = Words.of(examples["text"].combine_chunks())
    labels = pc.index_in(examples["lang"], languages).to_numpy()[
        arrays.owners(words.bounds)
    ]
    crf = Crf.train(
        len(languages),
        2**_FEATURE_BITS,
        _generate_code_switched_batches(lists.value, words, labels),
    )
    rows = [row.tobytes() for row in np.hstack([crf.transitions, crf.weights])]
    return pa.table({"label": np.arange(len(languages)), "row": rows})


def _generate_code_switched_batches(
    lists: _WordLists, words: Words, labels: np.ndarray
) -> Iterator[tuple[SequenceBatch, np.ndarray]]:
    """Yield batches of shuffled spans, repeating full epochs until ``_MIN_STEPS`` is reached."""
    rng, steps = np.random.default_rng(0), 0
    while len(labels) and steps < _MIN_STEPS:
        is_boundary = rng.random(len(labels) + 1) < 1 / _SPAN_WORDS
        is_boundary[words.bounds] = True
        span_offsets = np.flatnonzero(is_boundary)
        span_order = rng.permutation(len(span_offsets) - 1)
        shuffled = arrays.concat_ranges(
            span_offsets[span_order], np.diff(span_offsets)[span_order]
        )
        for word_idx in np.array_split(shuffled, len(shuffled) // _WORDS_PER_STEP + 1):
            vocab_idx, codes = np.unique(words.codes[word_idx], return_inverse=True)
            offsets = np.append(
                np.arange(0, len(word_idx), _TRAINING_SEQUENCE_WORDS), len(word_idx)
            )
            yield lists.chains(words.distinct.take(vocab_idx), codes, offsets), labels[
                word_idx
            ]
            steps += 1


def _average_models(models: pa.Table) -> pa.Table:
    mean = (
        _decode_floats(models["row"])
        .reshape(len(models), -1)
        .mean(axis=0, dtype=np.float64)
    )
    return pa.table(
        {"label": models["label"][:1], "row": [mean.astype(np.float32).tobytes()]}
    )


def _decode_floats(rows: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.float32)


def _extract_character_features(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes) for all short n-grams and for longer affixes."""
    padded = pc.binary_join_element_wise("<", words, ">", "")
    offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    characters = to_code_points(
        arrays.flatten_bytes(padded)[0].tobytes().decode()
    ).astype(np.uint64)
    word_idx = arrays.owners(offsets)
    positions = np.arange(len(word_idx)) - offsets[word_idx]
    remaining = np.diff(offsets)[word_idx] - positions
    hashes = np.zeros(len(word_idx), np.uint64)
    for length in range(1, _MAX_AFFIX_LENGTH + 1):
        hashes = (hashes ^ hashes >> np.uint64(31)) * _HASH_MULTIPLIER + np.roll(
            characters, 1 - length
        )
        is_affix = (positions == 0) | (remaining == length)
        mask = remaining >= length
        if length == 1:
            mask &= ~is_affix
        elif length > _MAX_NGRAM_LENGTH:
            mask &= is_affix
        yield word_idx[mask], _hash_features(hashes[mask])


def _hash_features(values: np.ndarray) -> np.ndarray:
    return (
        values.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)
