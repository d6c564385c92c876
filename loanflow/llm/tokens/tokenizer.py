"""A Hugging Face ``tokenizers`` wrapper that caches encoded fragments."""

import os
import re
import struct
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loanflow.errors import ConfigurationError
from loanflow.llm.tokens.fragments import Fragments

_CACHE_BYTES = 48 * 2**20
_MAX_CACHE_KEY_BYTES = 32
# Latin, Greek and Cyrillic, whose letters never combine with each other.
_ALPHABET_CODE_POINTS = range(0x530)
_PROBE_TEXT = "It's 9.30, isn't it?\n\nOf the  e.g. café, x.y...\n  We'll (see) a,b and \"so on\". \n"


class CachingTokenizer:
    """A tokenizer with a fragment cache. Its JSON definition is parsed lazily, once per process."""

    def __init__(self, definition: str):
        self._definition = definition
        self._known = pa.schema(
            {"fragment": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def __reduce__(self):
        return CachingTokenizer, (self._definition,)

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying Hugging Face tokenizer, with truncation and padding disabled."""
        # Each task has one core; Spark provides the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_each(self, fragments: pa.Array) -> pa.Array:
        """Encode distinct fragments as packed token ids, without adding special tokens."""
        indices = pc.index_in(self._known["fragment"], fragments)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hits = indices.drop_null()
        misses = np.delete(np.arange(len(fragments)), hits.to_numpy())
        uncached = fragments.take(misses)
        ids = pa.array(
            list(map(self._encode, uncached.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        self._remember(pa.table([uncached, ids], schema=self._known.schema))
        order = pc.inverse_permutation(np.concatenate([hits.to_numpy(), misses]))
        return pa.concat_arrays([*cached_ids.chunks, ids]).take(order)

    def _remember(self, entries: pa.Table) -> None:
        """Cache short fragments, first evicting the newest entries if the cache is full.

        The oldest entries are kept because frequent fragments tend to appear early.
        """
        if self._known.nbytes > _CACHE_BYTES:
            self._known = self._known[: len(self._known) * 3 // 4]
        is_short = pc.less_equal(
            pc.binary_length(entries["fragment"]), _MAX_CACHE_KEY_BYTES
        )
        self._known = pa.concat_tables([self._known, entries.filter(is_short)])

    def _encode(self, fragment: bytes) -> bytes:
        text, (is_plain_word, char_map, tokenize) = (
            fragment.decode(errors="replace"),
            self._plain_words,
        )
        if is_plain_word(text):
            ids = [token.id for token in tokenize(text.translate(char_map))]
        else:
            ids = self.library.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _plain_words(self) -> tuple[Callable, dict[int, str], Callable]:
        """The matcher, translation table and tokenize function for the plain-word fast path.

        Normalisation and pre-tokenization dominate encoding time. A space followed by letters is a
        single word that both steps transform letter by letter, so they are precomputed per letter.
        """
        hf_tokenizer, char_map = self.library, {}

        def pre_tokenize(text: str) -> list[str]:
            normalised = (
                hf_tokenizer.normalizer.normalize_str(text)
                if hf_tokenizer.normalizer
                else text
            )
            return [
                word
                for word, _ in hf_tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            ]

        added_tokens = hf_tokenizer.get_added_tokens_decoder().values()
        if hf_tokenizer.pre_tokenizer and not any(
            token.content.strip().isalpha() for token in added_tokens
        ):
            space = char_map[" "] = pre_tokenize(" a")[0].removesuffix("a")
            for letter in filter(str.isalpha, map(chr, _ALPHABET_CODE_POINTS)):
                mapped = "".join(pre_tokenize(f" {letter}")).removeprefix(space)
                if pre_tokenize(f" {letter}a{letter}") == [f"{space}{mapped}a{mapped}"]:
                    char_map[letter] = mapped
        letters = "".join(char_map).strip()
        pattern = re.compile(f" [{letters}]+" if letters else "(?!)")
        return pattern.fullmatch, str.maketrans(char_map), hf_tokenizer.model.tokenize


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> "Broadcast[CachingTokenizer]":
    """Validate and broadcast a tokenizer's ``.json`` file, which only needs to exist on the driver.

    The tokenizer must split text into words before merging. It is rejected if its tokens span
    fragments or it adds a space to every input, because encoding by fragment would then produce
    different ids from encoding the full text.
    """
    tokenizer = CachingTokenizer(Path(path).read_text("utf-8"))
    ids, _ = Fragments.of(pa.array([_PROBE_TEXT])).encode(tokenizer.encode_each)
    expected_ids = tokenizer.library.encode(_PROBE_TEXT, add_special_tokens=False).ids
    added_tokens = tokenizer.library.get_added_tokens_decoder().values()
    added_fragments = Fragments.of(
        pa.array([token.content for token in added_tokens], pa.string())
    )
    added_tokens_unsplit = len(added_fragments.values()) == len(added_tokens)
    if (
        ids.tolist() != expected_ids
        or not added_tokens_unsplit
        or any(token.rstrip for token in added_tokens)
    ):
        raise ConfigurationError(
            f"the tokenizer {path} does not encode words independently"
        )
    return spark.sparkContext.broadcast(tokenizer)
