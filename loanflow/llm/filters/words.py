"""Batch tokenization of texts into words: lower-cased runs of letters and combining marks."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanflow.llm.core.arrays import lengths_to_offsets

_SPACE = ord(" ")
# Maps word characters to lower case and all others to a space. Filled lazily; 0 means not cached.
_CASE_FOLD_TABLE = np.zeros(sys.maxunicode + 1, "<u4")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Word ``i`` is ``distinct[codes[i]]``.

    ``bounds`` holds the word offsets that delimit each text. ``starts`` and ``ends`` are code point
    offsets relative to the text containing the word.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize UTF-8 encoded texts. A text with no letters yields no words."""
        decoded = [
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        decoded = [text if any(map(str.isalpha, text)) else "" for text in decoded]
        folded = _fold(to_code_points(" ".join(["", *decoded, ""])))
        boundaries = np.flatnonzero(np.diff(folded != _SPACE))
        starts, ends = boundaries[::2], boundaries[1::2]

        normalized = pa.array([folded.tobytes().decode("utf-32-le").strip(" ")])
        words = (
            pc.ascii_split_whitespace(normalized)
            .flatten()[: len(starts)]
            .dictionary_encode()
        )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in decoded])
        bounds = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(bounds))
        codes = words.indices.to_numpy()
        return cls(
            words.dictionary, codes, bounds, starts - text_starts, ends - text_starts
        )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _fold(code_points: np.ndarray) -> np.ndarray:
    folded = _CASE_FOLD_TABLE[code_points]
    if folded.all():
        return folded
    for code_point in np.flatnonzero(np.bincount(code_points[folded == 0])).tolist():
        is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
        _CASE_FOLD_TABLE[code_point] = (
            ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
        )
    return _CASE_FOLD_TABLE[code_points]
