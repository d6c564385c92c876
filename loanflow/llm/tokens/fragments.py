"""Split texts into fragments that can be deduplicated and encoded independently.

A fragment ends before a space or line feed that follows a visible character, and before a full
stop or comma that follows an ASCII letter. Common pre-tokenization patterns never match or look
behind across these boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loanflow.llm.core.arrays import to_binary_array, flatten_bytes

# Token ids are packed into binary values as little-endian uint32.
TOKEN_DTYPE = np.dtype("<u4")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_SPACE, _LINE_FEED, _FULL_STOP, _COMMA = b" \n.,"
_SENTENCE_TERMINATORS = list(b".!?")


@dataclass(frozen=True)
class Fragments:
    """A batch of texts split into fragments.

    ``bounds`` holds the byte offsets of the fragments in ``content``, and ``text_bounds`` holds the
    fragment offsets of the texts.
    """

    content: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Fragments":
        """Split non-null texts into fragments. An empty text produces none."""
        content, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True

        spaces = _find_byte_positions(content, _SPACE, _LINE_FEED)
        last_byte = content[spaces - 1]
        second_last_byte = content[spaces - 2]
        may_follow_space = (last_byte <= _SPACE) | (
            (last_byte >= 0x80) & np.isin(second_last_byte, _UNICODE_SPACE_BYTES)
        )
        is_boundary[spaces[~may_follow_space]] = True

        punctuation = _find_byte_positions(content, _FULL_STOP, _COMMA)
        prev_lower = content[punctuation - 1] | 0x20
        is_boundary[
            punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
        ] = True

        offsets = np.flatnonzero(is_boundary)
        return cls(content, offsets, np.searchsorted(offsets, text_offsets))

    def values(self) -> pa.Array:
        """Return all fragments in order."""
        return to_binary_array(self.content, self.bounds)

    def encode(
        self, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their offsets per fragment.

        ``encode_fn`` receives the distinct fragments and returns packed token ids for each.
        """
        dict_array = self.values().dictionary_encode()
        packed, offsets = flatten_bytes(
            encode_fn(dict_array.dictionary).take(dict_array.indices)
        )
        return packed.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize

    def sentence_starts(self) -> np.ndarray:
        """Return the indices of fragments that start a sentence.

        These begin with a line feed, or with a space that follows a sentence terminator.
        """
        inner_offsets = self.bounds[1:-1]
        first_byte = self.content[inner_offsets]
        prev_byte = self.content[inner_offsets - 1]
        follows_terminator = (first_byte == _SPACE) & np.isin(
            prev_byte, _SENTENCE_TERMINATORS
        )
        return np.flatnonzero(follows_terminator | (first_byte == _LINE_FEED)) + 1


def _find_byte_positions(content: np.ndarray, byte_a: int, byte_b: int) -> np.ndarray:
    """Return the positions of either byte value, skipping the first two bytes of ``content``."""
    return np.flatnonzero((content[2:] == byte_a) | (content[2:] == byte_b)) + 2
