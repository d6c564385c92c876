"""Vectorized byte-level BPE merges over batches of words."""

import base64
import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanflow.errors import ConfigurationError
from loanflow.llm.core.arrays import (
    to_binary_array,
    flatten_bytes,
    index_in_run,
    run_offsets,
)
from loanflow.llm.tokens.fragments import TOKEN_DTYPE

_NONE = -1


class Vocabulary:
    """A BPE vocabulary and its merge rules. A token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigurationError(
                "a byte-level vocabulary needs a token for every byte"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merges = sorted(
            (pair[0] << 32 | pair[1], rank)
            for token, rank in ranks.items()
            if (pair := _find_last_merge(token, ranks))
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NONE)]).T.copy()

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if it has no merge rule."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """Return the final pair merged to form ``token``, if any. No other pair can produce it."""
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        pairs = [left + right for left, right in pairwise(parts)]
        candidates = [
            (ranks[pair], pos) for pos, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return None
        _, pos = min(candidates)
        parts[pos : pos + 2] = [pairs[pos]]
    if len(parts) < 2:
        return None
    if any(len(part) > 1 and ranks[part] > ranks[token] for part in parts):
        raise ConfigurationError(
            f"the ranks are no merge order: {token!r} precedes a part of it"
        )
    return ranks[parts[0]], ranks[parts[1]]


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode non-empty words as packed token ids. A word in the vocabulary maps to its own id."""
    content, offsets = flatten_bytes(words)
    merger = _BytePairMerger(vocabulary, content, offsets)
    while merger.due:
        merger.merge_next()
    positions = np.flatnonzero(merger.token != _NONE)
    merged = to_binary_array(
        merger.token[positions].astype(TOKEN_DTYPE), np.searchsorted(positions, offsets)
    )
    ids = np.arange(len(vocabulary.tokens) + 1)
    exact_matches = to_binary_array(ids.astype(TOKEN_DTYPE), ids).take(
        pc.index_in(words, vocabulary.tokens)
    )
    return pc.coalesce(exact_matches, merged)


class _BytePairMerger:
    """Store words as linked lists of tokens, with an inverted index from pairs to positions.

    The index is keyed by merge rank and uses lazy deletion: stale entries are skipped when their
    rank is processed. A single sentinel position marks the boundaries of every word.
    """

    def __init__(self, vocabulary: Vocabulary, content: np.ndarray, bounds: np.ndarray):
        sentinel = len(content)
        self.token = np.append(vocabulary.byte_ids[content], _NONE)
        self.due: list[int] = []
        self._vocabulary = vocabulary
        self._next = np.arange(1, sentinel + 2)
        self._previous = np.arange(-1, sentinel)
        self._next[bounds[1:] - 1] = self._next[sentinel] = self._previous[
            bounds[:-1]
        ] = sentinel
        self._pair_at = np.full(sentinel + 1, _NONE)
        self._index: dict[int, list[np.ndarray]] = {}
        self._file(np.arange(sentinel))

    def merge_next(self) -> None:
        """Apply the lowest-ranked pending merge to all words and index the resulting pairs."""
        rank = heapq.heappop(self.due)
        positions = np.concatenate(self._index.pop(rank))
        positions = positions[self._pair_at[positions] == rank]
        if not len(positions):
            return
        if self.token[positions[0]] == self.token[self._next[positions[0]]]:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next[positions]
        self.token[positions] = rank
        self.token[right_positions] = self._pair_at[right_positions] = _NONE
        self._next[positions] = self._next[right_positions]
        self._previous[self._next[positions]] = positions
        prev_positions = self._previous[positions]
        self._file(
            np.concatenate(
                [prev_positions[self.token[prev_positions] != rank], positions]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical tokens, starting with the leftmost."""
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[index_in_run(np.cumsum(is_run_start)) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.merged(
            self.token[positions], self.token[self._next[positions]]
        )
        self._pair_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        offsets = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self.due, rank)
            self._index[rank].append(positions[start:stop])
