"""Maximal scoring segments of a sequence and their statistical significance.

The algorithm is from Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
Subsequences" (ISMB 1999). The statistics are from Karlin and Altschul (PNAS 1990 and 1993).
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from loanflow.llm.core.arrays import positions_to_rows, run_offsets


class Segments(NamedTuple):
    """Segments from ``first`` to ``last`` inclusive, with their ``row`` and ``score``."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


class _Candidate(NamedTuple):
    first: int
    last: int
    before: float
    after: float
    # Index of the nearest earlier candidate with a lower starting prefix sum, or -1.
    lower: int


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find each row's highest-scoring segment, then recursively those to its left and right."""
    positive_idx = np.flatnonzero(scores > 0)
    rows = positions_to_rows(offsets, positive_idx)
    segments = []
    for low, high in pairwise(run_offsets(rows)):
        row, start = rows[low], offsets[rows[low]]
        indices = positive_idx[low:high] - start
        prefix_sums = np.append(0.0, np.cumsum(scores[start : offsets[row + 1]]))
        steps = zip(
            indices.tolist(),
            prefix_sums[indices].tolist(),
            prefix_sums[indices + 1].tolist(),
        )
        segments += [
            (row, start + c.first, start + c.last, c.after - c.before)
            for c in _scan_candidates(steps)
        ]
    *indices, score = np.array(segments, np.float64).reshape(-1, 4).T
    return Segments(*(column.astype(np.int64) for column in indices), score.copy())


def _scan_candidates(steps) -> list[_Candidate]:
    """Build segments in one pass over each positive score's index and surrounding prefix sums."""
    stack: list[_Candidate] = []
    for index, before, after in steps:
        first, lower = index, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].before >= before:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].after >= after:
                break
            merged = stack[lower]
            del stack[lower:]
            first = merged.first
            before = merged.before
            lower = merged.lower
        stack.append(_Candidate(first, index, before, after, lower))
    return stack


@dataclass(frozen=True)
class ExtremeValues:
    """Null model: expect ``rate * n * exp(-decay * s)`` segments over score ``s`` in ``n`` tokens.

    The maximum segment score therefore follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, segments: int, total_score: float, tokens: int) -> "ExtremeValues":
        """Fit by maximum likelihood on clean text. A pseudocount handles text with no segments."""
        return cls((segments + 1) / (tokens + 1), (segments + 1) / (total_score + 1))

    def surprise(self, scores: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each segment score, given its text's token count."""
        return self.decay * scores - np.log(self.rate * tokens)
