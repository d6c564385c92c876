"""Suffix array construction using the difference cover {1, 2} modulo 3 (DC3).

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (JACM 2006).
This implementation stops recursing once the ranks cover the requested prefix depth.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets sorted by their first ``depth`` symbols. Symbols must be positive."""
    size = len(symbols)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    # The sample may include the empty suffix, which separates the two halves in the recursion.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, ranks = _rank_tuples(text[sample], text[1:][sample], text[2:][sample])
    if depth > 3 and ranks.max(initial=0) < len(sample):
        order = sort_suffixes(ranks, -(-depth // 3))
    return _merge_nonsample_suffixes(text, size, sample[order], order < (size + 2) // 3)


def find_later_occurrences(
    content: np.ndarray, is_valid_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted valid starts whose ``length`` bytes also occur at an earlier valid start.

    Suffixes that share a prefix of this length are contiguous in the suffix array, so comparing
    adjacent prefixes finds every group of equal substrings.
    """
    suffixes = sort_suffixes(content.astype(np.int64) + 1, length)
    starts = suffixes[is_valid_start[suffixes]]
    prefixes = sliding_window_view(content, length)[starts]
    is_group_start = np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
    first_occurrences = np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
    return np.sort(starts[starts != first_occurrences[np.cumsum(is_group_start) - 1]])


def _merge_nonsample_suffixes(
    text: np.ndarray, size: int, sample: np.ndarray, is_mod1: np.ndarray
) -> np.ndarray:
    """Merge the suffixes at offsets 0 mod 3 into the sorted sample; ``is_mod1`` marks 1 mod 3.

    Advancing both compared suffixes by one or two symbols puts them in the sample, where their
    ranks break the tie.
    """
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    rank[size] = 0
    symbol_order, _ = _sort_tuples(text[sample[is_mod1] - 1])
    mod0 = (sample[is_mod1] - 1)[symbol_order]
    is_nonempty = sample < size
    mod1 = sample[is_mod1 & is_nonempty]
    mod2 = sample[~is_mod1]

    symbol_and_rank = text[:-1] * (size + 1) + rank[1:]
    # Advancing by one symbol maps a mod0 suffix to mod1, and a mod2 suffix to mod0.
    num_mod1_before = _count_below(symbol_and_rank[mod1], symbol_and_rank[mod0])
    rank[_interleave(mod1, mod0, num_mod1_before)] = np.arange(
        1, len(mod1) + len(mod0) + 1
    )
    symbol_and_rank = text[:-1] * (size + 1) + rank[1:]
    num_mod2_before = _count_below(symbol_and_rank[mod2], symbol_and_rank[mod0])
    return _interleave(sample[is_nonempty], mod0, num_mod1_before + num_mod2_before)


def _count_below(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Count the keys smaller than each query.

    Both inputs are sorted, except among suffixes tied up to the depth, whose order is arbitrary.
    """
    return np.searchsorted(np.maximum.accumulate(keys), np.maximum.accumulate(queries))


def _interleave(
    left: np.ndarray, right: np.ndarray, insertion_points: np.ndarray
) -> np.ndarray:
    merged = np.full(len(left) + len(right), -1)
    merged[insertion_points + np.arange(len(right))] = right
    merged[np.flatnonzero(merged < 0)] = left
    return merged


def _rank_tuples(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the tuples and their 1-based dense ranks."""
    order, differs_from_prev = _sort_tuples(*columns)
    ranks = np.ones(len(order), np.int64)
    ranks[order[1:]] += np.cumsum(differs_from_prev)
    return order, ranks


def _sort_tuples(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and whether each sorted tuple differs from the previous one."""
    size = len(columns[0])
    value_bits = max(int(c.max(initial=0)) for c in columns).bit_length()
    index_bits = size.bit_length()
    if value_bits * len(columns) + index_bits > 63:
        order = np.lexsort(columns[::-1])
        return order, np.any([np.diff(column[order]) for column in columns], axis=0)
    # Sorting packed integers directly is several times faster than an argsort.
    packed = np.arange(size)
    for i, column in enumerate(reversed(columns)):
        packed |= column << (index_bits + i * value_bits)
    packed.sort()
    return packed & ((1 << index_bits) - 1), np.diff(packed >> index_bits) != 0
