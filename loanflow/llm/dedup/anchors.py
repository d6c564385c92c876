"""Anchors (minimizers), used to partition suffixes without reading any other text.

A window is a fixed-length substring at any position in a text. Its anchor is the minimum hash of
the shorter substrings it contains. Equal windows therefore have equal anchors, and adjacent windows
usually share an anchor, so a run of them can be shuffled as a single substring. Hash collisions are
harmless: they only group unrelated windows together.
"""

from typing import NamedTuple

import numpy as np

from loanflow.llm.core.arrays import positions_to_rows

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)
_WINDOWS_PER_BATCH = 2**16
_MAX_MERGED_WINDOWS = 256


class AnchorRuns(NamedTuple):
    """Runs of windows in a ``text`` that share an anchor and start within ``[first, stop)``.

    A run can contain duplicate windows only if its anchor repeats, as flagged by ``recurs``.
    """

    anchor: np.ndarray
    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_length: int, anchor_length: int
) -> AnchorRuns:
    """Group each text's windows into anchor runs, with every window in exactly one run."""
    text_stops = np.maximum(offsets[1:] - window_length + 1, offsets[:-1])
    breaks = np.column_stack([offsets[:-1], text_stops]).ravel()
    batch_runs = [np.empty((4, 0), np.int64)]
    for low in range(0, len(data) - window_length + 1, _WINDOWS_PER_BATCH):
        high = min(low + _WINDOWS_PER_BATCH, len(data) - window_length + 1)
        batch_breaks = breaks[slice(*np.searchsorted(breaks, [low, high]))] - low
        batch_data = data[low : high + window_length - 1]
        anchors, boundaries, recurs = _runs(
            batch_data, batch_breaks, window_length, anchor_length
        )
        batch_runs.append(
            np.stack([anchors, boundaries[:-1] + low, boundaries[1:] + low, recurs])
        )
    anchors, starts, stops, recurs = np.concatenate(batch_runs, axis=1)
    row_ids = positions_to_rows(offsets, starts)
    runs = AnchorRuns(
        anchors,
        row_ids,
        starts - offsets[row_ids],
        stops - offsets[row_ids],
        recurs.astype(bool),
    )
    within_text = starts < text_stops[row_ids]
    return AnchorRuns(*(column[within_text] for column in runs))


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group and return them in sorted order."""
    start_keys = np.sort(group_ids << 32 | starts)
    stop_keys = np.sort(group_ids << 32 | stops)
    is_gap = np.ones(len(group_ids) + 1, bool)
    is_gap[1:-1] = start_keys[1:] > stop_keys[:-1]
    start_keys = start_keys[is_gap[:-1]]
    stop_keys = stop_keys[is_gap[1:]]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, stop_keys & 0xFFFFFFFF


def _runs(
    data: np.ndarray, breaks: np.ndarray, window_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = _hash_windows(data, anchor_length)
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window_length - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

    must_break = np.zeros(len(minimizers), bool)
    must_break[breaks] = must_break[0] = True
    changes = np.flatnonzero(
        must_break | np.append(False, minimizers[1:] != minimizers[:-1])
    )
    anchors = hashes[(minimizers[changes] & _POSITION_MASK).view(np.int64)].view(
        np.int64
    )
    # In periodic text the anchor changes position but not value. Merge such runs, up to a limit.
    is_start = must_break[changes]
    is_start[1:] |= (anchors[1:] != anchors[:-1]) | (
        np.diff(changes // _MAX_MERGED_WINDOWS) > 0
    )
    return (
        anchors[is_start],
        np.append(changes[is_start], len(minimizers)),
        np.append(~is_start[1:], False)[is_start],
    )


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for shift in _doubling_shifts(length):
        hashes = hashes[:-shift] * _HASH_MULTIPLIER + hashes[shift:]
        hashes ^= hashes >> np.uint64(29)
    return hashes * _HASH_MULTIPLIER


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from one element to ``width``."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
