"""Ragged arrays, stored as a flat array of values plus row offsets.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, matching Arrow's layout for strings and lists.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map positions in the flat array to row indices."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def index_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    offsets = run_offsets(values)
    return np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a non-null Arrow string or binary array."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte spans, which may overlap, into an Arrow binary array."""
    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array([view[start:end].tobytes() for start, end in spans], pa.binary())


def chunk_rows(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(positions_to_rows(offsets, offsets[start] + max_size))
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    return chunk_rows(flatten_bytes(texts)[1], max_bytes)
