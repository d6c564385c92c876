"""Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from loanflow.errors import ReconciliationError

# Constants and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_ENTRY_WITH_CHECKSUM = struct.Struct("<II4x")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._sink.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._open_frame)))
        self._open_frame.clear()


class FrameReader:
    """Random-access reader that loads only the seek table and the requested frames."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.seek(0, 2) - _FOOTER.size
        if table_end < _HEADER.size:
            raise ReconciliationError("the file is too short to hold a seek table")
        num_frames, flags, magic = _FOOTER.unpack(self._read(table_end, _FOOTER.size))
        entry_struct = _ENTRY_WITH_CHECKSUM if flags & _HAS_CHECKSUMS else _ENTRY
        table_start = table_end - num_frames * entry_struct.size
        if magic != _SEEKABLE_MAGIC or table_start < _HEADER.size:
            raise ReconciliationError("the file does not end in a seek table")
        entries = entry_struct.iter_unpack(
            self._read(table_start, num_frames * entry_struct.size)
        )
        self._bounds = list(accumulate((size for size, _ in entries), initial=0))
        if self._bounds[-1] + _HEADER.size != table_start:
            raise ReconciliationError(
                "the seek table does not match the size of the file"
            )

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def frame(self, number: int) -> bytes:
        """Decompress a frame and verify its checksum."""
        start, end = self._bounds[number : number + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)
