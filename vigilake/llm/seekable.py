"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from vigilake.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_PAIR = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`; no record spans two frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int = 3) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        offset = len(self._pending)
        self._pending += record
        return len(self._entries), offset

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(_PAIR.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(_PAIR.pack(len(frame), len(self._pending)))
            self._pending.clear()


class SeekableReader:
    """Reads individual frames from a file finalized by `SeekableWriter`."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError("the file does not end with a plain seek table")
        seek_table = file.read_at(
            num_frames * _PAIR.size, footer_offset - num_frames * _PAIR.size
        )
        self._file = file
        self._starts = lengths_to_offsets(
            np.frombuffer(seek_table, "<u4")[::2]
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame, verifying its checksum."""
        start, stop = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))
