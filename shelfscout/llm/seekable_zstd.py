"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table stores the frame sizes in a skippable frame, so any Zstandard decoder can read the file.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from shelfscout.llm.arrays import lengths_to_offsets

# Seek table magic numbers and struct layouts, from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_TABLE_HEADER_FORMAT = "<II"
SEEK_TABLE_ENTRY_FORMAT = "<II"
SEEK_TABLE_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Buffers whole records into frames, flushing each frame once it reaches ``frame_bytes``."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        footer = struct.pack(
            SEEK_TABLE_FOOTER_FORMAT, len(self._entries), 0, SEEKABLE_MAGIC
        )
        table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(SEEK_TABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._file.write(compressed)
        self._entries.append(
            struct.pack(SEEK_TABLE_ENTRY_FORMAT, len(compressed), len(self._frame))
        )
        self._frame.clear()


class SeekableReader:
    """Reads individual frames from a file written by ``SeekableWriter``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(SEEK_TABLE_FOOTER_FORMAT)
        table_end = file.size() - footer_size
        n_frames, flags, magic = struct.unpack(
            SEEK_TABLE_FOOTER_FORMAT, file.read_at(footer_size, table_end)
        )
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError(
                "The file does not end in a seek table; it may be cut off."
            )
        table_size = n_frames * struct.calcsize(SEEK_TABLE_ENTRY_FORMAT)
        table = np.frombuffer(file.read_at(table_size, table_end - table_size), "<u4")
        self._offsets = lengths_to_offsets(table[::2])

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
