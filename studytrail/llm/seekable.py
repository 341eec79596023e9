"""The Zstandard seekable format: independent frames, then a skippable frame with their sizes.

Any Zstandard tool can decompress such a file sequentially. The trailing seek table also allows
random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# The format's magic numbers and layouts, all little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<II"  # compressed size, decompressed size
_FOOTER_FORMAT = "<IBI"  # frame count, flags, magic


class SeekableWriter:
    """Packs records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if self._frame and len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._frame)
        self._frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(compressed), len(self._frame))
        )
        self._frame = bytearray()


class SeekableReader:
    """Reads records using the seek table, caching only the most recently read frame."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._number, self._frame = None, b""

        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        table_end = max(file.size() - footer_bytes, 0)
        footer = file.read_at(footer_bytes, table_end).rjust(footer_bytes)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file doesn't end in a plain seek table")
        table_bytes = n_frames * struct.calcsize(_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            _ENTRY_FORMAT, file.read_at(table_bytes, table_end - table_bytes)
        )
        self._starts = list(accumulate((size for size, _ in entries), initial=0))

    def read(self, frame: int, offset: int, length: int) -> bytes:
        """Read the record at the frame and offset returned by ``SeekableWriter.append``."""
        if frame != self._number:
            start = self._starts[frame]
            end = self._starts[frame + 1]
            self._frame = self._decompressor.decompress(
                self._file.read_at(end - start, start)
            )
            self._number = frame
        return self._frame[offset : offset + length]
