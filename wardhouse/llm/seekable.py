"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

    frame | frame | ... | skippable frame: the writer's index | skippable frame: seek table

The reader loads the table of frame sizes from the end of the file, then reads only the requested
frames. A standard Zstandard decoder ignores the skippable frames and returns all content in order.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from wardhouse.llm.words import lengths_to_offsets

# The format's magic numbers and little-endian layouts.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Appends compressed frames to a stream. Call `finish` to make the file readable."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, index: bytes) -> None:
        self._write(_pack_skippable_frame(_INDEX_MAGIC, index), b"")
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads individual frames from a finished file, raising `ValueError` on corrupt data.

    Attributes:
        sizes: Uncompressed size of each frame.
        index: Index bytes passed to `SeekableWriter.finish`.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        seek_table = _read_seek_table(file)
        self._bounds = lengths_to_offsets(seek_table[:, 0]).tolist()
        self._checksums = seek_table[:-1, 2]
        self.sizes = seek_table[:-1, 1].astype(np.int64)
        self.index = self._frame(len(self.sizes))[
            struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
        ]

    def read(self, frame_index: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame_index} is damaged: {error}") from error
        if _checksum(content) != self._checksums[frame_index]:
            raise ValueError(f"frame {frame_index} is damaged: its checksum differs")
        return content

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._bounds[frame_index : frame_index + 2]
        return self._file.read_at(end - start, start)


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    """Return the compressed size, uncompressed size and checksum of each frame."""
    footer_size = struct.calcsize(_FOOTER_FORMAT)
    table_end = max(file.size() - footer_size, 0)
    footer = file.read_at(footer_size, table_end).rjust(footer_size)
    num_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
    table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
    if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) or table_size > table_end:
        raise ValueError("the file does not end in a seek table")
    return np.frombuffer(
        file.read_at(table_size, table_end - table_size), "<u4"
    ).reshape(-1, 3)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
