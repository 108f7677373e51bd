"""The Zstandard seekable format: independent frames, followed by a skippable frame that lists their sizes.

Any Zstandard tool can decompress the whole file. The seek table in the footer allows random access to each frame.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # magic number, size of the rest of the table
_ENTRY_FORMAT = "<II"  # compressed and decompressed size of a frame
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic number


class SeekableWriter:
    """Appends compressed frames to a file, followed by their seek table."""

    def __init__(self, file: BinaryIO, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def write_frame(self, content: bytes) -> int:
        """Append a frame and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )


class SeekableReader:
    """Reads individual frames using the seek table at the end of the file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        file.seek(-footer_size, os.SEEK_END)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, file.read(footer_size))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        file.seek(-footer_size - table_size, os.SEEK_END)
        self._starts = [
            0,
            *accumulate(
                size
                for size, _ in struct.iter_unpack(_ENTRY_FORMAT, file.read(table_size))
            ),
        ]

    def read_frame(self, index: int) -> bytes:
        """Return a frame's decompressed content. Raises if a corrupt frame fails its checksum."""
        self._file.seek(self._starts[index])
        return self._decompressor.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
