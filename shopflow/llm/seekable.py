"""Compressed files from which any range of bytes can be read on its own.

A file is a row of independent zstandard frames, each holding the same number
of content bytes (the last may hold fewer), and a seek table in a skippable
frame at the end: per frame its compressed size, its content size and the low
32 bits of the content's xxh64 checksum. Ordinary zstandard tools can
decompress the file as a whole.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import xxhash
import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_HEADER = struct.Struct("<II")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    def __init__(self, file: BinaryIO, frame_bytes: int) -> None:
        self.file, self.frame_bytes = file, frame_bytes
        self.pending = bytearray()
        self.entries: list[tuple[int, int, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def write(self, content: bytes) -> None:
        self.pending += content
        whole = len(self.pending) // self.frame_bytes * self.frame_bytes
        for at in range(0, whole, self.frame_bytes):
            self._frame(bytes(self.pending[at:at + self.frame_bytes]))
        del self.pending[:whole]

    def _frame(self, content: bytes) -> None:
        frame = self.compressor.compress(content)
        self.file.write(frame)
        self.entries.append((len(frame), len(content), _checksum(content)))

    def finish(self) -> None:
        """Write what is pending and the seek table; the file itself is left open."""
        if self.pending:
            self._frame(bytes(self.pending))
            self.pending.clear()
        table = b"".join(_ENTRY.pack(*e) for e in self.entries)
        table += _FOOTER.pack(len(self.entries), WITH_CHECKSUMS, SEEK_TABLE_MAGIC)
        self.file.write(_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        size = file.seek(0, 2)
        file.seek(size - _FOOTER.size)
        frames, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != SEEK_TABLE_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        file.seek(size - _FOOTER.size - frames * _ENTRY.size)
        self.frames, at = [], 0
        for stored, content, check in _ENTRY.iter_unpack(file.read(frames * _ENTRY.size)):
            self.frames.append((at, stored, content, check))
            at += stored
        self.frame_bytes = self.frames[0][2] if self.frames else 1
        self.decompressor = zstandard.ZstdDecompressor()
        self.last: tuple[int, bytes] = (-1, b"")

    def _content(self, number: int) -> bytes:
        if self.last[0] != number:
            at, stored, _, check = self.frames[number]
            self.file.seek(at)
            content = self.decompressor.decompress(self.file.read(stored))
            if _checksum(content) != check:
                raise ValueError(f"frame {number} is damaged: its checksum differs")
            self.last = (number, content)
        return self.last[1]

    def read(self, start: int, length: int) -> bytes:
        """`length` bytes of content from `start`; only the frames that hold them are decompressed."""
        if not length:
            return b""
        first, last = start // self.frame_bytes, (start + length - 1) // self.frame_bytes
        content = b"".join(self._content(i) for i in range(first, last + 1))
        return content[start - first * self.frame_bytes:][:length]
