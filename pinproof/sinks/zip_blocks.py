"""Assemble a ZIP archive from blocks that other tasks have already compressed.

Deflate blocks that end with a full flush can be concatenated, so the task that writes an archive
only copies bytes. ``zipfile`` does not accept precompressed input, so the ZIP records are written
manually.
"""

import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

_END_OF_STREAM = b"\x03\x00"
_UINT32_MAX = 0xFFFFFFFF
_CRC_POLYNOMIAL = 0xEDB88320
_X_TO_THE_EIGHTH = 1 << 23
# Flags (sizes follow the data), method (deflate), time and date (1 January 1980).
_ENTRY_SETTINGS = struct.pack("<4H", 0x08, 8, 0, 0x21)


class Block(NamedTuple):
    """Compressed bytes, with the size and CRC-32 of the uncompressed data."""

    data: bytes
    size: int
    crc: int


def deflate(raw: bytes) -> Block:
    """Compress bytes into a block that can be concatenated with others in one ZIP entry."""
    compressor = zlib.compressobj(level=3, wbits=-zlib.MAX_WBITS)
    data = compressor.compress(raw) + compressor.flush(zlib.Z_FULL_FLUSH)
    return Block(data, len(raw), zlib.crc32(raw))


def inflate(block: Block) -> bytes:
    return zlib.decompressobj(wbits=-zlib.MAX_WBITS).decompress(block.data)


def _extend_crc(crc: int, block: Block) -> int:
    """Combine a running CRC-32 with the next block's, without reading the block's data.

    A CRC is a polynomial, and each appended byte multiplies it by x^8. Exponentiation by squaring
    applies the factor for the whole block in O(log size) steps.
    """
    factor = _X_TO_THE_EIGHTH
    for bit in range(block.size.bit_length()):
        if block.size >> bit & 1:
            crc = _multiply_polynomials(crc, factor)
        factor = _multiply_polynomials(factor, factor)
    return crc ^ block.crc


def _multiply_polynomials(left: int, right: int) -> int:
    """Multiply two polynomials modulo the CRC polynomial, with x^0 in the most significant bit."""
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ _CRC_POLYNOMIAL * (right & 1)
    return product


class ZipAssembler:
    """Writes ZIP entries to a stream, which does not have to be seekable."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._directory: list[bytes] = []

    def add(self, name: str, blocks: Iterable[Block]) -> None:
        """Write one entry by concatenating ``blocks`` in order."""
        write = self._stream.write
        name_bytes = name.encode()
        offset = self._stream.tell()
        write(
            struct.pack(
                "<4sH8s12x2H", b"PK\3\4", 20, _ENTRY_SETTINGS, len(name_bytes), 0
            )
            + name_bytes
        )
        crc = 0
        size = 0
        compressed_size = len(_END_OF_STREAM)
        for block in blocks:
            write(block.data)
            crc = _extend_crc(crc, block)
            size = size + block.size
            compressed_size = compressed_size + len(block.data)
        descriptor_format = (
            "<4sI2Q" if max(size, compressed_size) >= _UINT32_MAX else "<4s3I"
        )
        write(
            _END_OF_STREAM
            + struct.pack(descriptor_format, b"PK\7\x08", crc, compressed_size, size)
        )

        version, extra = 20, b""
        if max(size, compressed_size, offset) >= _UINT32_MAX:
            version = 45
            extra = struct.pack("<2H3Q", 1, 24, size, compressed_size, offset)
            size = compressed_size = offset = _UINT32_MAX
        header = struct.pack("<4s2H8s", b"PK\1\2", version, version, _ENTRY_SETTINGS)
        metadata = struct.pack(
            "<3I2H10xI", crc, compressed_size, size, len(name_bytes), len(extra), offset
        )
        self._directory.append(header + metadata + name_bytes + extra)

    def finish(self) -> None:
        """Write the central directory and end records to finalize the archive."""
        write = self._stream.write
        start = self._stream.tell()
        count = len(self._directory)
        directory = b"".join(self._directory)
        size = len(directory)
        write(directory)
        if start >= _UINT32_MAX:
            write(
                struct.pack(
                    "<4sQ2H8x4Q", b"PK\6\6", 44, 45, 45, count, count, size, start
                )
            )
            write(struct.pack("<4s4xQI", b"PK\6\7", start + size, 1))
        write(
            struct.pack(
                "<4s4x2H2I2x", b"PK\5\6", count, count, size, min(start, _UINT32_MAX)
            )
        )
