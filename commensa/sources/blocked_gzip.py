"""Locate and measure blocks in blocked gzip (BGZF), the format ``bgzip`` writes for random access to large files.

A BGZF file is a series of gzip members (*blocks*) of at most 64 KB. Each stores its compressed size in its header and
its uncompressed size in its last four bytes. A plain gzip member is treated as part of the preceding block.
"""

import math
import re
import zlib
from typing import BinaryIO

# Gzip magic, deflate method and FEXTRA flag; MTIME, XFL and OS; the "BC" subfield holding the block size minus one.
_HEADER_PATTERN = re.compile(rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00(..)", re.DOTALL)
_HEADER_BYTES = 18
_CHUNK_BYTES = 16 << 10


def block_length(file: BinaryIO, offset: int) -> int:
    """Return the compressed size of the block at ``offset``, or 0 if no block starts there."""
    file.seek(offset)
    header = _HEADER_PATTERN.match(file.read(_HEADER_BYTES))
    return int.from_bytes(header[1], "little") + 1 if header else 0


def find_first_block(file: BinaryIO, start: int, stop: int) -> int | None:
    """Return the offset of the first block starting in ``[start, stop)``, or ``None`` if there is none."""
    for offset in range(start, stop, _CHUNK_BYTES):
        file.seek(offset)
        if not (
            chunk := file.read(min(_CHUNK_BYTES, stop - offset) + _HEADER_BYTES - 1)
        ):
            break
        if header := _HEADER_PATTERN.search(chunk):
            return offset + header.start()
    return None


def uncompressed_size(
    file: BinaryIO, offset: int, stop: int, enough: float = math.inf
) -> int:
    """Sum the uncompressed sizes from the block at ``offset`` up to the first block starting at or after ``stop``.

    Stops early once the total reaches ``enough``.
    """
    total = 0
    while total < enough:
        if not (compressed_size := block_length(file, offset)):
            compressed_size, n_uncompressed = _measure_gzip_member(file, offset)
        elif offset < stop:
            file.seek(offset + compressed_size - 4)
            n_uncompressed = int.from_bytes(file.read(4), "little")
        else:
            break
        if not compressed_size:
            break
        offset = offset + compressed_size
        total = total + n_uncompressed
    return total


def _measure_gzip_member(file: BinaryIO, offset: int) -> tuple[int, int]:
    """Decompress the gzip member at ``offset`` to find its compressed and uncompressed sizes. Both are 0 at EOF."""
    file.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    n_compressed = 0
    n_uncompressed = 0
    while not decompressor.eof and (chunk := file.read(_CHUNK_BYTES)):
        n_compressed = n_compressed + len(chunk)
        n_uncompressed = n_uncompressed + len(decompressor.decompress(chunk))
    return n_compressed - len(decompressor.unused_data), n_uncompressed
