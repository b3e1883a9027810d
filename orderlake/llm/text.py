"""Whole texts as UTF-8 bytes, read in blocks so that very long texts stay cheap."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SPACE = b" \t\n\r\x0b\x0c"
BLOCK_BYTES = 1 << 20


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null reads as empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """The text in stretches of about ``size`` bytes, cut at ASCII white space only."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and text[end] not in SPACE:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]
