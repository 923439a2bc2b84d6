"""Words of whole texts, cut by one translation of their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PIECE_BYTES = 1 << 20
LETTERS = bytes(range(ord("a"), ord("z") + 1))
DIGITS = b"0123456789"


def word_table(kept: bytes) -> bytes:
    """A 256-byte table that lower-cases A to Z, then blanks all ASCII bytes but ``kept``."""
    lower = bytes(range(256)).lower()
    return bytes(byte if byte in kept or byte >= 128 else ord(" ") for byte in lower)


def cut_words(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists from about a megabyte each."""
    text = text.translate(table)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null is an empty text."""
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""
