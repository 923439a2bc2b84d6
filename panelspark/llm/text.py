"""Whole texts of an Arrow batch as byte arrays, with the boundaries and hashes of their words.

The helpers work on slices of about half a megabyte, so their memory does not depend
on the batch; only a single text that is longer makes its slice longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
#: Sums of powers can agree for different words of a thousand regular letters, so long words are hashed otherwise.
LONG_WORD = 256

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64)


class Slice(NamedTuple):
    """Consecutive texts of a batch: their bytes, and where each of them starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Alphabet(NamedTuple):
    """Which bytes belong to words, and what each byte counts as when words are compared."""

    member: np.ndarray
    folded: np.ndarray


class Words(NamedTuple):
    """Byte ranges of the words of a slice; text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def alphabet(separators: bytes, fold_case: bool = False) -> Alphabet:
    """Words are runs of all bytes but ``separators``; ``fold_case`` lower-cases A to Z."""
    member = np.ones(256, bool)
    member[np.frombuffer(separators, np.uint8)] = False
    folded = np.arange(256, dtype=np.uint8)
    if fold_case:
        folded[65:91] += 32
    return Alphabet(member, folded)


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of whole texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, content = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first : last + 1]
        yield Slice(first, data[own[0] : own[-1]], own - own[0])
        first = last


def find_words(part: Slice, letters: Alphabet) -> Words:
    """Boundaries of all words; no word reaches over the end of its text."""
    inside = letters.member[part.data]
    size = len(inside)
    follows = np.zeros(size + 1, bool)
    follows[1:] = inside
    follows[part.offsets] = False
    leads = np.zeros(size + 1, bool)
    leads[:-1] = inside
    leads[part.offsets] = False
    starts = np.flatnonzero(inside & ~follows[:-1])
    ends = np.flatnonzero(inside & ~leads[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, np.uint64(base))
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


@cache
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _long_powers(SLICE_BYTES + 1)


def _long_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for places up to ``count``."""
    return _powers(int(_MULTIPLIER), count), _powers(pow(int(_MULTIPLIER), -1, 2**64), count)


def hash_words(part: Slice, words: Words, letters: Alphabet) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    size = len(part.data)
    powers, inverses = _slice_powers() if size <= SLICE_BYTES else _long_powers(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[letters.folded][part.data] * powers[:size], out=sums[1:])
    hashes = mix((sums[words.ends] - sums[words.starts]) * inverses[words.starts])
    for place in np.flatnonzero(words.ends - words.starts >= LONG_WORD):
        word = letters.folded[part.data[words.starts[place] : words.ends[place]]]
        hashes[place] = int.from_bytes(blake2b(word.tobytes(), digest_size=8).digest(), "little")
    return hashes


def hash_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows that lie in one text, and the word each starts at."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(hashes) - width + 1
    windows = np.zeros(count, np.uint64)
    for step in range(width):
        windows = (windows + hashes[step : step + count]) * _MULTIPLIER
    ends = np.repeat(bounds[1:], np.diff(bounds))[:count]
    starts = np.flatnonzero(np.arange(count) + width <= ends)
    return mix(windows[starts]), starts


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
