"""Tokenizing each distinct word once.

Tokenizers whose pre-tokens end at white space or take one leading space with
them treat a text as the sequence of its space-led words: cutting a text before
every single space that a visible character follows never cuts a pre-token. A
word's tokens can then be remembered and reused for all later texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_LOOSE_SPACE = re.compile(r" (?:\s|$)")
_CUT = re.compile(r" (?=\S)")

MAX_BYTES = 64 << 20
#: What a remembered chunk takes beside its characters and its value: two objects and a place in a dictionary.
ENTRY_BYTES = 200


def cut(text: str) -> list[str]:
    """Split before each space that a visible character follows, without that space."""
    return _CUT.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")


class ChunkMemo:
    """Values of text chunks, computed in batches by ``compute`` and remembered.

    All chunks but the first of a text begin with one space and a visible character.
    They go to ``compute_led``, if it is given, which may treat a list of them as one
    text. The memo forgets everything when it takes more than about ``limit`` bytes, which
    never changes a value.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        compute_led: Callable[[list[str]], Sequence] | None = None,
        limit: int = MAX_BYTES,
    ):
        self._compute = compute
        self._compute_led = compute_led or compute
        self._limit = limit
        self._size = 0
        self._first: dict[str, object] = {}
        self._later: dict[str, object] = {}

    def _learn_first(self, wanted: set[str]) -> None:
        new = list(wanted - self._first.keys())
        self._size += sum(map(len, new)) + len(new) * ENTRY_BYTES
        self._first.update(zip(new, self._compute(new), strict=True))

    def _learn_later(self, wanted: set[str]) -> None:
        new = list(wanted - self._later.keys())
        self._size += sum(map(len, new)) + len(new) * ENTRY_BYTES
        self._later.update(zip(new, self._compute_led([" " + chunk for chunk in new]), strict=True))

    def forget(self) -> None:
        """Give the memory back; later values are computed anew."""
        self._first.clear()
        self._later.clear()
        self._size = 0

    def values(self, texts: list[str]) -> Iterator[list]:
        """For each text the values of its chunks, in order."""
        if self._size > self._limit:
            self.forget()
        chunks = [cut(text) for text in texts]
        self._learn_first({own[0] for own in chunks})
        self._learn_later({word for own in chunks for word in own[1:]})
        later = self._later.__getitem__
        for own in chunks:
            yield [self._first[own[0]], *map(later, own[1:])]


def text_groups(texts: list[str], max_chars: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``max_chars`` characters."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= max_chars:
            yield group
            group, size = [], 0
    if group:
        yield group
