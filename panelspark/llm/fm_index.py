"""A full-text index over word numbers: Burrows-Wheeler transform, wavelet-matrix ranks, sampled positions."""

from __future__ import annotations

import numpy as np

_SAMPLE = 16


class _Ranks:
    """Counts of set bits before any place of a bit vector."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.zeros(len(self._words), np.int64)
        np.cumsum(np.bitwise_count(self._words)[:-1], out=self._before[1:])
        self.zeros = len(bits) - int(bits.sum())

    def __call__(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & mask)


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling. Each 0 counts as a symbol of its own, ordered by place."""
    size = len(symbols)
    breaks = symbols == 0
    ranks = np.where(breaks, np.cumsum(breaks) - 1, symbols + (breaks.sum() - 1))
    reach = 1
    while True:
        following = np.zeros(size, np.int64)
        following[:-reach] = ranks[reach:] + 1
        keys = ranks * (size + int(ranks.max()) + 2) + following if reach < size else ranks
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        fresh = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        ranks = np.empty(size, np.int64)
        ranks[order] = fresh
        if fresh[-1] == size - 1:
            return order
        reach *= 2


class FmIndex:
    """Finds patterns of word numbers in a sequence of them; 0 ends a stretch and is in no pattern."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        self._size = len(symbols)
        order = _suffix_order(symbols)
        self._previous = symbols[order - 1]
        counts = np.bincount(symbols)
        self._first = np.concatenate([[0], np.cumsum(counts)])
        #: A walk back through the text ends at a sampled place or where a stretch begins.
        self._known = (order % _SAMPLE == 0) | (self._previous == 0)
        self._known_before = _Ranks(self._known)
        self._positions = order[self._known]
        self._levels = []
        rest = self._previous
        for level in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bits = rest >> level & 1
            self._levels.append((level, _Ranks(bits)))
            rest = np.concatenate([rest[bits == 0], rest[bits == 1]])
        self._bottom = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, ranks in self._levels:
            ones = ranks(places)
            places = np.where(symbols >> level & 1, ranks.zeros + ones, places - ones)
        return places

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row of the suffix that starts one symbol earlier, with ``symbols`` in front."""
        return self._first[symbols] + self._descend(symbols, rows) - self._bottom[symbols]

    def find(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the pattern's row, and the place where it starts.

        ``patterns`` has a row per pattern, filled from the left; numbers that the
        text lacks are allowed.
        """
        alive = np.flatnonzero((lengths > 0) & (patterns.max(axis=1, initial=0) < len(self._bottom)))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), self._size)
        done = []
        for step in range(patterns.shape[1]):
            ended = lengths[alive] == step
            done.append((alive[ended], low[ended], high[ended]))
            alive, low, high = alive[~ended], low[~ended], high[~ended]
            symbols = patterns[alive, lengths[alive] - 1 - step]
            low, high = self._step_back(symbols, low), self._step_back(symbols, high)
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
        done.append((alive, low, high))
        found, low, high = (np.concatenate(parts) for parts in zip(*done, strict=True))
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
        return np.repeat(found, sizes), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places = np.zeros(len(rows), np.int64)
        open_rows, walked = np.arange(len(rows)), 0
        while len(rows):
            known = self._known[rows]
            places[open_rows[known]] = self._positions[self._known_before(rows[known])] + walked
            rows, open_rows = rows[~known], open_rows[~known]
            rows = self._step_back(self._previous[rows], rows)
            walked += 1
        return places
