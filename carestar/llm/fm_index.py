"""A full-text index over a sequence of integers: suffix order, wavelet matrix, backward search."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the length that is compared."""
    rank = text.astype(np.int64)
    length = 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        key = rank * (len(text) + int(text.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        places = np.cumsum(np.append(False, key[1:] != key[:-1]))
        rank = np.empty_like(rank)
        rank[order] = places
        length *= 2
        if places[-1] == len(text) - 1 or length >= len(text):
            return order


class Bits:
    """A packed bit vector with counts, so that the ones before a position are found at once."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view(np.uint64)
        self._before = np.append(0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64))
        self.zeros = len(bits) - int(self._before[-1])

    def ones(self, end: np.ndarray) -> np.ndarray:
        word, bit = end >> 6, (end & 63).astype(np.uint64)
        return self._before[word] + np.bitwise_count(self._words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """Counts how often patterns occur in a text whose symbols are 0, 1, 2, ...

    The text's last symbol must occur nowhere else in it.
    """

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        last = text[suffix_order(text) - 1]
        self._smaller = np.append(0, np.cumsum(np.bincount(text)))
        self._shifts = range(int(text.max()).bit_length() - 1, -1, -1)
        self._levels = []
        for shift in self._shifts:
            bits = (last >> shift) & 1
            self._levels.append(Bits(bits))
            last = np.concatenate([last[bits == 0], last[bits == 1]])

    def _rank(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each symbol before two positions of the transformed text."""
        first = np.zeros_like(end)
        for shift, level in zip(self._shifts, self._levels, strict=True):
            one = (symbols >> shift) & 1 == 1
            first, start, end = (self._down(level, one, x) for x in (first, start, end))
        return start - first, end - first

    @staticmethod
    def _down(level: Bits, one: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = level.ones(at)
        return np.where(one, level.zeros + ones, at - ones)

    def extend(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of suffixes that begin with a symbol followed by what the given intervals begin with."""
        start, end = self._rank(symbols, start, end)
        return self._smaller[symbols] + start, self._smaller[symbols] + end

    def repeated(self, text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Which of the windows ``text[end - length:end]`` occur at least twice in the indexed text.

        All windows are searched at once, from their last symbol to their first;
        one whose interval has a single suffix left is given up.
        """
        alive = np.arange(len(ends))
        start, end = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), self.size, dtype=np.int64)
        for back in range(1, length + 1):
            start, end = self.extend(text[ends[alive] - back], start, end)
            more = end - start > 1
            alive, start, end = alive[more], start[more], end[more]
        out = np.zeros(len(ends), dtype=bool)
        out[alive] = True
        return out
