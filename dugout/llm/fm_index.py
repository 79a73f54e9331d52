"""A compressed full-text index over integer symbols: wavelet bit vectors of a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with the number of ones before any place, found from one count per 64 bits."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, places: np.ndarray) -> np.ndarray:
        block = places >> 6
        low = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & low)


class WaveletTree:
    """Occurrences of a symbol before any place of a sequence, from one bit vector per binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.digits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels = []
        for digit in reversed(range(self.digits)):
            bits = (symbols >> digit & 1).astype(bool)
            self.levels.append(BitVector(bits))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def narrow(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow each symbol down the tree from its range [low, high); the result's width counts it in that range."""
        for digit, level in zip(reversed(range(self.digits)), self.levels):
            one = (symbols >> digit & 1).astype(bool)
            a, b = level.ones(low), level.ones(high)
            low = np.where(one, level.zeros + a, low - a)
            high = np.where(one, level.zeros + b, high - b)
        return low, high


class FMIndex:
    """Counts and places of patterns of up to ``depth`` symbols.

    The indexed sequence must end in a 0, and patterns must have none.
    Suffixes are sorted by their first ``depth`` symbols at least, which is all
    that patterns of that length need.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        rank = symbols.astype(np.int64)
        known = 1
        while known < depth:
            later = np.zeros_like(rank)
            later[:-known] = rank[known:] + 1
            rank = np.unique(rank * (int(later.max(initial=0)) + 1) + later, return_inverse=True)[1]
            known *= 2
        self.order = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(symbols[self.order - 1])
        # Where the suffixes of each symbol begin, less where the tree's last level keeps that symbol.
        self.first = np.searchsorted(np.sort(symbols), np.arange(int(symbols.max(initial=0)) + 2))
        zero = np.zeros(len(self.first) - 1, np.int64)
        self.shift = self.first[:-1] - self.tree.narrow(np.arange(len(zero)), zero, zero)[0]

    def step_back(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns that come from putting ``symbols`` before those of the ranges [low, high)."""
        low, high = self.tree.narrow(symbols, low, high)
        return low + self.shift[symbols], high + self.shift[symbols]

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which patterns ``text[start:start + length]`` occur twice or more: their indices and suffix ranges.

        All patterns are searched side by side, from their last symbol to their first.
        A pattern is given up as soon as what has been read of it occurs only once.
        """
        live = np.arange(len(starts))
        last = text[starts + length - 1]
        low, high = self.first[last], self.first[last + 1]
        for i in reversed(range(length - 1)):
            more = high - low > 1
            live, low, high = live[more], low[more], high[more]
            low, high = self.step_back(text[starts[live] + i], low, high)
        more = high - low > 1
        return live[more], low[more], high[more]
