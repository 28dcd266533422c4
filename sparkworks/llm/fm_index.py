"""A compressed full-text index over sequences of word ids."""

from __future__ import annotations

import numpy as np

from sparkworks.llm.words import ranges


class BitRanks:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.blocks), np.int64)
        np.cumsum(np.bitwise_count(self.blocks[:-1]), out=self.before[1:])
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, place: np.ndarray) -> np.ndarray:
        block = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & low)


class WaveletTree:
    """Ranks of any symbol in a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, distinct: int):
        self.levels = []
        for shift in reversed(range(max(1, (distinct - 1).bit_length()))):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, BitRanks(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.start = np.zeros(distinct, np.int64)
        self.start = self.rank(np.arange(distinct), np.zeros(distinct, np.int64))

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``place``."""
        first = self.start[symbol]
        for shift, bits in self.levels:
            ones = bits.ones(place)
            place = np.where(symbol >> shift & 1, bits.zeros + ones, place - ones)
        return place - first


class WordIndex:
    """FM-index of sequences with weights.

    ``ids`` holds all sequences one after the other, with ids from 1 to
    ``distinct`` - 1; sequence i starts at first[i] and counts weights[i] times."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, weights: np.ndarray, distinct: int):
        count, sequence = len(first) - 1, np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)
        text = np.zeros(len(ids) + count, np.int64)  # every sequence ends in a 0 of its own
        text[ranges(first[:-1] + np.arange(count), np.diff(first))] = ids
        order = self._sorted_suffixes(np.where(text > 0, text + count, sequence))
        self.tree = WaveletTree(text[order - 1], distinct)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=distinct))])
        self.weight = np.concatenate([[0], np.cumsum(weights[sequence[order]])])

    @staticmethod
    def _sorted_suffixes(rank: np.ndarray) -> np.ndarray:
        """Order of all suffixes, by sorting twice as many symbols each time."""
        step = 1
        while True:
            ahead = np.zeros(len(rank), np.int64)
            ahead[:-step] = rank[step:] + 1
            keys = rank * (int(ahead.max(initial=0)) + 1) + ahead
            order = np.argsort(keys)
            new = np.zeros(len(rank), np.int64)
            new[1:] = np.cumsum(np.diff(keys[order]) != 0)
            rank = np.empty_like(new)
            rank[order] = new
            if not len(new) or new[-1] == len(new) - 1:
                return order
            step *= 2

    def match_lengths(self, ids: np.ndarray, end: np.ndarray, longest: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Length of the longest run of ``ids`` that ends before each ``end``
        and has a weight of ``least`` in the index, up to its ``longest``:
        one backward search for each place, all side by side."""
        length = np.zeros(len(end), np.int64)
        open_ = np.flatnonzero(longest > 0)
        low, high = np.zeros(len(open_), np.int64), np.full(len(open_), len(self.weight) - 1)
        for back in range(1, int(longest.max(initial=0)) + 1):
            symbol = ids[end[open_] - back]
            low, high = (self.smaller[symbol] + self.tree.rank(symbol, x) for x in (low, high))
            found = self.weight[high] - self.weight[low] >= least[open_]
            length[open_[found]] = back
            found &= longest[open_] > back
            open_, low, high = open_[found], low[found], high[found]
            if not len(open_):
                break
        return length
