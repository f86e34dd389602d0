"""A full-text index over sequences of integers, compressed into bit vectors."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


class BitVector:
    """Packed bits with the number of set bits before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words), np.uint32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        word = at >> 6
        below = (ONE << (at & 63).astype(np.uint64)) - ONE
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Ranks of any symbol in a sequence: one bit vector for each bit of the symbols, highest first.

    At each level the symbols are stably parted by that bit, the zeros in front.
    """

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels: list[tuple[int, BitVector, int]] = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            bits = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        #: Where each symbol's run begins below the last level.
        self.begins = self._sink(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _sink(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            rank = ones.rank(at)
            at = np.where(symbols >> bit & 1, zeros + rank.astype(np.int64), at - rank)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position."""
        return self._sink(symbols, at) - self.begins[symbols]


class FMIndex:
    """Finds patterns of up to `depth` symbols in a text of integers from 1; 0 separates its parts.

    Suffixes are sorted by their first `depth` symbols, which is all that such patterns can tell.
    """

    def __init__(self, text: np.ndarray, depth: int):
        largest = int(text.max(initial=0))
        self.suffixes = suffix_order(text, depth, largest)
        self.tree = WaveletTree(text[self.suffixes - 1], largest)
        self.smaller = np.zeros(largest + 2, np.int64)
        np.cumsum(np.bincount(text, minlength=largest + 1), out=self.smaller[1:])

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the suffixes that start with the symbol, then with what
        low to high start with."""
        both = self.tree.rank(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        base = self.smaller[symbols]
        return base + both[: len(symbols)], base + both[len(symbols) :]


def suffix_order(text: np.ndarray, depth: int, largest: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first `depth` symbols."""
    width = max(1, largest.bit_length())
    each = max(1, 63 // width)
    padded = np.concatenate([text, np.zeros(depth + each, np.int64)])
    keys = []
    for begin in range(0, depth, each):
        key = np.zeros(len(text), np.int64)
        for i in range(begin, min(begin + each, depth)):
            key = key << width | padded[i : i + len(text)]
        keys.append(key)
    return np.lexsort(keys[::-1])
