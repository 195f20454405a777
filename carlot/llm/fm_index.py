"""A compressed full-text index over sequences of small integers, searched many patterns at a time.

The text's suffixes are sorted by their first ``DEPTH`` symbols; the symbols
before them (the Burrows-Wheeler transform) are kept in a wavelet matrix, one
bit vector for each bit of a symbol. Backward search extends a match to the
left by one symbol with two rank queries.
"""

from __future__ import annotations

import numpy as np

DEPTH = 64


class BitVector:
    """Bits in 64-bit words with the count of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def ones(self, i: np.ndarray) -> np.ndarray:
        """Ones among the first ``i`` bits."""
        word = i >> 6
        low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in the order of their first ``DEPTH`` symbols, ties by position."""
    n = len(text)
    rank, length = text.astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - length, 0)] = rank[length:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        length *= 2
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if length >= DEPTH or new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new


class FmIndex:
    """Backward search over a text of symbols from 0 to ``n_symbols`` - 1, which must end with a symbol that no pattern has."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = sorted_suffixes(text)
        symbols = text[order - 1]
        self.size = len(text)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            zeros = int(len(bits) - bits.sum())
            self.levels.append((shift, BitVector(bits), zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.bases = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(i)
            i = np.where((symbols >> shift) & 1, zeros + ones, i - ones)
        return i

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the matches after one more symbol on the left of each."""
        shift = self.starts[symbols] - self.bases[symbols]
        return self._descend(symbols, low) + shift, self._descend(symbols, high) + shift


def repeated_windows(index: FmIndex, text: np.ndarray, begins: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Which windows of the given stretches of the indexed text occur at least twice in it.

    From the right end of a stretch the match is extended to the left while it
    has another occurrence; that longest match decides all windows up to its
    start, and the search goes on from the last window not yet decided. The
    result marks the windows' first positions in the text.
    """
    found = np.zeros(len(text) + 1, np.int64)
    alive = np.flatnonzero(ends - begins >= window)
    first, right = begins[alive], ends[alive] - 1
    at, low, high = right.copy(), np.zeros(len(alive), np.int64), np.full(len(alive), index.size)
    while len(at):
        low, high = index.extend(text[at], low, high)
        matched = high - low >= 2
        done = matched & (at == first)
        stopped = ~matched | done
        start = np.where(done, at, at + 1)
        wins = stopped & (right - start + 1 >= window)
        np.add.at(found, start[wins], 1)
        np.subtract.at(found, right[wins] - window + 2, 1)
        right = np.where(stopped, np.minimum(right - 1, start + window - 2), right)
        at = np.where(stopped, right, at - 1)
        low, high = np.where(stopped, 0, low), np.where(stopped, index.size, high)
        left = ~done & (right - first + 1 >= window)
        first, right, at, low, high = first[left], right[left], at[left], low[left], high[left]
    return np.cumsum(found[:-1]) > 0
