"""Vectorised word handling inside Arrow tasks.

A word is a run of characters other than space and the ASCII controls 0x09 to
0x0D. Texts are taken in pieces of a few megabytes, so a task's memory follows
its longest single text, not the size of the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
# For work that holds many times the size of the text.
SMALL_PIECE_BYTES = 1 << 20


def pieces(batches: Iterator[pa.RecordBatch], text: Callable = lambda batch: batch["text"], size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, cut so that a piece holds about ``size`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(text(batch)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words of all texts in one array, and the offsets where each text's words begin (one more than texts)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = lists.offsets.to_numpy()
    return kept[offsets - offsets[0]], flat.filter(real)


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word as an index into the distinct words, and the distinct words."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: spreads every input bit over the whole word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    if not len(words):
        return np.zeros(0, np.uint64)
    words = pa.concat_arrays([words.cast(pa.string())])
    _, offset_buffer, data = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[offsets[1:]] - sums[offsets[:-1]]) * down[offsets[:-1]] + np.diff(offsets).astype(np.uint64))


def hash_windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values, in order."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + values[k:k + n]
    return mix(total)


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` consecutive words lie in one text."""
    lengths = np.diff(offsets)
    n = np.maximum(lengths - size + 1, 0)
    return np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())


def sum_by(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets."""
    totals = np.cumsum(values)
    sums = np.concatenate([np.zeros(1, totals.dtype), totals])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def covered(starts: np.ndarray, sizes: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the runs given by start and size."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + sizes, minlength=n + 1)
    return np.cumsum(edges[:-1]) > 0
