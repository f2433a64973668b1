"""Words, lines and word windows of many texts at once, as numpy arrays.

The functions work on slices of Arrow batches inside Spark tasks.  A slice
holds half a MB of text (or one longer text), so memory does not depend on how
many rows a batch has.  Words are represented by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # arrays of a few MB are reused by the allocator, larger ones are not
_SYMBOLS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but digits and letters.
NON_ALNUM = np.ones(256, bool)
NON_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


class _Ranges:
    """Hashes of any ranges of a sequence of 64-bit values, from one running sum."""

    cache: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(_Ranges.cache[0]) < n:
            size = max(n, SLICE_BYTES + 1)
            tables = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
            if size == SLICE_BYTES + 1:
                _Ranges.cache = tables
        else:
            tables = _Ranges.cache
        self.inverse = tables[1]
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * tables[0][:n - 1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mix(raw + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Texts:
    """A slice of texts: their bytes, row bounds and words."""

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = True):
        self.raw, self.bounds = text_bytes(texts)
        self.rows = len(texts)
        self.separators = separators
        self.bytes = LOWER[self.raw] if lower else self.raw
        self.ranges = _Ranges(_SYMBOLS[self.bytes])
        inside = ~separators[self.raw]
        self.inside = inside
        # A word starts where the byte before is a separator or belongs to another text.
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        starts, ends = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        first[starts] = inside[starts]
        last[ends] = inside[ends]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        #: Words of text i are those from word_bounds[i] to word_bounds[i + 1].
        self.word_bounds = np.searchsorted(self.start, self.bounds)
        self.hash = self.ranges.hash(self.start, self.end)

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    @property
    def word_rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.word_counts)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Set positions of a byte mask in each text."""
        return sums(mask, self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and their bounds by text.

        A text of fewer words, but not none, has all its words as one window.
        """
        return windows(self.hash, self.word_bounds, size)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(bounds)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(n)])
    start = np.arange(out[-1]) - np.repeat(out[:-1] - bounds[:-1], n)
    end = np.minimum(start + size, np.repeat(bounds[1:], n))
    return _Ranges(hashes).hash(start, end), out


def in_repeated_windows(t: Texts, size: int) -> np.ndarray:
    """Marks each word inside a window of ``size`` words that its text has twice or more."""
    keys, bounds = t.windows(size)
    counts = np.diff(bounds)
    keys = keys + np.repeat(mix(np.arange(1, t.rows + 1, dtype=np.uint64)), counts)
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(t.hash), bool)
    near = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)]
    at = np.flatnonzero(near == keys)
    at = at + np.repeat(t.word_bounds[:-1] - bounds[:-1], counts)[at]
    change = np.zeros(len(t.hash) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between each two bounds."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts take at most ``size`` bytes, or one longer text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(lengths, dtype=np.int64), 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def signed(hashes: np.ndarray) -> np.ndarray:
    """Spark has no unsigned 64-bit type: the same bits as a BIGINT."""
    return hashes.view(np.int64)
