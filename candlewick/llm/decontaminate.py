"""Find benchmark passages in documents by Wu-Manber search over words.

All passages of one length are searched at once.  A table tells how far the search may
jump after each pair of words; where it can't jump, the passages that end in this pair
are compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import words as W
from candlewick.llm.storage import settled
from candlewick.llm.tasks import column, per_text

WINDOW = 10
BLOCK_BYTES = 8 << 20  # of benchmark text searched in one pass
_STRETCH = 64  # end positions that one cursor covers
_FOUND = "n_words long, n_hit long, hits binary, items array<string>"


def _pairs(words: np.ndarray) -> np.ndarray:
    """A value for each word together with the one before it (the first stands alone)."""
    before = np.concatenate([[np.uint64(0)], words[:-1]]) if len(words) else words
    return W.mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


class Patterns:
    """Word sequences of one length, with the tables of the search."""

    def __init__(self, sequences: np.ndarray, items: np.ndarray):
        n, self.length = sequences.shape
        self.block = min(2, self.length)
        self.bits = np.uint64(64 - max(12, min(22, (8 * n * self.length).bit_length())))
        self.jump = np.full(1 << (64 - int(self.bits)), self.length - self.block + 1, np.uint8)
        for at in range(self.block - 1, self.length):
            block = self._slot(self._key(sequences[:, :at + 1]))
            np.minimum.at(self.jump, block, np.uint8(self.length - 1 - at))
        suffix = self._key(sequences)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.sequences, self.items = suffix[order], sequences[order], items[order]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self.bits).astype(np.int64)

    def _key(self, upto: np.ndarray) -> np.ndarray:
        """The key of the block that ends each row."""
        if self.block == 1:
            return W.mix(upto[:, -1])
        return W.mix(upto[:, -2] * np.uint64(0x9E3779B97F4A7C15) + upto[:, -1])

    def find(self, words: np.ndarray, bounds: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End positions of all occurrences inside texts, and the item of each."""
        keys = pairs if self.block == 2 else W.mix(words)
        jumps = self.jump[self._slot(keys)]
        first = bounds[:-1] + self.length - 1
        stretches = np.maximum(0, -(-(bounds[1:] - first) // _STRETCH))
        inside = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = np.repeat(first, stretches) + inside * _STRETCH
        stop = np.minimum(at + _STRETCH, np.repeat(bounds[1:], stretches))
        ends, items = [], []
        while len(at):
            jump = jumps[at]
            here = at[jump == 0]
            if len(here):
                low = np.searchsorted(self.suffix, keys[here])
                many = np.searchsorted(self.suffix, keys[here], side="right") - low
                end = np.repeat(here, many)
                pattern = np.arange(len(end)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
                for back in range(self.length):
                    same = words[end - back] == self.sequences[pattern, self.length - 1 - back]
                    end, pattern = end[same], pattern[same]
                ends.append(end)
                items.append(self.items[pattern])
            at = at + np.maximum(jump, 1)
            alive = at < stop
            at, stop = at[alive], stop[alive]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *ends]), np.concatenate([none, *items])


def compile_patterns(texts: list[str | None]) -> list[Patterns]:
    """Search tables for all windows of the items, one set for each length."""
    t = W.Texts(pa.array(texts, pa.string()), W.NON_ALNUM)
    counts, out = t.word_counts, []
    for length in range(1, WINDOW + 1):
        rows = np.flatnonzero(counts == length if length < WINDOW else counts >= WINDOW)
        n = counts[rows] - length + 1
        start = np.repeat(t.word_bounds[rows], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        if len(start):
            out.append(Patterns(t.hash[start[:, None] + np.arange(length)], np.repeat(rows, n)))
    return out


def _blocks(benchmark: DataFrame, id: str, text: str) -> tuple[int, Iterator[tuple[list, list]]]:
    """The benchmark in parts of about BLOCK_BYTES: their number, and each when it is asked for."""
    items = benchmark.select(column(id).cast("string").alias("id"),
                             column(text).cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / BLOCK_BYTES))

    def block(part: int) -> tuple[list, list]:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        return rows["id"].to_pylist(), rows["text"].to_pylist()

    return parts, map(block, range(parts))


def find_passages(docs: DataFrame, benchmark: DataFrame, id: str = "item_id", text: str = "text",
                  item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, compared without the case
    of A-Z.  A window is 10 consecutive words of an item, or all words of a shorter one.
    Returns for each input row the struct ``row`` (columns ``keep``), n_words, n_hit and
    items (the distinct item ids found, sorted as strings).  Null texts have no words;
    items without an id mark words but aren't listed.  The benchmark is searched in blocks
    of bounded size; between two passes the documents are stored.
    """
    nothing = F.lit(None)
    out = docs.select(F.struct(*[column(c) for c in (keep or docs.columns)]).alias("row"),
                      column(text).cast("string").alias("text"), nothing.cast("binary").alias("hits"),
                      nothing.cast("array<string>").alias("items"))
    blocks, parts = _blocks(benchmark, id, item_text)
    for number, (ids, texts) in enumerate(parts):
        if number:
            out = settled(out, "passages")
        tables = docs.sparkSession.sparkContext.broadcast((ids, compile_patterns(texts)))
        found = per_text(out, lambda *batch, tables=tables: _search(*batch, *tables.value), _FOUND,
                         keep=["row", "text"] if number + 1 < blocks else ["row"], also=["hits", "items"])
        out = found.select("row.*", "n_words", "n_hit", "hits", "items")
    return out.select("row", "n_words", "n_hit", "items")


def _search(texts: pa.Array, hits: pa.Array, items: pa.Array, ids: list, patterns: list[Patterns]) -> list:
    """Search one slice of texts; ``hits`` (a byte for each word) and ``items`` are of earlier passes."""
    t = W.Texts(texts, W.NON_ALNUM)
    pairs = _pairs(t.hash)
    change = np.zeros(len(t.hash) + 1, np.int64)
    found = [np.zeros((2, 0), np.int64)]
    for p in patterns:
        ends, which = p.find(t.hash, t.word_bounds, pairs)
        np.add.at(change, ends + 1, -1)
        np.add.at(change, ends - p.length + 1, 1)
        found.append(np.stack([np.searchsorted(t.word_bounds, ends, side="right") - 1, which]))
    hit = np.cumsum(change[:-1]) > 0
    if not hits.null_count:
        hit |= np.frombuffer(b"".join(hits.to_pylist()), bool)
    named = [set(x or ()) for x in items.to_pylist()]
    for row, item in np.unique(np.concatenate(found, axis=1), axis=1).T.tolist():
        if ids[item] is not None:
            named[row].add(ids[item])
    marks, bounds = hit.tobytes(), t.word_bounds.tolist()
    return [t.word_counts, W.sums(hit, t.word_bounds),
            pa.array([marks[i:j] for i, j in zip(bounds, bounds[1:])], pa.binary()),
            pa.array([sorted(x) for x in named], pa.list_(pa.string()))]
