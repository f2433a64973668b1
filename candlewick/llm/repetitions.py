"""Periodic runs: stretches of a text in which the same words come again and again.

Each text's words are compressed into a grammar as Re-Pair does: the most frequent pairs of
neighbouring symbols become symbols of their own until no pair repeats, then the rest is joined
in a balanced way.  A run crosses the middle of the smallest symbol that covers it, so it is found
once for each symbol, however often the symbol occurs, and then carried to all its places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm import words as W
from candlewick.llm.tasks import per_text

LEAST, TIMES = 24, 3  # words in a run, and how often its period must fit
_WINDOW = 8  # all windows of 8 words inside a run occur twice in it


def _ranges(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges of ``count`` numbers from ``start``, and the range of each."""
    of = np.repeat(np.arange(len(start)), count)
    return np.arange(len(of)) - np.repeat(np.cumsum(count) - count - start, count), of


class Grammar:
    """Symbols made of two neighbouring ones, with their places in ``words``.

    ``low``, ``middle`` and ``high`` bound each symbol and its halves where it occurs first;
    ``place`` and ``symbol`` list where each occurs.  ``last`` marks words that end a piece:
    no symbol reaches beyond one.
    """

    def __init__(self, words: np.ndarray, last: np.ndarray):
        name, start, last = words, np.arange(len(words)), last.copy()
        stop = start + 1
        made, bounds, places, symbols = int(words.max(initial=0)) + 1, [], [], []
        total = 0
        while not last.all():
            left = np.flatnonzero(~last)
            _, pair, count = np.unique(name[left] << 32 | name[left + 1], return_inverse=True, return_counts=True)
            weight = np.zeros(len(name) + 1, np.int64)  # one more, so that the first has a left neighbour of 0
            often = count[pair] > 1
            weight[left[often]] = (count[pair] << 32 | pair + 1)[often]
            # Where pairs overlap, the more frequent one wins; in a row of one symbol, every other pair.
            turn = np.arange(len(name))
            begin = np.maximum.accumulate(np.where(weight[:-1] != weight[turn - 1], turn, 0))
            chosen = (weight[:-1] > 0) & (weight[:-1] >= weight[turn - 1]) & (weight[:-1] >= weight[1:]) & ((turn - begin) % 2 == 0)
            if not often.any():
                piece = np.concatenate([[0], np.cumsum(last)[:-1]])
                chosen = ~last & ((turn - np.searchsorted(piece, piece)) % 2 == 0)
            at = np.flatnonzero(chosen)
            kinds, first, kind = np.unique(pair[np.searchsorted(left, at)], return_index=True, return_inverse=True)
            bounds.append(np.stack([start[at], start[at + 1], stop[at + 1]])[:, first])
            places.append(start[at])
            symbols.append(kind + total)
            total += len(kinds)
            name = name.copy()
            name[at] = made + kind
            made += len(kinds)
            stop[at], last[at] = stop[at + 1], last[at + 1]
            keep = np.ones(len(name), bool)
            keep[at + 1] = False
            name, start, stop, last = name[keep], start[keep], stop[keep], last[keep]
        none = np.zeros(0, np.int64)
        self.low, self.middle, self.high = np.concatenate([np.zeros((3, 0), np.int64), *bounds], axis=1)
        self.place, self.symbol = np.concatenate([none, *places]), np.concatenate([none, *symbols])


class Matches:
    """How far two places of a sequence agree, by names given to all its ranges of 2, 4, 8... words."""

    def __init__(self, words: np.ndarray, longest: int):
        self.names = [words]
        while 2 << (len(self.names) - 1) <= longest:
            half, name = 1 << (len(self.names) - 1), self.names[-1]
            self.names.append(np.unique(name[:-half] << 32 | name[half:], return_inverse=True)[1])

    def after(self, a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Words that agree from a and b (a < b) on, up to ``end``."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            for _ in range(2 if k + 1 == len(self.names) else 1):
                use = np.flatnonzero(b + n + (1 << k) <= end)
                name = self.names[k]
                n[use[name[a[use] + n[use]] == name[b[use] + n[use]]]] += 1 << k
        return n

    def before(self, a: np.ndarray, b: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Words that agree before a and b (a < b), down to ``begin``."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            for _ in range(2 if k + 1 == len(self.names) else 1):
                use = np.flatnonzero(a - n - (1 << k) >= begin)
                name, back = self.names[k], 1 << k
                n[use[name[a[use] - n[use] - back] == name[b[use] - n[use] - back]]] += back
        return n


def find_runs(words: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of every run of ``words`` (small numbers), by start and period."""
    g = Grammar(words, last)
    large = np.flatnonzero(g.high - g.low >= LEAST)
    low, middle, high = g.low[large], g.middle[large], g.high[large]
    if not len(large):
        return np.zeros((3, 0), np.int64)
    # The two words around the middle come again one period before or after.
    n = len(words)
    pair = np.unique(words[:-1] << 32 | words[1:], return_inverse=True)[1].astype(np.int64)
    order = np.sort(pair * n + np.arange(n - 1))
    here, furthest = middle - 1, (high - low) // TIMES
    first = np.searchsorted(order, pair[here] * n + np.maximum(low, here - furthest))
    count = np.searchsorted(order, pair[here] * n + np.minimum(high - 2, here + furthest), side="right") - first
    index, of = _ranges(first, count)
    other = order[index] % n
    of, other = of[other != here[of]], other[other != here[of]]
    a, b = np.minimum(other, here[of]), np.maximum(other, here[of])
    period = b - a
    matches = Matches(words, max(1, int((high - low).max()) // 2))
    start = a - matches.before(a, b, low[of])
    end = b + matches.after(a, b, high[of])
    run = end - start >= np.maximum(LEAST, TIMES * period)
    of, start, end, period = of[run], start[run], end[run], period[run]
    # Multiples of a period give the same run again: keep the smallest.
    order = np.lexsort([period, end, start, of])
    of, start, end, period = of[order], start[order], end[order], period[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    of, start, end, period = large[of[new]], start[new], end[new], period[new]
    # Carry the runs to all places of their symbols.
    order = np.argsort(g.symbol, kind="stable")
    first = np.searchsorted(g.symbol[order], of)
    index, run = _ranges(first, np.searchsorted(g.symbol[order], of, side="right") - first)
    shift = g.place[order][index] - g.low[of[run]]
    start, end, period = start[run] + shift, end[run] + shift, period[run]
    # A symbol may hold a part of a run only: parts lie inside a whole one of the same period.
    order = np.lexsort([-end, start, period])
    start, end, period = start[order], end[order], period[order]
    reach = period * (n + 1) + end
    whole = np.ones(len(reach), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    found = np.stack([start[whole], end[whole], period[whole]])
    return found[:, np.lexsort([found[2], found[0]])]


def _collapse(t: W.Texts, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, end, rows = t.start[keep], t.end[keep], t.word_rows[keep]
    behind = np.zeros(len(start), bool)  # words that follow a kept word of their text
    behind[1:] = rows[1:] == rows[:-1]
    change = np.zeros(len(t.raw) + 1, np.int8)
    change[start - behind] = 1
    change[end] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    text = t.raw.copy()
    text[start[behind] - 1] = 0x20
    offsets = np.concatenate([[0], np.cumsum(W.sums(inside, t.bounds))]).astype(np.int32)
    return pa.StringArray.from_buffers(t.rows, pa.py_buffer(offsets), pa.py_buffer(text[inside]))


def _repetitions(texts: pa.Array) -> list:
    t = W.Texts(texts, lower=False)
    maybe = W.in_repeated_windows(t, _WINDOW)
    at = np.flatnonzero(maybe)
    rows = t.word_rows[at]
    last = np.ones(len(at), bool)
    last[:-1] = (at[1:] != at[:-1] + 1) | (rows[1:] != rows[:-1])
    start, end, period = find_runs(np.unique(t.hash[at], return_inverse=True)[1].astype(np.int64), last)
    start, end = at[start], at[end - 1] + 1
    change = np.zeros(len(t.hash) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    of = np.searchsorted(t.word_bounds, start, side="right") - 1
    offsets = np.searchsorted(of, np.arange(t.rows + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(v) for v in (start - t.word_bounds[of], end - start, period)],
                                      names=["start", "length", "period"])
    return [t.word_counts, pa.ListArray.from_arrays(offsets, runs), _collapse(t, np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find the periodic runs of each text, and the text with each run cut to its first period.

    Words are runs without white space.  A run is a stretch of at least 24 words and three
    periods in which words one period apart are equal, as long as possible.

    Returns for each input row: row (a struct of the columns ``keep``, by default all), n_words,
    runs (start, length and smallest period in words, by start and period) and collapsed (the
    words left, joined by one space).  Null and empty texts have no runs and collapse to "".
    """
    return per_text(docs, _repetitions, "n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                        "collapsed string", text=text, keep=keep)
