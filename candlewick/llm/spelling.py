"""Spelling variants: words one edit apart, and the far more frequent word that each stands for.

Two words one edit apart agree outside a few neighbouring letters.  So the vocabulary is dealt
into lists of words that agree in all but one short stretch of letters.  Each list is sorted and
scanned with the edit matrix of every word against it: the matrix row for a common prefix is
worked out once for all words that share it, holds only the three cells that one edit can reach,
and where all three exceed one edit the whole range of words behind the prefix is skipped.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import settled
from candlewick.llm.tasks import column
from candlewick.llm.words import slices

LETTERS = r"[A-Za-zÀ-ÿ]"
STRETCH = 3  # letters in which the words of a list may differ; a list has at most 90**3 + 90**2 words
LONG = 63  # longer words may differ in a 21st of their letters, so that none has more than 21 stretches
PER_TASK = 50_000
HELD = 200_000  # words counted in memory at a time
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _counts(batches: Iterator[pa.RecordBatch], runs: re.Pattern) -> Iterator[pa.RecordBatch]:
    """Occurrences of the words in the column text, added up for as many words as fit."""
    found = Counter()

    def rows() -> pa.RecordBatch:
        words = [w.lower() if w.isascii() else w.translate(_LOWER) for w in found]
        return pa.record_batch([pa.array(words, pa.string()), pa.array([*found.values()], pa.int64())], ["word", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            for value in part["text"].to_pylist():
                found.update(runs.findall(value or ""))
            if len(found) > HELD:
                yield rows()
                found.clear()
    yield rows()


def vocabulary(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """The words of the texts with their number of occurrences: columns word and n."""
    runs = re.compile(f"{LETTERS}{{{min_length},}}")
    return (docs.select(column(text).cast("string").alias("text"))
            .mapInArrow(lambda batches: _counts(batches, runs), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _lists(words: DataFrame, tasks: int) -> DataFrame:
    """Each word once for every stretch that it may differ in, for its own length and as the shorter of two."""
    size = F.char_length("word")
    left = F.greatest(F.col("length") - F.col("start") - F.col("width"), F.lit(0))
    return (words.select("word", "n", F.explode(F.array(size, size + 1)).alias("length"))
            .withColumn("width", F.greatest(F.lit(STRETCH), F.ceil(F.col("length") * STRETCH / LONG).cast("int")))
            .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.col("width"))))
            .withColumn("same", F.concat(F.substring("word", F.lit(1), F.col("start")),
                                         F.substring("word", size - left + 1, left)))
            .withColumn("free", F.substring("word", F.col("start") + 1, size - F.col("start") - left))
            .select("word", "n", "length", "start", "same", "free",
                    F.pmod(F.xxhash64("length", "start", "same"), F.lit(tasks)).alias("task")))


def _scan(rows: pa.Table) -> pa.Table:
    """Pairs of words at one edit from each other within the lists of ``rows``, in both directions."""
    rows = rows.sort_by([(c, "ascending") for c in ("length", "start", "same", "free")]).combine_chunks()
    n = rows.num_rows
    free = rows["free"].combine_chunks()
    size = pc.utf8_length(free).to_numpy().astype(np.int64)
    at = np.cumsum(size) - size
    letters = np.frombuffer("".join(free.to_pylist()).encode("utf-32-le") + bytes(4), np.uint32).astype(np.int64)
    first = np.ones(n + 1, bool)  # where a range of words with a common prefix begins
    first[1:n] = False
    for c in ("length", "start", "same"):
        values = rows[c].combine_chunks()
        first[1:n] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)

    def letter(word, place):
        inside = (place >= 0) & (place < size[word])
        return np.where(inside, letters[np.where(inside, at[word] + place, 0)], -1)

    every = np.arange(n)
    begins = np.flatnonzero(first)
    own = np.searchsorted(begins, every, side="right") - 1
    query, low, high = every, begins[own], begins[own + 1]
    # Distances of a prefix of the listed words to the query's prefixes one shorter, as long, one longer.
    row = np.repeat([[2], [0], [1]], n, axis=1)
    found, depth = [np.zeros((2, 0), np.int64)], 0
    while len(query):
        ends = size[low] == depth
        cell = size[query] - depth + 1
        near = ends & (cell >= 0) & (cell <= 2)
        near[near] = row[cell[near], np.flatnonzero(near)] == 1
        found.append(np.stack([query[near], low[near]]))
        low = low + ends

        following = letter(every, depth)
        first[1:n] |= following[1:] != following[:-1]
        begins = np.flatnonzero(first)
        one = np.searchsorted(begins, low)
        parts = np.searchsorted(begins, high) - one
        of = np.repeat(np.arange(len(query)), parts)
        part = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts) + one[of]
        query, row, low, high = query[of], row[:, of], begins[part], begins[part + 1]
        other = [letter(query, depth + k) != following[low] for k in (-1, 0, 1)]
        shorter = np.minimum(row[0] + other[0], row[1] + 1)
        equal = np.minimum(np.minimum(row[1] + other[1], row[2] + 1), shorter + 1)
        longer = np.minimum(row[2] + other[2], equal + 1)
        row = np.stack([shorter, equal, longer])
        going = (row.min(axis=0) <= 1) & ((high - low > 1) | (low != query))
        query, row, low, high = query[going], row[:, going], low[going], high[going]
        depth += 1
    word, near = np.concatenate(found, axis=1)
    return pa.table({"word": rows["word"].take(word), "near": rows["word"].take(near), "near_n": rows["n"].take(near)})


def _last(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: columns word and root.

    A form is several times as frequent as its word, so chains are short; each round doubles
    the steps taken.
    """
    roots = settled(forms.toDF("word", "root"), "roots")
    while True:
        onward = roots.toDF("root", "next")
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = settled(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Relate each word to the word that it probably misspells.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, compared without the
    case of A-Z; those of at least ``min_length`` letters and ``min_count`` occurrences count.
    Two words are near if one inserted, deleted or replaced letter turns one into the other.
    A word's form is its most frequent near word (of several, the first in code-point order),
    if that is at least ``ratio`` times as frequent.

    Returns one row for each word: word, n (occurrences), n_near (near words), form and form_n
    (null without a form) and root (the last form that following forms leads to; without a form,
    the word).  Null and empty texts have no words.
    """
    words = settled(vocabulary(docs, text, min_length, min_count), "vocabulary")
    tasks = max(1, words.select(F.sum(F.char_length("word"))).first()[0] or 0) // PER_TASK + 1
    pairs = _lists(words, tasks).groupBy("task").applyInArrow(_scan, "word string, near string, near_n long")
    # A doubled letter can be dropped in two stretches, so a pair may come twice.
    best = (pairs.repartition("word").distinct().groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    often = -F.col("best.col1") >= ratio * F.col("n")
    forms = settled(words.join(best, "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                            F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.col1")).alias("form_n")),
                    "forms")
    roots = _last(forms.where("form is not null").select("word", "form"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
