"""Passages that occur twice: every byte covered by a long string that also starts elsewhere.

Each string of LENGTH bytes is named by its gram: of all its pieces of GRAM bytes, the one with
the least hash.  Equal strings have equal grams, so most text drops out by a count of grams.
Neighbouring strings with one gram form a stretch.  Where all stretches of a gram are equal, all
their strings repeat.  The others, at the edges of passages, are sorted: the suffix array of all
stretches of a gram puts equal strings next to each other.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm import words as W
from candlewick.llm.storage import settled
from candlewick.llm.suffixes import suffix_array
from candlewick.llm.tasks import column

LENGTH, GRAM = 400, 256
GRAMS = LENGTH - GRAM + 1  # in a string; with its gram as one symbol, a string has as many symbols
PER_TASK = 200  # stretches sorted together
LARGE = 10_000  # different stretches of one gram, beyond which their strings are counted instead


class Stretches:
    """The stretches of a slice of texts: row, first and last start of a string, gram and a hash of all bytes."""

    def __init__(self, texts: pa.Array):
        self.raw, self.bounds = W.text_bytes(texts)
        n = len(self.raw) - LENGTH + 1
        inside = np.zeros(max(n, 0) + 1, np.int8)
        long = np.diff(self.bounds) >= LENGTH
        inside[self.bounds[:-1][long]] = 1
        inside[self.bounds[1:][long] - LENGTH + 1] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        if not inside.any():
            self.grams = self.gram = self.hash = np.zeros(0, np.uint64)
            self.row = self.first = self.last = np.zeros(0, np.int64)
            return
        ranges = W._Ranges(W._SYMBOLS[self.raw])
        at = np.arange(len(self.raw) - GRAM + 1)
        self.grams = least = ranges.hash(at, at + GRAM)
        size = 1
        while 2 * size <= GRAMS:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:n], least[GRAMS - size:]) if size < GRAMS else least
        # A stretch ends where the next string has another gram, or the same one from a later place.
        ends = inside & (self.grams[:n] == least)
        ends[:-1] |= inside[:-1] & (~inside[1:] | (least[1:] != least[:-1]))
        ends[-1] = inside[-1]
        self.last = np.flatnonzero(ends)
        begins = inside.copy()
        begins[1:] &= ends[:-1] | ~inside[:-1]
        self.first = np.flatnonzero(begins)
        self.row = np.searchsorted(self.bounds, self.first, side="right") - 1
        self.gram = least[self.last]
        self.hash = ranges.hash(self.first, self.last + LENGTH)

    def parts(self, i: int) -> tuple[bytes, bytes]:
        """The bytes of a stretch before and after its gram."""
        last = self.last[i]
        gram = last + np.argmax(self.grams[last:last + GRAMS] == self.gram[i])
        return self.raw[self.first[i]:gram].tobytes(), self.raw[gram + GRAM:last + LENGTH].tobytes()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Stretches]]:
    for batch in batches:
        for part in W.slices(batch, "text"):
            yield part, Stretches(part["text"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different stretches of each text."""
    for part, s in _slices(batches):
        _, one, times = np.unique(s.hash + W.mix(s.row.astype(np.uint64)), return_index=True, return_counts=True)
        yield pa.record_batch([part["text_id"].take(pa.array(s.row[one])), pa.array(W.signed(s.gram[one])),
                               pa.array(W.signed(s.hash[one])), pa.array(times)], ["text_id", "gram", "stretch", "times"])


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the row of each."""
    rows = np.repeat(np.arange(len(column)), np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
    return column.flatten().to_numpy(zero_copy_only=False), rows


def _marked(s: Stretches, lists: pa.Array) -> np.ndarray:
    """Which stretches are in the lists of their texts."""
    values, rows = _lists(lists)
    salted = values.astype(np.int64).view(np.uint64) + W.mix(rows.astype(np.uint64))
    return np.isin(s.hash + W.mix(s.row.astype(np.uint64)), salted)


def _unequal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all stretches whose gram has different ones."""
    for part, s in _slices(batches):
        at = np.flatnonzero(_marked(s, part["unequal"]))
        parts = [s.parts(i) for i in at]
        yield pa.record_batch([pa.array(W.signed(s.gram[at])), pa.array(W.signed(s.hash[at])),
                               pa.array([p[0] for p in parts], pa.binary()), pa.array([p[1] for p in parts], pa.binary())],
                              ["gram", "stretch", "before", "after"])


def _symbols(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches as numbers, each gram as one of its own and 0 after each; starts of strings, and their stretch."""
    _, grams = np.unique(rows["gram"].to_numpy(), return_inverse=True)
    symbols, start, of, at = [], [], [], 0
    for i, (before, after) in enumerate(zip(rows["before"].to_pylist(), rows["after"].to_pylist())):
        text = np.frombuffer(before + b"\0" + after + b"\0", np.uint8).astype(np.int64) + 1
        text[len(before)] = 257 + grams[i]
        text[-1] = 0
        strings = len(text) - GRAMS
        symbols.append(text)
        start.append(np.arange(at, at + strings))
        of.append(np.full(strings, i))
        at += len(text)
    return np.concatenate(symbols), np.concatenate(start), np.concatenate(of)


def _sorted(rows: pa.Table) -> pa.Table:
    """The strings of the stretches that repeat, found by their neighbours in the suffix array."""
    symbols, start, of = _symbols(rows)
    stretch = np.full(len(symbols), -1)
    stretch[start] = of
    gc.disable()  # the many small lists hold no cycles
    order = np.array(suffix_array(symbols.tolist()))
    gc.enable()
    order = order[stretch[order] >= 0]
    strings = np.lib.stride_tricks.sliding_window_view(symbols, GRAMS)
    repeated = rows["times"].to_numpy()[stretch] > 1
    for low in range(0, len(order) - 1, 4096):
        a, b = order[low:low + 4096], order[low + 1:low + 4097]
        equal = (strings[a[:len(b)]] == strings[b]).all(axis=1)
        repeated[a[:len(b)][equal]] = repeated[b[equal]] = True
    found = start[repeated[start]]
    begin = np.searchsorted(of, np.arange(rows.num_rows))
    return pa.table({"stretch": rows["stretch"].to_numpy()[stretch[found]],
                     "string": (found - start[begin[stretch[found]]]).astype(np.int32)})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each string of the stretches."""
    for batch in batches:
        for low in range(0, batch.num_rows, PER_TASK):
            rows = pa.Table.from_batches([batch.slice(low, PER_TASK)])
            symbols, start, of = _symbols(rows)
            values = W.mix(symbols.astype(np.uint64) + np.uint64(1))
            # The number of a gram differs between batches, its hash doesn't.
            gram = symbols > 256
            values[gram] = rows["gram"].to_numpy().view(np.uint64)
            begin = np.searchsorted(of, np.arange(rows.num_rows))
            yield pa.record_batch([pa.array(rows["stretch"].to_numpy()[of]), pa.array((start - start[begin[of]]).astype(np.int32)),
                                   pa.array(W.signed(W._Ranges(values).hash(start, start + GRAMS))),
                                   pa.array(rows["times"].to_numpy()[of])], ["stretch", "string", "hash", "times"])


def _repeated(stretches: DataFrame) -> DataFrame:
    """The repeated strings of all stretches that differ from others with their gram."""
    sizes = stretches.groupBy("gram").agg(F.count("*").alias("size"))
    sized = settled(stretches.join(sizes, "gram"), "stretches")
    tasks = sized.count() // PER_TASK + 1
    # A given number of partitions is not merged: sorting takes far longer than these rows' size suggests.
    small = (sized.where(F.col("size") <= LARGE).withColumn("task", F.pmod(F.xxhash64("gram"), F.lit(tasks)))
             .repartition(tasks // 10 + 1, "task").groupBy("task")
             .applyInArrow(_sorted, "stretch long, string int"))
    hashed = (sized.where(F.col("size") > LARGE).select("gram", "stretch", "before", "after", "times")
              .mapInArrow(_hashed, "stretch long, string int, hash long, times long"))
    twice = hashed.groupBy("hash").agg(F.sum("times").alias("all")).where("all > 1")
    return small.union(hashed.join(twice, "hash", "left_semi").select("stretch", "string"))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated spans of each text, and the bytes outside them."""
    for part, s in _slices(batches):
        change = np.zeros(len(s.raw) + 1, np.int64)
        whole = _marked(s, part["equal"])
        np.add.at(change, s.first[whole], 1)
        np.add.at(change, s.last[whole] + LENGTH, -1)
        some, rows = _lists(part["strings"])
        if len(rows):
            listed = part["strings"].flatten()
            name = listed.field("stretch").to_numpy().view(np.uint64) + W.mix(rows.astype(np.uint64))
            own = s.hash + W.mix(s.row.astype(np.uint64))
            order = np.argsort(name, kind="stable")
            low = np.searchsorted(name[order], own)
            count = np.searchsorted(name[order], own, side="right") - low
            of = np.repeat(np.arange(len(own)), count)
            index = np.arange(len(of)) - np.repeat(np.cumsum(count) - count - low, count)
            start = s.first[of] + listed.field("string").to_numpy()[order][index]
            np.add.at(change, start, 1)
            np.add.at(change, start + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
        # Passages that end one text and begin the next are two.
        inner = s.bounds[1:-1]
        inner = inner[(inner > 0) & (inner < len(gone))]
        inner = np.unique(inner[gone[inner - 1] & gone[inner]])
        start = np.sort(np.concatenate([np.flatnonzero(edge == 1), inner]))
        end = np.sort(np.concatenate([np.flatnonzero(edge == -1), inner]))
        row = np.searchsorted(s.bounds, start, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(start - s.bounds[row]), pa.array(end - s.bounds[row])], ["start", "end"])
        left = np.concatenate([[0], np.cumsum(W.sums(~gone, s.bounds))]).astype(np.int32)
        yield pa.record_batch(
            [part["row"], pa.array(np.diff(s.bounds)),
             pa.ListArray.from_arrays(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32), spans),
             pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(left), pa.py_buffer(s.raw[~gone])])],
            ["row", "n_bytes", "spans", "kept"])


def repeated_passages(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find every byte inside a string of 400 bytes that starts at another place too.

    Texts are compared as UTF-8; the other place may be in the same text, and may overlap.
    Returns for each input row: row (a struct of the columns ``keep``, by default all), n_bytes,
    spans (start and end of each repeated part, in bytes) and kept (the bytes outside them; a cut
    can fall inside a character).  Null and empty texts have no spans; a text that occurs twice
    is repeated as a whole if it has 400 bytes.
    """
    source = docs.select(F.struct(*[column(c) for c in (keep or docs.columns)]).alias("row"),
                         column(text).cast("string").alias("text"), F.xxhash64(column(text).cast("string")).alias("text_id"))
    listed = settled(source.select("text", "text_id").mapInArrow(_listed, "text_id long, gram long, stretch long, times long"),
                     "passages")
    grams = (listed.groupBy("gram").agg(F.sum("times").alias("all"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
             .where("all > 1").select("gram", (F.col("low") == F.col("high")).alias("same")))
    shared = (listed.join(grams, "gram").groupBy("text_id")
              .agg(F.collect_set(F.when(F.col("same"), F.col("stretch"))).alias("equal"),
                   F.collect_set(F.when(~F.col("same"), F.col("stretch"))).alias("unequal")))
    texts = settled(source.join(shared, "text_id", "left"), "passages")

    open_ = texts.where(F.size("unequal") > 0)
    stretches = (open_.select("text", "unequal").mapInArrow(_unequal, "gram long, stretch long, before binary, after binary")
                 .groupBy("gram", "stretch", "before", "after").agg(F.count("*").alias("times")))
    strings = (open_.select("text_id", F.explode("unequal").alias("stretch")).distinct()
               .join(_repeated(stretches), "stretch").groupBy("text_id")
               .agg(F.collect_set(F.struct("stretch", "string")).alias("strings")))
    found = T._parse_datatype_string("n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    cut = (texts.where("equal is not null").join(strings, "text_id", "left")
           .select("row", "text", "equal", "strings").mapInArrow(_spans, T.StructType([source.schema["row"], *found.fields])))
    own = F.coalesce("text", F.lit("")).cast("binary")
    return cut.union(texts.where("equal is null").select(
        "row", F.octet_length(own).cast("long").alias("n_bytes"), F.array().cast(found["spans"].dataType).alias("spans"),
        own.alias("kept")))
