"""Pack documents into fixed-length training sequences with minimum bin slack.

Whole windows of a document are sequences of their own.  What remains of each document is
known by its length alone, so one histogram of at most WINDOW lengths describes all the
remainders of any corpus.  Patterns of lengths that fill a window best are found on it and
used as often as the counts allow.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import tokens
from candlewick.llm.storage import settled
from candlewick.llm.tasks import column, numbered, per_text


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to ``room``.

    Bit s of a number tells whether some choice sums to s.  One number is kept for each
    length, longest first, and the choice is read back from them.
    """
    everything = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        steps.append((length, reached))
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            reached |= reached << (copies * length) & everything
            left, copies = left - copies, copies * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns with the number of windows that use each, until no piece is left.

    Every pattern holds the longest piece left and fills the rest as closely as possible.
    """
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        pattern = fullest({k: v for k, v in counts.items() if v}, window - longest)
        counts[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in pattern.items())
        for k, n in pattern.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
        plan.append((times, pattern))
    return plan


class _Places:
    """Sequence and offset of the n-th piece of each length under a plan."""

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        rows, used, sequence = defaultdict(list), defaultdict(int), 0
        for times, pattern in plan:
            offset = 0
            for length, n in sorted(pattern.items(), reverse=True):
                rows[length].append((used[length], n, sequence, offset))
                used[length] += n * times
                offset += n * length
            sequence += times
        self.by_length = {k: np.array(v, np.int64).T for k, v in rows.items()}

    def of(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            first, copies, base, start = self.by_length[length]
            use = np.searchsorted(first, numbers[at], side="right") - 1
            inside = numbers[at] - first[use]
            sequence[at] = base[use] + inside // copies[use]
            offset[at] = start[use] + inside % copies[use] * length
        return sequence, offset


def _pieces(texts: pa.Array, path: str, end: int, window: int, remembered: int) -> list:
    ids, bounds = tokens.encode(texts, path, end, remembered)
    data = memoryview(ids.astype("<u4").tobytes())
    sums, offsets = [], [0]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        sums += [zlib.crc32(data[4 * i:4 * min(i + window, b)]) for i in range(a, b, window)]
        offsets.append(len(sums))
    return [np.diff(bounds), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sums, pa.int64()))]


def pack(docs: DataFrame, tokenizer: str, end: int = 0, window: int = 1024,
         id: str = "doc_id", text: str = "text", remembered: int = tokens.CACHE) -> DataFrame:
    """Lay all tokens of all documents into sequences of at most ``window`` tokens.

    A document is its text's token ids and then ``end``; a null text is empty.  Returns one
    row for each piece: ``id``, start (ids of the document before it), length, ids_crc32,
    doc_tokens, sequence_id and offset.  Repeated rows are packed each on their own.
    A worker keeps up to ``remembered`` encoded pieces of text in memory.
    """
    encoded = per_text(docs, lambda t: _pieces(t, tokenizer, end, window, remembered), "doc_tokens long, sums array<long>",
                       text=text, keep=[id], size=tokens.SLICE_BYTES)
    pieces = settled(
        encoded.select(F.col(f"row.`{id}`").alias("id"), "doc_tokens", F.posexplode("sums").alias("n", "ids_crc32"))
        .select("id", "doc_tokens", "ids_crc32", (F.col("n") * F.lit(window).cast("long")).alias("start"))
        .withColumn("length", F.least(F.lit(window), F.col("doc_tokens") - F.col("start")))
        .withColumn("row_id", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.sparkContext.broadcast(_Places(plan_windows(counts, window)))

    def place(batches):
        for b in batches:
            sequence, offset = places.value.of(b["length"].to_numpy(), b["number"].to_numpy())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*b.schema.names[:-1], "sequence_id", "offset"])

    rows = numbered(pieces, "length", "number").select("id", "start", "length", "ids_crc32", "doc_tokens", "number")
    schema = rows.drop("number").schema.add("sequence_id", "long").add("offset", "long")
    return rows.mapInArrow(place, schema).withColumnRenamed("id", id)
