"""Quality rules for texts without the lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import words as W
from candlewick.llm.storage import settled
from candlewick.llm.tasks import column, per_text

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
WINDOW = 8
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURES = (", ".join(f"{c} long" for c in _COUNTS) + ", text_hash long, "
             f"lines array<struct<line: long, {', '.join(f'{c}: int' for c in _COUNTS)}>>")


def measure(texts: pa.Array) -> list:
    """Counts and hash of each text, and of each of its lines with a word."""
    t = W.Texts(texts, lower=False)
    salt = W.mix(np.arange(1, t.rows + 1, dtype=np.uint64))
    characters = (t.raw & 0xC0) != 0x80

    breaks = np.unique(np.concatenate([np.flatnonzero(t.raw == 0x0A) + 1, t.bounds]))
    start, end = breaks[:-1], breaks[1:]
    first, last = np.searchsorted(t.start, start), np.searchsorted(t.start, end)
    filled = last > first
    start, end, first, last = start[filled], end[filled], first[filled], last[filled]
    end = end - (t.raw[end - 1] == 0x0A)
    rows = np.searchsorted(t.bounds, start, side="right") - 1
    _, distinct = np.unique(t.ranges.hash(start, end) + salt[rows], return_index=True)
    again = np.ones(len(start), np.int64)
    again[distinct] = 0
    line_count = np.bincount(rows, minlength=t.rows)

    # A line is compared across documents by its words: case and spacing don't matter.
    lowered = W._Ranges(W._SYMBOLS[W.LOWER[t.raw]]).hash(t.start, t.end)
    normal = W._Ranges(lowered).hash(first, last)
    offsets = np.concatenate([[0], np.cumsum(line_count)]).astype(np.int32)
    repeated = W.in_repeated_windows(t, WINDOW)
    lines = [W.signed(normal), last - first, _between(t.inside & characters, start, end),
             _between(_SYMBOL[t.raw], start, end), again, _between(repeated, first, last)]
    lines = pa.StructArray.from_arrays([pa.array(lines[0]), *[pa.array(x.astype(np.int32)) for x in lines[1:]]],
                                       names=["line", *_COUNTS])
    return [t.word_counts, t.count(t.inside & characters), t.count(_SYMBOL[t.raw]), W.sums(again, offsets),
            W.sums(repeated, t.word_bounds), W.signed(t.ranges.hash(t.bounds[:-1], t.bounds[1:])),
            pa.ListArray.from_arrays(offsets, lines)]


def _between(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Set positions of a mask from each start to its end."""
    total = np.concatenate([[0], np.cumsum(mask)])
    return total[end] - total[start]


def shared_line_rules(docs: DataFrame, id: str = "doc_id", text: str = "text", host: str = "source",
                      min_documents: int = 3, max_share: float = 0.02, min_left: float = 0.3,
                      word_length: tuple[float, float] = (3, 10), max_symbols: float = 0.1,
                      max_repeated: float = 0.3) -> DataFrame:
    """Remove shared lines from each document and judge what is left by quality rules.

    A line is removed when more than ``min_documents`` different texts of its host have it
    and these are more than ``max_share`` of the host's texts.  Exact copies count once:
    copies alone don't make a text boilerplate.  ``base_failed`` marks whole texts of under 20
    words or with over 30 % of the words in repeated 8-word windows.  ``kept`` is false for
    those.  Of the others, it is true where the other lines have

    * at least 20 words, and at least ``min_left`` of all words,
    * a mean word length within ``word_length``,
    * at most ``max_symbols`` symbols a word, and
    * at most ``max_repeated`` of the lines equal to an earlier one, and as much of the words
      in 8-word windows that the text repeats.

    Returns one row for each input row: ``id``, the counts of the whole text, n_removed_words,
    base_failed and kept.  A null text has no words and fails; rows without a host form a host
    of their own.
    """
    rows = settled(
        per_text(docs.select(column(id).alias("id"), column(host).alias("host"),
                             column(text).alias("text")), measure, _MEASURES, keep=["id", "host"])
        .select("row.*", *_COUNTS, "text_hash", "lines",
                F.monotonically_increasing_id().alias("row_id")), "line-rules")
    texts = rows.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("host_texts"))
    lines = (rows.select("host", "text_hash", F.explode("lines.line").alias("line")).distinct()
             .groupBy("host", "line").agg(F.count("*").alias("documents"))
             .where(F.col("documents") > min_documents))
    shared = (lines.join(texts, lines["host"].eqNullSafe(texts["host"]))
              .where(F.col("documents") > max_share * F.col("host_texts"))
              .select(lines["host"], "line"))
    own = rows.select("row_id", "host", F.explode("lines").alias("l"))
    removed = (own.join(shared, own["host"].eqNullSafe(shared["host"]) & (F.col("l.line") == shared["line"]))
               .groupBy("row_id").agg(F.count("*").alias("removed_lines"), *[F.sum(f"l.{c}").alias(f"removed_{c}") for c in _COUNTS]))
    n, gone = F.col("n_words"), lambda c: F.coalesce(f"removed_{c}", F.lit(0))
    failed = (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)
    words, characters, symbols, same_lines, repeated = [F.col(c) - gone(c) for c in _COUNTS]
    good = ((words >= 20) & (words >= min_left * n)
            & characters.between(word_length[0] * words, word_length[1] * words) & (symbols <= max_symbols * words)
            & (same_lines <= max_repeated * (F.size("lines") - gone("lines"))) & (repeated <= max_repeated * words))
    return (rows.join(removed, "row_id", "left")
            .select(F.col("id").alias(id), *_COUNTS, gone("n_words").alias("n_removed_words"),
                    failed.alias("base_failed"), (~failed & good).alias("kept")))
