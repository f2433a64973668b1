"""Labelled training texts of a bounded number and size, and hashed features of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tasks import column
from candlewick.llm.words import Texts

LONGEST = 20_000  # characters of a training text
MOST_VALUES = 100  # different labels


def labelled_rows(docs: DataFrame, labels: DataFrame, label: Column, per_label: int,
                  id: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``per_label`` texts of each value of ``label`` (a column of ``labels``), in no order.

    Rows are chosen by a hash of their id.  Of a text longer than LONGEST, a window of that length
    is learned from, at a place that the hash gives.  More than MOST_VALUES labels are an error.
    """
    rows = labels.select(column(id).alias("id"), label.cast("int").alias("label")).dropna().distinct()
    values = sorted(r[0] for r in rows.select("label").distinct().limit(MOST_VALUES + 1).collect())
    if len(values) > MOST_VALUES:
        raise ValueError(f"more than {MOST_VALUES} different labels")
    chosen = rows.limit(0)
    for value in values:
        chosen = chosen.union(rows.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_label))
    texts = docs.select(column(id).alias("id"), column(text).cast("string").alias("text"))
    room = F.char_length("text") - LONGEST
    window = F.when(room > 0, F.substring("text", F.pmod(F.xxhash64("id"), room + 1).cast("int") + 1, F.lit(LONGEST)))
    return (texts.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "id")
            .groupBy("id", "label").agg(F.min(F.coalesce(window, "text")).alias("text")))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: Column, per_label: int,
                   id: str = "doc_id", text: str = "text") -> pa.Table:
    """The texts and labels of ``labelled_rows`` on the driver, in the order of the ids' hashes."""
    return (labelled_rows(docs, labels, label, per_label, id, text).orderBy(F.xxhash64("id"), "id", "label")
            .select("text", "label").toArrow())


def word_features(t: Texts) -> list[np.ndarray]:
    """Hashes of each word, of its first 3, 4 and 5 bytes, and of its last 3 and 4."""
    start, end = t.start, t.end
    return [t.hash, *[t.ranges.hash(start, np.minimum(start + n, end)) for n in (3, 4, 5)],
            *[t.ranges.hash(np.maximum(end - n, start), end) for n in (3, 4)]]
