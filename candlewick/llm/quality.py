"""Text quality by ordinal regression: one weight for each hashed feature, one threshold for each grade."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import words as W
from candlewick.llm.labelled import labelled_rows, word_features
from candlewick.llm.tasks import per_text

BITS = 16
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True


def _measures(t: W.Texts) -> np.ndarray:
    """Shape of each text, each measure between 0 and 1, as the number of one of eight levels."""
    size, n = np.maximum(np.diff(t.bounds), 1), np.maximum(t.word_counts, 1)
    rows = t.word_rows
    order = np.lexsort((t.hash, rows))
    same = (t.hash[order][1:] == t.hash[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    repeats = np.bincount(rows[order][1:][same], minlength=t.rows) / n
    visible = np.maximum(t.count(t.inside), 1)
    shares = [repeats, t.count(_UPPER[t.raw]) / visible, 1 - t.count(_LETTERS[t.raw]) / visible,
              np.minimum(size / n / 16, 1), np.minimum(np.log2(n + 1) / 16, 1)]
    return np.stack([np.minimum(s * 8, 7).astype(np.int64) + 8 * i for i, s in enumerate(shares)], axis=1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every feature: shares of hashed words and endings, and the shape."""
    t = W.Texts(texts, lower=False)
    hashes = word_features(t)
    rows, shape = t.word_rows, _measures(t)
    share = 1 / np.maximum(t.word_counts, 1)[rows]
    columns = [(h >> np.uint64(64 - BITS)).astype(np.int64) for h in (hashes[0], hashes[4])]
    return (np.concatenate([rows, rows, np.repeat(np.arange(t.rows), shape.shape[1])]),
            np.concatenate([*columns, shape.ravel() + (1 << BITS)]),
            np.concatenate([share, share, np.full(shape.size, 0.3)]))


@dataclass
class GradeModel:
    """P(grade > k) = sigmoid(score - thresholds[k]), with thresholds in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = features(texts)
        score = np.bincount(rows, self.weights[columns] * values, minlength=len(texts))
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: pa.Array, grades: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-5) -> GradeModel:
    """Maximum likelihood by Adam; thresholds stay ordered as their gaps are exponentials."""
    parts, done = [], 0
    for part in W.slices(pa.record_batch([texts], names=["text"]), "text"):
        rows, columns, values = features(part["text"])
        parts.append((rows + done, columns, values))
        done += part.num_rows
    rows, columns, values = (np.concatenate(x) for x in zip(*parts))
    del parts, part  # as large as the arrays joined from them
    levels, n = int(grades.max()), len(grades)
    size = (1 << BITS) + 64
    share = np.clip([(grades > k).mean() for k in range(levels)], 1e-3, 1 - 1e-3)
    start = -np.log(share / (1 - share))
    point = np.concatenate([np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    balance = 1 / np.bincount(grades, minlength=levels + 1).clip(1)[grades]
    balance /= balance.sum()
    for step in range(1, rounds + 1):
        cuts = point[size] + np.concatenate([[0], np.cumsum(np.exp(point[size + 1:]))])
        score = np.bincount(rows, point[:size][columns] * values, minlength=n)
        # Probability above the grade's lower cut and below its upper one.
        above = np.concatenate([np.ones((n, 1)), _sigmoid(score[:, None] - cuts), np.zeros((n, 1))], axis=1)
        at = np.arange(n)
        low, high = above[at, grades], above[at, grades + 1]
        p = np.maximum(low - high, 1e-9)
        d_low, d_high = balance * low * (1 - low) / p, balance * high * (1 - high) / p
        d_score = d_high - d_low
        d_cuts = np.bincount(grades, d_low, minlength=levels + 1)[1:] - np.bincount(grades, d_high, minlength=levels + 1)[:-1]
        tail = np.cumsum(d_cuts[::-1])[::-1]
        grad = np.concatenate([np.bincount(columns, d_score[rows] * values, minlength=size) + decay * point[:size],
                               tail[:1], tail[1:] * np.exp(point[size + 1:])])
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        point = point - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = point[size] + np.concatenate([[0], np.cumsum(np.exp(point[size + 1:]))])
    return GradeModel(point[:size].astype(np.float32), cuts)


def _fit_in_task(known: DataFrame) -> GradeModel | None:
    """Fit a model to the rows (id, label, text) in one task; None with fewer than two grades.

    Only the weights come to the driver, which then needs no memory for texts and features.
    """
    def run(batches):
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        grades = rows["label"].to_numpy().astype(np.int64)
        if len(np.unique(grades)) > 1:
            model = fit(rows["text"].combine_chunks(), grades)
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds]})

    fitted = (known.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "label").select("text", "label")
              .mapInArrow(run, "weights binary, thresholds array<double>").collect())
    return GradeModel(np.frombuffer(fitted[0][0], np.float32), np.array(fitted[0][1])) if fitted else None


def grade_documents(docs: DataFrame, labels: DataFrame, grade, least: int = 1, sample: int = 1500,
                    id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Expected grade of every text, and whether it likely reaches grade ``least``.

    The model is fitted to up to ``sample`` labelled texts of each grade; ``grade`` is a column
    of ``labels`` with whole numbers from 0.  All texts are scored whole.  Returns for each row
    the struct ``row`` (columns ``keep``), expected_grade, tail (probability of ``least`` or
    more) and kept (tail of at least one half).  Null texts are scored as empty ones.  With
    fewer than two grades to learn from, every text is kept.
    """
    model = _fit_in_task(labelled_rows(docs, labels, grade, sample, id, text))
    if model is None or len(model.thresholds) < least:
        model = GradeModel(np.zeros((1 << BITS) + 64, np.float32), np.full(max(least, 1), -30.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list:
        tails = shared.value.tails(texts)
        return [tails.sum(axis=1), tails[:, least - 1]]

    return (per_text(docs, score, "expected_grade double, tail double", text=text, keep=keep)
            .withColumn("kept", F.col("tail") >= 0.5))
