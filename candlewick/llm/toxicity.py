"""Toxic passages by a bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as six numbers: how much its spelling, its beginnings and its endings lean
to toxic training texts.  The network reads overlapping windows of words; a text scores as
its worst window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm import words as W
from candlewick.llm.labelled import labelled_texts, word_features
from candlewick.llm.tasks import per_text

BITS = 18
WINDOW, STRIDE = 32, 16
INPUTS, HIDDEN = 6, 8
FOLDS = 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The cell's gates are laid side by side: update, reset, candidate."""

    def __init__(self, seed: int = 5):
        r, h = np.random.default_rng(seed), HIDDEN
        normal = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {f"{name}{d}": value for d in "fb" for name, value in
                  (("W", normal(INPUTS, 3 * h)), ("U", normal(h, 3 * h)), ("b", np.zeros(3 * h, np.float32)))}
        self.p |= {"v": normal(2 * h), "w": normal(2 * h), "c": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, d: str, trace: list | None) -> np.ndarray:
        """States of one direction; x is (steps, windows, inputs)."""
        h, p = HIDDEN, self.p
        state = np.zeros((x.shape[1], h), np.float32)
        out = np.empty((*x.shape[:2], h), np.float32)
        for t in range(len(x))[::1 if d == "f" else -1]:
            a, u = x[t] @ p["W" + d] + p["b" + d], state @ p["U" + d]
            gates = _sigmoid(a[:, :2 * h] + u[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(a[:, 2 * h:] + reset * u[:, 2 * h:])
            if trace is not None:
                trace.append((t, state, update, reset, new, u[:, 2 * h:]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def forward(self, x: np.ndarray, there: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """Logit of each window; ``there`` (steps, windows) is false where a window has no word."""
        trace = traces if traces is not None else {}
        states = np.concatenate([self._read(x, d, trace.setdefault(d, []) if traces is not None else None)
                                 for d in "fb"], axis=2)
        e = np.where(there, states @ self.p["v"], -1e4)
        e = np.exp(e - e.max(axis=0))
        attention = e / e.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        if traces is not None:
            traces["pool"] = states, attention, pooled
        return pooled @ self.p["w"] + self.p["c"]

    def gradient(self, x: np.ndarray, there: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
        traces: dict = {}
        d_logit = (_sigmoid(self.forward(x, there, traces)) - label) * weight
        states, attention, pooled = traces["pool"]
        p, h = self.p, HIDDEN
        grad = {"w": pooled.T @ d_logit, "c": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * p["w"]
        through = np.einsum("bh,tbh->tb", d_pooled, states)
        d_e = attention * (through - (attention * through).sum(axis=0))
        grad["v"] = np.einsum("tb,tbh->h", d_e, states)
        d_states = attention[..., None] * d_pooled + d_e[..., None] * p["v"]
        for i, d in enumerate("fb"):
            dW, dU, db = (np.zeros_like(p[k + d]) for k in "WUb")
            carry = np.zeros((x.shape[1], h), np.float32)
            for t, before, update, reset, new, u in reversed(traces[d]):
                carry = carry + d_states[t, :, i * h:(i + 1) * h]
                d_new = carry * (1 - update) * (1 - new**2)
                d_update = carry * (before - new) * update * (1 - update)
                d_reset = d_new * u * reset * (1 - reset)
                da = np.concatenate([d_update, d_reset, d_new], axis=1)
                du = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                dW += x[t].T @ da
                dU += before.T @ du
                db += da.sum(axis=0)
                carry = carry * update + du @ p["U" + d].T
            grad |= {"W" + d: dW, "U" + d: dU, "b" + d: db}
        return grad


class Scorer:
    def __init__(self, leanings: np.ndarray, network: Network):
        self.leanings, self.network = leanings, network

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of all overlapping windows (steps, windows, inputs), where they have words, and their text."""
        t = W.Texts(texts)
        x = np.zeros((len(t.hash) + 1, INPUTS), np.float32)
        for i, h in enumerate(word_features(t)):
            x[:-1, i] = self.leanings[i, (h >> np.uint64(64 - BITS)).astype(np.int64)]
        n = np.maximum(1, -(-(t.word_counts - WINDOW) // STRIDE) + 1)
        rows = np.repeat(np.arange(t.rows), n)
        start = t.word_bounds[rows] + STRIDE * (np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n))
        at = start + np.arange(WINDOW)[:, None]
        there = at < t.word_bounds[rows + 1]
        return x[np.where(there, at, len(t.hash))], there, rows

    def score(self, texts: pa.Array) -> np.ndarray:
        """The largest probability among each text's windows."""
        x, there, rows = self.windows(texts)
        logits = np.concatenate([self.network.forward(x[:, i:i + 2048], there[:, i:i + 2048])
                                 for i in range(0, len(rows), 2048)])
        return _sigmoid(np.maximum.reduceat(logits, np.searchsorted(rows, np.arange(len(texts)))).astype(np.float64))


def _counts(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Clean and toxic texts that have each hashed feature."""
    counts = np.zeros((2, INPUTS, 1 << BITS), np.float32)
    t = W.Texts(texts)
    for i, h in enumerate(word_features(t)):
        seen = np.unique(t.word_rows << BITS | (h >> np.uint64(64 - BITS)).astype(np.int64))
        np.add.at(counts, (toxic[seen >> BITS].astype(np.int64), i, seen & (1 << BITS) - 1), 1)
    return counts


def _leanings(counts: np.ndarray, share: float) -> np.ndarray:
    """For each hashed feature, how far its toxic texts exceed what chance gives, in log scale."""
    chance = counts.sum(axis=0) * share
    z = (counts[1] - chance) / np.sqrt(chance + 1)
    return np.sign(z) * np.log1p(np.abs(z))


def fit(texts: pa.Array, toxic: np.ndarray, epochs: int = 24, least_steps: int = 1200, seed: int = 11) -> Scorer:
    """Learn from labels of whole texts.

    Of each text only its worst window by the current model is learned from: one window
    makes a text toxic, and a clean text's worst window must still be clean.
    """
    size = min(W.SLICE_BYTES, texts.nbytes // (2 * FOLDS) + 1)
    parts = [b["text"] for b in W.slices(pa.record_batch([texts], names=["text"]), "text", size)]
    base = np.cumsum([0, *map(len, parts)])
    folds = np.zeros((FOLDS, 2, INPUTS, 1 << BITS), np.float32)
    for i, part in enumerate(parts):
        folds[i % FOLDS] += _counts(part, toxic[base[i]:base[i + 1]])
    total, share = folds.sum(axis=0), toxic.mean()
    # The network sees each text as if it were new: through what the other folds say of its words.
    others = [Scorer(_leanings(total - f, share), Network()) for f in folds]
    inputs = [others[i % FOLDS].windows(part) for i, part in enumerate(parts)]
    scorer = Scorer(_leanings(total, share), Network())
    rng, p = np.random.default_rng(seed), scorer.network.p
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step, size = 0, 128  # of a batch
    epochs = max(epochs, -(-least_steps * size // len(texts)))
    for epoch in range(epochs):
        if epoch % max(4, epochs // 6) == 0:
            xs, theres, labels = [], [], []
            for (x, there, rows), first, last in zip(inputs, base[:-1], base[1:]):
                worst = x.max(axis=0).sum(axis=1) if not epoch else scorer.network.forward(x, there)
                order = np.lexsort((-worst, rows))
                pick = order[np.searchsorted(rows, np.arange(last - first))]
                xs.append(x[:, pick])
                theres.append(there[:, pick])
                labels.append(toxic[first:last])
            x, there, label = np.concatenate(xs, axis=1), np.concatenate(theres, axis=1), np.concatenate(labels)
            label = label.astype(np.float32)
        order = rng.permutation(len(label))
        for i in range(0, len(order), size):
            some = order[i:i + size]
            grad = scorer.network.gradient(x[:, some], there[:, some], label[some],
                                           np.full(len(some), 1 / len(some), np.float32))
            step += 1
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = 0.01 / (1 + 3 * epoch / epochs)
                p[k] = (p[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return scorer


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic, sample: int = 2000,
                   id: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Probability that each whole text is toxic.

    The network learns from up to ``sample`` toxic and as many clean texts; ``toxic`` is a 0/1
    column of ``labels``, and rows of ``labels`` are all that it may learn from.  Returns for
    each row the struct ``row`` (columns ``keep``) and score.  Null texts count as empty; with
    labels of one kind only, all texts score 0.
    """
    known = labelled_texts(docs, labels, toxic, sample, id, text)
    marks = known["label"].to_numpy() > 0
    if marks.all() or not marks.any():
        return per_text(docs, lambda t: [np.zeros(len(t))], "score double", text=text, keep=keep)
    shared = docs.sparkSession.sparkContext.broadcast(fit(known["text"].combine_chunks(), marks))
    return per_text(docs, lambda t: [shared.value.score(t)], "score double", text=text, keep=keep)
