"""Token ids of many texts: every different piece of text is encoded once for each slice."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHE = 1_200_000  # pieces that a worker remembers between slices
SLICE_BYTES = 2 << 20

_SPACE, _BREAK, _OTHER, _MARK, _DIGIT, _LETTER, _LEAD, _TRAIL = range(8)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _MARK
_KIND[0x30:0x3A] = _DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER
_KIND[0x80:0xC0] = _TRAIL
_KIND[0xC3:0xE0] = _LEAD
_KIND[0x20], _KIND[0x0A] = _SPACE, _BREAK


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[Tokenizer, dict]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
    return tokenizer, {}


def _cuts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without a change to their tokens.

    The vocabularies first split a text into words, punctuation and white space, from left to
    right.  Such a split surely lies before a space or line break that follows a visible
    character, between an ASCII letter and an ASCII punctuation mark, and after a single line
    break.  Visible are ASCII characters above the space and two-byte ones from U+00C0 on.
    """
    kind = _KIND[raw]
    visible = (kind >= _MARK) & (kind <= _LETTER)
    visible[1:] |= (kind[1:] == _TRAIL) & (kind[:-1] == _LEAD)
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True
    cut = cut[:-1]
    cut[1:] |= visible[:-1] & (kind[1:] <= _BREAK)
    cut[1:] |= (kind[:-1] == _LETTER) & (kind[1:] == _MARK)
    cut[2:] |= visible[:-2] & (kind[1:-1] == _BREAK) & (kind[2:] >= _MARK)
    return np.append(np.flatnonzero(cut), len(raw))


def _learn(tokenizer: Tokenizer, known: dict, pieces: list[str], kind: np.dtype) -> None:
    """Encode new pieces, most of them in long lines with a zero between each two.

    A zero next to letters is a token of its own, which pieces without zeros never have.
    """
    mark = tokenizer.encode("a0a", add_special_tokens=False).ids[1]
    plain = [p for p in pieces if "0" not in p and p[-1:].isalpha() and not p[:1].isnumeric()]
    for i in range(0, len(plain), 10_000):
        part = plain[i:i + 10_000]
        flat = np.array(tokenizer.encode_batch_fast(["0".join(part)], add_special_tokens=False)[0].ids, kind)
        breaks = np.flatnonzero(flat == mark)
        start = np.append(0, breaks + 1) * kind.itemsize
        end = np.append(breaks, len(flat)) * kind.itemsize
        coded = flat.tobytes()
        known.update(zip(part, [coded[a:b] for a, b in zip(start.tolist(), end.tolist())], strict=True))
    other = [p for p in pieces if p not in known]
    for piece, e in zip(other, tokenizer.encode_batch_fast(other, add_special_tokens=False)):
        known[piece] = array(kind.char, e.ids).tobytes()


def encode(texts: pa.Array, path: str, end: int, remembered: int = CACHE) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, each text followed by ``end``, and the bounds of each text.

    A null text counts as empty.  Up to ``remembered`` pieces stay in memory for later calls: 250,000
    take about 150 MB less than 1,200,000, but more words are encoded again.
    """
    tokenizer, known = _encoder(path)
    kind = np.dtype(np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    cuts = _cuts(raw, bounds - bounds[0]) if len(raw) else np.zeros(1, np.int64)
    offsets = pa.py_buffer((cuts + bounds[0]).astype(np.int64))
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, offsets, data).dictionary_encode()
    words = pieces.dictionary.to_pylist()
    new = [w for w in words if w not in known]
    if len(known) + len(new) > remembered:
        # Frequent pieces are in this slice too and stay; most others occur only once.
        recent = {w: known[w] for w in words if w in known}
        known.clear()
        known.update(recent)
    _learn(tokenizer, known, new, kind)
    coded = [known[w] for w in words]
    flat = np.frombuffer(b"".join(coded), kind)
    length = np.fromiter(map(len, coded), np.int64, len(coded)) // kind.itemsize
    begin = np.cumsum(length) - length
    which = pieces.indices.to_numpy()
    # Ids before each piece, then one more for the end of each text before.
    before = np.concatenate([[0], np.cumsum(length[which])])
    text_bounds = before[np.searchsorted(cuts, bounds - bounds[0])]
    ids = np.full(before[-1] + len(texts), end, np.uint32)
    n = length[which]
    source = np.arange(before[-1]) + np.repeat(begin[which] - before[:-1], n)
    shift = np.repeat(np.arange(len(texts)), np.diff(text_bounds))
    ids[np.arange(before[-1]) + shift] = flat[source]
    return ids, text_bounds + np.arange(len(texts) + 1)
