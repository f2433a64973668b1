"""Suffix arrays against sorted suffixes, and repeated passages against a set of all strings."""

import collections
import random

import pytest

from candlewick.llm import repeated_passages
from candlewick.llm.suffixes import suffix_array
from tests.llm.rows import empty_documents, odd_documents, prose


def test_suffix_arrays_are_sorted():
    rng = random.Random(2)
    for _ in range(3000):
        symbols = [rng.randrange(rng.randint(1, 5)) for _ in range(rng.randint(0, 40))] * rng.randint(1, 3)
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("large", [10_000, 3])
def test_passages_equal_a_count_of_all_strings(spark, monkeypatch, large):
    monkeypatch.setattr(repeated_passages, "LARGE", large)
    rng = random.Random(9)
    passages = [prose(rng, n) for n in (75, 90, 200)] + ["é語" * 170, "ab" * 300, "x" * 399, "x" * 400, "y" * 900]
    texts = []
    for _ in range(120):
        parts = [prose(rng, rng.randint(0, 60)) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 30) if rng.random() < 0.5 else 0
            parts.insert(rng.randint(0, len(parts)), passage[cut:len(passage) - rng.randint(0, 2) * cut])
        texts.append(" ".join(parts))
    docs = odd_documents(spark, texts)
    count = collections.Counter()
    for r in docs.select("text").collect():
        data = (r["text"] or "").encode()
        count.update(data[i:i + 400] for i in range(len(data) - 399))
    rows = repeated_passages.repeated_passages(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        data = (r["row"]["text"] or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - 399):
            if count[data[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        spans, start = [], None
        for i, g in enumerate(gone):
            if g and start is None:
                start = i
            if not g and start is not None:
                spans.append((start, i))
                start = None
        assert r["n_bytes"] == len(data) and [tuple(s) for s in r["spans"]] == spans
        assert r["kept"] == bytes(b for b, g in zip(data, gone) if not g)


def test_no_documents_have_no_passages(spark):
    assert repeated_passages.repeated_passages(empty_documents(spark).where("false")).collect() == []
