"""Spelling variants against a comparison of all pairs of words."""

import collections
import random
import re

from candlewick.llm import spelling
from tests.llm.rows import empty_documents, odd_documents


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _plain(texts):
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    counts = collections.Counter(lower(w) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    by_size = collections.defaultdict(list)
    for w in words:
        by_size[len(w)].append(w)
    near = {w: [v for k in (-1, 0, 1) for v in by_size[len(w) + k] if _one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * n else None
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def _misspelt(rng, word, letters):
    i = rng.randrange(len(word) + 1)
    return word[:i] + rng.choice(["", *letters]) + word[i + rng.randint(0, 1):]


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for base in ["committee", "aaaaaaaa", "Caféteria", "abababab", "x" * 300, "qu" * 40, "settlement"]:
        for times, steps in ((400, 0), (30, 1), (2, 2), (2, 1), (3, 1), (2, 3)):
            for _ in range(1 if steps == 0 else 12):
                word = base
                for _ in range(steps):
                    word = _misspelt(rng, word, "abéßx")
                texts.append(f"{word}-1 " * times)
    docs = odd_documents(spark, texts)
    got = spelling.spelling_variants(docs)
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    rows = [tuple(r) for r in got.collect()]
    expected = _plain([r["text"] for r in docs.select("text").collect()])
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(r[3] and r[5] != r[3] for r in rows)


def test_no_documents_have_no_words(spark):
    assert spelling.spelling_variants(empty_documents(spark).where("false")).collect() == []
