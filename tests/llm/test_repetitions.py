"""Periodic runs against a check of every period at every place."""

import random

from candlewick.llm import repetitions
from tests.llm.rows import empty_documents, odd_documents


def _plain(words):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                runs.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((*place, period) for place, period in runs.items())


def _texts(rng):
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, rng.choice([3, 12, 30])))]
            words += (unit * 9)[:rng.randint(1, 9 * len(unit))] * rng.randint(1, 2)
        yield " ".join(words)
    fibonacci, thue_morse = ("a", "a b"), "a"
    for _ in range(10):
        fibonacci = fibonacci[1], f"{fibonacci[1]} {fibonacci[0]}"
    for _ in range(11):  # half of such a sequence is the other half with a and b swapped; nothing comes three times
        thue_morse += thue_morse.translate(str.maketrans("ab", "ba"))
    yield from (fibonacci[1], " ".join(thue_morse[:900]), " ".join(thue_morse), "A a " * 20, "word\n" * 30)


def test_runs_equal_a_check_of_every_period(spark):
    docs = odd_documents(spark, list(_texts(random.Random(4))))
    rows = repetitions.periodic_runs(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = [w for w in (r["row"]["text"] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [tuple(run) for run in r["runs"]]
        assert r["n_words"] == len(words)
        if len(set(words)) < 1000 and len(words) < 2000:
            assert runs == _plain(words)
        elif len(set(words)) == 2:
            assert runs == []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_documents_have_no_runs(spark):
    assert repetitions.periodic_runs(empty_documents(spark).where("false")).collect() == []
