"""Small document tables made up for the tests, with odd rows."""

import random

SYLLABLES = ["ka", "lo", "mi", "ten", "ru", "sal", "vo", "per", "din", "gu"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words))


def odd_documents(spark, texts, **more):
    """The texts with ids from 0, then null, empty, blank and very long ones, repeated rows and a null id.

    The columns row, text_hash, kept and id could clash with names that operators use.
    """
    rng = random.Random(5)
    rows = [(i, t) for i, t in enumerate(texts)]
    n = len(rows)
    rows += [(n, None), (n + 1, ""), (n + 2, " \n\t "), (n + 3, prose(rng, 30_000)), (n + 4, "x" * 200_000),
             (n + 5, "é ß 語 \x00   word"), (None, "a text without an id")]
    rows += rows[:2]
    full = [(i, t, "en", None if (i or 0) % 7 == 0 else f"h{(i or 0) % 2}", None, 1, "r", False, 5) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "text_hash int, row string, kept boolean, id int")


def empty_documents(spark):
    return odd_documents(spark, []).where("false")
