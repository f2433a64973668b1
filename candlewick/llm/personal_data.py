"""Personal data in texts, found with built-in SQL functions only.

Emails, IP addresses, payment cards and international phone numbers have fixed forms.  Keys,
passwords and phone numbers without a country code don't: pattern, word-list and context
labelers vote on each candidate, expectation-maximisation estimates how reliable each labeler
is, and a classifier of the candidates' features is trained on the resulting probabilities.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tasks import column

KINDS = ("email", "ip", "card", "phone", "secret")
# Each form starts only where it cannot have started earlier, so long runs are read once.
_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOCAL_PHONE = r"\(?(?<![0-9+])[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
_CANDIDATE = rf"{_LOCAL_PHONE}|(?<![A-Za-z0-9+/_])(?=[A-Za-z+/_]*+[0-9])(?=[0-9+/_]*+[A-Za-z])[A-Za-z0-9+/_]{{12,}}+"
_MARKS = {"email": "@", "phone": "+"}
_BEFORE = 24  # characters before a candidate that labelers see


def _spans(text: Column, form: str, mark: str | None) -> Column:
    """All matches from left to right: start and end in characters, value, and what stands before."""
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    gaps = F.split(text, form, -1)
    parts = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(_BEFORE)).alias("before")))
    kind = "array<struct<start:int,end:int,value:string,before:string>>"
    empty = F.array().cast(kind)

    def add(done: Column, part: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + part["gap"]
        end = start + F.length(part["value"])
        return F.concat(done, F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                                               part["before"].alias("before"))).cast(kind))

    spans = F.when(text.rlike(form), F.aggregate(parts, empty, add)).otherwise(empty)
    return F.when(F.contains(text, F.lit(mark)), spans).otherwise(empty) if mark else spans


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' checksum holds: every second one from the right counts double."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3)
    & F.forall(F.split(v, r"\."), lambda p: F.coalesce(F.right(p, F.lit(4)).cast("int"), F.lit(0)) <= 255),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _fixed(text: Column, kind: str) -> Column:
    """The spans of a fixed form that pass its check."""
    return F.filter(_spans(text, _FORMS[kind], _MARKS.get(kind)), lambda s: _VALID[kind](s["value"]))


def _labelers(span: Column) -> list[Column]:
    """Votes on a candidate: 1 private, 0 not, -1 no opinion."""
    value, before = span["value"], F.lower(span["before"])
    share = F.length(_digits(value)) / F.length(value)
    vote = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
    return [
        # Patterns of issued keys, digests and local phone numbers.
        vote(value.rlike(rf"^(?:AKIA[0-9A-Z]{{16}}|[0-9a-f]{{16,64}}|{_LOCAL_PHONE})$"), value.rlike("^[a-z_]+[0-9]{1,2}$")),
        # Words that announce private or public values.
        vote(before.rlike(r"(?:passw(?:or[dt])?|contraseña|token|secret|key|pwd|phone|tel|call)\W*$"),
             before.rlike(r"(?:version|isbn|page|figure|table)\W*$")),
        # Assignments and quotes around a value, against parts of an address or path.
        vote(before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[/.@]$")),
        # Random values mix digits and letters; names and numbers don't.
        vote(share.between(0.1, 0.9) & (F.length(value) >= 12), (share < 0.1) | (F.length(value) > 200)),
    ]


_LEVELS = 4


def _features(span: Column) -> list[Column]:
    """Four properties of a candidate, each a level from 0 to 3."""
    value, size = span["value"], F.length(span["value"])
    level = lambda share: F.least(F.floor(share * _LEVELS), F.lit(_LEVELS - 1)).cast("int")
    return [F.when(size < 16, 0).when(size < 24, 1).when(size <= 64, 2).otherwise(3),
            level(F.length(_digits(value)) / size),
            level(F.length(F.regexp_replace(value, "[^A-Z]", "")) / size),
            F.when(span["before"].rlike("=$"), 0).when(span["before"].rlike("[\"':]$"), 1)
            .when(span["before"].rlike(r"\s$"), 2).otherwise(3)]


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate(votes: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is private for each combination of votes, by EM.

    A labeler has one rate of 1-votes on private candidates and one on others.  Pseudo-counts
    start labelers at 80 % reliability.
    """
    labelers = len(votes[0][0]) if votes else 0
    rates, prior = [[0.2, 0.8] for _ in range(labelers)], 0.5
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for vote, _n in votes:
            odds = math.log(prior / (1 - prior))
            for v, (other, private) in zip(vote, rates):
                if v >= 0:
                    odds += math.log(private / other if v else (1 - private) / (1 - other))
            chance[vote] = _sigmoid(odds)
        total = sum(n for _, n in votes)
        prior = (sum(n * chance[v] for v, n in votes) + 1) / (total + 2)
        for i in range(labelers):
            for private in (0, 1):
                weight = [(v[i], n * (chance[v] if private else 1 - chance[v])) for v, n in votes if v[i] >= 0]
                rates[i][private] = (sum(w for v, w in weight if v) + (8 if private else 2)) / (sum(w for _, w in weight) + 10)
    return chance


def train(rows: list[tuple[tuple[int, ...], float, float]], rounds: int = 400) -> list[float]:
    """Logistic regression on feature levels; rows have levels, probability and number of candidates."""
    total = sum(n for *_, n in rows) or 1.0
    weights = [0.0] * (1 + _LEVELS * 4)
    for _ in range(rounds):
        grad = [0.001 * w for w in weights]
        for levels, chance, n in rows:
            at = [0, *[1 + _LEVELS * i + level for i, level in enumerate(levels)]]
            error = (_sigmoid(sum(weights[j] for j in at)) - chance) * n / total
            for j in at:
                grad[j] += error
        weights = [w - 1.5 * g for w, g in zip(weights, grad)]
    return weights


def _classifier(candidates: DataFrame) -> list[float]:
    """Weights learned from all candidates; the driver sees counts of at most 81 * 256 combinations."""
    one = candidates.select(F.explode("candidates").alias("c"))
    counted = (one.select(F.array(*_labelers(F.col("c"))).alias("votes"), F.array(*_features(F.col("c"))).alias("levels"))
               .groupBy("votes", "levels").count().collect())
    votes: dict[tuple[int, ...], float] = {}
    for r in counted:
        votes[tuple(r["votes"])] = votes.get(tuple(r["votes"]), 0.0) + r["count"]
    chance = estimate(sorted(votes.items()))
    return train(sorted((tuple(r["levels"]), chance[tuple(r["votes"])], float(r["count"])) for r in counted))


def _private(span: Column, weights: list[float]) -> Column:
    chosen = [F.element_at(F.array(*[F.lit(w) for w in weights[1 + _LEVELS * i:1 + _LEVELS * (i + 1)]]), level + 1)
              for i, level in enumerate(_features(span))]
    return reduce(lambda a, b: a + b, chosen, F.lit(weights[0])) > 0


def _tagged(spans: Column, kind: str | None = None) -> Column:
    """Spans as (start, order of the kind, end), which sorts them."""
    def order(s: Column) -> Column:
        local = F.when(s["value"].rlike(f"^{_LOCAL_PHONE}$"), KINDS.index("phone")).otherwise(KINDS.index("secret"))
        return F.lit(KINDS.index(kind)) if kind else local
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order(s).alias("kind"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` and ``spans`` to ``docs``, whose own columns move into the struct ``row``.

    Both are arrays of (start, kind, end) in characters, sorted, the end excluded and kind a
    place in KINDS.  ``base`` has the fixed forms: matches from left to right that don't overlap
    within a kind, without those whose check fails.  ``spans`` adds the candidates that the
    classifier takes for private and that touch no fixed form.  Null and empty texts have none.
    """
    body = F.coalesce(column(text).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), body.alias("text"))
    weights = _classifier(rows.select(_spans(F.col("text"), _CANDIDATE, None).alias("candidates")))
    found = rows.select("row", *[_fixed(F.col("text"), kind).alias(kind) for kind in _FORMS],
                        _spans(F.col("text"), _CANDIDATE, None).alias("candidates"))
    based = found.select("row", "candidates", F.array_sort(F.concat(*[_tagged(F.col(k), k) for k in _FORMS])).alias("base"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    more = F.filter("candidates", lambda s: _private(s, weights) & apart(s))
    return based.select("row", "base", F.array_sort(F.concat("base", _tagged(more))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        new = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.element_at(names, s["kind"] + 1))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["parts"], new)).otherwise(done["parts"]).alias("parts"))

    end = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, end)).otherwise(text)
