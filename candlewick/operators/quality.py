"""Data-quality checks, the per-batch audit and whole-batch routing.

A check is a named column rule that is true when a row breaks it; a null
result means the row is skipped, as a missing value is not a violation.  The
audit computes every check of a suite in one aggregate per batch, so a batch is
read once however many checks the suite holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Check:
    name: str
    broken: Callable[[], Column]


def price_range(column: str = "price", min_value: float = 0.00001,
                max_value: float = 1000000.0, name: str = "price_range") -> Check:
    """Value must lie in [min_value, max_value], bounds inclusive.

    NaN orders above every number, so it falls outside the range.
    """
    return Check(name, lambda: ~F.col(column).between(F.lit(min_value), F.lit(max_value)))


def allowed_values(column: str = "ticker", values: Sequence[str] = ("BTCUSDT", "ETHUSDT"),
                   name: str = "allowed_ticker") -> Check:
    """Value must be one of ``values``, compared exactly (case and spaces count)."""
    return Check(name, lambda: ~F.col(column).isin(list(values)))


def default_suite() -> list[Check]:
    """The trade suite: price within [0.00001, 1000000], ticker BTCUSDT or ETHUSDT."""
    return [price_range(), allowed_values()]


def check_counts(df: DataFrame, check: Check, by: str = "batch_id") -> DataFrame:
    """Rows and violations of one check per group."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"),
                              F.count_if(check.broken()).alias("violations"))


def audit(df: DataFrame, checks: Sequence[Check], by: str = "batch_id",
          counted: Column | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Verdict per group from the whole suite, in one aggregate.

    ``counted`` restricts the rows the checks look at (for example the ingest
    filter) while keeping every group, so a batch the filter empties still
    gets a row.  A group succeeds when no counted row breaks any check; an
    empty suite passes every group.
    """
    names = names or {}
    keep = counted if counted is not None else F.lit(True)
    aggs = [F.count_if(keep).alias("n_rows")]
    for check in checks:
        aggs.append(F.count_if(keep & check.broken()).alias(names.get(check.name, check.name)))
    verdicts = df.groupBy(by).agg(*aggs)
    success = F.lit(True)
    for check in checks:
        success = success & (F.col(names.get(check.name, check.name)) == 0)
    return verdicts.withColumn("success", success)


def broken_checks(df: DataFrame, checks: Sequence[Check], column: str = "check_name") -> DataFrame:
    """One row per (row, broken check), from a single pass over ``df``."""
    if not checks:
        return df.withColumn(column, F.lit(None).cast("string")).where(F.lit(False))
    failed = F.array_compact(F.array(*[F.when(c.broken(), F.lit(c.name)) for c in checks]))
    return df.withColumn(column, F.explode(failed))


def route(rows: DataFrame, verdicts: DataFrame, by: str = "batch_id",
          accepted: str = "accepted", dead_letter: str = "dead_letter") -> DataFrame:
    """Attach each row's destination from its group's verdict.

    The verdict table holds one row per batch; adaptive execution broadcasts
    it at run time when it is small and falls back to a shuffle join otherwise.
    """
    return (rows.join(verdicts.select(by, "success"), by, "left")
            .withColumn("destination",
                        F.when(F.col("success"), F.lit(accepted)).otherwise(F.lit(dead_letter)))
            .drop("success"))
