"""Exact integer arithmetic on event times, in epoch microseconds.

Window bounds, panes and watermarks are computed on ``unix_micros`` with
``pmod`` so they floor correctly for any instant and never go through
floating point.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
          "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def micros(duration: str | int) -> int:
    """'1 minute', '10 seconds', '2 minutes' ... (or an int of microseconds)."""
    if isinstance(duration, int):
        return duration
    total = 0
    for amount, unit in re.findall(r"(\d+)\s*([a-z]+?)s?\b", duration.strip().lower()):
        total += int(amount) * MICROS[unit]
    if total <= 0:
        raise ValueError(f"not a positive duration: {duration!r}")
    return total


def to_micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(us: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``us``."""
    return us - F.pmod(us, F.lit(step))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    day = MICROS["day"]
    us = to_micros(ts)
    # An exact multiple of a day divides exactly.
    return F.date_from_unix_date((floor_to(us, day) / F.lit(day)).cast("int"))
