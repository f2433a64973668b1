"""Open/high/low/close/volume candles over event-time windows.

Batch candles are built with panes: trades are first reduced per (ticker,
pane), where a pane is the greatest common divisor of window length and
slide, map-side before any exchange, and only those partials are fanned out
to the windows that contain them.  Trades are never copied once per window,
and a busy ticker is spread over its panes, which is what keeps a
1-minute/10-second sliding window cheap on a large table.

Open and close follow an explicit order (event time, then a tie-break such as
the topic position), so results do not depend on how input is partitioned.
When the tie-break columns are integers the order within a pane (or window)
is packed into one DECIMAL(38,0) and open/close are ``min_by``/``max_by`` on
it, which Spark runs as hash aggregates.  Other orders (arrival time, two
BIGINT tie-breaks) keep ``struct(order..., price)`` minima and maxima, which
merge exactly but aggregate by sorting.

The streaming form (``streaming_ohlcv``) groups by Spark's ``window`` under a
watermark, which gives the engine's append-mode semantics: a candle is
emitted once, when the watermark passes its end, and a late trade is dropped
from closed windows only.
"""

from __future__ import annotations

from math import gcd
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.time import MICROS, floor_to, micros, to_micros
from candlewick.operators.trades import distinct_deliveries

DEFAULT_ORDER = ("timestamp", "topic_partition", "topic_offset")


def _first_last(order_by: Sequence[str], price: str = "price"):
    keyed = F.when(F.col(price).isNotNull(),
                   F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order_by)],
                            F.col(price).alias("p")))
    return F.min(keyed).alias("_first"), F.max(keyed).alias("_last")


def _total_size() -> Column:
    """Sum of sizes that corrupt values cannot overflow; a candle's volume is null beyond BIGINT."""
    return F.sum(F.col("size").cast("decimal(19,0)"))


_BIAS = {T.IntegerType(): (2 ** 31, 10), T.LongType(): (2 ** 63, 20)}


def _packed_order_key(rows: DataFrame, order_by: Sequence[str], event_time: str,
                      offset: Column, span: int) -> Column | None:
    """Order within a time span packed into one DECIMAL(38,0), when it fits.

    (event time offset within the span, tie-break columns shifted to be
    non-negative) written as fixed-width decimal digits compares exactly like
    the tuple, and a decimal aggregation buffer keeps the reduction a hash
    aggregate instead of a sort.  Returns None when the columns do not fit.
    """
    if not order_by or order_by[0] != event_time:
        return None
    types = {f.name: f.dataType for f in rows.schema.fields}
    widths, parts = [], []
    for c in order_by[1:]:
        if types.get(c) not in _BIAS:
            return None
        bias, width = _BIAS[types[c]]
        widths.append(width)
        parts.append(F.col(c).cast("decimal(38,0)") + F.lit(str(bias)).cast("decimal(38,0)"))
    if len(str(span - 1)) + sum(widths) > 38:
        return None
    key = offset.cast("decimal(38,0)")
    for part, width in zip(parts, widths):
        key = key * F.lit(str(10 ** width)).cast("decimal(38,0)") + part
    return key.cast("decimal(38,0)")


def _pane_order_key(rows: DataFrame, order_by: Sequence[str], event_time: str,
                    pane_size: int) -> Column | None:
    us = to_micros(event_time)
    return _packed_order_key(rows, order_by, event_time, us - floor_to(us, pane_size), pane_size)


def earliest_open_start(watermark_us: Column, duration: str | int, slide: str | int) -> Column:
    """Smallest window start whose window is still open under ``watermark_us``.

    A window [s, s + duration) accepts data while s + duration > watermark.
    """
    d, s = micros(duration), micros(slide)
    cut = watermark_us - F.lit(d)
    return floor_to(cut, s) + F.lit(s)


def ohlcv(trades: DataFrame, duration: str | int = "1 minute", slide: str | int = "10 seconds",
          order_by: Sequence[str] = DEFAULT_ORDER, key: str = "ticker",
          event_time: str = "timestamp", distinct_on: Sequence[str] | None = None,
          cuts: DataFrame | None = None, with_batch: bool = False) -> DataFrame:
    """Candles per (window, key) over all rows with an event time.

    Windows are [start, start + duration) with start a multiple of ``slide``
    since the epoch.  ``distinct_on`` names the columns identifying a row, so
    replayed copies count once.  ``cuts`` (batch_id, earliest_start in epoch
    microseconds) drops a batch's rows from every window starting before its
    cut, which is how a watermark treats late trades.  ``with_batch``, which needs
    ``cuts``, adds ``last_batch``: the highest batch with a row in the candle.
    """
    d, s = micros(duration), micros(slide)
    pane_size = gcd(d, s)
    by = [key, "_pane"] if cuts is None else [key, "_pane", "batch_id"]
    rows = (trades.where(F.col(event_time).isNotNull())
            .withColumn("_pane", floor_to(to_micros(event_time), pane_size)))
    needed = dict.fromkeys([*by, event_time, "price", "size", *order_by, *(distinct_on or [])])
    rows = rows.select(*needed)
    if distinct_on:
        # Replayed copies are removed on their (near unique) position first;
        # the pane reduction then aggregates map-side before its own exchange,
        # so a hot ticker in a busy pane never lands whole on one task.
        rows = distinct_deliveries(rows)
    packed = _pane_order_key(rows, order_by, event_time, pane_size)
    stats = [F.max("price").alias("_high"), F.min("price").alias("_low"),
             _total_size().alias("_volume")]
    if packed is not None:
        ordered = F.when(F.col("price").isNotNull(), packed)
        panes = rows.groupBy(*by).agg(
            F.min_by("price", ordered).alias("_open"), F.max_by("price", ordered).alias("_close"),
            F.min(ordered).alias("_okey"), F.max(ordered).alias("_ckey"), *stats)
        if cuts is None:
            # One partial per pane, and panes do not overlap in time: the
            # earliest pane holding a price opens and the latest closes.
            priced = F.when(F.col("_open").isNotNull(), F.col("_pane"))
            first = F.min_by("_open", priced).alias("open")
            last = F.max_by("_close", priced).alias("close")
        else:
            # A pane has one partial per batch: order by pane, then by the
            # packed position within it.
            first = F.min(F.when(F.col("_open").isNotNull(),
                                 F.struct("_pane", "_okey", "_open"))).alias("_f")
            last = F.max(F.when(F.col("_close").isNotNull(),
                                F.struct("_pane", "_ckey", "_close"))).alias("_l")
    else:
        f, l_ = _first_last(order_by)
        panes = rows.groupBy(*by).agg(f, l_, *stats)
        first, last = F.min("_first").alias("_first"), F.max("_last").alias("_last")
    first_start = floor_to(F.col("_pane") - F.lit(d), s) + F.lit(s)
    if cuts is not None:
        panes = panes.join(cuts, "batch_id", "left")
        first_start = F.greatest(first_start, "earliest_start")
    panes = panes.withColumn("_from", first_start)
    last_start = floor_to(F.col("_pane"), s)
    # Panes are shuffled once, to the spans of time that their windows start in, and only then
    # copied to each window.  A span is long beside a window, so few panes belong to two.
    span = 60 * s * -(-d // s)
    spans = F.sequence(floor_to(F.col("_from"), span), floor_to(last_start, span), F.lit(span).cast("long"))
    starts = F.sequence(F.greatest("_from", "_span"), F.least(last_start, F.col("_span") + F.lit(span - s)),
                        F.lit(s).cast("long"))
    windows = (panes.where(F.col("_from") <= last_start).withColumn("_span", F.explode(spans))
               .repartition(key, "_span").withColumn("_start", F.explode(starts)))
    batch = ["last_batch"] if with_batch else []
    candles = windows.groupBy(key, "_span", "_start").agg(
        first, last, F.max("_high").alias("high"), F.min("_low").alias("low"),
        F.sum("_volume").alias("volume"), *[F.max("batch_id").alias(c) for c in batch])
    if packed is None:
        open_, close = F.col("_first.p").alias("open"), F.col("_last.p").alias("close")
    elif cuts is None:
        open_, close = F.col("open"), F.col("close")
    else:
        open_, close = F.col("_f._open").alias("open"), F.col("_l._close").alias("close")
    return candles.select(
        F.timestamp_micros(F.col("_start")).alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(d)).alias("window_end"),
        F.col(key).alias("ticker") if key != "ticker" else F.col("ticker"),
        open_, F.col("high"), F.col("low"), close,
        F.col("volume").try_cast("long").alias("volume"), *batch)


def closed_by(candles: DataFrame, watermark: Column) -> DataFrame:
    """Candles whose window has ended at or before ``watermark``."""
    return candles.where(F.col("window_end") <= watermark)


def gaps(trades: DataFrame, duration: str | int = "1 minute", slide: str | int = "10 seconds",
         key: str = "ticker", event_time: str = "timestamp") -> DataFrame:
    """Unbroken runs of slides without a candle between two candles of a ticker.

    gap_start is the first missing window start, gap_end the next candle's, missing the number
    of slides between them.  A candle exists at each slide whose window holds a trade, so a gap
    follows from two successive slides with trades; no slide is generated.  Slides are looked at
    by day, and days are joined by their first and last ones, so a busy ticker spreads over tasks.
    """
    d, s = micros(duration), micros(slide)
    slides = (trades.where(F.col(event_time).isNotNull())
              .select(key, floor_to(to_micros(event_time), s).alias("at")).distinct()
              .withColumn("span", floor_to(F.col("at"), MICROS["day"])))
    inside = slides.select(key, "at", F.lead("at").over(Window.partitionBy(key, "span").orderBy("at")).alias("next"))
    spans = slides.groupBy(key, "span").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    between = spans.select(key, "at", F.lead("first").over(Window.partitionBy(key).orderBy("span")).alias("next"))
    # The earliest window that holds a trade starts up to one duration before the trade's slide.
    start, end = F.col("at") + F.lit(s), floor_to(F.col("next") - F.lit(d), s) + F.lit(s)
    return (inside.union(between).select(key, start.alias("start"), end.alias("end")).where("end > start")
            .select(key, F.timestamp_micros("start").alias("gap_start"), F.timestamp_micros("end").alias("gap_end"),
                    ((F.col("end") - F.col("start")) / F.lit(s)).cast("long").alias("missing")))


def anomalies(candles: DataFrame) -> DataFrame:
    """Candles distorted by unfiltered trades.

    bad_price: low at most zero, high NaN or infinite, or a price missing;
    bad_volume: no positive volume.
    """
    bad_price = ((F.col("low") <= 0) | F.isnan("high") | (F.col("high") == float("inf"))
                 | F.col("open").isNull() | F.col("high").isNull()
                 | F.col("low").isNull() | F.col("close").isNull())
    bad_volume = F.col("volume").isNull() | (F.col("volume") <= 0)
    return (candles
            .withColumn("bad_price", F.coalesce(bad_price, F.lit(False)))
            .withColumn("bad_volume", bad_volume)
            .where(F.col("bad_price") | F.col("bad_volume"))
            .select("window_start", "ticker", "low", "high", "volume", "bad_price", "bad_volume"))


def streaming_ohlcv(trades: DataFrame, duration: str = "1 minute", slide: str = "10 seconds",
                    watermark_delay: str | None = "2 minutes",
                    order_by: Sequence[str] = DEFAULT_ORDER, key: str = "ticker",
                    event_time: str = "timestamp") -> DataFrame:
    """Candles as a stateful streaming aggregation under an event-time watermark.

    Use with output mode ``append``: each candle is emitted once, when the
    watermark passes its window end; state for closed windows is evicted.
    """
    if watermark_delay:
        trades = trades.withWatermark(event_time, watermark_delay)
    windowed = trades.withColumn("_w", F.window(event_time, duration, slide))
    offset = to_micros(event_time) - F.unix_micros(F.col("_w.start"))
    packed = _packed_order_key(windowed, order_by, event_time, offset, micros(duration))
    stats = [F.max("price").alias("high"), F.min("price").alias("low"),
             _total_size().alias("volume")]
    if packed is not None:
        # Order within a window packed into one decimal: the state stays in a
        # hash aggregate.
        ordered = F.when(F.col("price").isNotNull(), packed)
        agg = windowed.groupBy("_w", F.col(key)).agg(
            F.min_by("price", ordered).alias("open"), F.max_by("price", ordered).alias("close"),
            *stats)
        open_, close = F.col("open"), F.col("close")
    else:
        first, last = _first_last(order_by)
        agg = windowed.groupBy("_w", F.col(key)).agg(first, last, *stats)
        open_, close = F.col("_first.p").alias("open"), F.col("_last.p").alias("close")
    return agg.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        F.col(key).alias("ticker"), open_, "high", "low", close,
        F.col("volume").try_cast("long").alias("volume"))


__all__ = ["ohlcv", "closed_by", "anomalies", "gaps", "streaming_ohlcv", "earliest_open_start"]
