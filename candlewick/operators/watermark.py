"""Event-time watermarks traced over delivered micro-batches.

A streaming aggregation advances its watermark at the end of every
micro-batch to the greatest event time seen so far (floored to milliseconds)
minus the delay; the watermark in force while a batch runs is the one left by
the batches before it.  Over a static table of deliveries this is a running
maximum in batch order, computed here in two levels so that no step holds
more than one block of batches: a running maximum inside fixed blocks of
batch ids, and a running maximum over the (few) block maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import floor_to, micros, to_micros

BLOCK = 1024


def running_max(df: DataFrame, order: str, value: str, inclusive: str, exclusive: str,
                block: int = BLOCK) -> DataFrame:
    """Add the running maximum of ``value`` in ``order`` order, with and without the row itself.

    ``order`` must be unique per row (one row per batch id).
    """
    blocked = df.withColumn("_blk", floor_to(F.col(order), block))
    inside = Window.partitionBy("_blk").orderBy(order)
    blocked = (blocked
               .withColumn("_incl", F.max(value).over(
                   inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_excl", F.max(value).over(
                   inside.rowsBetween(Window.unboundedPreceding, -1))))
    # One row per block of batch ids: a short table, ordered globally.
    prior = (df.withColumn("_blk", floor_to(F.col(order), block))
             .groupBy("_blk").agg(F.max(value).alias("_bmax"))
             .withColumn("_prior", F.max("_bmax").over(
                 Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
             .select("_blk", "_prior"))
    return (blocked.join(prior, "_blk", "left")
            .withColumn(inclusive, F.greatest("_incl", "_prior"))
            .withColumn(exclusive, F.greatest("_excl", "_prior"))
            .drop("_blk", "_incl", "_excl", "_prior"))


def batch_watermarks(trades: DataFrame, delay: str | int = "2 minutes",
                     batch: str = "batch_id", event_time: str = "timestamp") -> DataFrame:
    """One row per batch: the watermark before and after it, in epoch microseconds too.

    Columns: batch_id, max_event_time, watermark_before, watermark_after,
    wm_before_us, wm_after_us.  Nulls stand for "no watermark yet".
    """
    lag = micros(delay)
    per_batch = trades.groupBy(batch).agg(
        F.max(floor_to(to_micros(event_time), 1_000)).alias("_max_us"))
    traced = running_max(per_batch, batch, "_max_us", "_seen_us", "_before_us")
    return traced.select(
        F.col(batch),
        F.timestamp_micros("_seen_us").alias("max_event_time"),
        F.timestamp_micros(F.col("_before_us") - F.lit(lag)).alias("watermark_before"),
        F.timestamp_micros(F.col("_seen_us") - F.lit(lag)).alias("watermark_after"),
        (F.col("_before_us") - F.lit(lag)).alias("wm_before_us"),
        (F.col("_seen_us") - F.lit(lag)).alias("wm_after_us"),
    )


def final_watermark_us(trades: DataFrame, delay: str | int = "2 minutes",
                       event_time: str = "timestamp"):
    """Watermark after the last batch, as a scalar subquery column (epoch micros)."""
    last = trades.agg(F.max(floor_to(to_micros(event_time), 1_000)).alias("m"))
    return last.select(F.col("m") - F.lit(micros(delay))).scalar()


def windows_lost(event_time: str, watermark_us: str, duration: str | int = "1 minute",
                 slide: str | int = "10 seconds"):
    """How many of a trade's sliding windows had already closed under the watermark."""
    d, s = micros(duration), micros(slide)
    start = floor_to(to_micros(event_time), s)
    n = d // s
    lost = F.lit(0)
    for k in range(n):
        closed = (start - F.lit(k * s) + F.lit(d)) <= F.col(watermark_us)
        lost = lost + F.when(closed, 1).otherwise(0)
    return F.when(F.col(watermark_us).isNull(), F.lit(0)).otherwise(lost).cast("int")
