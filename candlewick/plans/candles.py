"""Candle jobs over delivered trades: batch candles, backfill and replay.

All of them read ``trade_ticks``: decoded trades as delivered to the jobs,
where a replayed micro-batch repeats rows exactly (same topic position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import watermark as WM
from candlewick.operators.trades import POSITION, distinct_deliveries, valid_trades
from candlewick.session import run_dir
from candlewick.sinks.candles import (append_candles, compact_candles, correct_candles, create_candles,
                                      read_candles, write_candles)
from candlewick.sources.tables import trade_ticks

ARRIVAL_ORDER = ("arrival_time", "topic_partition", "topic_offset")


def _candles(trades: DataFrame, duration="1 minute", slide="10 seconds",
             order_by=C.DEFAULT_ORDER, cuts=None) -> DataFrame:
    return C.ohlcv(trades, duration, slide, order_by=order_by, distinct_on=POSITION, cuts=cuts)


def ohlcv_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute candles every 10 seconds from all trades, replays counted once."""
    return _candles(trade_ticks(spark, folder))


def ohlcv_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Non-overlapping 1-minute candles."""
    return _candles(trade_ticks(spark, folder), "1 minute", "1 minute")


def ohlcv_five_minute(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute candles every minute."""
    return _candles(trade_ticks(spark, folder), "5 minutes", "1 minute")


def ohlcv_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding candles with open and close taken in arrival order."""
    return _candles(trade_ticks(spark, folder), order_by=ARRIVAL_ORDER)


def ohlcv_valid_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding candles from the trades that pass the ingest filter only."""
    return _candles(valid_trades(trade_ticks(spark, folder)))


def candles_closed_final(spark: SparkSession, folder: str) -> DataFrame:
    """The candles one streaming pass would have emitted by its final watermark."""
    return closed_candles(trade_ticks(spark, folder))


def closed_candles(ticks: DataFrame) -> DataFrame:
    """Candles of the windows closed by the last watermark, late trades included."""
    return C.closed_by(_candles(ticks),
                       F.timestamp_micros(WM.final_watermark_us(ticks)))


def candle_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding candles distorted by non-positive, NaN or infinite prices or no volume."""
    return C.anomalies(ohlcv_sliding(spark, folder))


def watermark_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The candle job's watermark before and after each delivered batch."""
    return (WM.batch_watermarks(trade_ticks(spark, folder))
            .select("batch_id", "max_event_time", "watermark_before", "watermark_after"))


def _with_watermark_before(ticks: DataFrame) -> DataFrame:
    marks = WM.batch_watermarks(ticks).select("batch_id", "wm_before_us")
    return ticks.join(marks, "batch_id", "left")


def late_trade_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Trades the streaming candle job loses as late, in some or all of their windows."""
    ticks = trade_ticks(spark, folder)
    trades = distinct_deliveries(
        ticks.where(F.col("timestamp").isNotNull())
        .select("topic_partition", "topic_offset", "batch_id", "ticker", "timestamp"))
    lost = WM.windows_lost("timestamp", "wm_before_us")
    return (_with_watermark_before(trades)
            .withColumn("windows_lost", lost)
            .where(F.col("windows_lost") > 0)
            .select("topic_partition", "topic_offset", "batch_id", "ticker", "timestamp",
                    "windows_lost", (F.col("windows_lost") == 6).alias("dropped"),
                    (F.col("wm_before_us") - F.unix_micros("timestamp")).alias("lateness")))


def replayed_candles(ticks: DataFrame) -> DataFrame:
    """What the streaming candle job emits over the delivered batches, in batch order.

    Each trade counts only in windows still open under the watermark of its
    batch; only windows closed by the final watermark are emitted.
    """
    cut = C.earliest_open_start(F.col("wm_before_us"), "1 minute", "10 seconds")
    cuts = WM.batch_watermarks(ticks).select("batch_id", cut.alias("earliest_start"))
    candles = _candles(ticks, cuts=cuts)
    return C.closed_by(candles, F.timestamp_micros(WM.final_watermark_us(ticks)))


def candle_replay(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the candles of a replay to ``table``, by default a new one, and return the table.

    Candles that the table has already are never updated, so a repeated replay changes nothing.
    """
    table = table or f"{run_dir(spark, 'candle_replay')}/market_candles"
    append_candles(replayed_candles(trade_ticks(spark, folder)), table)
    return read_candles(spark, table)


def candle_backfill(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Rebuild candles in batch from every delivered trade and return the whole ``table``.

    The days and tickers covered are replaced; by default the table is a new one.
    """
    table = table or f"{run_dir(spark, 'candle_backfill')}/market_candles"
    backfill_candles(trade_ticks(spark, folder), table)
    return read_candles(spark, table)


def backfill_candles(ticks: DataFrame, table: str) -> None:
    """Write the candles of all windows; those still open give way to the stream's when it closes them."""
    create_candles(ticks.sparkSession, table)
    write_candles(_candles(ticks), table, F.timestamp_micros(WM.final_watermark_us(ticks)))


def restate_candles(ticks: DataFrame, table: str) -> DataFrame:
    """Correct the candle table for trades that came too late for the stream; return what changed.

    Afterwards all windows closed by the last watermark count every delivered trade.  Open windows
    are left to the stream.
    """
    return correct_candles(closed_candles(ticks), table, run_dir(ticks.sparkSession, "candle_changes"))


def compact_closed_days(ticks: DataFrame, table: str) -> DataFrame:
    """Merge the small files of the candle table's days that the stream over ``ticks`` has closed."""
    return compact_candles(ticks.sparkSession, table, F.timestamp_micros(WM.final_watermark_us(ticks)))


def candle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Feed outages: runs of 10-second slides at which a ticker that traded before and after has no candle."""
    return C.gaps(trade_ticks(spark, folder).where(F.col("ticker").isNotNull()))
