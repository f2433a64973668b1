"""Jobs over the raw exchange feed: normalise, quarantine, publish, candles.

``feed_messages`` holds the messages as received on the socket, keyed by
connection and receive order.  After a reconnect the last messages of the old
connection arrive again on the new one; each receipt is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import feed as FD
from candlewick.operators import messages as M
from candlewick.session import run_dir
from candlewick.sources import registry as R
from candlewick.sources.tables import feed_messages, schema_registry
from candlewick.sources.topic import read_topic, write_topic

TRADE_SCHEMA_ID = 1
FEED_ORDER = ("timestamp", "conn_id", "recv_seq")


def feed_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows from the well-formed feed messages."""
    return FD.normalize_feed(feed_messages(spark, folder), mode="PERMISSIVE").select(*FD.NORMALISED)


def feed_trades_once(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of the feed, each once, although a reconnect makes the exchange send some again."""
    return FD.trades_once(feed_messages(spark, folder))


def feed_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed feed messages, written to a quarantine table and returned."""
    bad = FD.feed_errors(feed_messages(spark, folder))
    path = f"{run_dir(spark, 'feed_parse_errors')}/feed_quarantine"
    bad.select("conn_id", "recv_seq", "received_at", "value", "reason") \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("conn_id", "recv_seq", "received_at", "value")


def feed_zero_size_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: trades, trades truncated to size zero and the quantity they lose."""
    trades = FD.normalize_feed(feed_messages(spark, folder), mode="PERMISSIVE")
    zero = F.col("size") == 0
    return trades.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(zero).alias("zero_size"),
        F.coalesce(F.sum(F.when(zero, F.col("quantity"))), F.lit(0.0)).alias("lost_quantity"))


def feed_to_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 1-minute candles straight from the feed, every receipt counted."""
    return C.ohlcv(feed_normalize(spark, folder), "1 minute", "10 seconds", order_by=FEED_ORDER)


def publishable(trades: DataFrame, schema_json: str, schema_id: int = TRADE_SCHEMA_ID) -> DataFrame:
    """Normalised feed trades as framed Avro trade messages."""
    good, _ = M.encode_records(trades, schema_json, schema_id)
    return good.select("conn_id", "recv_seq", "value")


def feed_publish(spark: SparkSession, folder: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Publish the feed's trades to a message folder and quarantine the rest.

    Returns the published messages with the feed position they came from.
    FAILFAST stops at the first malformed message instead of quarantining it.
    """
    base = run_dir(spark, "feed_publish")
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    feed = feed_messages(spark, folder)
    if mode.upper() != "FAILFAST":
        FD.feed_errors(feed).select("conn_id", "recv_seq", "received_at", "value", "reason") \
            .write.mode("errorifexists").parquet(f"{base}/quarantine")
    write_topic(publishable(FD.normalize_feed(feed, mode=mode), text), f"{base}/topic")
    return read_topic(spark, f"{base}/topic").select("conn_id", "recv_seq", "value")
