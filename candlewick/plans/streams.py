"""Streaming jobs run over the input tables read as streams, until drained.

Each job gets a fresh folder under the shared checkpoint directory for its
checkpoint and sinks, runs with an available-now trigger (the same job runs
on a 10-second trigger in production), and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import schemas
from candlewick.operators import feed as FD
from candlewick.operators.routing import ROUTED_COLUMNS
from candlewick.operators.trades import TRADE_COLUMNS
from candlewick.plans.candles import ohlcv_tumbling, replayed_candles
from candlewick.plans.messages import SENTIMENT_FIELDS, SENTIMENT_SCHEMA_ID, TRADE_SCHEMA_ID
from candlewick.session import run_dir
from candlewick.sinks.candles import read_candles
from candlewick.sinks.tables import DAY, read_partitioned
from candlewick.sinks.trades import read_routed
from candlewick.sources import registry as R
from candlewick.sources.tables import schema_registry, sentiment_tickers, stream_table, trade_ticks
from candlewick.sources.topic import stream_topic
from candlewick.streaming import jobs as J
from candlewick.streaming import live

RUN = J.AVAILABLE_NOW


def _trade_stream(spark: SparkSession, folder: str) -> DataFrame:
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    return J.decoded_trade_stream(stream_table(spark, folder, "trade_messages", schemas.MESSAGES),
                                  text, "PERMISSIVE")


def trade_decode_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The trade topic decoded continuously from the earliest offset."""
    base = run_dir(spark, "trade_decode_stream")
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    J.drain(J.start_decode(stream_table(spark, folder, "trade_messages", schemas.MESSAGES),
                           text, schemas.TRADE_FIELDS, f"{base}/trades", f"{base}/checkpoint", RUN, "PERMISSIVE"))
    return spark.read.parquet(f"{base}/trades")


def sentiment_decode_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The sentiment topic decoded continuously from the earliest offset."""
    base = run_dir(spark, "sentiment_decode_stream")
    text = R.schema_json(schema_registry(spark, folder), SENTIMENT_SCHEMA_ID)
    J.drain(J.start_decode(stream_table(spark, folder, "sentiment_messages", schemas.MESSAGES),
                           text, SENTIMENT_FIELDS, f"{base}/sentiment", f"{base}/checkpoint", RUN, "PERMISSIVE"))
    return spark.read.parquet(f"{base}/sentiment")


def sentiment_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """News scores per ticker and minute from the sentiment topic, each beside that minute's candle."""
    base = run_dir(spark, "sentiment_by_ticker")
    text = R.schema_json(schema_registry(spark, folder), SENTIMENT_SCHEMA_ID)
    J.drain(J.start_ticker_scores(stream_table(spark, folder, "sentiment_messages", schemas.MESSAGES), text,
                                  sentiment_tickers(spark, folder), f"{base}/scores", f"{base}/checkpoint", RUN))
    return J.sentiment_per_minute(read_partitioned(spark, f"{base}/scores", J.SCORES, [DAY]), ohlcv_tumbling(spark, folder))


def feed_normalize_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The exchange feed normalised continuously."""
    base = run_dir(spark, "feed_normalize_stream")
    feed = stream_table(spark, folder, "feed_messages", schemas.FEED_MESSAGES)
    J.drain(J.start_feed_normalize(feed, f"{base}/trades", f"{base}/checkpoint", RUN, mode="PERMISSIVE"))
    return spark.read.parquet(f"{base}/trades").select(*FD.NORMALISED)


def feed_publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed publisher run continuously: framed trade messages plus a quarantine table."""
    base = run_dir(spark, "feed_publish_stream")
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    feed = stream_table(spark, folder, "feed_messages", schemas.FEED_MESSAGES)
    for q in J.start_feed_publish(feed, text, TRADE_SCHEMA_ID, f"{base}/topic",
                                  f"{base}/quarantine", f"{base}/checkpoint", RUN, "PERMISSIVE"):
        J.drain(q)
    return spark.read.parquet(f"{base}/topic").select("conn_id", "recv_seq", "value")


def valid_trades_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest filter over delivered trades read as a stream, replays written once."""
    base = run_dir(spark, "valid_trades_stream")
    ticks = stream_table(spark, folder, "trade_ticks", schemas.TRADE_TICKS)
    J.drain(J.start_valid_trades(ticks, f"{base}/valid", f"{base}/checkpoint", RUN))
    return read_partitioned(spark, f"{base}/valid", _valid_schema(), [DAY]).select(*TRADE_COLUMNS)


def _valid_schema() -> T.StructType:
    fields = [f for f in schemas.TRADE_TICKS.fields if f.name != "arrival_time"]
    return T.StructType(fields + [T.StructField(DAY, T.DateType())])


def candle_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Candles from the trade topic, appended once per window closed by the watermark."""
    base = run_dir(spark, "candle_stream")
    J.drain(J.start_candles(_trade_stream(spark, folder), f"{base}/market_candles",
                            f"{base}/checkpoint", RUN))
    return read_candles(spark, f"{base}/market_candles")


def trades_from_latest(spark: SparkSession, topic: str, folder: str, root: str, run: int,
                       max_messages: int | None = None) -> DataFrame:
    """Read what came to the message folder ``topic`` since the first call with ``root``, or since the last one.

    ``folder`` has the schema registry.  Returns all trades read so far, with the run that read them.
    """
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    messages = stream_topic(spark, topic, starting="latest", positions=f"{root}/positions")
    J.drain(J.start_topic_trades(messages, text, f"{root}/trades", f"{root}/checkpoint", RUN, run, max_messages))
    return (read_partitioned(spark, f"{root}/trades", J.TOPIC_TRADES, [DAY])
            .select("topic_partition", "topic_offset", "run", *schemas.TRADE_FIELDS))


def live_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Candles of closed and open windows, as they stand once all delivered batches have been read."""
    root = run_dir(spark, "live_candles")
    J.drain(live.start_live_candles(stream_table(spark, folder, "trade_ticks", schemas.TRADE_TICKS), root, RUN))
    return (live.read_live_candles(spark, root)
            .select("window_start", "window_end", "ticker", "open", "high", "low", "close", "volume", "closed", "last_batch"))


def late_trade_capture(spark: SparkSession, folder: str) -> DataFrame:
    """The windows that miss trades which came too late, from the table that catches these trades."""
    root = run_dir(spark, "late_trade_capture")
    J.drain(live.start_late_trades(stream_table(spark, folder, "trade_ticks", schemas.TRADE_TICKS), root, RUN))
    return live.candle_losses(live.read_late_trades(spark, root), replayed_candles(trade_ticks(spark, folder)))


def trade_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Validated ingest from the trade topic into the accepted and dead-letter tables."""
    base = run_dir(spark, "trade_ingest_stream")
    J.drain(J.start_ingest(_trade_stream(spark, folder), f"{base}/trades", f"{base}/checkpoint",
                           trigger=RUN, audit_log=f"{base}/audit_log"))
    return read_routed(spark, f"{base}/trades").select(*ROUTED_COLUMNS, "processed_at")


def ingest_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch report of the streaming ingest: rows delivered, kept, violations, verdict."""
    base = run_dir(spark, "ingest_audit_log")
    J.drain(J.start_ingest(_trade_stream(spark, folder), f"{base}/trades", f"{base}/checkpoint",
                           trigger=RUN, audit_log=f"{base}/audit_log"))
    return (spark.read.parquet(f"{base}/audit_log")
            .select(F.col("batch_id").cast("long"), "delivered", "n_rows", "price_violations",
                    "ticker_violations", "success"))


def feed_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Feed to topic, topic to the trade tables, topic to the candle table; returns candles."""
    base = run_dir(spark, "feed_end_to_end")
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    feed = stream_table(spark, folder, "feed_messages", schemas.FEED_MESSAGES)
    for q in J.start_feed_publish(feed, text, TRADE_SCHEMA_ID, f"{base}/topic",
                                  f"{base}/feed_quarantine", f"{base}/checkpoints/publish", RUN,
                                  "PERMISSIVE"):
        J.drain(q)
    topic = (spark.readStream.schema(_published_schema()).parquet(f"{base}/topic")
             .select(F.col("conn_id").alias("topic_partition"),
                     F.col("recv_seq").alias("topic_offset"), "value"))
    trades = J.decoded_trade_stream(topic, text, "PERMISSIVE")
    J.drain(J.start_ingest(trades, f"{base}/trades", f"{base}/checkpoints/ingest", trigger=RUN))
    J.drain(J.start_candles(trades, f"{base}/market_candles", f"{base}/checkpoints/candles", RUN,
                            order_by=("timestamp", "topic_partition", "topic_offset")))
    return read_candles(spark, f"{base}/market_candles")


def _published_schema() -> T.StructType:
    return T.StructType([T.StructField("conn_id", T.LongType()),
                         T.StructField("recv_seq", T.LongType()),
                         T.StructField("value", T.BinaryType()),
                         T.StructField("broker_time", T.TimestampType())])
