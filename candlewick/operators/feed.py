"""Exchange-feed normalisation: JSON trade messages to trade rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.feed import parse_trade

FEED_KEY = ["conn_id", "recv_seq"]
NORMALISED = ["conn_id", "recv_seq", "ticker", "price", "size", "exchange", "timestamp"]


def parse_feed(messages: DataFrame, value: str = "value", exchange: str = "BINANCE",
               with_id: bool = False) -> DataFrame:
    """Add the parsed trade fields, the venue constant and ``reason`` to every message."""
    # The one-element list keeps the parse from being repeated for each use of a field.
    return (messages.select("*", F.explode(F.array(parse_trade(value, with_id))).alias("_t"))
            .select("*", *[F.col(f"_t.{c}").alias(c) for c in
                           ("ticker", "price", "size", "timestamp", "quantity", "reason", *["trade_id"] * with_id)])
            .drop("_t")
            .withColumn("exchange", F.lit(exchange)))


def normalize_feed(messages: DataFrame, exchange: str = "BINANCE",
                   mode: str = "FAILFAST") -> DataFrame:
    """Trade rows of the messages.

    FAILFAST stops the job at the first malformed message; PERMISSIVE leaves
    malformed messages out.
    """
    parsed = parse_feed(messages, exchange=exchange)
    if mode.upper() == "FAILFAST":
        parsed = parsed.withColumn(
            "reason", F.when(F.col("reason").isNull(), F.col("reason")).otherwise(
                F.raise_error(F.concat(F.lit("malformed feed message: "), F.col("reason")))
                .cast("string")))
    elif mode.upper() != "PERMISSIVE":
        raise ValueError(f"unknown mode {mode!r}")
    return parsed.where(F.col("reason").isNull())


def trades_once(messages: DataFrame, exchange: str = "BINANCE") -> DataFrame:
    """Trades of the well-formed messages, each counted once however often it was received.

    Messages with one trade id, ticker, price, size and event time are one trade; the one received
    first (then of the lowest connection and receive order) stands for it.  Messages without a
    trade id can't be matched, so each of them is a trade.
    """
    parsed = parse_feed(messages, exchange=exchange, with_id=True).where(F.col("reason").isNull())
    trade = ["trade_id", "ticker", "price", "size", "exchange", "timestamp"]
    known = parsed.where(F.col("trade_id").isNotNull())
    first = F.min(F.struct("received_at", *FEED_KEY)).alias("first")
    return (known.groupBy(*trade).agg(first).select("first.conn_id", "first.recv_seq", *trade)
            .union(parsed.where(F.col("trade_id").isNull()).select(*FEED_KEY, *trade)))


def feed_errors(messages: DataFrame) -> DataFrame:
    """Malformed messages with their reason and their text unchanged."""
    return parse_feed(messages).where(F.col("reason").isNotNull())
