"""Jobs over the trade and sentiment topics: frame audit, decode, encode, publish.

Topics are read as tables of framed records (``topic_partition``,
``topic_offset``, ``broker_time``, ``value``); the registry supplies the Avro
schemas.  The trade consumer is configured with schema id 1 and the sentiment
consumer with schema id 2; messages are also decoded by the id their header
names where a job must handle several schema versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import candles as C
from candlewick.operators import messages as M
from candlewick.operators.prices import moves_after
from candlewick.operators.quality import default_suite, price_range
from candlewick.operators.routing import route_batches
from candlewick.operators.trades import POSITION, distinct_deliveries
from candlewick.plans.ingest import valid_trades
from candlewick.session import run_dir
from candlewick.sinks.trades import replace_batches, stored_trades
from candlewick.sources import registry as R
from candlewick.sources.tables import (schema_registry, sentiment_messages, sentiment_tickers, topic_batches,
                                       trade_messages, trade_ticks)
from candlewick.sources.topic import read_topic, write_topic

TRADE_SCHEMA_ID = 1
SENTIMENT_SCHEMA_ID = 2
TRADE_SUBJECT = "ticks.trades-value"
SENTIMENT_SUBJECT = "ticks.sentiment-value"
SENTIMENT_FIELDS = ["source", "headline", "sentiment_score", "created_at"]


def latest_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Latest registered schema of each subject."""
    return R.latest_schema(schema_registry(spark, folder))


def frame_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields and payload of every trade message, unchecked."""
    return (M.strip_frame(trade_messages(spark, folder))
            .select("topic_partition", "topic_offset", *M.FRAME))


def frame_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Trade messages per header, flagging magic bytes and ids the registry lacks."""
    return M.header_counts(trade_messages(spark, folder), schema_registry(spark, folder))


def trade_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Trade messages decoded with the start-up schema (id 1), permissively."""
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    return M.decode_trades(trade_messages(spark, folder), text, "PERMISSIVE")


def _by_header(spark: SparkSession, folder: str, messages: DataFrame, subject: str,
               fields: list[str]) -> DataFrame:
    return M.decode_by_header(messages, R.subject_schemas(schema_registry(spark, folder), subject),
                              fields)


def decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Trade messages that do not decode under the schema their header names, with why;
    written to a quarantine table."""
    bad = (_by_header(spark, folder, trade_messages(spark, folder), TRADE_SUBJECT, [])
           .where(F.col("reason").isNotNull())
           .select("topic_partition", "topic_offset", "reason", "value"))
    return _materialise(spark, bad, "decode_quarantine")


def decode_by_schema_id(spark: SparkSession, folder: str) -> DataFrame:
    """Trade messages decoded with the registered schema their header names."""
    fields = schemas.TRADE_FIELDS + ["trade_id"]
    return (_by_header(spark, folder, trade_messages(spark, folder), TRADE_SUBJECT, fields)
            .where(F.col("reason").isNull())
            .select("topic_partition", "topic_offset", "schema_id",
                    *schemas.TRADE_FIELDS, F.col("trade_id").cast("long").alias("trade_id")))


def topic_schema_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """The trade topic rewritten under its newest schema, at the same positions, as a topic of its own.

    Jobs that decode every message with the latest schema can then read old messages too.
    Undecodable messages go to a quarantine table with the reason.
    """
    base = run_dir(spark, "topic_schema_upgrade")
    registry = schema_registry(spark, folder)
    newest = R.latest_schema(registry).where(F.col("subject") == TRADE_SUBJECT).first()
    versions = R.subject_schemas(registry, TRADE_SUBJECT)
    decoded = M.decode_by_header(trade_messages(spark, folder), versions, M.field_names(newest["schema_json"]))
    (decoded.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "value")
     .write.mode("errorifexists").parquet(f"{base}/quarantine"))
    upgraded = M.upgrade_messages(decoded.where(F.col("reason").isNull()), versions, newest["schema_id"])
    write_topic(upgraded.select(*POSITION, "broker_time", "value").sort(*POSITION), f"{base}/topic")
    return read_topic(spark, f"{base}/topic").select(*POSITION, "value")


def news_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How each ticker's price moved in the 15 minutes after news about it, beside the news' score."""
    tags = sentiment_tickers(spark, folder).distinct()
    news = (sentiment_decode(spark, folder).where(F.col("created_at").isNotNull()).join(tags, POSITION)
            .select(*POSITION, "ticker", "source", "sentiment_score", "created_at"))
    usable = valid_trades(spark, folder).where(F.col("timestamp").isNotNull() & ~price_range().broken())
    return moves_after(news, usable)


def encodable_trades(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Distinct delivered trades as framed schema-1 messages, and the rows left out.

    Copies are removed after encoding: the bytes keep -0.0, which grouping by the
    price itself would turn into 0.0.
    """
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    good, bad = M.encode_records(trade_ticks(spark, folder), text, TRADE_SCHEMA_ID)
    return distinct_deliveries(good.select(*POSITION, "value")), distinct_deliveries(bad)


def trade_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Framed Avro message for every delivered trade with all five fields.

    Rows with a missing field are written to a quarantine table instead.
    """
    good, bad = encodable_trades(spark, folder)
    bad.write.mode("errorifexists").parquet(f"{run_dir(spark, 'trade_encode')}/quarantine")
    return good


def wire_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Trades encoded to framed messages and decoded again."""
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    good, _ = encodable_trades(spark, folder)
    return M.decode_trades(good, text, "PERMISSIVE")


def trade_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish encodable trades to a message folder, quarantining the rest; return the topic."""
    base = run_dir(spark, "trade_publish")
    good, bad = encodable_trades(spark, folder)
    write_topic(good, f"{base}/topic")
    bad.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return read_topic(spark, f"{base}/topic").select(*POSITION, "value")


def sentiment_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment messages decoded with schema id 2, permissively."""
    text = R.schema_json(schema_registry(spark, folder), SENTIMENT_SCHEMA_ID)
    return (M.decode_payload(sentiment_messages(spark, folder), text, mode="PERMISSIVE")
            .select("topic_partition", "topic_offset",
                    *[F.col(f"record.{f}").alias(f) for f in SENTIMENT_FIELDS]))


def sentiment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment messages that do not decode under their header's schema, with why."""
    bad = (_by_header(spark, folder, sentiment_messages(spark, folder), SENTIMENT_SUBJECT, [])
           .where(F.col("reason").isNotNull())
           .select("topic_partition", "topic_offset", "reason", "value"))
    return _materialise(spark, bad, "sentiment_quarantine")


def sentiment_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded sentiment records re-encoded under schema 2 with header id 2."""
    text = R.schema_json(schema_registry(spark, folder), SENTIMENT_SCHEMA_ID)
    decoded = sentiment_decode(spark, folder).where(
        F.col("source").isNotNull() & F.col("headline").isNotNull()
        & F.col("created_at").isNotNull())
    good, _ = M.encode_records(decoded, text, SENTIMENT_SCHEMA_ID)
    return good.select("topic_partition", "topic_offset", "value")


def message_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding candles straight from the encoded trade topic, unfiltered."""
    return C.ohlcv(trade_decode(spark, folder), "1 minute", "10 seconds")


def topic_reingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the accepted and dead-letter tables from the retained topic, in its first micro-batches.

    ``topic_batches`` logs which positions each micro-batch read.  Messages that no batch read
    stay out.  The tables' rows of these batches are replaced, all others kept.
    """
    root = root or run_dir(spark, "topic_reingest")
    ranges = topic_batches(spark, folder)
    text = R.schema_json(schema_registry(spark, folder), TRADE_SCHEMA_ID)
    delivered = M.first_batch(trade_messages(spark, folder), ranges)
    trades = M.project_trades(M.decode_payload(delivered, text, mode="PERMISSIVE"), keep=["batch_id", *POSITION])
    replace_batches(route_batches(trades, default_suite()), ranges.select("batch_id").distinct(), root)
    return stored_trades(spark, root)


def _materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{run_dir(spark, name)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
