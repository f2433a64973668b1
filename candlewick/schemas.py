"""Schemas of the messages, trades, candles and tables the jobs handle."""

from pyspark.sql import types as T

# Trade as it travels on the topic (field order of the registered record).
TRADE_FIELDS = ["ticker", "price", "size", "exchange", "timestamp"]

# Trades as delivered to the ingest job, one row per message of a micro-batch.
TRADE_TICKS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("exchange", T.StringType()),
])

# Framed topic records: 5-byte header, then one Avro record.
MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# The ingest job's log: positions that each micro-batch read, both offsets included.
TOPIC_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
])

# Symbols that the news vendor attached to a sentiment message.
SENTIMENT_TICKERS = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("ticker", T.StringType()),
])

# Raw exchange feed as received on the socket.
FEED_MESSAGES = T.StructType([
    T.StructField("conn_id", T.LongType()),
    T.StructField("recv_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SCHEMA_REGISTRY = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

CANDLE_COLUMNS = ["window_start", "window_end", "ticker", "open", "high", "low", "close", "volume"]

CANDLE = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

# Columns of the accepted and dead-letter tables: the trade, its source
# position (which makes appends idempotent) and the ingest stamp.  Feed
# connections serve as partitions too, so the position is wide.
INGESTED_COLUMNS = ["batch_id", "topic_partition", "topic_offset", "timestamp", "ticker",
                    "price", "size", "exchange", "processed_at"]

INGESTED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic_partition", T.LongType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

# The trade and sentiment schemas as registered under their subjects.
TRADE_SCHEMA_JSON = (
    '{"type":"record","name":"Trade","fields":['
    '{"name":"ticker","type":"string"},{"name":"price","type":"double"},'
    '{"name":"size","type":"long"},{"name":"exchange","type":"string"},'
    '{"name":"timestamp","type":{"type":"long","logicalType":"timestamp-micros"}}]}'
)

SENTIMENT_SCHEMA_JSON = (
    '{"type":"record","name":"NewsSentiment","fields":['
    '{"name":"source","type":"string"},{"name":"headline","type":"string"},'
    '{"name":"sentiment_score","type":["null","float"],"default":null},'
    '{"name":"created_at","type":{"type":"long","logicalType":"timestamp-micros"}}]}'
)
