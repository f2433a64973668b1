"""The streaming jobs: decode, normalise, publish, validated ingest and candles.

Every job keeps its progress (and, for candles, its open windows) in its own
checkpoint location, so a stopped job resumes where it left off.  Sinks are
exactly-once: file sinks commit through their metadata log, and the
``foreachBatch`` sinks write idempotently, so a micro-batch replayed after a
failure changes nothing.

``trigger`` is an interval such as ``"10 seconds"`` for a job that runs until
stopped, or ``"available-now"`` to drain the input present at start and stop.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewick import schemas
from candlewick.functions.time import MICROS, floor_to, to_micros
from candlewick.operators import candles as C
from candlewick.operators import feed as FD
from candlewick.operators import messages as M
from candlewick.operators import quality as Q
from candlewick.operators.trades import POSITION, TRADE_COLUMNS, distinct_deliveries, is_valid_trade
from candlewick.operators.routing import AUDIT_NAMES, route_batches
from candlewick.sinks.candles import append_candles, create_candles, register_candle_table
from candlewick.sinks.tables import DAY, append_new, create_folder, with_day
from candlewick.sinks.trades import create_trades, register_trade_tables, write_routed

AVAILABLE_NOW = "available-now"
DEFAULT_TRIGGER = "10 seconds"
SCORES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("sentiment_score", T.FloatType()),
    T.StructField(DAY, T.DateType()),
])

TOPIC_TRADES = T.StructType([f for f in schemas.TRADE_TICKS.fields if f.name not in ("batch_id", "arrival_time")]
                            + [T.StructField("run", T.IntegerType()), T.StructField(DAY, T.DateType())])


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str,
               partition_by: Sequence[str] = (), name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start(path)


def decoded_trade_stream(messages: DataFrame, schema_json: str, mode: str = "FAILFAST") -> DataFrame:
    """Trade columns decoded from a topic stream, keeping the topic position."""
    return M.decode_trades(messages, schema_json, mode)


def start_decode(messages: DataFrame, schema_json: str, fields: Sequence[str], sink: str,
                 checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                 mode: str = "FAILFAST") -> StreamingQuery:
    """Decode a topic continuously into a Parquet table of records."""
    decoded = (M.decode_payload(messages, schema_json, mode=mode)
               .select("topic_partition", "topic_offset",
                       *[F.col(f"record.{f}").alias(f) for f in fields]))
    return _file_sink(decoded, sink, checkpoint, trigger)


def in_slices(batch: DataFrame, most: int) -> Iterator[DataFrame]:
    """A micro-batch of messages in parts of at most ``most``, by rising offsets.

    Each partition of the topic has its share of a part, of one message at least.
    """
    ranges = batch.groupBy("topic_partition").agg(F.min("topic_offset"), F.max("topic_offset")).collect()
    width = max(1, most // max(1, len(ranges)))
    for start in range(0, max((last - first + 1 for _, first, last in ranges), default=0), width):
        inside = [(F.col("topic_partition") == part) & F.col("topic_offset").between(first + start, first + start + width - 1)
                  for part, first, last in ranges if first + start <= last]
        yield batch.where(reduce(lambda a, b: a | b, inside))


def store_trades(batch: DataFrame, table: str, run: int, most: int | None) -> None:
    """Append the decoded trades of a micro-batch that the table lacks, ``most`` at a time."""
    batch = with_day(batch.withColumn("run", F.lit(run))).select(TOPIC_TRADES.names).persist()
    try:
        for part in in_slices(batch, most) if most else [batch]:
            append_new(part, table, POSITION, [DAY], schema=TOPIC_TRADES, prune_on=DAY, ordered="topic_offset")
    finally:
        batch.unpersist()


def start_topic_trades(messages: DataFrame, schema_json: str, table: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                       run: int = 1, max_messages: int | None = None) -> StreamingQuery:
    """Decode the trade topic, permissively, into a table that also tells which ``run`` of the job read a message.

    ``max_messages`` bounds how many are written at a time, however many have piled up.
    """
    create_folder(messages.sparkSession, table)
    writer = (decoded_trade_stream(messages, schema_json, "PERMISSIVE").writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: store_trades(df, table, run, max_messages)))
    return with_trigger(writer, trigger).start()


def start_feed_normalize(feed: DataFrame, sink: str, checkpoint: str,
                         trigger: str = DEFAULT_TRIGGER, exchange: str = "BINANCE",
                         mode: str = "FAILFAST") -> StreamingQuery:
    """Normalise the exchange feed continuously into a table of trades."""
    return _file_sink(FD.normalize_feed(feed, exchange, mode).select(*FD.NORMALISED),
                      sink, checkpoint, trigger)


def start_feed_publish(feed: DataFrame, schema_json: str, schema_id: int, topic: str,
                       quarantine: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                       mode: str = "FAILFAST",
                       servers: str | None = None) -> list[StreamingQuery]:
    """Publish feed trades as framed Avro messages; quarantine malformed messages.

    ``topic`` is a message folder, or a Kafka topic name when ``servers`` is
    given (unkeyed messages).  Two queries share the feed, each with its own
    checkpoint under ``checkpoint``, so the topic and the quarantine table
    each get every message exactly once (at least once for Kafka).  FAILFAST
    stops at the first malformed message and runs no quarantine query.
    """
    trades = FD.normalize_feed(feed, mode=mode)
    encoded, _ = M.encode_records(trades, schema_json, schema_id)
    if servers:
        writer = (encoded.select("value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("topic", topic)
                  .option("checkpointLocation", f"{checkpoint}/topic"))
        queries = [with_trigger(writer, trigger).start()]
    else:
        queries = [_file_sink(encoded.select("conn_id", "recv_seq", "value")
                              .withColumn("broker_time", F.current_timestamp()),
                              topic, f"{checkpoint}/topic", trigger)]
    if mode.upper() != "FAILFAST":
        errors = FD.feed_errors(feed).select("conn_id", "recv_seq", "received_at", "value", "reason")
        queries.append(_file_sink(errors, quarantine, f"{checkpoint}/quarantine", trigger))
    return queries


def start_candles(trades: DataFrame, table: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                  duration: str = "1 minute", slide: str = "10 seconds",
                  watermark_delay: str = "2 minutes",
                  order_by: Sequence[str] = C.DEFAULT_ORDER,
                  table_name: str | None = None) -> StreamingQuery:
    """Append each candle once, when the watermark closes its window.

    The table is partitioned by UTC day of window start and ticker;
    ``table_name`` (for example ``cleaned_zone.market_candles``) also creates
    a catalog table over it if absent.
    """
    if table_name:
        register_candle_table(trades.sparkSession, table, table_name)
    create_candles(trades.sparkSession, table)
    candles = C.streaming_ohlcv(trades.where(F.col("timestamp").isNotNull()), duration, slide,
                                watermark_delay, order_by)
    writer = (candles.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: append_candles(df, table)))
    return with_trigger(writer, trigger).start()


def ingest_batch(batch: DataFrame, batch_id: int, root: str, checks: Sequence[Q.Check],
                 audit_log: str | None = None, job: str = "") -> None:
    """Filter, audit and route one micro-batch, then append it to its table.

    An empty batch is skipped.  Rows already stored (same topic position) are
    not appended again, so replaying a batch id after a failure adds nothing.
    The per-batch counts go to ``audit_log``, one row per job and batch id, by day of writing:
    batch ids start again with each new checkpoint, so ``job`` tells runs apart.
    """
    if "batch_id" not in batch.columns:
        batch = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        routed = route_batches(batch, checks)
        write_routed(routed, root)
        if audit_log:
            counts = Q.audit(distinct_deliveries(batch), checks, "batch_id",
                             counted=F.coalesce(is_valid_trade(), F.lit(False)),
                             names=AUDIT_NAMES)
            delivered = batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("delivered"))
            rows = counts.join(delivered, "batch_id").withColumn("job", F.lit(job)).withColumn(DAY, F.current_date())
            append_new(rows, audit_log, ["job", "batch_id"], [DAY], ordered="batch_id")
    finally:
        batch.unpersist()


def start_ingest(trades: DataFrame, root: str, checkpoint: str,
                 checks: Sequence[Q.Check] | None = None, trigger: str = DEFAULT_TRIGGER,
                 audit_log: str | None = None,
                 table_names: tuple[str, str] | None = None) -> StreamingQuery:
    """Validated ingest: each micro-batch goes whole to the accepted or dead-letter table.

    ``table_names`` (accepted, dead-letter), for example
    ``("raw_zone.market_trades", "raw_zone.dead_letter_trades")``, also
    creates catalog tables over the two folders if absent.
    """
    if table_names:
        register_trade_tables(trades.sparkSession, root, *table_names)
    create_trades(trades.sparkSession, root)
    suite = Q.default_suite() if checks is None else list(checks)
    job = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex
    writer = (trades.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: ingest_batch(df, epoch, root, suite, audit_log, job)))
    return with_trigger(writer, trigger).start()


def keep_valid_batch(batch: DataFrame, sink: str) -> None:
    """Append the distinct valid trades of a micro-batch not stored yet."""
    kept = distinct_deliveries(batch.where(is_valid_trade()).select(*TRADE_COLUMNS))
    append_new(with_day(kept), sink, POSITION, [DAY],
               schema=with_day(kept).schema, prune_on=DAY, ordered="topic_offset")


def start_valid_trades(ticks: DataFrame, sink: str, checkpoint: str,
                       trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """The ingest filter applied continuously; replayed deliveries are written once."""
    writer = (ticks.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: keep_valid_batch(df, sink)))
    return with_trigger(writer, trigger).start()


def score_tickers(batch: DataFrame, tickers: DataFrame, table: str) -> None:
    """Store the score of each decoded message once for every ticker that it is about."""
    tags = tickers.where(F.col("ticker").isNotNull()).distinct()
    scores = with_day(batch.join(tags, POSITION), "created_at").select(*SCORES.names)
    append_new(scores, table, [*POSITION, "ticker"], [DAY], schema=SCORES, prune_on=DAY, ordered="topic_offset")


def start_ticker_scores(messages: DataFrame, schema_json: str, tickers: DataFrame, table: str, checkpoint: str,
                        trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Decode the sentiment topic continuously into a table of scores per message and ticker.

    Undecodable messages are left out.  There is no watermark, so no message is too late;
    ``sentiment_per_minute`` sums up what the table holds at any time.
    """
    create_folder(messages.sparkSession, table)
    decoded = (M.decode_payload(messages, schema_json, mode="PERMISSIVE").where(F.col("record").isNotNull())
               .select(*POSITION, "record.created_at", "record.sentiment_score"))
    writer = (decoded.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: score_tickers(df, tickers, table)))
    return with_trigger(writer, trigger).start()


def sentiment_per_minute(scores: DataFrame, candles: DataFrame) -> DataFrame:
    """Messages, scores and their mean per ticker and minute, beside the candle of that minute, if any."""
    minute = F.timestamp_micros(floor_to(to_micros("created_at"), MICROS["minute"]))
    score = F.when(~F.isnan("sentiment_score"), F.col("sentiment_score").cast("double"))
    counts = scores.groupBy(minute.alias("window_start"), "ticker").agg(
        F.count(F.lit(1)).alias("messages"), F.count(score).alias("scored"), F.avg(score).alias("mean_score"))
    return (counts.join(candles, ["window_start", "ticker"], "left")
            .select("window_start", "ticker", "messages", "scored", "mean_score", "open", "high", "low", "close", "volume"))
