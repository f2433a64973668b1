
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.plans import candles as CP
from candlewick.plans import feed as FP
from candlewick.plans import ingest as IP
from candlewick.plans import messages as MP
from candlewick.plans import streams as S
from candlewick.sinks import candles as SC
from candlewick.streaming import jobs as J


def _same(a, b, key):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trade_decode_stream_equals_batch(spark, sf_small):
    _same(S.trade_decode_stream(spark, sf_small), MP.trade_decode(spark, sf_small),
          ["topic_partition", "topic_offset"])


def test_sentiment_decode_stream_equals_batch(spark, sf_small):
    _same(S.sentiment_decode_stream(spark, sf_small), MP.sentiment_decode(spark, sf_small),
          ["topic_partition", "topic_offset"])


def test_feed_streams_equal_batch(spark, sf_small):
    _same(S.feed_normalize_stream(spark, sf_small), FP.feed_normalize(spark, sf_small),
          ["conn_id", "recv_seq"])
    _same(S.feed_publish_stream(spark, sf_small), FP.feed_publish(spark, sf_small),
          ["conn_id", "recv_seq"])


def test_valid_trades_stream_writes_replays_once(spark, sf_odd):
    got = S.valid_trades_stream(spark, sf_odd)
    want = IP.valid_trades(spark, sf_odd)
    assert got.count() == want.count()
    assert got.join(want, ["topic_partition", "topic_offset"], "left_anti").count() == 0


def test_restart_resumes_without_loss_or_repeats(spark, tmp_path, sf_small):
    """Input arrives as two files; the job stops after each and resumes from its checkpoint."""
    src, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    feed = spark.read.parquet(f"{sf_small}/feed_messages.parquet")
    first, second = feed.where("recv_seq % 2 = 0"), feed.where("recv_seq % 2 = 1")
    first.write.parquet(f"{src}/part1")
    stream = spark.readStream.schema(schemas.FEED_MESSAGES).parquet(f"{src}/part*")
    J.drain(J.start_feed_normalize(stream, sink, ck, J.AVAILABLE_NOW, mode="PERMISSIVE"))
    J.drain(J.start_feed_normalize(stream, sink, ck, J.AVAILABLE_NOW, mode="PERMISSIVE"))
    second.write.parquet(f"{src}/part2")
    J.drain(J.start_feed_normalize(stream, sink, ck, J.AVAILABLE_NOW, mode="PERMISSIVE"))
    _same(spark.read.parquet(sink), FP.feed_normalize(spark, sf_small), ["conn_id", "recv_seq"])


def test_ingest_stream_routes_whole_batches(spark, tmp_path, sf_small):
    rows = S.trade_ingest_stream(spark, sf_small)
    per_batch = rows.groupBy("batch_id").agg(F.countDistinct("destination").alias("d"),
                                             F.countDistinct("processed_at").alias("p"))
    assert per_batch.where((F.col("d") != 1) | (F.col("p") != 1)).count() == 0
    decoded = MP.trade_decode(spark, sf_small).where(
        (F.col("price") > 0) & (F.col("size") > 0) & F.col("ticker").isNotNull())
    assert rows.count() == decoded.count()


def test_candle_stream_emits_closed_candles_once(spark, sf_small):
    got = S.candle_stream(spark, sf_small)
    assert got.groupBy("window_start", "ticker").count().where("count > 1").count() == 0
    # One file is one micro-batch, so no trade is late: exactly the batch candles closed by the end.
    last = MP.trade_decode(spark, sf_small).agg(F.max("timestamp")).first()[0]
    closed = MP.message_candles(spark, sf_small).where(
        F.col("window_end") <= F.date_trunc("millisecond", F.lit(last)) - F.expr("interval 2 minutes"))
    _same(got, closed, ["window_start", "ticker"])


def test_end_to_end_produces_candles(spark, sf_small):
    candles = S.feed_end_to_end(spark, sf_small)
    assert candles.count() > 0
    assert set(candles.columns) == set(schemas.CANDLE_COLUMNS)


def test_candle_backfill_rerun_is_unchanged(spark, tmp_path, sf_small):
    path = str(tmp_path / "candles")
    candles = CP.ohlcv_sliding(spark, sf_small)
    SC.write_candles(candles, path)
    first = SC.read_candles(spark, path).collect()
    SC.write_candles(candles, path)
    second = SC.read_candles(spark, path)
    assert second.count() == len(first)
    _same(second, candles, ["window_start", "ticker"])


def test_ingest_audit_log_reconciles(spark, sf_small):
    log = S.ingest_audit_log(spark, sf_small).collect()
    assert sum(r.delivered for r in log) == MP.trade_decode(spark, sf_small).count()
    for r in log:
        assert r.n_rows <= r.delivered
        assert r.success == (r.price_violations + r.ticker_violations == 0)


def test_candle_job_registers_its_catalog_table(spark, tmp_path, sf_small):
    from candlewick.sinks.tables import refresh_table
    table = str(tmp_path / "candles")
    J.drain(J.start_candles(S._trade_stream(spark, sf_small), table, str(tmp_path / "ck"),
                            J.AVAILABLE_NOW, table_name="zone_stream_test.market_candles"))
    refresh_table(spark, "zone_stream_test.market_candles")
    via_catalog = spark.table("zone_stream_test.market_candles").select(*schemas.CANDLE_COLUMNS)
    assert via_catalog.count() == SC.read_candles(spark, table).count() > 0
