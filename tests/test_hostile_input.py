"""One bad message, or another layout of a table's files, must not change the other rows."""

import struct

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import feed as FD
from candlewick.operators import messages as M
from candlewick.plans import streams as S
from candlewick.sinks.candles import append_candles, read_candles, write_candles
from candlewick.sinks.trades import read_routed, write_routed

# Feed messages made up for the test.
GOOD = '{"e":"trade","E":1777852800000,"s":"BTCUSDT","p":"1.5","q":"%s"}'


def _feed(spark, *texts):
    return spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "conn_id long, recv_seq long, value string")


@pytest.mark.parametrize("text, reason", [
    (GOOD % 1 + " garbage", "invalid_json"), (GOOD % 1 + GOOD % 1, "invalid_json"),
    (GOOD % 1 + "," + GOOD % 1, "invalid_json"), ("", "invalid_json"),
    ((GOOD % 1).replace("1777852800000", "9223372036854775807"), "bad_field")])
def test_malformed_feed_message_is_named_or_stops_the_job(spark, text, reason):
    rows = FD.parse_feed(_feed(spark, text, GOOD % 2)).orderBy("recv_seq").collect()
    assert [r["reason"] for r in rows] == [reason, None]
    with pytest.raises(PySparkException, match=f"malformed feed message: {reason}"):
        FD.normalize_feed(_feed(spark, text)).collect()


@pytest.mark.parametrize("quantity, size", [("0.99999999999", 0), ("-0.9999999999", 0), (".5", 0), ("12.999", 12),
                                            ("1.5e3", 1500), ("9007199254740993.9", 9007199254740993)])
def test_quantity_is_cut_toward_zero(spark, quantity, size):
    assert FD.normalize_feed(_feed(spark, GOOD % quantity)).first()["size"] == size


def test_length_near_the_largest_integer_is_an_incomplete_record(spark):
    payload = b"\0" + struct.pack(">i", 1) + b"\xfe\xff\xff\xff\xff\xff\xff\xff\xff\x01" + b"x" * 20
    df = spark.createDataFrame([(0, 0, payload)], "topic_partition int, topic_offset long, value binary")
    assert M.decode_trades(df, schemas.TRADE_SCHEMA_JSON, "PERMISSIVE").first()["ticker"] is None
    with pytest.raises(PySparkException, match="undecodable message"):
        M.decode_trades(df, schemas.TRADE_SCHEMA_JSON).collect()


def test_unsupported_schema_only_affects_its_own_messages(spark, sf_small):
    messages = spark.read.parquet(f"{sf_small}/trade_messages.parquet")
    known = {1: schemas.TRADE_SCHEMA_JSON}
    unsupported = '{"type":"record","name":"t","fields":[{"name":"a","type":{"type":"map","values":"long"}}]}'
    plain = M.decode_by_header(messages, known, ["ticker"]).groupBy("reason").count()
    mixed = M.decode_by_header(messages, known | {7: unsupported}, ["ticker"]).groupBy("reason").count()
    assert sorted(map(str, plain.collect())) == sorted(map(str, mixed.collect()))


@pytest.mark.parametrize("query, table", [(S.trade_decode_stream, "trade_messages"), (S.valid_trades_stream, "trade_ticks")])
def test_streams_read_tables_of_several_files(spark, sf_small, tmp_path, query, table):
    for name in (table, "schema_registry"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.range(3).write.parquet(f"{tmp_path}/{table}_old.parquet")  # a neighbour that isn't part of it
    one, several = query(spark, sf_small), query(spark, str(tmp_path))
    assert one.count() > 0
    assert one.exceptAll(several.select(one.columns)).isEmpty() and several.count() == one.count()


def test_trades_with_wide_positions_survive_repeated_batches(spark, tmp_path):
    rows = spark.range(20).select(
        F.lit("accepted").alias("destination"), F.lit(1).cast("long").alias("batch_id"),
        (F.col("id") + 2**40).alias("topic_partition"), F.col("id").alias("topic_offset"),
        F.timestamp_seconds(F.lit(1777852800) + F.col("id") * 86400 * 30).alias("timestamp"),
        F.lit("BTCUSDT").alias("ticker"), F.lit(1.5).alias("price"), F.lit(1).cast("long").alias("size"),
        F.lit("ORBITX").alias("exchange"))
    root = f"{tmp_path}/trades"
    for part in (rows.where("id < 12"), rows.where("id > 5"), rows):
        write_routed(part.drop("id"), root)
    stored = read_routed(spark, root)
    assert stored.count() == 20
    assert {r[0] for r in stored.select("topic_partition").collect()} == {i + 2**40 for i in range(20)}


def test_streamed_candles_and_backfill_share_a_table(spark, tmp_path):
    candles = spark.range(6).select(
        F.timestamp_seconds(1777852800 + F.col("id") * 10).alias("window_start"),
        F.timestamp_seconds(1777852860 + F.col("id") * 10).alias("window_end"),
        F.when(F.col("id") % 2 == 0, "BTCUSDT").alias("ticker"), F.lit(1.0).alias("open"), F.lit(1.0).alias("high"),
        F.lit(1.0).alias("low"), F.lit(1.0).alias("close"), F.lit(1).cast("long").alias("volume"))
    path = f"{tmp_path}/candles"
    append_candles(candles.where("volume = 1").limit(4), path)
    write_candles(candles, path)
    append_candles(candles, path)
    assert read_candles(spark, path).count() == 6
