import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.plans import candles as P
from candlewick.sinks import candles as SC
from tests.oracle import compare, duckdb_sql

CANDLE_KEY = ["window_start", "ticker"]
QUERIES = ["ohlcv_sliding", "ohlcv_tumbling", "ohlcv_five_minute", "ohlcv_arrival_order",
           "ohlcv_valid_trades", "candles_closed_final", "candle_anomalies", "candle_replay"]


@pytest.mark.parametrize("name,key", [("watermark_progress", ["batch_id"]),
                                      ("late_trade_drops", ["topic_partition", "topic_offset"])])
def test_watermarks_match_duckdb_sql(spark, sf_odd, name, key):
    assert compare(getattr(P, name)(spark, sf_odd), duckdb_sql(name), sf_odd, key) == []


def test_candle_laws(spark, sf_small):
    candles = P.ohlcv_sliding(spark, sf_small).where(
        ~F.isnan("high") & F.col("open").isNotNull())
    broken = candles.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
                           | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high")))
    assert broken.count() == 0
    # Every trade with a size lands in exactly six sliding windows.
    ticks = P.trade_ticks(spark, sf_small).dropDuplicates(["topic_partition", "topic_offset"])
    total = ticks.where(F.col("timestamp").isNotNull()).agg(F.sum("size")).first()[0]
    assert P.ohlcv_sliding(spark, sf_small).agg(F.sum("volume")).first()[0] == 6 * total


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    ticks = P.trade_ticks(spark, sf_small)
    a = C.ohlcv(ticks, distinct_on=["topic_partition", "topic_offset"])
    b = C.ohlcv(ticks.repartition(7, "price"), distinct_on=["topic_partition", "topic_offset"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _trades(spark, rows):
    # Small hand-made trades on one ticker; times are seconds after 2024-01-01 UTC.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(seq, 0, seq, base + dt.timedelta(seconds=t), "BTCUSDT", float(p), s)
            for seq, t, p, s in rows]
    return spark.createDataFrame(
        data, "batch_id long, topic_partition int, topic_offset long, timestamp timestamp, "
              "ticker string, price double, size long")


def test_open_and_close_break_ties_by_position(spark):
    trades = _trades(spark, [(2, 5, 101, 1), (1, 5, 100, 1), (3, 5, 102, 1)])
    rows = C.ohlcv(trades, "1 minute", "1 minute").collect()
    assert [(r.open, r.close, r.high, r.low, r.volume) for r in rows] == [(100.0, 102.0, 102.0, 100.0, 3)]


def test_null_prices_and_sizes(spark):
    trades = _trades(spark, [(1, 1, 100, 1), (2, 2, 50, 1)]).union(
        spark.createDataFrame([(3, 0, 3, dt.datetime(2024, 1, 1, 0, 0, 3, tzinfo=dt.timezone.utc),
                                "BTCUSDT", None, None)], "batch_id long, topic_partition int, "
                              "topic_offset long, timestamp timestamp, ticker string, "
                              "price double, size long"))
    r = C.ohlcv(trades, "1 minute", "1 minute").collect()[0]
    assert (r.open, r.close, r.low, r.volume) == (100.0, 50.0, 50.0, 2)


def test_streaming_candles_late_data_and_restart(spark, tmp_path):
    """Each step adds one file and drains the stream on the same checkpoint."""
    from candlewick.streaming import jobs as J
    src, table, ck = str(tmp_path / "src"), str(tmp_path / "candles"), str(tmp_path / "ck")
    os.makedirs(src)
    schema = ("batch_id long, topic_partition int, topic_offset long, timestamp timestamp, "
              "ticker string, price double, size long")
    steps = [[(1, 25, 105, 2), (2, 5, 100, 1), (3, 55, 95, 3), (4, 60, 102, 4)],
             [(5, 180, 110, 5)], [(6, -5, 1, 100), (7, 35, 200, 10)], [(8, 600, 120, 1)]]
    for i, rows in enumerate(steps):
        _trades(spark, rows).coalesce(1).write.parquet(f"{src}/step{i}")
        stream = spark.readStream.schema(schema).parquet(f"{src}/step*")
        J.drain(J.start_candles(stream, table, ck, J.AVAILABLE_NOW))
    got = SC.read_candles(spark, table).orderBy("window_start").collect()
    base = dt.datetime(2024, 1, 1)
    starts = [int((r.window_start.replace(tzinfo=None) - base).total_seconds()) for r in got]
    assert starts == [-50, -40, -30, -20, -10, 0, 10, 20, 30, 40, 50, 60,
                      130, 140, 150, 160, 170, 180]
    by_start = {s: (r.open, r.high, r.low, r.close, r.volume) for s, r in zip(starts, got)}
    assert by_start[0] == (100, 105, 95, 95, 6)
    assert by_start[10] == (105, 200, 95, 102, 19)
    assert by_start[30] == (200, 200, 95, 102, 17)
    assert by_start[60] == (102, 102, 102, 102, 4)
    assert by_start[130] == (110, 110, 110, 110, 5)
