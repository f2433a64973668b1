"""Live candles and late trades: any cut of the input into micro-batches gives the batch jobs' results."""

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.plans import candles as CP
from candlewick.plans import streams as S
from candlewick.sources.tables import trade_ticks
from candlewick.streaming import jobs as J
from candlewick.streaming import live


def _equal(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _parts(spark, folder, path, cuts):
    """Write the delivered trades as one file for each range of batches, with a stream over them."""
    ticks = trade_ticks(spark, folder)
    edges = [-1, *cuts, 1 << 40]
    return spark.readStream.schema(schemas.TRADE_TICKS).parquet(f"{path}/part*"), [
        (f"{path}/part{i}", ticks.where((F.col("batch_id") > low) & (F.col("batch_id") <= high)))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, sf_small):
    return sf_small.replace("sf0.001", request.param)


def test_live_candles_end_as_the_replayed_ones(spark, folder):
    got = S.live_candles(spark, folder).cache()
    _equal(got.where("closed").select(*schemas.CANDLE_COLUMNS),
           CP.replayed_candles(trade_ticks(spark, folder)).select(*schemas.CANDLE_COLUMNS))
    assert got.where("NOT closed").count() > 0
    assert got.groupBy("window_start", "ticker").count().where("count > 1").isEmpty()


def test_live_candles_resume_and_ignore_repeated_batches(spark, sf_small, tmp_path):
    root, batches = str(tmp_path / "live"), [4000, 4001, 9000]
    stream, parts = _parts(spark, sf_small, str(tmp_path / "in"), batches)
    for path, rows in parts:
        rows.write.parquet(path)
        J.drain(live.start_live_candles(stream, root, J.AVAILABLE_NOW))
        now = live.read_live_candles(spark, root)
        assert now.groupBy("window_start", "ticker").count().where("count > 1").isEmpty()
        assert now.where("NOT closed").count() > 0
    want = S.live_candles(spark, sf_small)
    _equal(live.read_live_candles(spark, root).select(*want.columns), want)
    parts[2][1].write.parquet(str(tmp_path / "in" / "part9"))
    J.drain(live.start_live_candles(stream, root, J.AVAILABLE_NOW))
    _equal(live.read_live_candles(spark, root).select(*want.columns), want)


def test_late_trades_are_caught_once_whatever_the_micro_batches(spark, sf_small, tmp_path):
    root = str(tmp_path / "late")
    stream, parts = _parts(spark, sf_small, str(tmp_path / "in"), [4000, 9000])
    for path, rows in [*parts, (str(tmp_path / "in" / "part9"), parts[1][1])]:
        rows.write.parquet(path)
        J.drain(live.start_late_trades(stream, root, J.AVAILABLE_NOW))
    want = CP.late_trade_drops(spark, sf_small).select("topic_partition", "topic_offset", "batch_id", "windows_lost")
    assert want.count() > 0
    _equal(live.read_late_trades(spark, root).select(*want.columns), want)


def test_losses_add_up_to_the_windows_lost(spark, folder):
    losses = S.late_trade_capture(spark, folder).cache()
    total = CP.late_trade_drops(spark, folder).agg(F.sum("windows_lost")).first()[0]
    assert losses.agg(F.sum("lost_trades")).first()[0] == total
    held = CP.replayed_candles(trade_ticks(spark, folder)).select("window_start", "ticker")
    assert losses.where("has_candle").select("window_start", "ticker").exceptAll(held).isEmpty()
    missing = losses.where("NOT has_candle").select("window_start", "ticker")
    assert missing.intersect(held).isEmpty()
