"""Jobs that meet a table from an earlier run, an empty input, or a stop between batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import candles as C
from candlewick.operators import quality as Q
from candlewick.plans import candles as CP
from candlewick.plans import ingest as IP
from candlewick.sinks.candles import append_candles, read_candles
from candlewick.sinks.trades import read_routed
from candlewick.streaming import jobs as J


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _stored(spark, path):
    """A copy on the Python side, since the files under a table may change."""
    return sorted(map(repr, path.collect()))


@pytest.mark.parametrize("job", [CP.candle_replay, CP.candle_backfill, IP.trade_ingest_batches])
def test_a_second_run_leaves_the_table_unchanged(spark, tmp_path, sf_odd, job):
    first = _stored(spark, job(spark, sf_odd, str(tmp_path / "target")))
    assert first and _stored(spark, job(spark, sf_odd, str(tmp_path / "target"))) == first


def test_ingest_counts_each_batch_once(spark, tmp_path, sf_odd):
    for _ in range(2):
        IP.trade_ingest_batches(spark, sf_odd, str(tmp_path))
    counts = spark.read.parquet(str(tmp_path / "batch_counts"))
    want = IP.ingest_counts(spark, sf_odd).drop("destination")
    _same(counts.select(*want.columns), want)


def test_an_empty_input_leaves_readable_tables(spark, tmp_path):
    ticks = spark.createDataFrame([], schemas.TRADE_TICKS)
    assert IP.ingest_delivered(ticks, Q.default_suite(), str(tmp_path / "ingest")).count() == 0
    append_candles(CP.replayed_candles(ticks), str(tmp_path / "candles"))
    assert read_candles(spark, str(tmp_path / "candles")).count() == 0


def test_backfill_completes_a_replayed_table(spark, tmp_path, sf_small):
    table = str(tmp_path / "candles")
    CP.candle_replay(spark, sf_small, table)
    CP.candle_backfill(spark, sf_small, table)
    CP.candle_replay(spark, sf_small, table)
    _same(read_candles(spark, table), CP.ohlcv_sliding(spark, sf_small))


def test_timed_ingest_resumes_after_a_stop(spark, tmp_path, sf_small):
    source, root, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    (tmp_path / "in").mkdir()
    ticks = spark.read.parquet(f"{sf_small}/trade_ticks.parquet").drop("batch_id")
    stream = spark.readStream.schema(ticks.schema).parquet(source)
    for part in range(3):
        ticks.where(F.col("topic_offset") % 3 == part).coalesce(1).write.mode("append").parquet(source)
        query = J.start_ingest(stream, root, checkpoint, trigger="1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    position = ["topic_partition", "topic_offset", "price", "size"]
    _same(read_routed(spark, root).select(*position), IP.valid_trades(spark, sf_small).select(*position))


def test_volume_beyond_bigint_is_null_and_stops_nothing(spark):
    # Sizes made up for the test: two corrupt ones whose sum no BIGINT holds.
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(0, i, at, t, 1.0, s) for i, (t, s) in enumerate([("A", 2**63 - 1), ("A", 5), ("B", 2), ("B", 3)])]
    trades = spark.createDataFrame(
        rows, "topic_partition int, topic_offset long, timestamp timestamp, ticker string, price double, size long")
    volumes = C.ohlcv(trades, "1 minute", "1 minute").select("ticker", "volume").collect()
    assert {tuple(r) for r in volumes} == {("A", None), ("B", 5)}
