"""One candle table shared by the stream, backfills, corrections and upkeep."""

import pytest
from pyspark.sql import functions as F

from candlewick.plans import candles as CP
from candlewick.sinks import candles as SC
from candlewick.sinks import tables as ST
from candlewick.sources.tables import trade_ticks


def _rows(df):
    return sorted(map(repr, df.collect()))


def _few_tickers(ticks):
    return ticks.where(F.col("ticker").isNull() | F.col("ticker").isin("BTCUSDT", "ETHUSDT", "btcusdt", ""))


@pytest.fixture(scope="module")
def ticks(spark, sf_small):
    return _few_tickers(trade_ticks(spark, sf_small)).persist()


def test_stream_finishes_the_candles_of_a_backfill(spark, tmp_path, ticks):
    """A backfill half-way through the trades sees only a part of the windows still open."""
    table = str(tmp_path / "candles")
    middle = ticks.approxQuantile("batch_id", [0.5], 0.0)[0]
    CP.backfill_candles(ticks.where(F.col("batch_id") <= middle), table)
    closed = _rows(CP.replayed_candles(ticks))
    for _ in range(2):
        SC.append_candles(CP.replayed_candles(ticks), table)
    held = SC.read_candles(spark, table)
    assert held.groupBy(*SC.KEY).count().where("count > 1").isEmpty()
    # Late trades may count in a backfill's closed candles; those still open then must equal the stream's.
    was_open = (F.col("window_end") > ticks.where(F.col("batch_id") <= middle).agg(F.max("timestamp")).first()[0]
                - F.expr("interval 2 minutes"))
    assert _rows(held.where(was_open)) == _rows(CP.replayed_candles(ticks).where(was_open))
    assert len(closed) <= held.count()


def test_correction_reports_each_change_once(spark, tmp_path, sf_odd):
    ticks, table = _few_tickers(trade_ticks(spark, sf_odd)).persist(), str(tmp_path / "candles")
    SC.append_candles(CP.replayed_candles(ticks), table)
    before = {(r.window_start, r.ticker): r for r in SC.read_candles(spark, table).collect()}
    changes = CP.restate_candles(ticks, table).collect()
    assert {c.change for c in changes} == {"added", "corrected"}
    want = CP.closed_candles(ticks)
    assert _rows(SC.read_candles(spark, table)) == _rows(want)
    after = {(r.window_start, r.ticker): r for r in want.collect()}
    changed = {k for k, r in after.items() if repr(r) != repr(before.get(k))}
    assert {(c.window_start, c.ticker) for c in changes} == changed and len(changes) == len(changed)
    for c in changes:
        old = before.get((c.window_start, c.ticker))
        assert (c.change == "added") == (old is None)
        assert repr([c[f"old_{v}"] for v in SC.VALUES]) == repr([old and old[v] for v in SC.VALUES])
    assert CP.restate_candles(ticks, table).count() == 0
    SC.append_candles(CP.replayed_candles(ticks), table)  # the stream repeats its batches
    assert _rows(SC.read_candles(spark, table)) == _rows(want)


def test_compaction_merges_files_and_keeps_rows(spark, tmp_path, ticks):
    table = str(tmp_path / "candles")
    closed = CP.replayed_candles(ticks).persist()
    for part in range(2):
        SC.append_candles(closed.where(F.minute("window_start") % 2 == part), table)
    rows = _rows(closed)
    days = CP.compact_closed_days(ticks, table).collect()
    assert _rows(SC.read_candles(spark, table)) == rows and sum(d.candles for d in days) == len(rows)
    assert any(d.closed and d.files_after < d.files_before for d in days)
    assert all(d.files_after == d.files_before for d in days if not d.closed)
    again = CP.compact_closed_days(ticks, table).collect()
    assert [(d.files_before, d.files_after) for d in again] == [(d.files_after,) * 2 for d in again]
    assert {d.day: d.files_after for d in again} == {d.day: d.files_after for d in days}


@pytest.mark.parametrize("stop_at", ["before", "within"])
def test_a_stopped_rewrite_is_finished_by_the_next_writer(spark, tmp_path, monkeypatch, ticks, stop_at):
    table = str(tmp_path / "candles")
    closed = CP.replayed_candles(ticks).persist()
    for part in range(2):
        SC.append_candles(closed.where(F.minute("window_start") % 2 == part), table)

    def stop(df, path, columns):
        if stop_at == "within":  # the old files are gone, the new ones not in place
            import shutil
            shutil.rmtree(next((tmp_path / "candles").glob("day=*")))
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(ST, "replace_partitions", stop)
        with pytest.raises(InterruptedError):
            CP.compact_closed_days(ticks, table)
    SC.append_candles(closed, table)
    assert _rows(SC.read_candles(spark, table)) == _rows(closed)


def test_gaps_and_candles_make_up_all_slides(spark, sf_odd):
    candles = CP.ohlcv_sliding(spark, sf_odd).where("ticker is not null")
    starts = {}
    for r in candles.select("ticker", F.unix_seconds("window_start").alias("s")).collect():
        starts.setdefault(r.ticker, set()).add(r.s)
    want = set()
    for ticker, own in starts.items():
        order = sorted(own)
        want |= {(ticker, a + 10, b, (b - a) // 10 - 1) for a, b in zip(order, order[1:]) if b - a > 10}
    gaps = CP.candle_gaps(spark, sf_odd)
    got = [tuple(r) for r in gaps.select("ticker", F.unix_seconds("gap_start"), F.unix_seconds("gap_end"), "missing").collect()]
    assert len(got) == len(set(got)) and set(got) == want
