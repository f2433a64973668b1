"""Repairs of the accepted and dead-letter tables, also when a run is stopped."""

import pytest
from pyspark.sql import functions as F

from candlewick.operators import messages as M
from candlewick.operators.quality import default_suite
from candlewick.plans import ingest as IP
from candlewick.plans import messages as MP
from candlewick.sinks import trades as ST
from candlewick.sources.tables import topic_batches, trade_messages, trade_ticks


def _rows(df):
    return sorted(map(repr, df.collect()))


def _tables(spark, root):
    stored = ST.stored_trades(spark, root)
    return {d: _rows(stored.where(F.col("destination") == d).drop("destination")) for d in ("accepted", "dead_letter")}


@pytest.mark.parametrize("stop", [None, "rewrite_partitions", "append_new"])
def test_release_moves_good_rows_and_survives_a_stop(spark, tmp_path, monkeypatch, sf_odd, stop):
    IP.ingest_delivered(trade_ticks(spark, sf_odd), default_suite(), str(tmp_path))
    root = str(tmp_path / "trades")
    before = _tables(spark, root)
    held = ST.stored_trades(spark, root).where("destination = 'dead_letter'").collect()
    if stop:
        def interrupted(*args, **more):
            raise InterruptedError
        with monkeypatch.context() as m:
            m.setattr(ST, stop, interrupted)
            with pytest.raises(InterruptedError):
                ST.release_dead_letters(spark, root, default_suite(), str(tmp_path / "stopped"))
    report = ST.release_dead_letters(spark, root, default_suite(), str(tmp_path / "report"))
    good = lambda r: r.ticker in ("BTCUSDT", "ETHUSDT") and 0.00001 <= r.price <= 1_000_000
    want = {(r.topic_partition, r.topic_offset): "accepted" if good(r) else "dead_letter" for r in held}
    assert {(r.topic_partition, r.topic_offset): r.destination for r in report.collect()} == want
    after = _tables(spark, root)
    assert sorted(after["accepted"] + after["dead_letter"]) == sorted(before["accepted"] + before["dead_letter"])
    assert len(after["dead_letter"]) == sum(d == "dead_letter" for d in want.values())
    ST.release_dead_letters(spark, root, default_suite(), str(tmp_path / "again"))
    assert _tables(spark, root) == after


def test_an_emptied_dead_letter_table_stays_readable(spark, tmp_path, sf_small):
    ticks = trade_ticks(spark, sf_small)
    IP.ingest_delivered(ticks.where("ticker not in ('BTCUSDT', 'ETHUSDT')"), default_suite(), str(tmp_path))
    root = str(tmp_path / "trades")
    ST.release_dead_letters(spark, root, [], str(tmp_path / "report"))
    assert ST.stored_trades(spark, root).where("destination = 'dead_letter'").count() == 0
    assert spark.read.parquet(f"{root}/destination=dead_letter").count() == 0


def test_messages_belong_to_the_first_batch_that_read_them(spark, sf_odd):
    ranges = topic_batches(spark, sf_odd)
    extra = spark.createDataFrame([(-5, 0, 40, 700), (-4, 0, 100, 90), (-3, 1, 3, 3)], ranges.schema)
    first = {}
    for b, p, low, high in sorted(map(tuple, ranges.union(extra).distinct().collect())):
        for offset in range(low, high + 1):
            first.setdefault((p, offset), b)
    messages = trade_messages(spark, sf_odd)
    want = {tuple(r): first[tuple(r)] for r in messages.select("topic_partition", "topic_offset").collect() if tuple(r) in first}
    got = M.first_batch(messages, ranges.union(extra)).select("topic_partition", "topic_offset", "batch_id").collect()
    assert len(got) == len(want) and {(p, o): b for p, o, b in got} == want


def test_reingest_replaces_logged_batches_only(spark, tmp_path, sf_odd):
    root = str(tmp_path / "trades")
    first = _rows(MP.topic_reingest(spark, sf_odd, root))
    assert first and _rows(MP.topic_reingest(spark, sf_odd, root)) == first
    # Rows made up for the test: one of a batch that is not in the log, one wrong row of a logged batch.
    stored = ST.stored_trades(spark, root)
    some = spark.createDataFrame(stored.take(1), stored.schema)
    other = some.withColumn("batch_id", F.lit(-1).cast("long")).withColumn("topic_offset", F.lit(-1).cast("long"))
    ST.write_routed(other.union(some.withColumn("topic_offset", F.lit(-2).cast("long"))), root)
    assert len(_rows(ST.stored_trades(spark, root))) == len(first) + 2
    assert _rows(MP.topic_reingest(spark, sf_odd, root)) == sorted(first + _rows(other))
    stamps = ST.read_routed(spark, root).groupBy("batch_id").agg(F.countDistinct("processed_at").alias("n"))
    assert stamps.where("n > 1").isEmpty()
