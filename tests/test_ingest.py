import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators import quality as Q
from candlewick.operators.routing import route_batches
from candlewick.plans import ingest as P
from candlewick.sinks.trades import read_routed, write_routed

POS = ["topic_partition", "topic_offset"]
QUERIES = [("valid_trades", POS), ("rejected_trades", POS), ("check_price_range", ["batch_id"]),
           ("check_allowed_tickers", ["batch_id"]), ("batch_audit", ["batch_id"]),
           ("batch_audit_empty_suite", ["batch_id"]), ("ingest_counts", ["batch_id"]),
           ("check_violations", POS + ["check_name"]), ("ticker_violation_report", ["ticker"]),
           ("trade_ingest_batches", POS), ("ingest_as_written", POS),
           ("ingest_daily_partitions", ["destination", "day"])]


SCHEMA = ("batch_id long, topic_partition int, topic_offset long, arrival_time timestamp, "
          "timestamp timestamp, ticker string, price double, size long, exchange string")


def _batch(spark, rows):
    # Hand-made deliveries: (batch, offset, ticker, price, size).
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(b, 0, o, t, t, tk, p, s, "KESTREL") for b, o, tk, p, s in rows],
                                 SCHEMA)


EDGES = [  # (ticker, price, size, kept by the filter, batch passes the suite)
    ("BTCUSDT", 0.00001, 1, True, True), ("BTCUSDT", 1000000.0, 1, True, True),
    ("BTCUSDT", 0.000001, 1, True, False), ("BTCUSDT", 1000000.01, 1, True, False),
    ("BTCUSDT", float("nan"), 1, True, False), ("BTCUSDT", float("inf"), 1, True, False),
    ("BTCUSDT", 0.0, 1, False, True), ("BTCUSDT", -1.0, 1, False, True),
    ("BTCUSDT", None, 1, False, True), ("BTCUSDT", 1.0, 0, False, True),
    ("BTCUSDT", 1.0, -1, False, True), ("BTCUSDT", 1.0, None, False, True),
    (None, 1.0, 1, False, True), ("", 1.0, 1, True, False), ("btcusdt", 1.0, 1, True, False),
    ("BTC/USDT", 1.0, 1, True, False), (" BTCUSDT", 1.0, 1, True, False),
]


@pytest.mark.parametrize("ticker,price,size,kept,passes", EDGES)
def test_filter_and_checks_edges(spark, ticker, price, size, kept, passes):
    rows = [(1, 0, "ETHUSDT", 10.0, 1), (1, 1, ticker, price, size)]
    routed = route_batches(_batch(spark, rows), Q.default_suite()).collect()
    assert len(routed) == (2 if kept else 1)
    assert {r.destination for r in routed} == {"accepted" if passes else "dead_letter"}


def test_empty_suite_accepts_everything(spark):
    rows = [(1, 0, "nope", 5e9, 1), (2, 1, "BTCUSDT", 1.0, 1)]
    routed = route_batches(_batch(spark, rows), []).collect()
    assert {r.destination for r in routed} == {"accepted"}


def test_rerunning_a_batch_adds_no_rows(spark, tmp_path):
    root = str(tmp_path / "trades")
    first = route_batches(_batch(spark, [(1, 0, "BTCUSDT", 1.0, 1), (1, 1, "ETHUSDT", 2.0, 1)]),
                          Q.default_suite())
    second = route_batches(_batch(spark, [(2, 2, "x", 1.0, 1)]), Q.default_suite())
    write_routed(first, root)
    write_routed(second, root)
    write_routed(first, root)
    rows = read_routed(spark, root).collect()
    assert len(rows) == 3
    assert sorted((r.batch_id, r.destination) for r in rows) == [
        (1, "accepted"), (1, "accepted"), (2, "dead_letter")]
    assert all(r.processed_at is not None for r in rows)


def test_replayed_copies_count_once(spark, sf_odd):
    counts = P.ingest_counts(spark, sf_odd)
    bad = counts.where(F.col("dropped") + F.col("kept") != F.col("distinct_rows"))
    assert bad.count() == 0
    assert counts.where(F.col("delivered") > F.col("distinct_rows")).count() > 0


def test_stamp_is_one_value_per_run(spark, sf_small):
    stamped = P.ingest_stamp(spark, sf_small)
    assert stamped.select("processed_at").distinct().count() == 1


def test_catalog_tables_over_written_data(spark, tmp_path):
    from candlewick.sinks.tables import refresh_table
    from candlewick.sinks.trades import register_trade_tables
    root = str(tmp_path / "trades")
    rows = [(1, 0, "BTCUSDT", 1.0, 1), (2, 1, "nope", 1.0, 1), (2, 2, "ETHUSDT", 1.0, 1)]
    write_routed(route_batches(_batch(spark, rows), Q.default_suite()), root)
    register_trade_tables(spark, root, "zone_test.accepted_trades", "zone_test.dead_letter_trades")
    register_trade_tables(spark, root, "zone_test.accepted_trades", "zone_test.dead_letter_trades")
    for name in ("zone_test.accepted_trades", "zone_test.dead_letter_trades"):
        refresh_table(spark, name)
    assert spark.table("zone_test.accepted_trades").count() == 1
    assert spark.table("zone_test.dead_letter_trades").count() == 2
    assert spark.table("zone_test.accepted_trades").columns[-1] == "day"
