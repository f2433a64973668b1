"""The catalog's zones hold what the batch jobs give, and a second run changes nothing."""

from pyspark.sql import functions as F

from candlewick.functions.time import utc_day
from candlewick.plans import candles as CP
from candlewick.plans import ingest as IP
from candlewick.plans.warehouse import ACCEPTED, CANDLES, DEAD_LETTER, TABLES, warehouse_build
from candlewick.sources.tables import trade_ticks


def test_zones_are_built_once(spark, sf_odd, tmp_path):
    for name in TABLES:
        assert not spark.catalog.tableExists(name)
    try:
        first = {(r.table_name, r.day): r for r in warehouse_build(spark, sf_odd, str(tmp_path / "zones")).collect()}
        want = {({"accepted": ACCEPTED, "dead_letter": DEAD_LETTER}[r.destination], r.day): r.n_rows
                for r in IP.ingest_daily_partitions(spark, sf_odd).collect()}
        days = CP.replayed_candles(trade_ticks(spark, sf_odd)).groupBy(utc_day("window_start").alias("day"))
        want |= {(CANDLES, r.day): r.n for r in days.agg(F.count(F.lit(1)).alias("n")).collect()}
        assert {key: r.n_rows for key, r in first.items()} == want
        assert "processed_at" in spark.table(ACCEPTED).columns and "processed_at" in spark.table(DEAD_LETTER).columns
        again = warehouse_build(spark, sf_odd).collect()
        assert {(r.table_name, r.day): r for r in again} == first
    finally:
        for name in TABLES:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
